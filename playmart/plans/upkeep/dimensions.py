"""Type 1 slowly changing dimensions with one row per key, upserted from each delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import present
from playmart.operators.records import select_accepted_records
from playmart.plans.etl import job
from playmart.plans.etl.staging import EVENT_FEED, SONG_FEED, receive
from playmart.schema import SONGS, USERS, Table, fields
from playmart.sources.warehouse import Warehouse

# Both tables store the columns used to order row versions, so a late or replayed delivery
# cannot overwrite newer data. ``action`` records the outcome of the last merge for each row.
CURRENT_USERS = Table(
    "current_users",
    USERS.fields + fields(last_seen_ts="bigint", last_item="int", action="string"),
    key="user_id",
)
CURRENT_SONGS = Table(
    "current_songs",
    SONGS.fields
    + fields(delivered_at="timestamp_ntz", file_path="string", action="string"),
    key="song_id",
)


def merge_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert each user's name, gender and level from their latest complete event."""
    updates_df = events.filter(
        present("userid", "firstname", "lastname", "ts")
    ).selectExpr(
        "string(userid) AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts AS last_seen_ts",
        "iteminsession AS last_item",
    )
    attribute_cols = ["level", "last_name", "first_name", "gender"]
    _upsert_latest(
        warehouse,
        CURRENT_USERS,
        updates_df,
        ["last_seen_ts", "last_item"],
        attribute_cols,
    )


def merge_user_delivery(
    warehouse: Warehouse, log_records: DataFrame, load: str
) -> None:
    with receive(warehouse, EVENT_FEED, log_records, load) as converted_df:
        merge_users(warehouse, select_accepted_records(converted_df))


def merge_songs(warehouse: Warehouse, catalog: DataFrame, load: str) -> None:
    """Upsert each song's most recently delivered record and quarantine invalid records.

    Records without ``delivered_at`` and ``file_path``, such as staged ones, rank below all others.
    """
    if "delivered_at" not in catalog.columns:
        catalog = catalog.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS delivered_at",
            "string(NULL) AS file_path",
        )
    order_cols = ["delivered_at", "file_path"]
    attribute_cols = ["year", "duration", "title", "artist_id"]
    with job.checked(warehouse, SONGS, catalog, load, keep=order_cols) as updates_df:
        _upsert_latest(warehouse, CURRENT_SONGS, updates_df, order_cols, attribute_cols)


def merge_song_delivery(
    warehouse: Warehouse, song_records: DataFrame, load: str
) -> None:
    with receive(warehouse, SONG_FEED, song_records, load) as converted_df:
        merge_songs(warehouse, select_accepted_records(converted_df), load)


def _upsert_latest(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    order_cols: Sequence[str],
    attribute_cols: Sequence[str],
) -> None:
    """Rewrite the table with each key's latest version by ``order_cols``, then ``attribute_cols``.

    The merge is a single aggregation over stored and incoming rows, so a key with millions of
    versions is reduced on the map side.
    """
    warehouse.create(table)
    version = F.struct(*order_cols, *attribute_cols).alias("version")
    stored_df = warehouse.read(table).select(
        table.key, version, F.lit(True).alias("is_stored")
    )
    incoming_df = updates_df.select(table.key, version, F.lit(False).alias("is_stored"))
    unchanged_sql = " AND ".join(
        f"latest.{name} <=> before.{name}" for name in attribute_cols
    )
    action_sql = f"CASE WHEN before IS NULL THEN 'inserted' WHEN {unchanged_sql} THEN 'kept' ELSE 'updated'"
    merged_df = (
        stored_df.unionByName(incoming_df)
        .groupBy(table.key)
        .agg(
            F.max("version").alias("latest"),
            F.max(F.when(F.col("is_stored"), F.col("version"))).alias("before"),
        )
        .selectExpr(table.key, "latest.*", f"{action_sql} END AS action")
    )
    warehouse.rewrite(table, merged_df)
