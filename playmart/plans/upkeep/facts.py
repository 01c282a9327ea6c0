"""A fact table whose unmatched plays are backfilled from late-arriving song records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import TRACK_KEYS
from playmart.operators import constraints
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.records import select_accepted_records
from playmart.plans.etl import job
from playmart.plans.etl.staging import SONG_FEED, receive
from playmart.plans.etl.star import select_catalog_tracks, songplay_rows
from playmart.schema import SONGPLAYS, STAGING_SONGS, fields
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse

# Unmatched plays retain their track join keys and are stored in a separate partition, so a
# backfill never rewrites plays that matched on the initial load.
REPAIRABLE_SONGPLAYS = replace(
    SONGPLAYS,
    name="repairable_songplays",
    fields=SONGPLAYS.fields
    + fields(artist="string", song="string", match_state="string"),
    partition_by=("match_state",),
)


def build_repairable(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, load: str
) -> None:
    """Write the fact table with each row's ``match_state`` set to 'original' or 'unmatched'."""
    unmatched_keys = {
        name: F.when(F.col("matched").isNull(), F.col(name)) for name in TRACK_KEYS
    }
    match_state = F.when(F.col("matched"), "original").otherwise("unmatched")
    facts_df = songplay_rows(events, catalog).withColumns(
        {**unmatched_keys, "match_state": match_state}
    )
    with job.checked(warehouse, REPAIRABLE_SONGPLAYS, facts_df, load) as valid_df:
        keyed_df = valid_df.withColumn(
            SONGPLAYS.key, constraints.generate_surrogate_ids()
        )
        warehouse.rewrite(REPAIRABLE_SONGPLAYS, keyed_df)


def repair_unmatched(warehouse: Warehouse, song_records: DataFrame, load: str) -> None:
    """Stage new catalog files and replace each newly matched fact with one row per match.

    One replacement row keeps the original surrogate key; the others get new keys.
    """
    table = REPAIRABLE_SONGPLAYS
    stored_df = warehouse.read(table)
    with (
        receive(warehouse, SONG_FEED, song_records, load) as converted_df,
        ScratchSpace(warehouse.spark) as scratch,
    ):
        warehouse.append(STAGING_SONGS, select_accepted_records(converted_df), load)
        tracks_df = select_catalog_tracks(
            select_accepted_records(converted_df), "song_id", "artist_id", "file_path"
        )
        unmatched_df = stored_df.filter("match_state = 'unmatched'").drop(
            "song_id", "artist_id"
        )
        matched_df = scratch.keep(salted_lookup(unmatched_df, tracks_df, TRACK_KEYS))
        if matched_df.isEmpty():
            return
        new_id = constraints.generate_surrogate_ids(
            constraints.next_id(stored_df, table.key)
        )
        valid_df = matched_df.filter(~constraints.violates_constraints(table))
        first_match_df = valid_df.groupBy(*TRACK_KEYS).agg(
            F.min("file_path").alias("heir")
        )
        repaired_df = lookup(valid_df, first_match_df, TRACK_KEYS).withColumns(
            {
                table.key: F.when(
                    F.expr("file_path = heir"), F.col(table.key)
                ).otherwise(new_id),
                "artist": F.lit(None),
                "song": F.lit(None),
                "match_state": F.lit("repaired"),
            }
        )
        job.quarantine_invalid_rows(warehouse, table, matched_df, load)
        warehouse.merge(table, repaired_df, [table.key], removed=matched_df)
