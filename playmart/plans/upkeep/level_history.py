"""Track each user's subscription level as a Type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, period_index, week_partition
from playmart.functions.values import present
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import with_next, with_previous, with_running_total
from playmart.operators.records import select_accepted_records
from playmart.plans.etl.staging import EVENT_FEED, receive
from playmart.schema import Table, fields
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse

# Partitioned by the week in which each validity period starts.
LEVEL_HISTORY = Table(
    "level_history",
    fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from_ts="bigint",
        valid_to_ts="bigint",
        is_current="boolean",
        week_no="bigint",
    ),
    partition_by=("week_no",),
)

# Every observation of a user's level. Validity periods alone are not enough: when a late-arriving
# record splits a period, only the next observation shows when the previous level resumes. File
# statistics let reads skip older data.
LEVEL_OBSERVATIONS = Table(
    "level_sightings",
    fields(user_id="bigint", ts="bigint", iteminsession="int", level="string"),
    sort_by=("ts",),
)

_BY_USER_AND_TIME = (["user_id"], ["ts"], "hour")


def merge_events(warehouse: Warehouse, events: DataFrame, load: str) -> None:
    """Merge events, however late, into the history, rewriting only the changed week partitions.

    Each user's periods are recomputed from their earliest new event onward. Periods that started
    before it are used in place of their source observations.
    """
    observations_df = events.filter(present("userid", "ts", "level"))
    warehouse.append(
        LEVEL_OBSERVATIONS, observations_df.withColumnRenamed("userid", "user_id"), load
    )
    warehouse.create(LEVEL_HISTORY)
    with ScratchSpace(warehouse.spark) as scratch:
        incoming_df = warehouse.read_load(LEVEL_OBSERVATIONS, load)
        affected_users_df = scratch.keep(
            incoming_df.groupBy("user_id").agg(F.min("ts").alias("since"))
        )
        if (min_ts := affected_users_df.agg(F.min("since")).first()[0]) is None:
            return
        recent_df = warehouse.read(LEVEL_OBSERVATIONS).filter(F.col("ts") >= min_ts)
        recent_df = salted_lookup(recent_df, affected_users_df, ["user_id"]).filter(
            "ts >= since"
        )
        stored_df = lookup(
            warehouse.read(LEVEL_HISTORY), affected_users_df, ["user_id"]
        )
        prior_df = stored_df.filter("valid_from_ts < since").selectExpr(
            "user_id", "valid_from_ts AS ts", "0 AS iteminsession", "level", "since"
        )
        periods_df = _build_validity_periods(
            scratch.keep(_changes(recent_df.unionByName(prior_df)))
        )
        diff_df = scratch.keep(
            periods_df.select(
                "*", week_partition("valid_from_ts"), F.lit(1).alias("side")
            )
            .unionByName(stored_df.drop("since").withColumn("side", F.lit(-1)))
            .groupBy(LEVEL_HISTORY.columns)
            .agg(F.sum("side").alias("side"))
            .filter("side <> 0")
        )
        new_df = diff_df.filter("side > 0")
        outdated_df = diff_df.filter("side < 0")
        warehouse.merge(
            LEVEL_HISTORY, new_df, ["user_id", "valid_from_ts"], removed=outdated_df
        )


def merge_delivery(warehouse: Warehouse, log_records: DataFrame, load: str) -> None:
    with receive(warehouse, EVENT_FEED, log_records, load) as converted_df:
        merge_events(warehouse, select_accepted_records(converted_df), load)


def _changes(observations_df: DataFrame) -> DataFrame:
    """Return each user's first observed level and every subsequent level change."""
    levels_df = (
        observations_df.groupBy("user_id", "ts")
        .agg(F.max(F.struct("iteminsession", "level"))["level"].alias("level"))
        .withColumn("hour", period_index("ts", HOUR_MS))
    )
    lagged_df = with_previous(levels_df, "before", F.col("level"), *_BY_USER_AND_TIME)
    return lagged_df.filter("NOT level <=> before").drop("before")


def _build_validity_periods(changes_df: DataFrame) -> DataFrame:
    versioned_df = with_running_total(
        changes_df, "version", F.lit(1), *_BY_USER_AND_TIME
    )
    return with_next(
        versioned_df, "valid_to_ts", F.col("ts"), *_BY_USER_AND_TIME
    ).selectExpr(
        "user_id",
        "int(version) AS version",
        "level",
        "ts AS valid_from_ts",
        "valid_to_ts",
        "valid_to_ts IS NULL AS is_current",
    )
