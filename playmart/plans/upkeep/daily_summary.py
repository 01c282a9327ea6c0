"""Incremental daily listening summary; each delivery overwrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, is_valid_epoch_ms, period_index
from playmart.functions.listening import is_play, seconds_listened
from playmart.functions.values import is_in_values
from playmart.operators.records import select_accepted_records
from playmart.plans.etl.staging import EVENT_FEED, receive
from playmart.schema import Table, fields
from playmart.sources.warehouse import Warehouse, partition_values

DAILY_SUMMARY = Table(
    "daily_summary",
    fields(
        level="string",
        plays="bigint",
        listeners="bigint",
        seconds="double",
        refreshed_by="string",
        play_date="date",
    ),
    partition_by=("play_date",),
)

# Per-load totals by day, level and user. Distinct listener counts are not additive across loads,
# but can be recomputed from these rows without rescanning the log. File statistics let reads
# skip unaffected days.
DAILY_LISTENERS = Table(
    "daily_listeners",
    fields(
        day_no="int", level="string", userid="bigint", plays="bigint", seconds="double"
    ),
    sort_by=("day_no", "userid"),
    personal=("userid",),
)


def add_events(warehouse: Warehouse, events: DataFrame, load: str) -> None:
    """Aggregate events into the daily summary. Rerunning a load with the same name is idempotent."""
    listeners_df = (
        events.filter(is_play() & is_valid_epoch_ms("ts"))
        .groupBy(period_index("ts", DAY_MS).alias("day_no"), "level", "userid")
        .agg(F.count("*").alias("plays"), seconds_listened().alias("seconds"))
    )
    warehouse.append(DAILY_LISTENERS, listeners_df, load)
    affected_days = partition_values(
        warehouse.read_load(DAILY_LISTENERS, load), "day_no"
    )
    summary_df = (
        warehouse.read(DAILY_LISTENERS)
        .filter(is_in_values("day_no", affected_days))
        .groupBy(F.date_from_unix_date("day_no").alias("play_date"), "level")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            F.sum("seconds").alias("seconds"),
            F.lit(load).alias("refreshed_by"),
        )
    )
    # Each day has one row per level, so file-open overhead dominates. Write days in parallel.
    num_partitions = warehouse.spark.sparkContext.defaultParallelism
    warehouse.overwrite_partitions(
        DAILY_SUMMARY, summary_df.repartition(num_partitions, "play_date")
    )


def add_delivery(warehouse: Warehouse, log_records: DataFrame, load: str) -> None:
    with receive(warehouse, EVENT_FEED, log_records, load) as converted_df:
        add_events(warehouse, select_accepted_records(converted_df), load)
