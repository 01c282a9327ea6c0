"""Table maintenance jobs that run against a dataset folder.

Each query builds its table from the staged snapshot in a new warehouse. Merge queries then
ingest the pending feed as the next delivery.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.records import select_accepted_records
from playmart.plans.etl import job, measures
from playmart.plans.etl.staging import EVENT_FEED, receive
from playmart.plans.upkeep import (
    daily_summary,
    deliveries,
    dimensions,
    erasure,
    facts,
    level_history,
    replay,
)
from playmart.schema import (
    CLOSED_ACCOUNTS,
    REJECTED_RECORDS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    TRACED_EVENTS,
    USERS,
    WIDE_TEXT_BYTES,
    Table,
)
from playmart.sources import dataset
from playmart.sources.mappings import EVENT_PATHS, MappingError
from playmart.sources.warehouse import Warehouse
from playmart.streaming.loads import EventLoad
from playmart.streaming.runner import backfill, delivery_day

SNAPSHOT, DELIVERY = "snapshot", "delivery"


def append_new_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Append new pending log records to the fact table; ``batch_no`` identifies each load."""
    warehouse = Warehouse.scratch(spark)
    events, catalog = dataset.staged(spark, folder)
    deliveries.add_plays(warehouse, events, catalog, SNAPSHOT)
    records = dataset.log_records(spark, folder)
    deliveries.stage_delivery(warehouse, records, DELIVERY, earlier_events=events)
    deliveries.add_plays(warehouse, warehouse.read(STAGING_EVENTS), catalog, DELIVERY)
    return union_all(
        warehouse.read_load(SONGPLAYS, load).withColumn("batch_no", F.lit(batch_no))
        for batch_no, load in enumerate((SNAPSHOT, DELIVERY), start=1)
    )


def rematch_late_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve unmatched fact rows against late-arriving catalog files."""
    warehouse = Warehouse.scratch(spark)
    facts.build_repairable(warehouse, *dataset.staged(spark, folder), SNAPSHOT)
    facts.repair_unmatched(warehouse, dataset.song_records(spark, folder), DELIVERY)
    return warehouse.read(facts.REPAIRABLE_SONGPLAYS).select(
        *SONGPLAYS.columns, "match_state"
    )


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending log into a table with one current row per user."""
    warehouse = Warehouse.scratch(spark)
    dimensions.merge_users(warehouse, dataset.events(spark, folder))
    dimensions.merge_user_delivery(
        warehouse, dataset.log_records(spark, folder), DELIVERY
    )
    return warehouse.read(dimensions.CURRENT_USERS).drop("last_item")


def upsert_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected catalog files into a table with one row per song."""
    warehouse = Warehouse.scratch(spark)
    dimensions.merge_songs(warehouse, dataset.catalog(spark, folder), SNAPSHOT)
    dimensions.merge_song_delivery(
        warehouse, dataset.song_records(spark, folder), DELIVERY
    )
    return warehouse.read(dimensions.CURRENT_SONGS).drop("delivered_at", "file_path")


def merge_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending log, including late records, into the subscription level history."""
    warehouse = Warehouse.scratch(spark)
    level_history.merge_events(warehouse, dataset.events(spark, folder), SNAPSHOT)
    level_history.merge_delivery(
        warehouse, dataset.log_records(spark, folder), DELIVERY
    )
    return warehouse.read(level_history.LEVEL_HISTORY).drop("week_no")


def refresh_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Add the pending log to the daily summary and flag the rewritten partitions."""
    warehouse = Warehouse.scratch(spark)
    daily_summary.add_events(warehouse, dataset.events(spark, folder), SNAPSHOT)
    daily_summary.add_delivery(warehouse, dataset.log_records(spark, folder), DELIVERY)
    rewritten = (F.col("refreshed_by") == DELIVERY).alias("rewritten")
    summary = warehouse.read(daily_summary.DAILY_SUMMARY)
    return summary.select(
        "play_date", "level", "plays", "listeners", "seconds", rewritten
    )


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts from stored events, users and facts, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    events, catalog = dataset.staged(spark, folder)
    warehouse.append(STAGING_EVENTS.unsorted(), events, SNAPSHOT)
    job.build_star(warehouse, events, catalog, SNAPSHOT, tables=(SONGPLAYS, USERS))
    erasure.erase_closed_accounts(warehouse)
    return erasure.facts_with_erasures(warehouse)


def suppress_erased_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts, ingest the pending log, and count the users in each user table."""
    warehouse = Warehouse.scratch(spark)
    events, catalog = dataset.staged(spark, folder)

    def update_derived_tables(load: str) -> None:
        staged_events = warehouse.read_load(STAGING_EVENTS, load)
        deliveries.add_to_star(warehouse, catalog, load)
        dimensions.merge_users(warehouse, staged_events)
        level_history.merge_events(warehouse, staged_events, load)

    warehouse.append(STAGING_EVENTS, events, SNAPSHOT)
    update_derived_tables(SNAPSHOT)
    erasure.erase_closed_accounts(warehouse)
    records = dataset.log_records(spark, folder)
    deliveries.stage_delivery(
        warehouse, records, DELIVERY, keep_repeats=True, erase=True
    )
    update_derived_tables(DELIVERY)
    derived = (dimensions.CURRENT_USERS, level_history.LEVEL_HISTORY, CLOSED_ACCOUNTS)
    return erasure.count_users_by_table(
        warehouse, (STAGING_EVENTS, SONGPLAYS, USERS, *derived)
    )


def retract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Commit three loads, roll back the second, and return table metrics before and after."""
    warehouse = Warehouse.scratch(spark)
    events, catalog = dataset.staged(spark, folder)
    warehouse.append(STAGING_EVENTS, events, SNAPSHOT)
    deliveries.add_to_star(warehouse, catalog, SNAPSHOT)
    for load, records in zip(
        ("second", "third"), _split_log_by_days(spark, folder, "2019-01-21")
    ):
        deliveries.deliver(warehouse, records, catalog, load, keep_repeats=True)
    tables = (STAGING_EVENTS, SONGPLAYS, USERS, TIMES)
    metrics_before = measures.snapshot(warehouse, tables, "before")
    deliveries.retract(warehouse, "second")
    return metrics_before.union(measures.snapshot(warehouse, tables, "after"))


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rejects with wider columns, then a nested location path; return each line's status."""
    warehouse = Warehouse.scratch(spark)
    attempts = ("first", "widened", "remapped")
    records = dataset.log_records(spark, folder)
    with receive(warehouse, EVENT_FEED, records, attempts[0]) as converted:
        warehouse.append(TRACED_EVENTS, select_accepted_records(converted), attempts[0])
    nested_paths = tuple(
        (*path, "town") if path == ("location",) else path for path in EVENT_PATHS
    )
    for load, feed in zip(
        attempts[1:], (EVENT_FEED, replace(EVENT_FEED, paths=nested_paths))
    ):
        replay.replay_rejects(
            warehouse, feed, load, WIDE_TEXT_BYTES, into=TRACED_EVENTS
        )
    loaded_dfs = (
        warehouse.read_load(TRACED_EVENTS, load).withColumn(
            "attempt_no", F.lit(attempt_no)
        )
        for attempt_no, load in enumerate(attempts, start=1)
    )
    return union_all([*loaded_dfs, warehouse.read(REJECTED_RECORDS)]).select(
        "file_path",
        "line_no",
        "attempt_no",
        "reason",
        "column_name",
        *STAGING_EVENTS.columns,
    )


def load_with_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the log with each mapping file as an initial load, a delivery and a stream."""
    first, second, rest = _split_log_by_days(spark, folder, "2019-01-17", "2019-01-27")
    loaders = {
        "first_load": lambda warehouse, mapping: job.load_log(
            warehouse, first, mapping, "first"
        ),
        "delivery": lambda warehouse, mapping: deliveries.stage_delivery(
            warehouse, second, DELIVERY, mapping, keep_repeats=True
        ),
        "stream": lambda warehouse, mapping: backfill(
            EventLoad(warehouse, mapping, into=STAGING_EVENTS), rest, delivery_day()
        ),
    }

    def build_report(
        warehouse: Warehouse, loads: set[str], path: str, route: str, is_valid: bool
    ):
        labels = {"file_path": path, "route": route, "usable": is_valid}
        metrics = measures.compute_load_metrics(warehouse, STAGING_EVENTS, loads)
        return metrics.select(
            *(F.lit(value).alias(name) for name, value in labels.items()), "*"
        )

    reports = [build_report(Warehouse.scratch(spark), set(), "", "", False).limit(0)]
    # There are only a few mapping files, so collecting their paths on the driver is safe.
    for (path,) in dataset.mapping_files(spark, folder).select("file_path").collect():
        warehouse = Warehouse.scratch(spark)
        for route, loader in loaders.items():
            previous_loads, is_valid = set(warehouse.loads(STAGING_EVENTS)), True
            try:
                loader(warehouse, f"{dataset.mapping_archive(folder)}!/{path}")
            except MappingError:
                is_valid = False
            new_loads = set(warehouse.loads(STAGING_EVENTS)) - previous_loads
            reports.append(build_report(warehouse, new_loads, path, route, is_valid))
    return union_all(reports)


def _split_log_by_days(spark: SparkSession, folder: str, *days: str) -> list[DataFrame]:
    """Split the pending log into batches by ``delivered_at``, using ``days`` as cutoff dates."""
    remaining = dataset.log_records(spark, folder)
    batches = []
    for day in days:
        is_before_cutoff = F.expr(f"delivered_at < TIMESTAMP_NTZ '{day} 00:00:00'")
        batches.append(remaining.filter(is_before_cutoff))
        remaining = remaining.filter(~is_before_cutoff)
    return [*batches, remaining]


def _write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.append(table, rows, SNAPSHOT)
    return warehouse.read(table)
