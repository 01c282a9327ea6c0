"""Streaming jobs that append staged records, deduplicated events and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    epoch_ms_to_date,
    is_valid_epoch_ms,
    week_partition,
)
from playmart.functions.listening import SESSION_KEYS, TRACK_KEYS, is_play
from playmart.functions.values import is_in_values
from playmart.operators.frames import distinct_preserving_values, union_all
from playmart.operators.joins import unseen
from playmart.operators.records import select_accepted_records
from playmart.operators.repeats import screen_duplicates
from playmart.plans.etl.staging import build_event_feed, receive, append_to_staging
from playmart.plans.upkeep.deliveries import add_plays
from playmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    TRACED_EVENTS,
    Table,
    fields,
)
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse, partition_values
from playmart.streaming.runner import StreamJob

ON_TIME_EVENTS = Table(
    "on_time_events", STAGING_EVENTS.fields + fields(delay_hours="double")
)
BACKFILL_EVENTS = Table("backfill_events", ON_TIME_EVENTS.fields)
DISTINCT_EVENTS = Table(
    "distinct_events",
    STAGING_EVENTS.fields + fields(week_no="bigint", batch_no="bigint"),
    partition_by=("week_no", "batch_no"),
)


class EventLoad(StreamJob):
    """Stage log lines exactly once, by default with source file and line; quarantine bad ones."""

    name = "event_load"

    def __init__(
        self,
        warehouse: Warehouse,
        mapping: str | None = None,
        into: Table = TRACED_EVENTS,
    ):
        self._feed = build_event_feed(warehouse, mapping)
        self.tables = (into,)
        super().__init__(warehouse)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        load = self.load_name(batch_no)
        with receive(self.warehouse, self._feed, batch_df, load) as parsed_df:
            append_to_staging(
                self.warehouse, self.tables[0], select_accepted_records(parsed_df), load
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.tables[0])


class LateRecordRouting(StreamJob):
    """Stage raw log lines, routing those over the lateness threshold to a backfill table."""

    name = "late_record_routing"
    tables = (ON_TIME_EVENTS, BACKFILL_EVENTS)

    def __init__(
        self,
        warehouse: Warehouse,
        allowed_hours: float = 48,
        mapping: str | None = None,
    ):
        self._feed = build_event_feed(warehouse, mapping)
        super().__init__(warehouse)
        self._allowed_hours = allowed_hours

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        load = self.load_name(batch_no)
        arrival_us = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', delivered_at)"
        delay = F.when(
            is_valid_epoch_ms("ts"),
            F.expr(f"({arrival_us} - ts * 1000) / {HOUR_MS * 1000}"),
        )
        is_late = (F.col("delay_hours") > self._allowed_hours).eqNullSafe(True)
        with receive(self.warehouse, self._feed, batch_df, load) as parsed_df:
            events_df = select_accepted_records(parsed_df).withColumn(
                "delay_hours", delay
            )
            self.warehouse.append(ON_TIME_EVENTS, events_df.filter(~is_late), load)
            self.warehouse.append(BACKFILL_EVENTS, events_df.filter(is_late), load)

    def result(self) -> DataFrame:
        """Return on-time and late record counts and the maximum delay per event date."""
        routed_df = union_all(
            self.warehouse.read(table).withColumn(
                "is_late", F.lit(table == BACKFILL_EVENTS)
            )
            for table in self.tables
        )
        return routed_df.groupBy(epoch_ms_to_date("ts").alias("event_date")).agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )


class DistinctEvents(StreamJob):
    """Deduplicate events, keeping the first occurrence however late its duplicates arrive.

    Duplicates share a ``ts``, so each batch is compared only with the week partitions it covers.
    On both sides, only candidate duplicates, identified by hash, are shuffled for exact comparison.
    """

    name = "distinct_events"
    tables = (DISTINCT_EVENTS,)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        weeks = partition_values(batch_df, week_partition("ts"))
        existing_df = self.warehouse.read(DISTINCT_EVENTS)
        prior_df = existing_df.filter(
            is_in_values("week_no", weeks) & (F.col("batch_no") < batch_no)
        )
        with ScratchSpace(self.warehouse.spark) as scratch:
            unique_df, candidates_df, seen_df = screen_duplicates(
                batch_df, prior_df, scratch
            )
            deduped_df = unseen(
                scratch.keep(distinct_preserving_values(candidates_df)), seen_df
            )
            partition_cols = week_partition("ts"), F.lit(batch_no).alias("batch_no")
            # Rebalance by week so these few rows do not produce a small file per task and week.
            rebalanced_df = deduped_df.select("*", *partition_cols).hint(
                "rebalance", "week_no"
            )
            output_df = unique_df.select("*", *partition_cols).unionByName(
                rebalanced_df
            )
            self.warehouse.overwrite_partitions(DISTINCT_EVENTS, output_df)

    def result(self) -> DataFrame:
        return self.warehouse.read(DISTINCT_EVENTS).select(*STAGING_EVENTS.columns)


class Songplays(StreamJob):
    """Build songplay facts from events and a static catalog, and update the time dimension."""

    name = "songplays"
    reads = (
        "page",
        "ts",
        *TRACK_KEYS,
        "length",
        *SESSION_KEYS,
        "level",
        "location",
        "useragent",
    )
    tables = (SONGPLAYS, TIMES)

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self._catalog = catalog

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_play()).select(*self.reads)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        add_plays(self.warehouse, batch_df, self._catalog, self.load_name(batch_no))

    def result(self) -> DataFrame:
        return self.warehouse.read(SONGPLAYS)
