"""Streaming jobs that track each user's current state and sessionize their events into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    MINUTE_MS,
    OVERFLOW_WEEK,
    WEEK_MS,
    elapsed_ms,
    period_index,
    week_partition,
)
from playmart.functions.listening import is_play
from playmart.functions.values import present
from playmart.operators.spans import compute_spans
from playmart.schema import Table, fields
from playmart.sources.journal import Journal
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamJob

USER_STATES = Table(
    "user_states",
    fields(
        userid="bigint",
        level="string",
        events="bigint",
        plays="bigint",
        first_ts="bigint",
        last_ts="bigint",
    ),
)

_VISIT = fields(
    userid="bigint", start_ts="bigint", end_ts="bigint", events="bigint", plays="bigint"
)

# Partitioned by the week in which a visit ends.
VISITS = Table("visits", _VISIT + fields(week_no="bigint"), partition_by=("week_no",))

# Existing and new segments of the visits changed by the latest batch.
VISIT_CHANGES = Table(
    "visit_changes", _VISIT + fields(is_stored="boolean", visit_no="bigint")
)


class CurrentUsers(StreamJob):
    """Maintain each user's latest subscription level and running totals.

    Spark's state store holds one small row per user. Each batch appends updated totals for its
    users without rewriting existing files. ``settle`` compacts the table by dropping superseded
    versions, and runs automatically every ``settle_every`` batches.
    """

    name = "current_users"
    reads = ("page", "ts", "userid", "iteminsession", "level")
    tables = (USER_STATES,)

    def __init__(self, warehouse: Warehouse, settle_every: int = 100):
        super().__init__(warehouse)
        self._settle_every = settle_every

    def prepare(self, stream: DataFrame) -> DataFrame:
        level_event = F.when(present("level"), F.struct("ts", "iteminsession", "level"))
        return (
            stream.filter(present("userid", "ts"))
            .groupBy("userid")
            .agg(
                F.max(level_event)["level"].alias("level"),
                F.count("*").alias("events"),
                F.count_if(is_play()).alias("plays"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        self.warehouse.append(USER_STATES, batch_df, self.load_name(batch_no))
        if (batch_no + 1) % self._settle_every == 0:
            self.settle()

    def settle(self) -> None:
        self.warehouse.rewrite(USER_STATES, self.result())

    def result(self) -> DataFrame:
        """Return each user's latest state. Event counts only increase, so the highest is latest."""
        latest = F.max_by(F.struct(*USER_STATES.columns), "events").alias("latest")
        return (
            self.warehouse.read(USER_STATES)
            .groupBy("userid")
            .agg(latest)
            .select("latest.*")
        )


class Visits(StreamJob):
    """Sessionize each user's events into visits, splitting on gaps over ``session_gap_ms``.

    A late event can extend an existing visit or merge two. Incrementing stored counts is not
    idempotent, so each batch first persists its change set, and a replay reapplies that same set.
    """

    name = "visits"
    reads = ("page", "ts", "userid")
    tables = (VISITS, VISIT_CHANGES)

    def __init__(self, warehouse: Warehouse, session_gap_ms: int = 30 * MINUTE_MS):
        super().__init__(warehouse)
        self._pause_ms = session_gap_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(present("userid", "ts")).select(*self.reads)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        Journal(self.warehouse, self.load_name(batch_no)).once(
            VISIT_CHANGES,
            lambda: self.warehouse.append(
                VISIT_CHANGES, self._changes(batch_df), "latest"
            ),
        )
        segments_df = self.warehouse.read(VISIT_CHANGES)
        visits_df = segments_df.groupBy("userid", "visit_no").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
        )
        self.warehouse.merge(
            VISITS,
            visits_df.select("*", week_partition("end_ts")),
            ["userid", "start_ts"],
            removed=segments_df.filter("is_stored").select(
                "*", week_partition("end_ts")
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(VISITS).drop("week_no")

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the segments of all visits affected by the batch, with a per-user visit number.

        A time bucket as wide as the session gap cannot contain a visit boundary, so events are
        pre-aggregated per user and bucket. This bounds window size by time range, not event count.
        """
        new_df = batch_df.groupBy(
            "userid", period_index("ts", self._pause_ms).alias("slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.lit(False).alias("is_stored"),
        )
        existing_df = self._visits_near(batch_df).join(
            batch_df.select("userid").distinct(), "userid", "semi"
        )
        user_window = Window.partitionBy("userid").orderBy("start_ts", "is_stored")
        max_prev_end = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = elapsed_ms("reached", "start_ts") > self._pause_ms
        is_changed = F.bool_or(~F.col("is_stored")).over(
            Window.partitionBy("userid", "visit_no")
        )
        return (
            new_df.drop("slot")
            .unionByName(existing_df.withColumn("is_stored", F.lit(True)))
            .withColumn("reached", max_prev_end)
            .withColumn("visit_no", F.count_if(is_new_visit).over(user_window))
            .withColumn("changed", is_changed)
            .filter("changed")
        )

    def _visits_near(self, batch_df: DataFrame) -> DataFrame:
        """Read visits within one session gap of the batch's events, pruning by file statistics."""
        predicates = ["false"]
        for start, end in compute_spans(batch_df, F.col("ts")):
            low = start - self._pause_ms
            high = end + self._pause_ms
            ends_after = (
                f"week_no >= {min(low // WEEK_MS, OVERFLOW_WEEK)} AND end_ts >= {low}"
            )
            predicates.append(f"{ends_after} AND start_ts <= {high}")
        return (
            self.warehouse.read(VISITS).filter(" OR ".join(predicates)).drop("week_no")
        )
