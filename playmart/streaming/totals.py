"""Streaming jobs that aggregate by event-time slot and update results when late data arrives."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    is_valid_epoch_ms,
    period_index,
    start_time,
    week_partition,
)
from playmart.functions.listening import (
    ADVERT_PAGE,
    TRACK_KEYS,
    UPGRADE_PAGE,
    is_play,
    seconds_listened,
    track,
)
from playmart.functions.values import is_in_values, present
from playmart.operators.joins import lookup
from playmart.operators.ordered import top_n_per_group
from playmart.schema import Table, fields
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import partition_values
from playmart.streaming.runner import StreamJob


def _slot_tables(
    name: str,
    partial_schema: dict[str, str],
    result_schema: dict[str, str],
    personal: tuple[str, ...] = (),
) -> tuple[Table, Table]:
    slot_fields = fields(slot="bigint", week_no="bigint")
    partial_fields = fields(**partial_schema) + slot_fields + fields(batch_no="bigint")
    return (
        Table(
            f"{name}_parts",
            partial_fields,
            partition_by=("week_no", "batch_no"),
            personal=personal,
        ),
        Table(name, fields(**result_schema) + slot_fields, partition_by=("week_no",)),
    )


class SlotJob(StreamJob):
    """Store partial aggregates for each micro-batch and recompute the slots they affect.

    ``tables`` holds the partials table and the results table. A partial in slot s contributes to
    slots s + ``reach``. Replays are idempotent because each batch overwrites its own partials and
    results are computed only from partials.
    """

    slot_ms: int
    reach: tuple[int, ...] = (0,)

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch that already has a ``slot`` column."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Compute results per ``slot`` from all contributing partials, each with its ``offset``."""

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        partials_table, results_table = self.tables
        partials = self.reduce(
            batch_df.withColumn("slot", period_index("ts", self.slot_ms))
        )
        partials = self._with_week(partials).withColumn("batch_no", F.lit(batch_no))
        self.warehouse.overwrite_partitions(partials_table, partials)

        new_partials = self.warehouse.read(partials_table).filter(
            F.col("batch_no") == batch_no
        )
        with ScratchSpace(self.warehouse.spark) as scratch:
            stale_slots = scratch.keep(
                self._reached(new_partials).select("slot").distinct()
            )
            candidate_partials = self._weeks_of(
                partials_table, self._reached(stale_slots, direction=-1)
            )
            contributing_partials = lookup(
                self._reached(candidate_partials), stale_slots, ["slot"], "semi"
            )
            unaffected = lookup(
                self._weeks_of(results_table, stale_slots),
                stale_slots,
                ["slot"],
                "anti",
            )
            results = unaffected.unionByName(
                self._with_week(self.combine(contributing_partials))
            )
            self.warehouse.overwrite_partitions(results_table, results, rebalance=True)

    def result(self) -> DataFrame:
        return self.warehouse.read(self.tables[1]).drop("slot", "week_no")

    def _reached(self, df: DataFrame, direction: int = 1) -> DataFrame:
        """Explode each row into the slots it contributes to (or depends on if ``direction=-1``)."""
        exploded = df.withColumn("offset", F.explode(F.lit(list(self.reach))))
        return exploded.withColumn("slot", F.col("slot") + direction * F.col("offset"))

    def _with_week(self, df: DataFrame) -> DataFrame:
        return df.withColumn("week_no", week_partition("slot", WEEK_MS // self.slot_ms))

    def _weeks_of(self, table: Table, slots: DataFrame) -> DataFrame:
        weeks = partition_values(self._with_week(slots), "week_no")
        return self.warehouse.read(table).filter(is_in_values("week_no", weeks))


class HourlyPlays(SlotJob):
    """Aggregate plays, exact distinct listeners and seconds listened by hour and level."""

    name = "hourly_plays"
    reads = ("page", "ts", "level", "userid", "length")
    slot_ms = HOUR_MS
    tables = _slot_tables(
        name,
        dict(level="string", userid="bigint", plays="bigint", seconds="double"),
        dict(
            hour_start="timestamp_ntz",
            level="string",
            plays="bigint",
            listeners="bigint",
            seconds="double",
        ),
        personal=("userid",),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_play() & is_valid_epoch_ms("ts")).select(
            "ts", "level", "userid", "length"
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("slot", "level", "userid").agg(
            F.count("*").alias("plays"), seconds_listened().alias("seconds")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("slot", "level").agg(
            start_time(f"slot * {self.slot_ms}").alias("hour_start"),
            F.sum("plays").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            F.sum("seconds").alias("seconds"),
        )


class TrendingTracks(SlotJob):
    """Rank the five most played tracks in 24-hour windows that slide every six hours."""

    name = "trending_tracks"
    reads = ("page", "ts", *TRACK_KEYS)
    slot_ms = 6 * HOUR_MS
    reach = (-3, -2, -1, 0)
    places = 5
    tables = _slot_tables(
        name,
        dict(artist="string", song="string", plays="bigint"),
        dict(
            window_start="timestamp_ntz",
            place="int",
            artist="string",
            song="string",
            plays="bigint",
        ),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            is_play() & is_valid_epoch_ms("ts") & present(*TRACK_KEYS)
        ).select("ts", *track())

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("slot", *TRACK_KEYS).agg(F.count("*").alias("plays"))

    def combine(self, partials: DataFrame) -> DataFrame:
        play_counts = partials.groupBy("slot", *TRACK_KEYS).agg(
            F.sum("plays").alias("plays")
        )
        top_tracks = top_n_per_group(
            play_counts, ["slot"], [F.desc("plays"), *TRACK_KEYS], self.places
        )
        start_ms_expr = f"slot * {self.slot_ms}"
        return top_tracks.filter(is_valid_epoch_ms(start_ms_expr)).withColumn(
            "window_start", start_time(start_ms_expr)
        )


class AdvertUpgrades(SlotJob):
    """Count the adverts a user received in the 30 minutes up to each upgrade.

    The lookback covers the upgrade's 30-minute slot up to its position in that slot, and the
    previous slot from the same position onward. Two running counts avoid a range join between
    adverts and upgrades.
    """

    name = "advert_upgrades"
    reads = ("page", "ts", "userid")
    slot_ms = 30 * MINUTE_MS
    reach = (0, 1)
    tables = _slot_tables(
        name,
        dict(userid="bigint", ts="bigint", is_advert="boolean"),
        dict(
            userid="bigint",
            upgrade_ts="bigint",
            adverts="bigint",
            last_advert_ts="bigint",
        ),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        page = F.col("page")
        events = stream.filter(
            present("userid", "ts") & page.isin(ADVERT_PAGE, UPGRADE_PAGE)
        )
        return events.select("userid", "ts", (page == ADVERT_PAGE).alias("is_advert"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def combine(self, partials: DataFrame) -> DataFrame:
        ms_into_slot = F.pmod("ts", F.lit(self.slot_ms))
        asc_window = Window.partitionBy("userid", "slot").orderBy(ms_into_slot)
        desc_window = Window.partitionBy("userid", "slot").orderBy(ms_into_slot.desc())
        current_slot_ad_ts = F.expr("if(is_advert AND offset = 0, ts, NULL)")
        prev_slot_ad_ts = F.expr("if(is_advert AND offset = 1, ts, NULL)")
        return (
            # Deduplicate, since the same event may arrive in multiple batches.
            partials.select("userid", "ts", "is_advert", "slot", "offset")
            .distinct()
            .withColumns(
                {
                    "adverts": F.count(current_slot_ad_ts).over(asc_window)
                    + F.count(prev_slot_ad_ts).over(desc_window),
                    "last_advert_ts": F.coalesce(
                        F.max(current_slot_ad_ts).over(asc_window),
                        F.max(prev_slot_ad_ts).over(desc_window),
                    ),
                }
            )
            .filter("NOT is_advert AND offset = 0")
            .selectExpr(
                "userid", "ts AS upgrade_ts", "adverts", "last_advert_ts", "slot"
            )
        )
