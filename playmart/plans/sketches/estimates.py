"""Estimate reach, session duration and heavy-hitter tracks using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    epoch_ms_to_date,
    is_valid_epoch_ms,
    epoch_ms_to_month,
)
from playmart.functions.listening import SESSION_KEYS, TRACK_KEYS, is_play, track
from playmart.functions.values import present
from playmart.operators.heavy_hitters import heavy_hitters
from playmart.schema import Table, fields

DAILY_REACH = Table(
    "daily_reach",
    fields(play_date="date", plays="bigint", listeners="binary", tracks="binary"),
)

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
_LG_REGISTERS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_reach(events: DataFrame) -> DataFrame:
    """Compute daily play counts and HyperLogLog sketches of listeners and tracks."""
    track_hash = F.when(present(*TRACK_KEYS), F.xxhash64(*track()))
    return (
        events.filter(is_play() & is_valid_epoch_ms("ts"))
        .groupBy(epoch_ms_to_date("ts").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", _LG_REGISTERS).alias("listeners"),
            F.hll_sketch_agg(track_hash, _LG_REGISTERS).alias("tracks"),
        )
    )


def monthly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_reach`` to plays and estimated listeners and tracks per month and overall.

    The overall row has period 'all'.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    month = F.format_string("%04d-%02d", F.year("play_date"), F.month("play_date"))
    return (
        daily_sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("plays").alias("plays"),
            estimate_distinct("listeners"),
            estimate_distinct("tracks"),
        )
    )


def session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration by session start month."""
    quantiles = F.percentile_approx("duration", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        events.filter(present(*SESSION_KEYS, "ts"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("ts").alias("began"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("duration"),
        )
        .filter(is_valid_epoch_ms("began"))
        .groupBy(epoch_ms_to_month("began").alias("month_start"))
        .agg(F.count("*").alias("sessions"), quantiles.alias("q"))
        .selectExpr(
            "month_start",
            "sessions",
            "q[0] AS p50_ms",
            "q[1] AS p90_ms",
            "q[2] AS p99_ms",
        )
    )


def heavy_tracks(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every track with at least ``min_share`` of all plays, and none below half of that."""
    plays = events.filter(is_play() & present(*TRACK_KEYS)).select(*track())
    return heavy_hitters(plays, min_share).toDF(*TRACK_KEYS, "plays", "total_plays")
