"""Forecast daily plays for each listener location."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, FIRST_MS, epoch_ms, period_index
from playmart.functions.listening import is_play
from playmart.functions.values import present, total
from playmart.sources.storage import materialize

_NUM_BACKTESTS = 3


def forecast_plays(
    events: DataFrame, start: date, horizon_weeks: int = 4, history_weeks: int = 26
) -> DataFrame:
    """Return predicted and actual daily plays from ``start`` for each location with earlier plays.

    Most locations have too little data to estimate weekly seasonality, so the baseline is the
    location's long-run mean scaled by global seasonality. Corrections for the location's recent
    level and its own seasonality use weights fitted on backtests, which end before ``start``.
    """
    origin = epoch_ms(start)
    horizon_days = 7 * horizon_weeks
    daily_plays = materialize(
        events.filter(is_play() & present("location"))
        .filter(F.col("ts").between(FIRST_MS, origin + horizon_days * DAY_MS - 1))
        .groupBy(
            "location", period_index(f"ts - {origin}", DAY_MS).cast("int").alias("day")
        )
        .agg(F.count("*").alias("plays"))
    )
    examples = materialize(
        _build_forecast_features(daily_plays, horizon_days, 7 * history_weeks)
        .withColumn(
            "day",
            F.expr(f"explode(sequence(cut + phase, cut + {horizon_days - 1}, 7))"),
        )
        .join(daily_plays, ["location", "day"], "left")
        .fillna({"plays": 0})
    )
    drift_weight, seasonal_weight = _fit_correction_weights(examples.filter("cut < 0"))
    predicted = (
        F.col("base")
        + drift_weight * F.col("drift")
        + seasonal_weight * F.col("rhythm")
    )
    return examples.filter("cut = 0").select(
        "location",
        F.date_add(F.lit(start), "day").alias("play_date"),
        F.col("plays").alias("actual_plays"),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_plays"),
    )


def _build_forecast_features(
    daily_plays: DataFrame, horizon: int, lookback: int
) -> DataFrame:
    """Build a ``base`` forecast and two corrections per cutoff, location and weekly ``phase``."""
    age = F.col("age")
    # A day with more plays than weeks of other days combined is an outlier caused by repeat plays,
    # so replace it with the mean of the other days. The rule is independent of the log's size.
    window = Window.partitionBy("cut", "location")
    other_plays = F.sum("plays").over(window) - F.col("plays")
    other_days = F.count("*").over(window) - 1
    is_outlier = (other_days >= horizon) & (F.col("plays") > other_plays)
    history = (
        daily_plays.withColumn(
            "cut", F.explode(F.lit([-n * horizon for n in range(_NUM_BACKTESTS + 1)]))
        )
        .selectExpr("*", "cut - day AS age", "pmod(day, 7) AS phase")
        .filter(age > 0)
        .withColumn(
            "plays",
            F.when(is_outlier, other_plays / other_days).otherwise(F.col("plays")),
        )
    )
    in_lookback = age <= lookback
    by_phase = F.array(
        *(total("plays", in_lookback & (F.col("phase") == n)) for n in range(7))
    )
    location_stats = (
        history.groupBy("cut", "location")
        .agg(
            total("plays", in_lookback).alias("overall"),
            total("plays", age <= horizon).alias("recent"),
            F.max(F.when(in_lookback, age)).alias("days"),
            by_phase.alias("by_phase"),
        )
        .selectExpr("* EXCEPT (by_phase)", "posexplode(by_phase) AS (phase, on_phase)")
    )
    # Seven rows per cutoff. The log may be shorter than the lookback, so derive `days` from it.
    global_seasonality = (
        location_stats.groupBy("cut", "phase")
        .agg(
            F.expr("sum(on_phase) + 1 AS plays"),
            F.expr("coalesce(max(days), 1) AS days"),
        )
        .withColumn(
            "factor",
            7 * F.col("plays") / F.sum("plays").over(Window.partitionBy("cut")),
        )
    )
    return (
        location_stats.drop("days")
        .join(F.broadcast(global_seasonality), ["cut", "phase"])
        .withColumn("base", F.expr("factor * overall / days"))
        .selectExpr(
            "cut",
            "location",
            "phase",
            "base",
            f"factor * recent / least(days, {horizon}) - base AS drift",
            "on_phase / greatest(days / 7, 1) - base AS rhythm",
        )
    )


def _fit_correction_weights(backtests: DataFrame) -> list[float]:
    """Fit least-squares weights for the drift and seasonality corrections, clipped to [0, 1]."""
    terms = ("drift", "rhythm", "(plays - base)")
    sums = (f"coalesce(sum({a} * {b}), 0)" for a in terms[:2] for b in terms)
    products = np.array(backtests.selectExpr(*sums).first()).reshape(2, 3)
    weights = np.linalg.lstsq(products[:, :2], products[:, 2], rcond=1e-9)[0]
    return weights.clip(0, 1).tolist()
