"""Daily service load and error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    epoch_ms_to_date,
    is_valid_epoch_ms,
    period_index,
)
from playmart.functions.listening import is_play
from playmart.functions.values import present, total
from playmart.operators.ordered import with_running_total

_MIN_ERROR_STATUS = 400


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the timestamp it is first reached.

    Uses a sweep line over play starts and ends, aggregated per millisecond. A play that crosses
    midnight is added again at the start of the next day, so days can be computed independently.
    Plays longer than a day or shorter than a second are dropped as invalid.
    """
    deltas = (
        events.filter(
            is_play()
            & is_valid_epoch_ms("ts")
            & F.col("length").between(1, DAY_MS // SECOND_MS)
        )
        .selectExpr("ts", f"ts + floor(length) * {SECOND_MS} AS end")
        .withColumn("midnight", period_index("end", DAY_MS) * DAY_MS)
        .selectExpr("""stack(3, ts, 1, 1, end, -1, 0, midnight, int(midnight > ts), 0)
               AS (at, change, starts)""")
        .filter("change <> 0")
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumns(
            {"play_date": epoch_ms_to_date("at"), "hour": period_index("at", HOUR_MS)}
        )
    )
    return (
        with_running_total(
            deltas, "running", F.col("change"), ["play_date"], ["at"], "hour"
        )
        .filter("starts > 0")
        .groupBy("play_date")
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak_plays"),
            F.min(F.struct(-F.col("running"), "at"))["at"].alias("peak_ts"),
        )
    )


def error_spike_days(
    events: DataFrame, baseline_days: int = 7, factor: int = 3
) -> DataFrame:
    """Compute daily error rates and flag those above ``factor`` times the trailing baseline."""
    is_error = F.col("status") >= _MIN_ERROR_STATUS
    is_current = F.col("age") == 0
    is_baseline = F.col("age") > 0
    # Cross-multiply as decimals, because rounding the rates could misclassify a borderline day.
    is_spike = f"""CAST(errors AS decimal(19,0)) * earlier_requests
                > CAST(earlier_errors AS decimal(19,0)) * requests * {factor}"""
    return (
        events.filter(is_valid_epoch_ms("ts") & present("status"))
        .groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error).alias("errors"),
            F.count_distinct(F.when(is_error, F.col("userid"))).alias("affected_users"),
        )
        .withColumn("age", F.expr(f"explode(sequence(0, {baseline_days}))"))
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            *(
                total(name, is_current).alias(name)
                for name in ("requests", "errors", "affected_users")
            ),
            *(
                total(name, is_baseline).alias(f"earlier_{name}")
                for name in ("requests", "errors")
            ),
        )
        .filter("requests > 0")
        .selectExpr(
            "event_date",
            "requests",
            "errors",
            "affected_users",
            "errors / requests AS error_rate",
            "try_divide(earlier_errors, earlier_requests) AS baseline_rate",
            f"{is_spike} AS is_spike",
        )
    )
