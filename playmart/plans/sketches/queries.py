"""Entry points for running approximate aggregations on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.sketches import estimates
from playmart.sources import dataset
from playmart.sources.warehouse import Warehouse


def approx_monthly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches, then merge them to estimate monthly distinct listeners and tracks."""
    warehouse = Warehouse.scratch(spark)
    table = estimates.DAILY_REACH
    warehouse.append(
        table, estimates.daily_reach(dataset.events(spark, folder)), "snapshot"
    )
    return estimates.monthly_reach(warehouse.read(table))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration for each month."""
    return estimates.session_quantiles(dataset.events(spark, folder))


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return heavy-hitter tracks at a threshold of 0.1% of all plays, with estimated counts."""
    return estimates.heavy_tracks(dataset.events(spark, folder))
