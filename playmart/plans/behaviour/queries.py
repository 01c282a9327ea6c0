"""Entry points that run the behaviour reports on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.behaviour import audience, service
from playmart.sources import dataset


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1-, 7- and 28-day active listener counts for each day."""
    return audience.rolling_active_users(dataset.events(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly listener retention for each sign-up cohort."""
    return audience.cohort_retention(dataset.events(spark, folder))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the free-to-paid conversion funnel and the median time to upgrade."""
    return audience.upgrade_funnel(dataset.events(spark, folder))


def subscriber_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Count paying users at each month end, with subscribers gained and lost."""
    return audience.subscriber_movement(dataset.events(spark, folder))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily peak concurrent plays for capacity planning."""
    return service.peak_concurrent_plays(dataset.events(spark, folder))


def error_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily request error rate and flag spikes relative to the previous week."""
    return service.error_spike_days(dataset.events(spark, folder))
