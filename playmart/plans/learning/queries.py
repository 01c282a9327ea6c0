"""Model queries over a dataset folder. Predictive models train only on data before ``cut``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.etl.star import build_distinct_star
from playmart.plans.learning import churn, forecast, recommendations, segments
from playmart.schema import SONGPLAYS
from playmart.sources import dataset
from playmart.sources.warehouse import Warehouse

DEFAULT_CUT = date(2018, 12, 3)


def recommend_songs(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUT
) -> DataFrame:
    """Recommend ten catalog songs that each user has not played yet."""
    play_date = F.col("start_time").cast("date").alias("start_time")
    read_table = build_distinct_star(
        *dataset.staged(spark, folder), "user_id", play_date
    )
    return recommendations.recommend_songs(read_table(SONGPLAYS), cut)


def predict_churn(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUT
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next four weeks."""
    return churn.predict_churn(dataset.events(spark, folder), cut)


def forecast_location_plays(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUT
) -> DataFrame:
    """Forecast daily plays per location for the next four weeks."""
    return forecast.forecast_plays(dataset.events(spark, folder), cut)


def segment_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments by listening habits."""
    return segments.segment_listeners(dataset.events(spark, folder))
