"""Entry points for running listening reports on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.etl.star import DerivedStar, StarReader, build_distinct_star
from playmart.plans.reports import play_reports, rankings, star_reports
from playmart.sources import dataset
from playmart.sources.warehouse import Warehouse


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by distinct catalog songs played."""
    return rankings.top_users(
        build_distinct_star(*dataset.staged(spark, folder), "user_id")
    )


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five months by distinct catalog songs played."""
    month = F.trunc(F.col("start_time").cast("date"), "month").alias("start_time")
    return rankings.top_months(
        build_distinct_star(*dataset.staged(spark, folder), month)
    )


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by distinct songs played."""
    return rankings.top_artists(build_distinct_star(*dataset.staged(spark, folder)))


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fact table totals and exact distinct counts by day, month, year and overall."""
    return star_reports.calendar_rollup(_build_star_reader(spark, folder))


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three artists by listener count in each location."""
    star = build_distinct_star(*dataset.staged(spark, folder), "location", "user_id")
    return star_reports.top_artists_by_location(star)


def catalog_use_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each decade's songs that were played at least once."""
    return star_reports.catalog_use_by_decade(_build_star_reader(spark, folder))


def export_wide_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema as a denormalized table partitioned by month, and read it back."""
    warehouse = Warehouse.scratch(spark)
    table = star_reports.WIDE_PLAYS
    plays = star_reports.build_wide_plays(*dataset.staged(spark, folder))
    warehouse.overwrite_partitions(table, plays)
    calendar_cols = ["play_year", "play_month", "hour", "weekday"]
    return warehouse.read(table).select(
        *(c for c in table.columns if c not in calendar_cols), *calendar_cols
    )


def user_listening_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's play count (without join fan-out), distinct songs and top artist."""
    return play_reports.user_listening_totals(*dataset.staged(spark, folder))


def artist_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly share of matched plays, without double counting."""
    return play_reports.artist_monthly_share(*dataset.staged(spark, folder))


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top ten songs, with prior-week rank and weeks in the chart."""
    return play_reports.weekly_song_chart(*dataset.staged(spark, folder))


def listening_hours_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate listening activity by weekday, hour and subscription level, with all subtotals."""
    return play_reports.listening_hours_cube(dataset.events(spark, folder))


def plays_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly plays and listeners by app and operating system."""
    return play_reports.plays_by_client(dataset.events(spark, folder))


def _build_star_reader(spark: SparkSession, folder: str) -> StarReader:
    return DerivedStar(*dataset.staged(spark, folder)).read
