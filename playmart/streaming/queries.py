"""Run the streaming jobs as backfills from a dataset folder into a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.etl import measures
from playmart.sources import dataset
from playmart.sources.warehouse import Warehouse
from playmart.streaming import listeners, loads, star, totals
from playmart.streaming.runner import (
    StreamJob,
    backfill,
    delivery_day,
    replay_in_deliveries,
)


def stream_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Populate all seven tables from the log and song file streams, and return table metrics."""
    warehouse = Warehouse.scratch(spark)
    feeds = dataset.log_records(spark, folder), dataset.song_records(spark, folder)
    for streams in zip(
        *(replay_in_deliveries(feed, delivery_day()) for feed in feeds), strict=True
    ):
        star.StarMaintenance(warehouse).start(
            star.union_feeds(*streams)
        ).awaitTermination()
    return measures.compute_table_metrics(warehouse)


def stream_load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest log lines exactly once as they arrive."""
    return _replay_log(loads.EventLoad(Warehouse.scratch(spark)), folder)


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Route records that are over two days late to a backfill table, and report lateness."""
    return _replay_log(loads.LateRecordRouting(Warehouse.scratch(spark)), folder)


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Build the songplays fact table and time dimension from the event stream."""
    job = loads.Songplays(Warehouse.scratch(spark), dataset.catalog(spark, folder))
    return _replay_events(job, folder)


def stream_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate records that are delivered more than once."""
    return _replay_events(loads.DistinctEvents(Warehouse.scratch(spark)), folder)


def stream_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's latest subscription level and running totals."""
    job = listeners.CurrentUsers(Warehouse.scratch(spark))
    _replay_events(job, folder)
    job.settle()
    return job.warehouse.read(listeners.USER_STATES)


def stream_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps of over 30 minutes."""
    return _replay_events(listeners.Visits(Warehouse.scratch(spark)), folder)


def stream_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly plays, listeners and listening time per subscription level."""
    return _replay_events(totals.HourlyPlays(Warehouse.scratch(spark)), folder)


def stream_trending_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the five most played tracks in each one-day sliding window."""
    return _replay_events(totals.TrendingTracks(Warehouse.scratch(spark)), folder)


def stream_advert_upgrades(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each upgrade to the adverts in the preceding 30 minutes."""
    return _replay_events(totals.AdvertUpgrades(Warehouse.scratch(spark)), folder)


def _replay_events(job: StreamJob, folder: str) -> DataFrame:
    """Replay events in file order, which is their arrival order, including late events."""
    backfill(
        job, dataset.events(job.warehouse.spark, folder), F.col("_metadata.row_index")
    )
    return job.result()


def _replay_log(job: StreamJob, folder: str) -> DataFrame:
    backfill(job, dataset.log_records(job.warehouse.spark, folder), delivery_day())
    return job.result()
