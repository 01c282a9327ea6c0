"""Entry points for running data quality audits on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.records import rejected
from playmart.plans.etl.queries import stored_star
from playmart.plans.etl.staging import EVENT_FEED, SONG_FEED, Feed
from playmart.plans.etl.star import DerivedStar
from playmart.plans.quality import (
    feed_audits,
    match_audits,
    staging_audits,
    star_audits,
)
from playmart.schema import REJECTED_RECORDS
from playmart.sources import dataset
from playmart.sources.warehouse import Warehouse


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every raw record that cannot be loaded, with its source location and reason."""
    warehouse = Warehouse.scratch(spark)
    rejected_df = union_all(
        rejected(feed.convert(records))
        .withColumn("feed", F.lit(feed.name))
        .select(*REJECTED_RECORDS.columns)
        for feed, records in _feeds(spark, folder)
    )
    warehouse.append(REJECTED_RECORDS, rejected_df, "waiting")
    return warehouse.read(REJECTED_RECORDS)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the pending feeds for new keys, case mismatches and type changes."""
    return union_all(
        feed_audits.audit_schema_drift(*feed) for feed in _feeds(spark, folder)
    )


def check_path_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the mapping files and check their JSON paths against the log.

    The mappings are a few small config files, so they are collected to the driver.
    """
    mapping_files = dict(
        dataset.mapping_files(spark, folder).select("file_path", "content").collect()
    )
    return feed_audits.audit_mapping_coverage(
        mapping_files, dataset.log_records(spark, folder)
    )


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of both staging tables."""
    events, catalog = dataset.staged(spark, folder)
    return staging_audits.profile({"staged_events": events, "staged_songs": catalog})


def audit_session_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions with missing, duplicate or out-of-order events, or multiple users."""
    return staging_audits.broken_sessions(dataset.events(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows a star schema build would reject, by table, column and rule."""
    return star_audits.constraint_violations(
        DerivedStar(*dataset.staged(spark, folder))
    )


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in the stored star schema."""
    return star_audits.repeated_keys(stored_star(spark, folder).read)


def audit_star_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity between the stored fact table and each dimension."""
    return star_audits.references(stored_star(spark, folder).read)


def reconcile_plays_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily play counts with fact row counts."""
    return match_audits.reconcile_plays(*dataset.staged(spark, folder))


def unmatched_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return played tracks that are missing from the catalog."""
    return match_audits.unmatched_tracks(*dataset.staged(spark, folder))


def fuzzy_match_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a catalog song for each unmatched title, up to an edit distance of two."""
    return match_audits.find_fuzzy_matches(*dataset.staged(spark, folder))


def _feeds(spark: SparkSession, folder: str) -> list[tuple[Feed, DataFrame]]:
    return [
        (EVENT_FEED, dataset.log_records(spark, folder)),
        (SONG_FEED, dataset.song_records(spark, folder)),
    ]
