"""ETL queries over a dataset folder. Each query runs in its own scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.constraints import ConstraintViolation
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.records import select_accepted_records
from playmart.plans.etl import job, measures, staging
from playmart.plans.etl.star import DerivedStar
from playmart.plans.reports import rankings
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
    TIMES,
    USERS,
    Table,
)
from playmart.sources import dataset, feeds
from playmart.sources.journal import Journal
from playmart.sources.storage import ScratchSpace, materialize
from playmart.sources.warehouse import Warehouse


def archived_sources(folder: str) -> job.Sources:
    """Return the dataset's log and song archives as ETL sources."""
    return job.Sources(dataset.log_archive(folder), dataset.song_archive(folder))


def restored_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse with staging tables restored from the dataset's snapshot."""
    warehouse = Warehouse.scratch(spark)
    for table, rows in zip(STAGING_TABLES, dataset.staged(spark, folder)):
        warehouse.append(table.unsorted(), rows, "snapshot")
    return warehouse


def stored_star(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse with the star schema built from the dataset's snapshot."""
    return _build_warehouse(spark, folder, *STAR_TABLES)


def reset_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a partially built warehouse, reset it again with all tables, and list its columns."""
    warehouse = restored_warehouse(spark, folder)
    job.reset(warehouse)
    job.reset(warehouse)
    return measures.describe_columns(warehouse)


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the star schema from the staged data, and return its table metrics."""
    return measures.compute_table_metrics(stored_star(spark, folder), STAR_TABLES)


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: every play with its catalog song, artist and a surrogate key."""
    return _build_warehouse(spark, folder, SONGPLAYS).read(SONGPLAYS)


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension from events of all page types."""
    return _build_warehouse(spark, folder, USERS).read(USERS)


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the song dimension, with durations in whole seconds."""
    return _build_warehouse(spark, folder, SONGS).read(SONGS)


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the artist dimension, with coordinates in whole degrees."""
    return _build_warehouse(spark, folder, ARTISTS).read(ARTISTS)


def build_times(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension: one row per second in which a play in the fact table started."""
    return _build_warehouse(spark, folder, SONGPLAYS, TIMES).read(TIMES)


def strict_build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema in strict mode, and report the status of each table."""
    warehouse = Warehouse.scratch(spark)
    failure = None
    warehouse.create(*STAR_TABLES)
    try:
        job.build_star(warehouse, *dataset.staged(spark, folder), "strict", strict=True)
    except ConstraintViolation as violation:
        failure = violation
    journal, steps = Journal(warehouse, "strict"), []
    for step_no, table in enumerate(STAR_TABLES, start=1):
        step = {"table_name": table.name, "step_no": step_no, "status": "skipped"}
        if journal.committed_in(table):
            step["status"] = "committed"
        elif failure.table == table.name:
            step |= {"status": "failed", "bad_column": failure.column}
        steps.append(step)
    schema = "table_name string, step_no int, status string, bad_column string"
    return (
        create_literal_df(spark, steps, schema)
        .join(measures.row_counts(warehouse, STAR_TABLES), "table_name")
        .select("table_name", "step_no", "status", "row_count", "bad_column")
    )


def full_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a populated warehouse, reload it from the feeds, and run the three ranking reports."""
    warehouse = restored_warehouse(spark, folder)
    job.reset(warehouse)
    job.run_etl(warehouse, archived_sources(folder))
    return rankings.all_rankings(warehouse.read)


def rerun_etl_appends(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job twice on the same feeds, and count rows and keys after each run."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    for run_no in (1, 2):
        job.run_etl(warehouse, archived_sources(folder))
        counts = measures.compute_table_metrics(warehouse).select(
            F.lit(run_no).alias("run_no"), "table_name", "row_count", "distinct_keys"
        )
        snapshots.append(materialize(counts))
    return union_all(snapshots)


def hide_uncommitted_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report the metrics another session sees as a load is aborted and retried under a new name."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    events, catalog = dataset.staged(spark, folder)
    warehouse.append(STAGING_EVENTS, events, "snapshot")
    job.build_star(warehouse, events, catalog, "snapshot", tables=[SONGPLAYS])

    def capture_metrics(table: Table, label: str) -> None:
        reader = Warehouse(spark.newSession(), warehouse.database)
        snapshots.append(measures.snapshot(reader, [table], label))

    records = dataset.log_records(spark, folder)
    with (
        staging.receive(warehouse, staging.EVENT_FEED, records, "again") as parsed,
        ScratchSpace(spark) as scratch,
    ):
        new_events = select_accepted_records(parsed)
        # Both attempts write the same fact rows, so join the batch to the catalog only once.
        facts = scratch.keep(DerivedStar(new_events, catalog).read(SONGPLAYS))
        for table, rows in ((STAGING_EVENTS, new_events), (SONGPLAYS, facts)):
            capture_metrics(table, "before")
            warehouse.prepare(table, rows, "abandoned")
            capture_metrics(table, "stopped")
            pending = warehouse.prepare(table, rows, "again")
            capture_metrics(table, "pending")
            warehouse.publish(pending)
            capture_metrics(table, "committed")
    return spark.createDataFrame(union_all(snapshots).toArrow())


def strict_load_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Load each log folder atomically, and report the first bad record in each failed folder."""
    records = dataset.log_records(spark, folder)
    return staging.stage_clean_folders(
        Warehouse.scratch(spark), staging.EVENT_FEED, records, "log"
    )


def load_by_prefix(
    spark: SparkSession,
    folder: str,
    log_prefix: str = "log-data/2018",
    song_prefix: str = "song_data/A/A/A",
) -> DataFrame:
    """Stage only the files under two path prefixes, and report each folder that was read."""
    warehouse = Warehouse.scratch(spark)
    log = feeds.read_lines(spark, f"{dataset.log_archive(folder)}!/{log_prefix}")
    songs = feeds.read_documents(
        spark, f"{dataset.song_archive(folder)}!/{song_prefix}"
    )
    return union_all(
        staging.stage_with_folder_report(warehouse, feed, records, "selection")
        for feed, records in ((staging.EVENT_FEED, log), (staging.SONG_FEED, songs))
    )


def write_events_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged events sorted by session, and read them back with file and row numbers."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, dataset.events(spark, folder), "snapshot")
    return measures.with_file_positions(warehouse.read_load(STAGING_EVENTS, "snapshot"))


def _build_warehouse(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    job.build_star(warehouse, *dataset.staged(spark, folder), tables=tables)
    return warehouse
