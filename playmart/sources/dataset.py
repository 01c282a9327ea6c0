"""Read a dataset folder, which holds a staging snapshot and archives of pending feed files.

=========================  ===========================================================
``staged_events.parquet``  a snapshot of ``staging_events`` after previous loads
``staged_songs.parquet``   a snapshot of ``staging_songs`` after previous loads
``log_lines.parquet``      an archive of log files, one row per line
``song_files.parquet``     an archive of catalog files, one row per file
``log_jsonpaths.parquet``  an archive of mapping files, one row per file
=========================  ===========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources import feeds


def events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STAGING_EVENTS.ddl).parquet(
        f"{folder}/staged_events.parquet"
    )


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STAGING_SONGS.ddl).parquet(
        f"{folder}/staged_songs.parquet"
    )


def staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the staged events and the staged song catalog."""
    return events(spark, folder), catalog(spark, folder)


def log_archive(folder: str) -> str:
    return f"{folder}/log_lines.parquet"


def song_archive(folder: str) -> str:
    return f"{folder}/song_files.parquet"


def mapping_archive(folder: str) -> str:
    return f"{folder}/log_jsonpaths.parquet"


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_lines(spark, log_archive(folder))


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_documents(spark, song_archive(folder))


def mapping_files(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_documents(spark, mapping_archive(folder))
