"""Read the raw feeds as records: ``file_path``, ``delivered_at``, ``content`` and a position.

A feed is identified by a literal path prefix, matched recursively: ``logs/2018`` selects
``logs/2018/11/a.json`` and ``logs/2018-extra.json``. It can also be an archive, a Parquet table
that holds many small files as rows: ``lines.parquet`` for the whole archive, or
``lines.parquet!/logs/2018`` for a prefix inside it.

Every file under a prefix is read, except markers such as ``_SUCCESS``; an empty file yields a
blank record. Set ``playmart.feeds.findHiddenFiles`` to false to use only Spark's file listing,
for file systems that ``listing`` cannot access.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.frames import estimated_bytes, create_literal_df
from playmart.sources import storage
from playmart.sources.listing import read_all_files, read_skipped_files

RECORD_SCHEMA = (
    "file_path string, line_no bigint, delivered_at timestamp_ntz, content string"
)

_MIN_TASK_BYTES = 2 * 2**20
_FULL_TASK_BYTES = 64 * 2**20
_TASKS_PER_CORE = 3
_ARCHIVE = re.compile(r"(.*\.parquet)(?:/?|!/(.*))", re.DOTALL)
_FILE_COLUMNS = (
    "_metadata.file_path AS file_path",
    "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),"
    " TIMESTAMP_NTZ '1970-01-01 00:00:00') AS delivered_at",
)
_DOCUMENT_COLUMNS = ("string(content) AS content", "1L AS line_no")


def read_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Read one record per line, splitting large files and decompressing compressed ones.

    The number of lines before a split is unknown, so records from plain files carry
    ``split_start`` and ``row_id`` in place of ``line_no``; see ``with_line_numbers``.
    """
    if archive := _ARCHIVE.fullmatch(prefix):
        return _read_archive(spark, *archive.groups())
    lines = _read_files(
        spark,
        storage.escape_glob(prefix) + "*",
        "text",
        "value AS content",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
    )
    if not _matches_hidden_files(spark, prefix):
        return lines
    skipped = _split_into_lines(read_skipped_files(spark, prefix, unpack=True))
    skipped = skipped.withColumnRenamed("line_no", "row_id").withColumn(
        "split_start", F.lit(0)
    )
    return lines.unionByName(skipped)


def read_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """Read each whole file as one record. The executors list and read the files."""
    if archive := _ARCHIVE.fullmatch(prefix):
        return _read_archive(spark, *archive.groups()).withColumn(
            "line_no", F.expr("1L")
        )
    if _matches_hidden_files(spark, prefix):
        return read_all_files(spark, prefix).selectExpr("*", "1L AS line_no")
    return _read_files(
        spark, storage.escape_glob(prefix) + "*", "binaryFile", *_DOCUMENT_COLUMNS
    )


@contextmanager
def delivered_documents(
    spark: SparkSession, parts: str | Iterable[str]
) -> Iterator[DataFrame]:
    """Yield the documents of one prefix or a multipart delivery, for use within the context.

    Each part is materialized before the next prefix is requested, so its files only need to exist
    until then. This avoids keeping millions of small files on disk at once.
    """
    if isinstance(parts, str):
        yield read_documents(spark, parts)
        return
    with storage.ScratchSpace(spark) as scratch:
        storage.make_folder(spark, scratch.folder)
        for prefix in parts:
            scratch.keep(read_documents(spark, prefix))
        yield spark.read.schema(RECORD_SCHEMA).parquet(
            scratch.folder, recursiveFileLookup=True
        )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at this exact path as one record; return no rows if it is missing."""
    if archive := _ARCHIVE.fullmatch(path):
        return read_documents(spark, path).filter(
            F.col("file_path") == archive.group(2)
        )
    return _read_files(
        spark, storage.escape_glob(path), "binaryFile", *_DOCUMENT_COLUMNS
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of the JSON files that arrive under a folder.

    Each file is read whole, which suits log collectors that rotate files every few minutes.
    """
    return _split_into_lines(stream_documents(spark, folder, files_per_batch))


def stream_documents(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream one record per file. Hidden files are treated as in-progress writes and skipped."""
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return files.selectExpr(*_FILE_COLUMNS, "value AS content", "1L AS line_no")


def file_sizes(records: DataFrame) -> DataFrame:
    """Return each file's record count and size in bytes, excluding line terminators."""
    return records.groupBy("file_path").agg(
        F.count("*").alias("records"), F.sum(F.octet_length("content")).alias("bytes")
    )


def with_line_numbers(subset: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``line_no`` to a ``subset`` of the materialized ``records``, such as the rejected ones.

    Only one row per file split is shuffled to compute the offsets, never the full feed.
    """
    if "line_no" in subset.columns:
        return subset
    keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        records.groupBy(*keys)
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*keys, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return (
        subset.join(offsets, keys)
        .withColumn("line_no", F.expr("row_id + shift"))
        .drop("shift")
    )


def pack(records: DataFrame, archive: str) -> None:
    """Compact records into a new archive, sorted by path to enable data skipping on prefix reads.

    Opening a small file costs more than parsing it, so compaction pays off for a feed that is
    loaded or audited more than once.
    """
    if not archive.endswith(".parquet"):
        raise ValueError("the name of an archive must end in .parquet")
    with storage.ScratchSpace(records.sparkSession) as scratch:
        records = scratch.keep(records)
        numbered = with_line_numbers(records, records)
        ordered = numbered.orderBy("file_path", "line_no")
        ordered.select("file_path", "line_no", "delivered_at", "content").write.parquet(
            archive
        )


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split files into lines and drop any byte order mark, matching Spark's text reader."""
    text_sql = r"regexp_replace(content, r'\A\x{FEFF}|(\r\n?|\n)\z', '')"
    lines_sql = rf"posexplode(split({text_sql}, r'\r\n?|\n')) AS (pos, content)"
    return files.selectExpr("file_path", "delivered_at", lines_sql).selectExpr(
        "file_path", "pos + 1L AS line_no", "delivered_at", "content"
    )


def _matches_hidden_files(spark: SparkSession, prefix: str) -> bool:
    enabled = spark.conf.get("playmart.feeds.findHiddenFiles", "true").lower() == "true"
    return enabled and bool(
        storage.matches(spark, storage.escape_glob(prefix) + "*", 1)
    )


def _read_files(
    spark: SparkSession, pattern: str, source: str, *columns: str
) -> DataFrame:
    matches = storage.matches(spark, pattern, 2)
    if not matches:
        return create_literal_df(spark, [], RECORD_SCHEMA)
    # Spark logs a stack trace for every glob pattern, so pass a single match as a literal path.
    path = storage.escape_glob(matches[0]) if len(matches) == 1 else pattern
    files = spark.read.load(path, format=source, recursiveFileLookup=True)
    # Coalesce to avoid small output files: Spark assigns at most about 30 input files per task.
    num_tasks = _task_count(
        estimated_bytes(files), spark.sparkContext.defaultParallelism
    )
    return files.selectExpr(*_FILE_COLUMNS, *columns).coalesce(num_tasks)


def _task_count(size: int, cores: int) -> int:
    """Choose up to a few tasks per core for load balancing, or more to limit bytes per task."""
    balanced_count = min(size // _MIN_TASK_BYTES, _TASKS_PER_CORE * cores)
    return max(cores, balanced_count, size // _FULL_TASK_BYTES)


def _read_archive(spark: SparkSession, path: str, prefix: str | None) -> DataFrame:
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if prefix:
        records = records.filter(F.col("file_path").startswith(prefix))
    # Archived JSON is costly to parse for its size, so repartition archives too small to split.
    cores = spark.sparkContext.defaultParallelism
    if estimated_bytes(records) < cores * _MIN_TASK_BYTES:
        return records.repartition(cores, "file_path", "line_no")
    return records
