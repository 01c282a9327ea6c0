"""List and read files on the executors: either all files, or only those that Spark skips.

Spark skips empty files, and files or folders whose names begin with ``_`` or ``.``, and it collects
all other paths on the driver. Here the executors walk the folders through Arrow's file systems,
which support local disks, HDFS and common object stores.
"""

from __future__ import annotations

import math
import re
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import create_literal_df
from playmart.sources import storage

# Commit markers, metadata, checksums and in-progress writes.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_", re.DOTALL
)
_HIDDEN_FILE = re.compile(r"\..*|_[^=]*", re.DOTALL)
_HIDDEN_FOLDER = re.compile(r"\..*|_(?!metadata|common_metadata)[^=]*", re.DOTALL)
# Spark percent-encodes ASCII, control and space characters in file paths, except the safe ones.
_URI_ESCAPED = re.compile(r"[\x00-\xa0\s]+")
_URI_SAFE = "/:@!$&'()*+,;="

_ENTRY = "path string, is_folder boolean, is_wanted boolean, micros bigint"
_FILE = "file_path string, delivered_at timestamp_ntz, content binary"
_BATCH_ENTRIES, _BATCH_BYTES = 10_000, 16 * 2**20


def read_all_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the ``file_path``, ``delivered_at`` and full ``content`` of each file under a prefix.

    Folders are repartitioned for listing, then files for reading, to avoid skew from large folders.
    """
    return _read_files(spark, prefix, (2, 2, math.inf, 0), every=True, unpack=False)


def read_skipped_files(spark: SparkSession, prefix: str, unpack: bool) -> DataFrame:
    """Read only the files that Spark skips, with the same schema as ``read_all_files``."""
    return _read_files(spark, prefix, (2, math.inf), every=False, unpack=unpack)


def _read_files(
    spark: SparkSession,
    prefix: str,
    descents: tuple[float, ...],
    every: bool,
    unpack: bool,
) -> DataFrame:
    """List and read files, walking ``descents`` levels per stage and repartitioning in between."""
    parent, name_prefix = storage.qualify_path(spark, prefix + "*")[:-1].rsplit("/", 1)
    uri = quote(re.sub("^s3a:", "s3:", parent), safe=":/@") + "/"

    # Nested functions are pickled by value, so executors do not need to import this package.
    def walk(
        store,
        root: str,
        depth: float,
        path: str,
        is_folder: bool,
        is_included: bool,
        micros,
    ):
        if not is_folder or not depth:
            yield path, is_folder, is_included, micros
            return
        for entry in store.get_file_info(fs.FileSelector(f"{root}{path}")):
            name = entry.base_name
            is_folder = entry.type == fs.FileType.Directory
            if _MARKER.fullmatch(name) or not (path or name.startswith(name_prefix)):
                continue
            # Spark does traverse a hidden folder that the prefix itself matches.
            pattern = _HIDDEN_FOLDER if is_folder else _HIDDEN_FILE
            include = is_included or bool(
                pattern.fullmatch(name) and (path or not is_folder)
            )
            if is_folder or entry.is_file and (include or entry.size == 0):
                child = (
                    f"{path}/{name}",
                    is_folder,
                    include,
                    (entry.mtime_ns or 0) // 10**6 * 1000,
                )
                yield from walk(store, root, depth - 1, *child)

    def iter_entries(store, root: str, batch: pa.RecordBatch, depth: float):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield from walk(store, root.rstrip("/"), depth, *row)

    def make_listing_fn(depth: float):
        def list_entries(batches):
            store, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                entries = iter_entries(store, root, batch, depth)
                while chunk := list(islice(entries, _BATCH_ENTRIES)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), schema=batch.schema
                    )

        return list_entries

    def read_chunk(store, root: str, entries):
        bytes_read = 0
        for path, *_, micros in entries:
            with store.open_input_stream(
                root + path, "detect" if unpack else None
            ) as stream:
                content = stream.read()
            yield _URI_ESCAPED.sub(
                lambda m: quote(m[0], _URI_SAFE), parent + path
            ), micros, content
            if (bytes_read := bytes_read + len(content)) > _BATCH_BYTES:
                return

    def read_file_batches(batches):
        store, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            entries = iter_entries(store, root, batch, descents[-1])
            while chunk := list(read_chunk(store, root.rstrip("/"), entries)):
                paths, micros, contents = map(list, zip(*chunk))
                columns = [paths, pa.array(micros, "timestamp[us]"), contents]
                yield pa.record_batch(columns, ["file_path", "delivered_at", "content"])

    root_entry = {"path": "", "is_folder": True, "is_wanted": every, "micros": 0}
    df = create_literal_df(spark, [root_entry], _ENTRY)
    cores = spark.sparkContext.defaultParallelism
    for depth in descents[:-1]:
        df = df.mapInArrow(make_listing_fn(depth), _ENTRY).repartition(cores, "path")
    return df.mapInArrow(read_file_batches, _FILE).selectExpr(
        "file_path", "delivered_at", "string(content) AS content"
    )
