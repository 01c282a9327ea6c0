"""Utilities for small files and scratch folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

_current_run: ContextVar[ExitStack | None] = ContextVar("run", default=None)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, target = _resolve(spark, path)
    if not file_system.mkdirs(target):
        raise OSError(f"cannot create {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(target)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def matches(spark: SparkSession, pattern: str, limit: int | None = None) -> list[str]:
    """Return the paths that match a glob pattern, up to ``limit`` if given."""
    file_system, target = _resolve(spark, pattern)
    statuses = islice(file_system.globStatus(target) or [], limit)
    return [status.getPath().toString() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def move(spark: SparkSession, source: str, to: str) -> None:
    """Move a file or folder within one file system. The destination must not exist."""
    (file_system, src_path), (_, target) = _resolve(spark, source), _resolve(spark, to)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(src_path, target):
        raise OSError(f"cannot move {source} to {to}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, source = _resolve(spark, path)
    stream = file_system.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path.toString(), path)


def copy_folder(spark: SparkSession, source: str, into: str) -> None:
    """Copy a small folder into another folder on the same file system."""
    file_system, src_path = _resolve(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        file_system,
        src_path,
        file_system,
        _resolve(spark, into)[1],
        False,
        file_system.getConf(),
    )


def new_shared_folder(spark: SparkSession) -> str:
    """A fresh path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
        root = context.getCheckpointDir()
    return qualify_path(spark, f"{root}/playmart_{uuid.uuid4().hex}")


class ScratchSpace:
    """A dedicated folder on shared storage for materializing intermediate results.

    A materialized result has no lineage, survives executor loss, and gives the optimizer accurate
    size statistics. When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, under: str | None = None):
        self._spark = spark
        self.folder = (
            f"{under}/{uuid.uuid4().hex}" if under else new_shared_folder(spark)
        )
        self._numbers = count()

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        file_system, folder = _resolve(self._spark, self.folder)
        file_system.delete(folder, True)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage to avoid recomputation in a lazy plan that reuses them.

    The files are deleted when the enclosing ``run_scope`` exits, or never if there is none.
    """
    scratch = ScratchSpace(rows.sparkSession)
    register_run_cleanup(scratch.remove)
    return scratch.keep(rows)


def register_run_cleanup(cleanup: Callable[[], object]) -> None:
    if stack := _current_run.get():
        stack.callback(cleanup)


@contextmanager
def run_scope() -> Iterator[None]:
    """Clean up a block's intermediate results on exit. Use its DataFrames only inside the block."""
    with ExitStack() as stack:
        stack.callback(_current_run.reset, _current_run.set(stack))
        yield
