"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.values import sql_literal
from playmart.llm.corpus import (
    document_key,
    deduplicate_by_group,
    collapse_whitespace,
    text_or_empty,
)
from playmart.operators.frames import get_parallelism
from playmart.operators.joins import salted_lookup
from playmart.sources import storage

_FOLDER_SUFFIX = "_buckets"


class DigestIndex:
    """A persistent index from each text's SHA-256 digest to the id of the retained document.

    The index is stored as Parquet under ``path``, bucketed and sorted by digest, and persists
    across sessions without a metastore. New digests are shuffled to match its buckets and
    sort-merge joined, so the index itself is never shuffled or rewritten. ``buckets`` only applies
    when the index is created; allow about one per ten million texts. Concurrent writers are not
    supported.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and null is
    treated as empty. The retained document is the one with the smallest id in the first batch that
    contained the text; a null id is kept only if no duplicate has a non-null id. Adding a batch is
    idempotent: a retry after a crash appends the missing entries and returns the same results.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        existing = [
            name
            for name in storage.list_names(spark, path)
            if name.endswith(_FOLDER_SUFFIX)
        ]
        self.buckets = (
            int(existing[0].removesuffix(_FOLDER_SUFFIX)) if existing else buckets
        )
        self.buckets = self.buckets or get_parallelism(spark)
        self.folder = f"{path}/{self.buckets}{_FOLDER_SUFFIX}"
        storage.make_folder(spark, self.folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in the shared folder."""
        return cls(spark, storage.new_shared_folder(spark))

    def add(self, docs: DataFrame, commits: int = 1) -> DataFrame:
        """Index a batch and flag which rows to keep. Identical rows get the same result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the batch with this
        text), ``kept`` and ``text_sha256``. With multiple ``commits``, id ranges are appended
        separately in ascending order, so an interrupted backfill keeps its progress.
        """
        return self._add(docs, commits).select(
            "doc.doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def new_documents(self, docs: DataFrame, commits: int = 1) -> DataFrame:
        """Index a batch and return exactly one row for each new text."""
        return deduplicate_by_group(
            docs, self._add(docs, commits).withColumnRenamed("digest", "group")
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy of the index to ``path``, with one sorted file per bucket."""
        new_index = DigestIndex(self._spark, path, buckets or self.buckets)
        with self.table() as source, new_index.table() as target:
            new_index.unseen(self._spark.table(source), target).write.insertInto(target)
        return new_index

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register an external table so Spark can use the index's bucketing, and yield its name."""
        name = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION {sql_literal(self.folder)}"""
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def unseen(self, entries: DataFrame, table: str) -> DataFrame:
        """Return the entries that are not yet indexed, with one partition per bucket."""
        indexed = self._spark.table(table).hint("merge")
        partitioned = entries.select(indexed.columns).repartition(
            self.buckets, "digest"
        )
        return partitioned.join(indexed, "digest", "anti")

    def _add(self, docs: DataFrame, commits: int) -> DataFrame:
        digests = storage.materialize(text_digests(docs))
        with self.table() as table, storage.ScratchSpace(self._spark) as scratch:
            # Materialize to avoid skew: Spark would otherwise join a small index before
            # aggregating and send all duplicates of a text to one task.
            entries = scratch.keep(aggregate_digests(digests, commits))
            for commit in range(commits):
                commit_entries = entries.filter(F.col("commit") == commit)
                self.unseen(commit_entries, table).write.insertInto(table)
            group_sizes = entries.groupBy("digest").agg(
                F.sum("copies").alias("group_size")
            )
            indexed = self._spark.table(table).hint("merge")
            groups = storage.materialize(group_sizes.join(indexed, "digest"))
        joined = salted_lookup(digests, groups, ["digest"])
        return joined.withColumn("kept", F.expr("doc.doc_id <=> keep_id"))


def text_digests(docs: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2(collapse_whitespace(text_or_empty()), 256))
    return docs.select(document_key(), digest.alias("digest"))


def aggregate_digests(digests: DataFrame, commits: int = 1) -> DataFrame:
    """Return the minimum id and row count per digest and ``commit``. Null ids are ordered last."""
    doc_id, commit = F.col("doc.doc_id"), F.lit(0)
    if commits > 1:
        min_id, max_id = (
            bound or 0 for bound in digests.select(F.min(doc_id), F.max(doc_id)).first()
        )
        for step in range(1, commits):
            commit += F.when(
                doc_id <= min_id + (max_id - min_id) * step // commits, 0
            ).otherwise(1)
    return (
        digests.withColumn("commit", commit)
        .groupBy("digest", "commit")
        .agg(F.min(doc_id).alias("keep_id"), F.count("*").alias("copies"))
    )
