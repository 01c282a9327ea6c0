"""Remove boilerplate lines shared by many documents, such as licences, banners and menus.

Detection shuffles only hashes, never text. Line occurrences are range-partitioned and sorted by
hash, document and position, and a scan keeps those in each hash's first document. Including the
document in the partition key avoids skew: a line found in a third of the corpus is spread over a
third of the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from playmart.llm.batches import encoded_texts, slice_text_batches
from playmart.llm.corpus import document_key, text_or_empty
from playmart.operators.joins import lookup
from playmart.sources.storage import ScratchSpace, materialize

_OCCURRENCE = "high bigint, low bigint, doc_id bigint, text_hash bigint, position int, n_lines int"
_RUNS_BETWEEN_DROPS = """
    filter(
        zip_with(array_prepend(drops, -1), array_append(drops, n_lines),
                 (last, next) -> named_struct('start', last + 1, 'length', next - last - 1)),
        run -> run.length > 0)"""
_KEPT_LINES = """
    if(keep IS NULL, lines,
       flatten(transform(keep, run -> slice(lines, run.start + 1, run.length))))"""


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Build a ``keep`` bitmap for each ``doc`` with lines to drop. Unchanged documents are omitted.

    Lines are split on ``\\n`` and compared ignoring surrounding ASCII whitespace and ASCII case. A
    line of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents is
    kept only in the document with the largest id, which retains all its occurrences. Duplicate rows
    count as one document, null ids sort lowest, and the text hash breaks ties between equal ids.

    Bitmaps are run-length encoded as the 0-based ``start`` and ``length`` of each run of kept lines.
    """
    sort_keys = ["high", "low", F.desc("doc_id"), F.desc("text_hash"), "position"]
    texts = docs.select(document_key(), text_or_empty()).select("doc.*", "text")

    def hash_lines(batches):
        return (
            _extract_line_occurrences(batch, min_chars)
            for batch in slice_text_batches(batches)
        )

    def find_candidates(batches):
        return (
            _find_duplicate_candidates(batch, min_docs)
            for batch in filter(len, batches)
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        # Materialize so that sampling the range bounds does not read and hash the corpus again.
        occurrences = scratch.keep(texts.mapInArrow(hash_lines, _OCCURRENCE))
        candidates = scratch.keep(
            occurrences.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(find_candidates, f"{_OCCURRENCE}, undecided boolean")
        ).withColumn("doc", F.struct("doc_id", "text_hash"))
        duplicates = candidates.filter("NOT undecided").unionByName(
            _resolve_batch_boundaries(candidates.filter("undecided"), min_docs)
        )
        return materialize(
            duplicates.groupBy("doc", "n_lines")
            .agg(F.sort_array(F.collect_set("position")).alias("drops"))
            .select("doc", F.expr(_RUNS_BETWEEN_DROPS).alias("keep"))
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, filtered ``text``, original ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line. If all lines are dropped, the text becomes empty.
    """
    n_lines = F.size("lines").cast("bigint")
    return (
        lookup(docs.select(document_key(), text_or_empty()), bitmaps, ["doc"], "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", F.expr(_KEPT_LINES))
        .select(
            "doc.doc_id",
            F.array_join("kept", "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size("kept")).alias("n_dropped"),
        )
    )


def _extract_line_occurrences(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    digests, locations = [], []
    for row, text in enumerate(encoded_texts(batch)):
        lines = text.lower().split(b"\n")
        for position, line in enumerate(map(bytes.strip, lines)):
            if len(line.decode(errors="replace")) >= min_chars:
                digests.append(xxh3_128_digest(line))
                locations.append((row, position, len(lines)))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    rows, positions, n_lines = np.array(locations, np.int32).reshape(-1, 3).T
    doc_keys = {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        {
            "high": high,
            "low": low,
            **doc_keys,
            "position": positions,
            "n_lines": n_lines,
        }
    )


def _find_duplicate_candidates(batch: pa.RecordBatch, min_docs: int) -> pa.RecordBatch:
    """Return a sorted batch's duplicate occurrences, plus those it cannot resolve on its own.

    The first and last hash may continue into adjacent batches. Their first ``min_docs`` documents
    are marked ``undecided``; later documents drop the line regardless of the adjacent batches.
    """

    def flag_run_starts(*columns: pa.Array) -> np.ndarray:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))

    ids = batch["doc_id"]
    is_new_hash = flag_run_starts(batch["high"], batch["low"])
    is_new_doc = is_new_hash | flag_run_starts(
        ids.is_null(), ids.fill_null(0), batch["text_hash"]
    )
    run_id = np.cumsum(is_new_hash) - 1
    doc_index = np.cumsum(is_new_doc)
    doc_rank = doc_index - doc_index[is_new_hash][run_id]
    is_undecided = ((run_id == 0) | (run_id == run_id[-1])) & (doc_rank < min_docs)
    is_duplicate = (doc_rank > 0) & (
        np.bincount(run_id, is_new_doc)[run_id] >= min_docs
    )
    return batch.append_column("undecided", pa.array(is_undecided)).filter(
        is_undecided | is_duplicate
    )


def _resolve_batch_boundaries(undecided: DataFrame, min_docs: int) -> DataFrame:
    """Return the duplicates among the few undecided occurrences at batch boundaries."""
    frequent_lines = (
        undecided.groupBy("high", "low")
        .agg(F.max("doc").alias("first_doc"), F.count_distinct("doc").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )
    joined = lookup(undecided, frequent_lines, ["high", "low"])
    return joined.filter("doc <> first_doc").select(undecided.columns)
