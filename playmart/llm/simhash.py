"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playmart.llm.batches import encoded_texts, slice_text_batches
from playmart.llm.corpus import document_key, deduplicate_by_group, text_or_empty
from playmart.llm.hamming import find_spanning_edges
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup, salted_lookup
from playmart.sources.storage import ScratchSpace, materialize

_SEED = 42
_HASH_BATCH_SIZE = 2**16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. The search is exact: ``partitions`` (see ``hamming``) affects only performance, and
    its default is based on the corpus size. Texts with no words have fingerprint 0 and are matched
    like any other. Duplicate rows get the same result.
    """
    components = _find_components(docs, shingle_words, max_distance, partitions)
    return components.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest ``doc_id``."""
    components = _find_components(docs, shingle_words, max_distance, partitions)
    return deduplicate_by_group(
        docs, components.withColumn("kept", F.expr("doc.doc_id <=> component_id"))
    )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash: the bits set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches):
        for batch in slice_text_batches(batches):
            packed = b"".join(
                fingerprint(text, shingle_words) for text in encoded_texts(batch)
            )
            fingerprints = np.frombuffer(packed, "<i8")
            yield pa.record_batch({"doc": batch["doc"], "fingerprint": fingerprints})

    schema = "doc struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
    return docs.select(document_key(), text_or_empty()).mapInArrow(
        fingerprint_batches, schema
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, partitions: int | None
) -> DataFrame:
    """Find connected components over distinct fingerprints, so duplicates add no search cost."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("doc.doc_id").alias("least"))
        )
        edges = find_spanning_edges(
            nodes.select("fingerprint"), max_distance, partitions, scratch
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
        grouped = lookup(nodes, roots, ["fingerprint"], "left").withColumn(
            "group", F.coalesce("root", "fingerprint")
        )
        component_ids = grouped.groupBy("group").agg(
            F.min("least").alias("component_id")
        )
        components = materialize(
            lookup(grouped.select("fingerprint", "group"), component_ids, ["group"])
        )
    return salted_lookup(fingerprints, components, ["fingerprint"])
