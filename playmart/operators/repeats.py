"""Separate candidate duplicates from unique rows with a Bloom filter, without shuffling rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.storage import ScratchSpace

# The Bloom filter uses 16 bits per duplicate hash and is capped at 16 MB.
_HASHES_PER_WORD, _MAX_WORDS = 4, 2**21


class DuplicateScreenResult(NamedTuple):
    """The result of screening rows for duplicates.

    ``single`` holds rows guaranteed to be unique, ``suspects`` the candidate duplicates, and
    ``originals`` the historical rows that may match those candidates.
    """

    single: DataFrame
    suspects: DataFrame
    originals: DataFrame


def screen_duplicates(
    rows: DataFrame, history: DataFrame, scratch: ScratchSpace
) -> DuplicateScreenResult:
    """Split materialized rows by whether they may have a duplicate in ``rows`` or ``history``.

    Only row hashes are shuffled, and the duplicate hashes populate a Bloom filter. Equal rows have
    equal hashes, so collisions or a saturated filter add false positives but never false negatives.
    """
    history = history.select(*rows.columns)
    incoming, existing = (
        df.withColumn("_hash", F.xxhash64(*rows.columns)) for df in (rows, history)
    )
    duplicate_hashes = scratch.keep(
        incoming.selectExpr("_hash", "true AS is_new")
        .union(existing.selectExpr("_hash", "false"))
        .groupBy("_hash")
        .agg(F.expr("count(*) > 1 AND bool_or(is_new) AS repeats"))
        .filter("repeats")
    )
    word_count = min(duplicate_hashes.count() // _HASHES_PER_WORD + 1, _MAX_WORDS)
    word_index = F.expr(f"pmod(shiftright(_hash, 18), {word_count}) AS _word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(_hash >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom = F.broadcast(
        duplicate_hashes.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    is_candidate = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    incoming, existing = (
        df.select("*", word_index).join(bloom, "_word", "left")
        for df in (incoming, existing)
    )
    splits = (
        incoming.filter(~is_candidate),
        incoming.filter(is_candidate),
        existing.filter(is_candidate),
    )
    return DuplicateScreenResult(*(df.select(*rows.columns) for df in splits))
