"""Shared helpers for reading, identifying and removing documents.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Throughout this package:

* null text is treated as empty, and text is processed in full regardless of length;
* a document is a distinct (id, text) pair, so duplicate rows count as one document, while rows
  with different text are separate documents even if their ids match or are null;
* other columns are ignored or passed through unchanged, regardless of name;
* an empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import fits_broadcast
from playmart.operators.joins import lookup
from playmart.sources.storage import materialize

# Bloom filter sizing: eight bits per excluded document, up to 32 MB in total.
_DOCS_PER_WORD, _MAX_WORDS = 8, 2**22


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` or ``$TOKENIZER_DIR``.

    The file is only read on the submitting machine.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build the composite key ``doc``. The text hash also reduces skew when rows share an id."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def collapse_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace, converting it to spaces first so that the split needs no regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct next to its ``doc`` key to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on the ``doc`` key.

    A key set too large to broadcast may still fit in a size-capped Bloom filter. In that case only
    possible matches are shuffled for the exact join, and all other rows bypass it.
    """
    excluded_keys = materialize(exclusions.select("doc").distinct())
    packed = pack_rows(docs)
    if (
        fits_broadcast(excluded_keys)
        or (n_words := excluded_keys.count() // _DOCS_PER_WORD + 1) > _MAX_WORDS
    ):
        return lookup(packed, excluded_keys, ["doc"], "anti").select("row.*")
    word_index = F.expr(f"pmod(shiftright(xxhash64(doc), 18), {n_words}) AS word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(xxhash64(doc) >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom = excluded_keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("set_bits"))
    packed = packed.select("*", word_index).join(F.broadcast(bloom), "word", "left")
    might_match = F.col("set_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    false_positives = lookup(packed.filter(might_match), excluded_keys, ["doc"], "anti")
    return (
        packed.filter(~might_match)
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def deduplicate_by_group(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, deduplicated to one per group.

    ``keep_flags`` holds ``doc``, ``group`` and ``kept`` for every row. Rows tie only if they share
    an id, and ties are broken deterministically by row values.
    """
    candidates = keep_flags.filter("kept")
    tied_groups = materialize(
        candidates.groupBy("group")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    tied_rows = lookup(candidates, tied_groups.select("group"), ["group"], "semi")
    tie_winners = (
        lookup(pack_rows(docs), tied_groups.select("doc"), ["doc"], "semi")
        .groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return exclude_documents(
        docs, keep_flags.filter("NOT kept").unionByName(tied_rows)
    ).union(tie_winners.select("row.*"))
