"""Queries that run each operator with production settings on the full tables of a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    unigram,
)
from playmart.llm.corpus import read_table, resolve_tokenizer_path
from playmart.llm.exact_dedup import DigestIndex
from playmart.operators.joins import lookup
from playmart.sources.storage import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a model trained on texts labelled good, holding out 25% of the ids."""
    features = materialize(quality_classifier.featurize(read_table(spark, folder)))
    held_out = F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    unlabelled = features.filter(~held_out)
    positive_ids = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    trusted = lookup(unlabelled, positive_ids, ["doc_id"], "semi")
    model = quality_classifier.fit_quality_model(trusted, unlabelled)
    scores = quality_classifier.score_quality(features, model, threshold=0.7)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    assigned = sharding.assign_shards(read_table(spark, folder), shards=8)
    size_metric = "'bytes' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and return per-document stats."""
    docs = read_table(spark, folder)
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_chars=40, min_docs=5)
    cleaned = line_dedup.apply_bitmaps(docs, bitmaps)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 512-token context window."""
    vocabulary = token_counts.load_vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY))
    counts = token_counts.count_tokens(read_table(spark, folder), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by SimHash of four-word shingles, within a Hamming distance of four."""
    groups = simhash.find_near_duplicates(
        read_table(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, rule votes and whether it passes the filter."""
    return quality_rules.evaluate_quality(read_table(spark, folder))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = unigram.load_model(resolve_tokenizer_path(PIECE_MODEL))
    return unigram.encode(read_table(spark, folder), model, verify=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the same size as the corpus."""
    docs = read_table(spark, folder)
    return mixing.count_sampled_words(
        mixing.plan_mix(docs, cyclic_weights, share=1.0, max_epochs=3)
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates by loading a new index in two commits: older ids, then newer ones."""
    return DigestIndex.scratch(spark).add(read_table(spark, folder), commits=2)


def cyclic_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    return dict(zip(sources, cycle((1, 2, 3))))
