"""Turn raw documents into training tokens: quality filter, exact and near dedup, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty, extra columns pass through regardless of name, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import mixing, quality_rules, simhash, unigram
from playmart.llm.corpus import read_table, resolve_tokenizer_path
from playmart.llm.exact_dedup import DigestIndex
from playmart.llm.queries import PIECE_MODEL, cyclic_weights
from playmart.session import build_session
from playmart.sources.storage import ScratchSpace, materialize, run_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty text. Duplicates are kept."""
    return quality_rules.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return DigestIndex.scratch(spark).new_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document appears once per time it is sampled and keeps its original id. If only some of its
    blocks are sampled, the row contains just that passage. Texts with no words are never sampled.
    """
    mix_plan = mixing.plan_mix(docs, cyclic_weights, share=1.0, max_epochs=3)
    mixed = mixing.build_mixed_documents(docs, mix_plan)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and verify that they decode to the original text."""
    return unigram.encode(
        docs, unigram.load_model(resolve_tokenizer_path(PIECE_MODEL)), verify=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each to Parquet in shared storage.

    Intermediate results are deleted once the final stage is written.
    """
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("dataset", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    with run_scope():
        run(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
