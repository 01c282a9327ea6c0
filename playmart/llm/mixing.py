"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are shuffled, concatenated and split into blocks. For each output shard, a
multinomial draw determines how many slots each source fills. A source's n-th slot gets the n-th
block in a pseudorandom permutation of its block indices. Every epoch uses a new permutation, so
blocks are sampled without replacement within an epoch. Slots are then joined to blocks.

Blocks are represented as word spans until the last step, so planning a mix shuffles no text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import document_key, text_or_empty, split_words
from playmart.llm.positions import with_offsets
from playmart.operators.frames import create_literal_df, get_parallelism
from playmart.operators.ordered import top_n_per_group
from playmart.sources.storage import ScratchSpace, materialize

# Weights are configuration held in memory, so limit the cardinality of the source column.
MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6
# The outer transform only binds the words, with their trailing whitespace, for the inner one.
_EXCERPTS = r"""
    transform(
        array(if(forall(spans, span -> span.is_whole), NULL,
                 regexp_extract_all(text, r'\s*+\S++\s*+', 0))),
        words -> transform(spans, span -> named_struct(
            'span', span,
            'excerpt',
            if(span.is_whole, text, array_join(slice(words, span.start + 1, span.length), ''))))
    )[0]"""

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix.

    ``documents`` has each input row's ``doc``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and the row's word ``offset`` in its source. ``spans`` maps each ``shard``, ``slot``
    and ``position`` to ``length`` words beginning at word ``start`` of the row identified by
    ``doc``, ``source``, ``offset`` and ``size``, along with the ``epoch`` they were sampled in.
    """

    documents: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, allocated across ``source`` values.

    ``weights`` may be a function of the sorted source names. Null is a valid source, and sources
    without a weight are excluded. No word is sampled more than ``max_epochs`` times; any shortfall
    is redistributed to the other sources by weight. Each source meets its target to the nearest
    word: only its final block and the last block sampled from it can be partial.

    Rows without words are never sampled. Duplicate rows and rows with a null id are each packed
    separately. The mix is deterministic for the same rows and seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        word_count = F.size(split_words(text_or_empty())).cast("bigint").alias("size")
        doc_sizes = scratch.keep(
            docs.select(document_key(), _source_column(), word_count)
        )
        source_sizes = _source_sizes(doc_sizes)
        weights = weights(list(source_sizes)) if callable(weights) else weights
        targets = compute_capped_targets(source_sizes, weights, share, max_epochs)
        sources = create_literal_df(
            spark,
            (
                {
                    "number": source_id,
                    "name": name,
                    "source_size": size,
                    "target": targets[name],
                }
                for source_id, (name, size) in enumerate(source_sizes.items())
            ),
            "number bigint, name string, source_size bigint, target double",
        )
        ranked = doc_sizes.join(
            F.broadcast(sources), F.expr("source <=> name")
        ).withColumn("rank", F.xxhash64(F.lit(seed), "doc"))
        doc_offsets = with_offsets(ranked, "number", F.col("size"), "offset")
        documents = materialize(doc_offsets.drop("name", "rank"))
    available_words = np.array(list(source_sizes.values()), np.int64)
    quotas = np.rint([targets[name] for name in source_sizes]).astype(np.int64)
    slots = _assign_slots(
        spark, BlockSchedule(available_words, quotas, block_words, shard_blocks, seed)
    )
    spans = (
        _build_block_spans(documents, block_words)
        .join(slots.hint("shuffle_hash"), ["number", "block"])
        .withColumn("length", F.expr("least(length, n_words - position)"))
        .filter("length > 0")
    )
    return Mix(documents.drop("number"), spans.drop("number", "block", "n_words"))


def count_sampled_words(mix: Mix) -> DataFrame:
    """Count the words sampled from each input row.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the count) and ``source``.
    """
    row_key = F.struct("doc", "source", "offset").alias("place")
    sampled_counts = mix.spans.groupBy(row_key).agg(F.sum("length").alias("taken"))
    return (
        mix.documents.select("*", row_key)
        .join(sampled_counts, "place", "left")
        .selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def build_mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the ``source``, ``words`` and ``doc_ids`` for each ``shard`` and ``slot``."""
    excerpts = _with_excerpts(docs, mix.spans, ["shard", "slot", "position", "source"])
    segment = F.struct(
        "position", "doc_id", split_words(F.col("excerpt")).alias("words")
    )
    return (
        excerpts.groupBy("shard", "slot", "source")
        .agg(F.sort_array(F.collect_list(segment)).alias("pieces"))
        .selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(pieces.words) AS words",
            "pieces.doc_id AS doc_ids",
        )
    )


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix in the schema of ``docs``, with one row per contiguous passage per epoch.

    A document sampled in full keeps its exact text, and one sampled twice appears twice.
    """
    epoch_keys = ["doc", "source", "offset", "epoch"]
    cumulative_length = F.sum("length").over(
        Window.partitionBy(epoch_keys).orderBy("start")
    )
    passages = (
        mix.spans.withColumn(
            "skipped", F.col("start") + F.col("length") - cumulative_length
        )
        .groupBy(*epoch_keys, "size", "skipped")
        .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
    )
    row = F.col("row").withField("text", F.col("excerpt"))
    return _with_excerpts(docs, passages, []).select(row.alias("row")).select("row.*")


def compute_capped_targets(
    sizes: Mapping, weights: Weights, share: float, max_epochs: int
) -> dict:
    """Allocate a target word count to each source, in the order they would reach their caps."""
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("shares and weights cannot be negative")
    active_sources = [name for name in sizes if weights.get(name, 0) > 0]
    active_sources.sort(key=lambda name: sizes[name] / weights[name])
    remaining_weights = np.cumsum([weights[name] for name in reversed(active_sources)])[
        ::-1
    ]
    remaining_words = share * sum(sizes.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name, remaining_weight in zip(active_sources, remaining_weights):
        uncapped_target = remaining_words * weights[name] / remaining_weight
        targets[name] = float(min(uncapped_target, max_epochs * sizes[name]))
        remaining_words -= targets[name]
    return targets


@dataclass(frozen=True)
class BlockSchedule:
    """The assignment of blocks to slots, given each source's available and target word counts."""

    supply: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def draws(self) -> np.ndarray:
        """Return the total number of slots that each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.supply, 1))
        return epochs * -(-self.supply // self.block_words) - (
            -remainder // self.block_words
        )

    def shards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shard, yield the per-source slot counts of all earlier shards and of this one.

        Multinomial probabilities are proportional to each source's remaining quota, and any excess
        over that quota is resampled. Per-shard counts are therefore random, but totals are exact.
        """
        rng = np.random.default_rng(self.seed)
        totals = self.draws()
        remaining = totals
        while remaining.any():
            prev_remaining = remaining
            n_slots = min(self.shard_blocks, remaining.sum())
            while unfilled := n_slots - (prev_remaining - remaining).sum():
                remaining = np.maximum(
                    remaining - rng.multinomial(unfilled, remaining / remaining.sum()),
                    0,
                )
            yield totals - prev_remaining, prev_remaining - remaining

    def slots(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        samples = [
            self._picks(source_id, offsets[source_id] + np.arange(counts[source_id]))
            for source_id in np.flatnonzero(counts)
        ]
        epochs, blocks, n_words = np.concatenate(samples, axis=1)
        return pa.record_batch(
            {
                "shard": np.full(len(blocks), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(blocks)
                ),
                "number": np.repeat(np.arange(len(counts)), counts),
                "epoch": epochs,
                "block": blocks,
                "n_words": n_words,
            }
        )

    def _picks(self, source_id: int, draw_indices: np.ndarray) -> np.ndarray:
        """Return each draw's epoch, block and word count. A partial block is last in its epoch."""
        source_size = self.supply[source_id]
        block_words = self.block_words
        epochs, positions = np.divmod(draw_indices, -(-source_size // block_words))
        blocks = positions.copy()
        for epoch in np.unique(epochs):
            is_full = (epochs == epoch) & (positions < source_size // block_words)
            blocks[is_full] = permute_indices(
                positions[is_full],
                source_size // block_words,
                [self.seed, source_id, epoch],
            )
        epoch_words = np.minimum(
            source_size, self.quotas[source_id] - epochs * source_size
        )
        return np.stack(
            [
                epochs,
                blocks,
                np.minimum(block_words, epoch_words - positions * block_words),
            ]
        )


def permute_indices(indices: np.ndarray, count: int, key: Sequence[int]) -> np.ndarray:
    """Map indices through a keyed permutation of ``range(count)`` without materializing it.

    Uses a Feistel network, cycle walking until each value is in range (Black and Rogaway, 2002).
    """
    half_bits = (int(count).bit_length() + 1) // 2
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(2**half_bits))
        for round_key in round_keys:
            # Both multipliers come from SplitMix64.
            mixed = (right + round_key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ mixed >> 64 - half_bits
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    """Collect the word count per source, in code point order with null last."""
    totals = doc_sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
    source_sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return source_sizes


def _build_block_spans(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each source's documents into word spans at block boundaries."""
    block_range = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    span_offset = f"greatest(offset, block * {block_words})"
    return (
        documents.filter("size > 0")
        .withColumn("block", F.explode(F.expr(block_range)))
        .selectExpr(
            *("number", "block", "doc", "source", "offset", "size"),
            f"{span_offset} % {block_words} AS position",
            f"{span_offset} - offset AS start",
            f"least(offset + size, (block + 1) * {block_words}) - {span_offset} AS length",
        )
    )


def _assign_slots(spark: SparkSession, schedule: BlockSchedule) -> DataFrame:
    """Assign a block to every slot of every shard.

    Each task replays the cheap count sampling for earlier shards, then fills only its own shards.
    """

    def fill_shards(batches):
        shard_counts, n_consumed = schedule.shards(), 0
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            yield schedule.slots(
                shard, *next(islice(shard_counts, shard - n_consumed, None))
            )
            n_consumed = shard + 1

    n_shards = int(-(-schedule.draws().sum() // schedule.shard_blocks))
    schema = "shard bigint, slot bigint, number bigint, epoch bigint, block bigint, n_words bigint"
    n_partitions = max(1, min(n_shards, get_parallelism(spark)))
    return spark.range(n_shards, numPartitions=n_partitions).mapInArrow(
        fill_shards, schema
    )


def _with_excerpts(
    docs: DataFrame, spans: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Return each span's ``excerpt``, ``doc_id`` and original ``row`` with its text cleared.

    Each text is shuffled once, regardless of its span count. Rows are deduplicated before the join.
    """
    span = F.struct(
        "start", "length", F.expr("length = size AS is_whole"), *passthrough_cols
    )
    # Use a string join key: a struct key would be cast for the join, causing a second shuffle.
    spans_by_doc = spans.groupBy(
        F.to_json(F.struct("doc", "source")).alias("origin"), "offset"
    ).agg(F.collect_list(span).alias("spans"))
    keyed_docs = docs.select(
        F.to_json(F.struct(document_key(), _source_column())).alias("origin"),
        text_or_empty(),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    return (
        top_n_per_group(keyed_docs, ["origin"], [F.to_json("row")], 1)
        .join(spans_by_doc.hint("merge"), "origin")
        .select("row.doc_id", "row", F.inline(F.expr(_EXCERPTS)))
        .select(
            "doc_id", "row", "excerpt", *(f"span.{name}" for name in passthrough_cols)
        )
    )
