from collections import Counter

import numpy as np
import pytest

from playmart.llm import mixing, queries
from playmart.llm.corpus import read_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * source_sizes[name]
            for name in uncapped
            if targets[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_mixed(result, input_rows):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(words(text))
    targets = reference_targets(source_sizes)
    for row in result:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 3 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)
    assert sort_rows(row[:2] for row in result) == sort_rows(
        (r[0], len(words(r[1]))) for r in input_rows
    )


def make_numbered_corpus(spark):
    """Build a corpus in which each word encodes its document ID and position."""
    sources = ["big"] * 40 + ["small"] * 4 + ["mid"] * 12
    texts = (
        "\n".join(f"{doc_id}:{pos}" for pos in range(5 + 7 * doc_id % 60))
        for doc_id in range(len(sources))
    )
    return documents(spark, list(zip(range(len(sources)), texts, sources)))


def plan_small_mix(docs, seed=0):
    weights = {"big": 2, "small": 5, "mid": 2}
    return mixing.plan_mix(docs, weights, block_words=16, shard_blocks=10, seed=seed)


def test_source_mix_meets_all_targets(spark, datasets):
    rows = (
        read_table(spark, datasets["medium"])
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mixed(queries.source_mix(spark, datasets["medium"]).collect(), rows)


def test_edge_cases_meet_capped_targets_and_match_plan(cluster_spark):
    docs = with_clashing_columns(documents(cluster_spark, make_edge_case_rows()))
    mix = mixing.plan_mix(docs, queries.cyclic_weights)
    assert_mixed(
        sampled_rows := mixing.count_sampled_words(mix).collect(), make_edge_case_rows()
    )
    mixed_df = mixing.build_mixed_documents(docs, mix)
    count_diffs = Counter()
    for row in sampled_rows:
        count_diffs[row.doc_id, row.source] += row.taken
    for row in mixed_df.collect():
        count_diffs[row.doc_id, row.source] -= len(words(row.text))
    assert mixed_df.dtypes == docs.dtypes and not any(count_diffs.values())


def test_blocks_are_full_have_contiguous_slots_and_repeat_by_epoch(cluster_spark):
    docs = make_numbered_corpus(cluster_spark)
    blocks = mixing.build_mixed_blocks(docs, plan_small_mix(docs)).collect()
    assert sorted(10 * row.shard + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert max(len(row.words) for row in blocks) == 16
    assert sum(len(row.words) < 16 for row in blocks) <= 1 + 3 + 2
    word_counts = Counter(word for row in blocks for word in row.words)
    counts_by_source = {
        (r.source, word_counts[word]) for r in docs.collect() for word in words(r.text)
    }
    assert counts_by_source == {
        ("big", 0),
        ("big", 1),
        ("mid", 1),
        ("mid", 2),
        ("small", 3),
    }


def test_mixed_documents_are_contiguous_passages_with_same_words_as_blocks(spark):
    docs = make_numbered_corpus(spark)
    mix = plan_small_mix(docs)
    texts = {row.doc_id: row.text for row in docs.collect()}
    passages = mixing.build_mixed_documents(docs, mix).collect()
    block_word_counts = Counter(
        w for row in mixing.build_mixed_blocks(docs, mix).collect() for w in row.words
    )
    assert (
        Counter(word for row in passages for word in words(row.text))
        == block_word_counts
    )
    assert all(row.text in texts[row.doc_id] for row in passages)
    assert [row.text for row in passages if row.doc_id == 42] == [texts[42]] * 3


def test_texts_are_shuffled_only_once(cluster_spark):
    docs = make_numbered_corpus(cluster_spark)
    plan = get_physical_plan(mixing.build_mixed_documents(docs, plan_small_mix(docs)))
    assert plan[: plan.index("Scan")].count("Exchange") == 1


def test_mix_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    baseline = collect_sorted_rows(plan_small_mix(make_numbered_corpus(spark)).spans)
    assert baseline == collect_sorted_rows(
        plan_small_mix(make_numbered_corpus(other_session).repartition(5)).spans
    )
    assert baseline != collect_sorted_rows(
        plan_small_mix(make_numbered_corpus(spark), seed=1).spans
    )


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    quotas = np.array([30_000, 70_000])
    schedule = mixing.BlockSchedule(
        quotas, quotas, block_words=1, shard_blocks=100, seed=0
    )
    counts = np.array([counts for _, counts in schedule.shards()])
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 100).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permutation_contains_each_index_once(count):
    permutations = [
        mixing.permute_indices(np.arange(count), count, [0, key]).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 16 or permutations[0] != permutations[1]


def test_targets_exclude_unweighted_sources_and_respect_caps():
    assert mixing.compute_capped_targets({"a": 10, "b": 90}, {"a": 1}, 1.0, 3) == {
        "a": 30,
        "b": 0,
    }


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = mixing.plan_mix(documents(spark, texts), queries.cyclic_weights)
    assert mix.spans.count() == 0
    assert collect_sorted_rows(mixing.count_sampled_words(mix), "taken") == [
        (0,)
    ] * len(texts)
