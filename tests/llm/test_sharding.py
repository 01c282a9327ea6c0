import heapq
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, compute_shard_loads, write_shards
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_shard_loads(sizes, initial_loads):
    heap = sorted((load, shard) for shard, load in enumerate(initial_loads))
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assert_scheduled(rows, num_shards):
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = [0] * num_shards
    for row in rows:
        group_sizes[row.text_crc32] += row.size
        shards_by_group[row.text_crc32].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert loads == reference_shard_loads(group_sizes.values(), [0] * num_shards)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_loads_for_equal_size_groups_match_heap_reference():
    rng = np.random.default_rng(0)
    for _ in range(500):
        loads = rng.integers(0, rng.choice([3, 50, 5000]), rng.integers(1, 9))
        size = int(rng.integers(1, 20))
        count = int(rng.integers(1, 60))
        assert compute_shard_loads(
            loads, size, count
        ).tolist() == reference_shard_loads([size] * count, loads)


def test_distributed_assignment_matches_heap_reference(cluster_spark, datasets):
    rows = queries.balanced_shards(cluster_spark, datasets["medium"]).collect()
    assert len(rows) == 1000 and {(row.law, row.grown_shard) for row in rows} == {
        ("bytes", None)
    }
    assert_scheduled(rows, 8)


def test_assignment_with_skew_and_tied_sizes_is_independent_of_partitioning(
    spark, cluster_spark
):
    texts = ["hot"] * 400 + [f"{n:04}" for n in range(800)]
    baseline_df, cluster_df = (
        assign_shards(documents(session, texts), 5)
        for session in (spark, cluster_spark)
    )
    assert_scheduled(cluster_df.collect(), 5)
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(cluster_df)


def test_assigns_slot_to_every_edge_case_row(cluster_spark):
    assigned_df = assign_shards(
        with_clashing_columns(documents(cluster_spark, make_edge_case_rows())), 3
    )
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_sorted_rows(
        assigned_df, "doc_id", "size", "text_crc32"
    ) == sort_rows(expected)
    assert_scheduled(assigned_df.collect(), 3)


def test_written_shards_match_assignment_and_colocate_rows_by_source(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    path = str(tmp_path / "shards")
    write_shards(docs, path, 3, together=F.col("source"))
    assigned_df = assign_shards(docs, 3, together=F.col("source"))
    written_df = spark.read.parquet(path)
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assigned_df, "doc_id", "shard"
    )
    assert (
        assigned_df.filter("doc_id IN (1, 2, 4)").select("shard").distinct().count()
        == 1
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)
