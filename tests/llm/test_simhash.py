import random
from itertools import product

import numpy as np
import pytest
import xxhash

from playmart.llm import hamming, queries
from playmart.llm.corpus import read_table
from playmart.llm.simhash import drop_near_duplicates, find_near_duplicates
from playmart.sources.storage import ScratchSpace
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_near_pairs(values, max_distance):
    values = np.array(sorted(set(values)), np.uint64)
    within_distance = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return values[np.argwhere(np.triu(within_distance, 1))].tolist()


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_clusters(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    values = [value for _, value in doc_fingerprints]
    roots = connected_components(values, reference_near_pairs(values, 4))
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if roots[other_value] == roots[value]
        ]
        yield doc_id, value, min(set(member_ids) - {None}, default=None)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def make_fingerprints_df(spark, values):
    return make_df(
        spark, [(v - (v >> 63 << 64),) for v in values], "fingerprint bigint"
    )


def test_near_duplicate_groups_match_brute_force(spark, datasets):
    expected = list(reference_clusters(read_table(spark, datasets["medium"]).collect()))
    actual = queries.near_duplicate_groups(spark, datasets["medium"]).collect()
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        actual,
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


def test_edge_cases_match_brute_force(cluster_spark):
    actual = find_near_duplicates(
        with_clashing_columns(documents(cluster_spark, make_edge_case_rows()))
    ).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual],
        reference_clusters(make_edge_case_rows()),
    )


@pytest.mark.parametrize(
    "distance, partitions", [(0, 3), (3, 2), (4, 2), (4, 3), (4, 7), (7, 4)]
)
def test_spanning_edges_preserve_components_when_large_buckets_are_split(
    spark, distance, partitions
):
    rng = random.Random(partitions)
    centre = rng.getrandbits(64)
    values = {flip_random_bits(rng, centre, rng.randint(0, 9)) for _ in range(500)}
    for _ in range(150):
        chain = [rng.getrandbits(64) & rng.choice([2**64 - 1, 2**40 - 1])]
        for num_bits in (distance, distance, distance + 1):
            chain.append(flip_random_bits(rng, chain[-1], num_bits))
        values |= set(chain)
    with ScratchSpace(spark) as scratch:
        edges = hamming.find_spanning_edges(
            make_fingerprints_df(spark, values), distance, partitions, scratch, 8
        )
        edges = [(a % 2**64, b % 2**64) for a, b in edges.collect()]
    assert connected_components(values, edges) == connected_components(
        values, reference_near_pairs(values, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    values = {1 << a | 1 << b for a in range(64) for b in range(64)}
    with ScratchSpace(spark) as scratch:
        edges = hamming.find_spanning_edges(
            make_fingerprints_df(spark, values), 4, 3, scratch
        )
        assert edges.count() < 50 * len(values)


def make_clustered_fingerprints(seed, size):
    """Generate near-duplicates of three fingerprints, plus unrelated random fingerprints.

    Cluster outliers connect late in the search or not at all.
    """
    rng = random.Random(seed)
    centres = [centre := rng.getrandbits(64), centre ^ 0x3FF, rng.getrandbits(64)]
    near_duplicates = {
        flip_random_bits(rng, rng.choice(centres), rng.randint(0, 7))
        for _ in range(size)
    }
    return rng.sample(sorted(near_duplicates), len(near_duplicates)) + [
        rng.getrandbits(64) for _ in range(20)
    ]


@pytest.mark.parametrize(
    "n_entries, distance", [(1, 4), (70, 0), (400, 2), (400, 4), (800, 6)]
)
def test_skipping_connected_pairs_preserves_tile_components(n_entries, distance):
    values = np.array(make_clustered_fingerprints(n_entries, 1200), np.uint64)
    within_distance = (
        np.bitwise_count(values[:n_entries, None] ^ values[n_entries:]) <= distance
    )
    expected = connected_components(
        range(len(values)), (np.argwhere(within_distance) + [0, n_entries]).tolist()
    )
    roots = hamming.find_dense_tile_roots(
        *np.split(values.view(np.int64), [n_entries]), distance
    )
    assert dict(enumerate(roots.tolist())) == expected


def test_spanning_edges_preserve_components_in_dense_tiles(spark):
    values = make_clustered_fingerprints("tiles", 4000)
    with ScratchSpace(spark) as scratch:
        edges = hamming.find_spanning_edges(
            make_fingerprints_df(spark, values), 4, 3, scratch, 256
        )
        edges = [(a % 2**64, b % 2**64) for a, b in edges.collect()]
    assert connected_components(values, edges) == connected_components(
        values, reference_near_pairs(values, 4)
    )


def test_correlated_bits_share_partition_with_smallest_radius(spark):
    rng = random.Random(0)
    correlated_bits = [1, *range(0, 63, 3)]
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(63) & ~mask | mask * (n % 2) for n in range(100_000)]
    plan = hamming.plan_search(make_fingerprints_df(spark, values), 4, 3)
    radii = plan.radii(hamming.partition_keys(np.array(values), plan.partitions))
    assert set(correlated_bits) <= set(plan.partitions[0])
    assert (radii[:, 0] == -1).all() and (radii.sum(axis=1) == 4 - 3 + 1).all()


def test_uses_fewer_partitions_when_false_positives_cost_more_than_probes():
    fingerprint_counts = (1, 10**6, 10**9, 3 * 10**9, 10**11)
    assert [hamming.choose_partition_count(n, 4) for n in fingerprint_counts] == [
        3,
        3,
        3,
        2,
        2,
    ]


def test_min_cost_allocation_matches_brute_force():
    costs = list(np.random.default_rng(0).random((3, 50, 6)))
    for row, allocation in enumerate(hamming.find_min_cost_allocation(costs).tolist()):
        candidates = [units for units in product(range(6), repeat=3) if sum(units) == 5]
        expected = min(
            candidates, key=lambda units: sum(c[row, n] for c, n in zip(costs, units))
        )
        assert tuple(allocation) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2)
    rows = [
        (5, text),
        (3, text.upper().replace("É", "é") + " more"),
        (None, text),
        (7, other_text),
    ]
    rows += [
        (7, other_text),
        (None, generate_text(3)),
        (None, generate_text(4)),
        (8, None),
        (9, " "),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (7,),
        (8,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
