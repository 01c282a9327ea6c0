"""Test graph and similarity operators against brute-force results and known graph structures."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart import sql_specs
from playmart.operators.communities import ConvergenceError, communities
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import (
    find_top_similar_items,
    find_frequent_pairs,
    find_frequent_itemsets,
    salted_group_join,
)
from playmart.operators.pagerank import pagerank
from playmart.operators.similar_sets import find_similar_sets
from playmart.operators.top_products import top_k_dot_products
from playmart.plans.affinity import queries
from tests.support import make_df, collect_sorted_rows, sql_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_memberships_df(spark, groups):
    pairs = [
        (group_id, item) for group_id, group in enumerate(groups) for item in set(group)
    ]
    return make_df(spark, pairs, "group int, item int")


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    groups = [rng.choices(range(14), k=rng.randrange(1, 9)) for _ in range(120)]
    groups += [range(20), range(20), range(3, 23)]
    counts = Counter(
        s for g in groups for n in (2, 3, 4) for s in combinations(sorted(set(g)), n)
    )
    actual = find_frequent_itemsets(
        make_memberships_df(spark, groups), min_shared=3, max_size=4
    ).collect()
    assert sorted((tuple(items), support) for items, support in actual) == sorted(
        (items, support) for items, support in counts.items() if support >= 3
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_group(cluster_spark):
    groups = [range(200_000), [1, 2, 3], [2, 3], [3, -1]]
    actual = find_frequent_pairs(
        make_memberships_df(cluster_spark, groups), 2
    ).collect()
    assert {(r.item, r.partner, r.shared) for r in actual} == {
        (1, 2, 2),
        (1, 3, 2),
        (2, 3, 3),
    }


def test_top_similar_items_avoid_pair_explosion_for_two_large_groups(spark):
    groups = [range(60_000), range(60_000), [7, 9]]
    actual_df = find_top_similar_items(
        make_memberships_df(spark, groups), places=2, min_shared=2
    )
    assert sorted(
        actual_df.filter("item IN (0, 7)").select("item", "place", "partner").collect()
    ) == [
        (0, 1, 1),
        (0, 2, 2),
        (7, 1, 9),
        (7, 2, 0),
    ]


def test_large_group_handling_preserves_counts_and_rankings(spark):
    rng = random.Random(11)
    groups = [set(rng.sample(range(150), rng.randrange(60, 120))) for _ in range(10)]
    groups += [set(rng.sample(range(170), rng.randrange(1, 7))) for _ in range(150)]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    candidates = defaultdict(list)
    for (item, partner), n in pair_counts.items():
        if n >= 2:
            candidates[item].append(
                (-n / (item_counts[item] + item_counts[partner] - n), partner, n)
            )
    memberships_df = make_memberships_df(spark, groups)
    assert sorted(
        find_top_similar_items(memberships_df, 3, 2, giant_size=50).collect()
    ) == sorted(
        (item, partner, n, -neg_similarity, rank)
        for item, partners in candidates.items()
        for rank, (neg_similarity, partner, n) in enumerate(
            sorted(partners)[:3], start=1
        )
    )
    pairs = find_frequent_pairs(memberships_df, 5, giant_size=50).collect()
    assert sorted((*sorted(row[:2]), row.shared) for row in pairs) == sorted(
        (a, b, n) for (a, b), n in pair_counts.items() if a < b and n >= 5
    )


def test_long_session_pairs_are_distributed_across_partitions_and_counted_exactly(
    spark,
):
    # Adjacent sessions share ten artists.
    memberships_df = make_memberships_df(
        spark, [range(1990 * n, 1990 * n + 2000) for n in range(20)]
    )
    sizes_df = memberships_df.groupBy("group").agg(F.count("*").alias("size"))
    pairs_df = salted_group_join(
        memberships_df, memberships_df.toDF("group", "partner"), sizes_df
    )
    partition_counts = (
        pairs_df.groupBy("group", F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 20 * 2000**2
    assert max(row["count"] for row in partition_counts) < 2000**2 / 2
    overlaps = [range(1990 * n, 1990 * n + 10) for n in range(1, 20)]
    assert collect_sorted_rows(
        find_top_similar_items(memberships_df, 9, 2), "item", "partner", "shared"
    ) == [(*pair, 2) for overlap in overlaps for pair in permutations(overlap, 2)]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (5000, 5000),
    ]
    actual = dict(connected_components(make_df(spark, edges, "a int, b int")).collect())
    star_labels = dict.fromkeys([*range(1001, 1300), 2000], 1000)
    assert actual == dict.fromkeys(range(1, 300), 0) | star_labels


def exact_pagerank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes)))


def test_pagerank_handles_hubs_cycles_and_dangling_and_isolated_nodes(spark):
    edges = [(0, n, n) for n in range(1, 60)] + [(n, 0, 1) for n in range(1, 20)]
    edges += [(5, 70, 2), (70, 71, 1), (71, 70, 1)]
    nodes = [*range(60), 70, 71, 99]
    ranked_df = pagerank(
        make_df(spark, [(99,)], "node int"),
        make_df(spark, edges, "source int, target int, weight bigint"),
    )
    scores = {row.node: row.score for row in ranked_df.collect()}
    assert scores == pytest.approx(exact_pagerank(nodes, edges), rel=1e-6)


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_flow_rank_matches_pagerank_of_artist_transitions(spark, datasets, dataset):
    transitions = sql_rows(sql_specs.load_statement("artist_steps"), datasets[dataset])
    edges = [row for row in transitions if row[1] not in (None, row[0])]
    ranked = queries.artist_flow_rank(spark, datasets[dataset]).collect()
    expected = exact_pagerank(sorted({row[0] for row in transitions}), edges)
    assert {row.artist: row.score for row in ranked} == pytest.approx(
        expected, rel=1e-6
    )
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    assert all(
        row[1:3] == (in_weights[row.artist], out_weights[row.artist]) for row in ranked
    )


def test_planted_communities_are_recovered_despite_globally_popular_item(spark):
    rng, popular_item = random.Random(7), -1
    groups = [[1000], [1001, 1002]]
    for _ in range(1500):
        genre = rng.randrange(5)
        genre_items = rng.choices(range(genre * 60, genre * 60 + 60), k=6)
        groups.append(
            [*genre_items, rng.randrange(300), *[popular_item] * rng.randrange(2)]
        )
    actual = {
        row.item: row.community
        for row in communities(make_memberships_df(spark, groups)).collect()
    }
    genre_labels = [
        {actual[item] for item in range(start, start + 60)}
        for start in range(0, 300, 60)
    ]
    assert (
        all(len(labels) == 1 for labels in genre_labels)
        and len(set.union(*genre_labels)) == 5
    )
    assert 1000 not in actual


def test_each_disjoint_clique_forms_a_community(spark):
    cliques = [range(100 * n, 100 * n + 2 + n % 40) for n in range(500)]
    actual = {
        row.item: row
        for row in communities(make_memberships_df(spark, cliques)).collect()
    }
    clique_labels = [{actual[item].community for item in clique} for clique in cliques]
    assert (
        all(len(labels) == 1 for labels in clique_labels)
        and len(set.union(*clique_labels)) == 500
    )
    assert all(row.affinity == pytest.approx(1) for row in actual.values())


def test_community_detection_raises_if_not_converged_within_max_passes(spark):
    with pytest.raises(ConvergenceError):
        communities(
            make_memberships_df(spark, [[n, n + 1] for n in range(200)]), max_passes=2
        )


def test_artist_communities_are_disjoint_and_have_high_affinity(spark, datasets):
    artists = queries.artist_communities(spark, datasets["medium"]).collect()
    members = defaultdict(list)
    for artist in artists:
        if artist.community_id:
            members[artist.community_id].append(artist)
    assert len({artist.artist_id for artist in artists}) == len(artists)
    assert 5 <= len(members) <= 30
    for community_id, group in members.items():
        assert min(artist.artist_id for artist in group) == community_id
        assert {artist.community_size for artist in group} == {len(group)}
        random_baseline = len(group) / sum(map(len, members.values()))
        assert np.mean([artist.affinity for artist in group]) > 2 * random_baseline


def test_similar_sets_have_exact_scores_and_include_all_identical_pairs(cluster_spark):
    rng = random.Random(8)
    sets = [set(range(12))] * 20 + [{1, 2}] * 2
    sets += [{0, *rng.sample(range(base, base + 20), 15)} for base in [0, 50, 100] * 15]
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= 10 and 2 * len(x & y) >= len(x | y)
    }
    memberships_df = make_memberships_df(cluster_spark, sets).toDF("owner", "element")
    actual = find_similar_sets(memberships_df, 0.5, 10).collect()
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_approx_similar_listeners_has_high_recall(spark, datasets):
    expected = set(
        sql_rows(sql_specs.load_statement("similar_listeners"), datasets["medium"])
    )
    actual = set(queries.approx_similar_listeners(spark, datasets["medium"]).collect())
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0


def test_top_k_dot_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    users, songs = (rng.random((n, 6)) * (rng.random((n, 6)) < 0.7) for n in (60, 1500))
    users = users.astype(np.float32)
    songs = songs.astype(np.float32)
    users[0] = 0
    scores = users.astype(float) @ songs.astype(float).T
    played_counts = [0, 1497, *range(10, 300, 5)]
    played = [
        (user, s)
        for user, n in enumerate(played_counts)
        for s in np.argsort(-scores[user])[:n]
    ]
    actual = top_k_dot_products(
        spark.createDataFrame(
            enumerate(users.tolist()), "row int, vector array<float>"
        ),
        spark.createDataFrame(
            enumerate(songs.tolist()), "column int, vector array<float>"
        ),
        make_df(spark, played, "row int, column int"),
        dimensions=6,
        places=10,
    ).collect()
    scores[tuple(zip(*played))] = -1
    for user, row in enumerate(scores):
        ranked = sorted((r.place, r.column) for r in actual if r.row == user)
        assert [row[song] for _, song in ranked] == sorted(row[row >= 0], reverse=True)[
            :10
        ]


@pytest.mark.parametrize(
    "query",
    [
        queries.artist_flow_rank,
        queries.artist_communities,
        queries.approx_similar_listeners,
    ],
)
def test_empty_log_returns_no_rows(spark, datasets, query):
    assert query(spark, datasets["empty"]).collect() == []
