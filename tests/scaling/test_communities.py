import random

import pytest

from playmart.operators import communities
from tests.support import make_df, collect_sorted_rows


def members(spark, groups):
    pairs = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    return make_df(spark, pairs, "group int, item int")


def test_pass_does_not_materialize_one_row_per_proposal(spark, writes):
    cliques_df = members(spark, [range(20 * n, 20 * n + 12) for n in range(5)])
    assert (
        communities.communities(cliques_df).select("community").distinct().count() == 5
    )
    assert max(write.rows for write in writes) == 5 * 12


def test_large_group_and_hub_handling_preserves_candidate_moves(spark, monkeypatch):
    rng = random.Random(3)
    groups = [[0, *rng.sample(range(1, 60), rng.randrange(1, 30))] for _ in range(40)]
    original_options = communities._CommunitySearch._options
    results = []

    def spy_options(*args):
        options_df, quality = original_options(*args)
        results.append(
            (collect_sorted_rows(options_df.drop("inside")), pytest.approx(quality))
        )
        return options_df, quality

    monkeypatch.setattr(communities._CommunitySearch, "_options", spy_options)
    for size_threshold in (1000, 3):
        monkeypatch.setattr(communities, "_GATHERED_SIZE", size_threshold)
        with pytest.raises(communities.ConvergenceError):
            communities.communities(members(spark, groups), max_passes=2)
    assert results[:2] == [(rows, quality.expected) for rows, quality in results[2:]]
