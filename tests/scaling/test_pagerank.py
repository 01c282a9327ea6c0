import pytest

from playmart.operators.pagerank import pagerank
from tests.support import make_df


def test_isolated_cycle_does_not_cause_extra_full_graph_iterations(spark, writes):
    ring = [(n, (n + 1) % 60, 5) for n in range(60)]
    isolated_cycle = [(70, 71, 1), (71, 70, 9)]
    edges_df = make_df(
        spark, ring + isolated_cycle, "source int, target int, weight bigint"
    )
    ranks = pagerank(edges_df.select("source"), edges_df).collect()
    assert [row.score for row in ranks] == pytest.approx([1 / 62] * 62, rel=1e-6)
    assert sum("before" in write.columns and write.rows == 62 for write in writes) == 2
