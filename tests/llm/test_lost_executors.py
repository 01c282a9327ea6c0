"""Verify that operators that shuffle return the same rows despite repeated shuffle output loss."""

import pytest

import corpus_pipeline
from playmart.llm import queries
from tests.support import losing_executors, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

QUERIES = [
    corpus_pipeline.run,
    queries.balanced_shards,
    queries.shared_line_removal,
    queries.exact_duplicate_groups,
]


@pytest.fixture(scope="module")
def undisturbed(spark, datasets):
    """Compute baseline rows for each query, then yield them while simulating executor loss."""
    baseline_rows = {
        query: collect_sorted_rows(query(spark, datasets["sample"]))
        for query in QUERIES
    }
    with losing_executors(spark):
        yield baseline_rows


@pytest.mark.parametrize("query", QUERIES)
def test_results_match_baseline_after_executor_loss(
    cluster_spark, datasets, undisturbed, query
):
    assert (
        collect_sorted_rows(query(cluster_spark, datasets["sample"]))
        == undisturbed[query]
    )
