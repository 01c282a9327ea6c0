import pytest

from playmart.llm import corpus
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("way", ["broadcast", "bloom filter", "shuffle"])
def test_each_exclusion_strategy_removes_exactly_the_listed_documents(
    spark, cluster_spark, monkeypatch, way
):
    if way == "shuffle":
        monkeypatch.setattr(corpus, "_MAX_WORDS", 0)
    rows = make_edge_case_rows() + [(n, str(n), "ab"[n % 2]) for n in range(10, 5000)]
    docs = with_clashing_columns(
        documents(spark if way == "broadcast" else cluster_spark, rows)
    )
    remaining_docs = corpus.exclude_documents(
        docs, docs.filter("source = 'b'").select(corpus.document_key())
    )
    assert collect_sorted_rows(remaining_docs) == collect_sorted_rows(
        docs.filter("source IS DISTINCT FROM 'b'")
    )
