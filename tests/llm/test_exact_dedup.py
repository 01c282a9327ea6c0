import pytest

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.exact_dedup import DigestIndex, aggregate_digests, text_digests
from playmart.sql_specs import load_statement
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    run_sql_on_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_files, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

DUPLICATE_GROUPS_SQL = load_statement("exact_duplicate_groups")


def test_query_matches_reference_sql(cluster_spark, datasets):
    expected = run_sql_on_documents(
        DUPLICATE_GROUPS_SQL, read_table(cluster_spark, datasets["medium"])
    )
    actual = queries.exact_duplicate_groups(cluster_spark, datasets["medium"])
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("commits", [1, 3])
def test_edge_cases_match_reference_sql(cluster_spark, commits):
    text_variants = ["a b", "a\t\r\n b", "a\vb", " a b", "a b", "A b"]
    rows = make_edge_case_rows() + [
        (20 - i, text, None) for i, text in enumerate(text_variants)
    ]
    docs = with_clashing_columns(documents(cluster_spark, rows))
    actual = DigestIndex.scratch(cluster_spark).add(docs, commits)
    assert_same_rows(actual.collect(), run_sql_on_documents(DUPLICATE_GROUPS_SQL, docs))


def test_reopened_index_deduplicates_across_batches_and_is_append_only(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        documents(spark, [(10, "old"), (11, "old")])
    )
    files_before = data_files(str(tmp_path))
    reopened = DigestIndex(spark.newSession(), str(tmp_path), buckets=9)
    batch_df = documents(spark, [(1, "old"), (3, "new"), (2, "new")])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    for _ in range(2):
        assert (
            collect_sorted_rows(reopened.add(batch_df).drop("text_sha256")) == expected
        )
        assert spark.read.parquet(reopened.folder).count() == 2
    assert reopened.buckets == 4 and files_before < data_files(str(tmp_path))


def test_sort_merge_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, [str(n) for n in range(99)]))
    entries = aggregate_digests(text_digests(documents(spark, ["1", "x"])))
    with index.table() as table:
        plan = get_physical_plan(index.unseen(entries, table))
    index_side = plan[plan.rindex("+- Sort") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in index_side and "Exchange" not in index_side
    assert len(files := data_files(index.folder)) == 4
    for path, _ in files:
        digests = [bytes(row.digest) for row in spark.read.parquet(str(path)).collect()]
        assert digests == sorted(digests)


@pytest.mark.parametrize("buckets", [3, 4])
def test_compaction_preserves_entries_and_writes_one_file_per_bucket(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=4)
    index.add(documents(spark, [str(n) for n in range(99)]), commits=3)
    compacted = index.compacted(f"{tmp_path}/new", buckets)
    assert (len(data_files(index.folder)), len(data_files(compacted.folder))) == (
        12,
        buckets,
    )
    assert collect_sorted_rows(
        spark.read.parquet(compacted.folder)
    ) == collect_sorted_rows(spark.read.parquet(index.folder))


def test_keeps_one_row_per_text_and_preserves_columns(cluster_spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "y"),
        (1, "a  b", "x"),
        *[(None, "c", None)] * 2,
    ]
    rows += [
        (None, "d", "x"),
        (2, "d", "y"),
        (3, None, "x"),
        (4, "", "x"),
        (4, "e", "x"),
    ]
    docs = with_clashing_columns(documents(cluster_spark, rows))
    deduplicated = DigestIndex.scratch(cluster_spark).new_documents(docs)
    assert deduplicated.dtypes == docs.dtypes and deduplicated.exceptAll(docs).isEmpty()
    actual = collect_sorted_rows(deduplicated.selectExpr("doc_id", "left(text, 1)"))
    assert sorted(actual, key=str) == [
        (1, "a"),
        (2, "d"),
        (3, None),
        (4, "e"),
        (None, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert DigestIndex.scratch(spark).add(documents(spark, []), commits=2).count() == 0
