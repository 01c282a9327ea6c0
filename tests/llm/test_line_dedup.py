import random
from collections import defaultdict

import pytest

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from playmart.sql_specs import load_statement
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    run_sql_on_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

BANNER = "This made-up banner has forty characters"


def reference_line_dedup(rows, min_chars=40, min_docs=5):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(ids) >= min_docs
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def deduplicate_lines(docs, **kwargs):
    return apply_bitmaps(docs, build_keep_bitmaps(docs, **kwargs)).collect()


def test_query_matches_reference_sql(spark, datasets):
    expected = run_sql_on_documents(
        load_statement("shared_line_removal"), read_table(spark, datasets["medium"])
    )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.shared_line_removal(spark, datasets["medium"]).collect(), expected
    )


def test_bitmaps_list_retained_runs_for_documents_with_removed_lines(spark):
    texts = [
        f"a\nb\n{BANNER}\n\t{BANNER.upper()} \r\nc",
        BANNER,
        f"{BANNER}\nd",
        f"e\n{BANNER}",
    ]
    bitmaps = build_keep_bitmaps(documents(spark, [*texts, f"{BANNER}\n{BANNER}"]))
    runs = {
        row.doc.doc_id: [tuple(run) for run in row.keep] for row in bitmaps.collect()
    }
    assert runs == {0: [(0, 2), (4, 1)], 1: [], 2: [(1, 1)], 3: [(0, 1)]}


def test_length_counts_code_points_and_frequency_counts_documents(spark):
    rows = [(n, "é" * 39) for n in range(9)] + [(n, "é" * 40) for n in range(10, 14)]
    rows += [(13, "é" * 40), (14, "É" * 40), (20, f"{BANNER}\n" * 9)]
    assert collect_sorted_rows(build_keep_bitmaps(documents(spark, rows))) == []


@pytest.mark.parametrize("batch_rows", [1, 3, 7, 10_000])
def test_deduplicates_across_arrow_batches_and_partitions(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(batch_rows)
    lines = [BANNER] * 40 + [f"{BANNER} {n}" for n in range(80)]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(120)]
    assert_same_rows(
        deduplicate_lines(documents(session, rows)), reference_line_dedup(rows)
    )


def test_edge_cases_match_reference_implementation(cluster_spark):
    rows = make_edge_case_rows() + [
        (n, f"x\n{BANNER}", None) for n in (None, 30, 30, 31, 32, 33)
    ]
    docs = with_clashing_columns(documents(cluster_spark, rows))
    assert_same_rows(deduplicate_lines(docs), reference_line_dedup(rows))


def test_handles_empty_input_and_null_text(spark):
    assert deduplicate_lines(documents(spark, [])) == []
    assert_same_rows(deduplicate_lines(documents(spark, [None])), [(0, "", 1, 0)])
