from collections import Counter

import pytest

import corpus_pipeline
from playmart.llm import queries, unigram
from playmart.llm.corpus import resolve_tokenizer_path
from playmart.sources.storage import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, generate_text(n, 3000), "ab"[n % 2]) for n in range(12)]
    # Add a corrupted document, a too-short document, an exact duplicate and a near-duplicate.
    rows += [(20, generate_text(20).replace(" ", "#$% "), "a"), (21, "Too short.", "b")]
    rows += [
        (22, rows[1][1].replace(" ", "  "), "b"),
        (23, rows[3][1] + " Postscript.", "b"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    model = unigram.load_model(resolve_tokenizer_path(queries.PIECE_MODEL))
    words_per_source = Counter()
    for doc_id, text in unigram.decode(encoded, model).collect():
        assert doc_id < 12 and text in rows[doc_id][1]
        words_per_source[rows[doc_id][2]] += len(words(text))
    assert words_per_source == {"a": 12_000, "b": 24_000}


@pytest.mark.parametrize(
    "name, n_rows",
    [("quality_rules", 7), ("exact_dedup", 12), ("simhash_near_dedup", 10)]
    + [("source_mixing", None), ("sentencepiece_encoding", 15)],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, n_rows):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    docs = materialize(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars", "map(1, 2) AS m")
    )
    result = materialize(STAGES[name](spark, docs, ""))
    assert n_rows in (None, result.count())
    if name == "sentencepiece_encoding":
        assert result.filter("NOT round_trip").isEmpty()
    else:
        assert result.dtypes == docs.dtypes
        assert result.filter("n_chars <> length(text) OR kept <> 'mine'").isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/tokens"])
    assert spark.read.parquet(f"{tmp_path}/tokens").count() == 0
