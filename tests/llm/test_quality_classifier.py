import zlib

import numpy as np
import pytest

from playmart.llm import positive_unlabelled as learning
from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.quality_classifier import featurize, fit_quality_model, score_quality
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_held_out_accuracy_is_high_for_both_classes(spark, datasets):
    scores_df = queries.quality_scores(spark, datasets["large"])
    rows = scores_df.join(
        read_table(spark, datasets["large"], "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 10_000
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) > 0.95


def test_scores_ignore_held_out_labels_negative_labels_and_metadata(
    spark, datasets, tmp_path
):
    docs, labels = (
        read_table(spark, datasets["sample"], name) for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    relabel_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, nullif(quality, 0)) AS quality"
    )
    labels.selectExpr("doc_id", relabel_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before_df, after_df = (
        queries.quality_scores(spark, path) for path in (datasets["sample"], tmp_path)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def sample_features(labels):
        return np.c_[
            np.ones(len(labels)),
            rng.normal(3.0 * labels[:, None], size=(len(labels), 2)),
        ]

    labels = rng.random(60_000) < prior
    positives = sample_features(np.ones(20_000))
    unlabelled = sample_features(labels)
    ranker = learning.fit_ranker(positives, unlabelled)
    scores = (
        learning.sigmoid(features @ ranker) for features in (positives, unlabelled)
    )
    estimated_prior = learning.estimate_prior(
        *(np.histogram(s, 1000, (0, 1))[0] for s in scores)
    )
    weights = learning.fit_non_negative(positives, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.02)
    assert np.mean((unlabelled @ weights > 0) == labels) > 0.97


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    positives, unlabelled = np.random.default_rng(0).normal(size=(2, 20, 100))
    weights = learning.fit_non_negative(positives, unlabelled, 0.6)
    losses = [
        np.logaddexp(0, features @ weights).mean()
        for features in (unlabelled, positives)
    ]
    assert losses[0] - 0.6 * losses[1] > -0.05


def test_scores_all_edge_cases_and_treats_null_text_as_empty(spark):
    features_df = featurize(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    trusted_df = featurize(documents(spark, [generate_text(n) for n in range(30)]))
    scores = score_quality(
        features_df, fit_quality_model(trusted_df, features_df, 10)
    ).collect()
    assert sort_rows((row.doc_id,) for row in scores) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1


def test_empty_trusted_set_produces_neutral_scores(spark):
    empty_df = featurize(documents(spark, []))
    unlabelled_df = featurize(documents(spark, ["a"]))
    model = fit_quality_model(empty_df, unlabelled_df)
    assert collect_sorted_rows(score_quality(unlabelled_df, model)) == [(0, 0.5, 0)]
    assert score_quality(empty_df, model).count() == 0
