"""A quality classifier trained on trusted and unlabelled texts (positive-unlabelled learning)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import encoded_texts, slice_text_batches
from playmart.llm.corpus import doc_id, text_or_empty
from playmart.llm.positive_unlabelled import (
    estimate_prior,
    fit_non_negative,
    fit_ranker,
)
from playmart.llm.text_features import N_FEATURES, text_features

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``features``, with the positive class prior used to fit it."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    prior: float = 0.5

    def score(self) -> Column:
        terms = (weight * F.col("features")[i] for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def featurize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each row, computed only from that row's full text."""

    def featurize_batches(batches):
        for batch in slice_text_batches(batches):
            # The square root stabilizes the variance across small and large ratios.
            sqrt_ratios = np.sqrt(
                [text_features(text) for text in encoded_texts(batch)]
            )
            features = pa.array(list(sqrt_ratios), pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(featurize_batches, "doc_id bigint, features array<double>")


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Fit a model on materialized features, assuming trusted texts are representative of good ones.

    Weights are fitted on a hash-based sample of up to ``max_training_rows`` from each input. The
    class prior is estimated from all rows. If either input is empty, the default model is returned,
    which scores every row 0.5.
    """
    samples = [_sample_by_hash(df, max_training_rows) for df in (trusted, unlabelled)]
    if not all(map(len, samples)):
        return QualityModel()
    trusted_mean = samples[0].mean(axis=0)
    samples = [np.c_[np.ones(len(sample)), sample - trusted_mean] for sample in samples]

    def build_model(weights: np.ndarray, prior: float) -> QualityModel:
        intercept = float(weights[0] - weights[1:] @ trusted_mean)
        return QualityModel(intercept, tuple(weights[1:].tolist()), prior)

    ranker = build_model(fit_ranker(*samples), 0.5)
    prior = estimate_prior(
        _score_histogram(trusted, ranker), _score_histogram(unlabelled, ranker)
    )
    return build_model(fit_non_negative(*samples, prior), prior)


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` label, without a shuffle.

    Null text is scored as empty text, whose features are all zero. Every row is scored regardless
    of its id, and identical texts get the same score.
    """
    scored = features.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_by_hash(df: DataFrame, size: int) -> np.ndarray:
    """Collect the features of up to ``size`` rows with the smallest hashes.

    Filtering first keeps every task from sending its own top ``size`` rows to the driver.
    """
    normalized_hash = F.xxhash64("doc_id", "features") / 2.0**64 + 0.5
    candidates = df.filter(
        normalized_hash <= (size + 5 * size**0.5) / max(df.count(), 1)
    )
    sampled_rows = candidates.orderBy(normalized_hash).select("features").take(size)
    return np.array([row.features for row in sampled_rows]).reshape(-1, N_FEATURES)


def _score_histogram(df: DataFrame, ranker: QualityModel) -> np.ndarray:
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_index, count in (
        df.groupBy(F.floor(ranker.score() * _SCORE_BINS)).count().collect()
    ):
        counts[bin_index] = count
    return counts
