"""Cluster listeners by play volume, activity, artist diversity and subscription level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, period_index
from playmart.functions.listening import is_paid, is_play
from playmart.functions.values import present
from playmart.sources.storage import materialize

_HABIT_FEATURES = ("ln(plays)", "ln(active_days)", "variety", "paid_share")


def compute_listening_features(events: DataFrame) -> DataFrame:
    """Compute each user's play count, active days, distinct artists per play and paid share."""
    play_count = F.count("*")
    return (
        events.filter(is_play() & present("userid", "ts"))
        .groupBy("userid")
        .agg(
            play_count.alias("plays"),
            F.count_distinct(period_index("ts", DAY_MS)).alias("active_days"),
            (F.count_distinct(F.rtrim("artist")) / play_count).alias("variety"),
            (F.count_if(is_paid()) / play_count).alias("paid_share"),
        )
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each user's listening features and k-means cluster, as ``segment``.

    Fits ``num_runs`` models on standardized features and uses the one with the lowest cost.
    """
    user_features = materialize(compute_listening_features(events))
    feature_stats = user_features.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in _HABIT_FEATURES)
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_HABIT_FEATURES, feature_stats)
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_features:
        return user_features.withColumn("segment", F.lit(0))
    training_df = user_features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = (
        KMeans(
            k=num_segments, maxIter=100, tol=0.005, seed=seed, predictionCol="segment"
        ).fit(training_df)
        for seed in range(num_runs)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_df)
        .drop("features")
    )
