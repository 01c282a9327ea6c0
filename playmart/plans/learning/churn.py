"""Predict churn for recently active users."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, epoch_ms, period_index
from playmart.functions.listening import CLOSE_PAGE, is_paid
from playmart.functions.values import present, total
from playmart.sources.storage import materialize

_NUM_TRAINING_CUTOFFS = 5
_DAYS_BETWEEN_CUTOFFS = 14


def predict_churn(
    events: DataFrame, cutoff: date, history_days: int = 56, horizon_days: int = 28
) -> DataFrame:
    """Predict each recently active user's probability of no events in the horizon from ``cutoff``.

    A logistic regression is trained on earlier cutoffs whose horizons end by this one, so no data
    from the cutoff onward leaks into ``churn_probability``. ``churned`` is the observed outcome.
    """
    examples = materialize(_build_examples(events, cutoff, history_days, horizon_days))
    return examples.filter("cut = 0").select(
        "userid",
        "recent_events",
        "churned",
        _fit_churn_model(examples.filter("cut < 0")).alias("churn_probability"),
    )


def _fit_churn_model(training: DataFrame) -> Column:
    """Fit the model and return the churn probability as a column expression over ``features``."""
    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_examples):
        # Fall back to a smoothed base rate when the training data has only one class.
        return F.lit((num_churned + 1) / (num_examples + 2))
    labelled = training.select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(churned) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(labelled)
    terms = (
        f"{weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")


def _build_examples(
    events: DataFrame, cutoff: date, history_days: int, horizon_days: int
) -> DataFrame:
    """Build features and a label per user and ``cut``, an offset in days from ``cutoff``."""
    offsets = [0] + [
        -horizon_days - n * _DAYS_BETWEEN_CUTOFFS for n in range(_NUM_TRAINING_CUTOFFS)
    ]
    origin = epoch_ms(cutoff)
    start = origin + (offsets[-1] - history_days) * DAY_MS
    end = origin + horizon_days * DAY_MS
    age = F.col("age")
    in_history = age > 0
    recency_days = F.min(F.when(in_history, age))
    features = [
        F.log1p(total("events", in_history)),
        recency_days / history_days,
        F.log(recency_days),
        *(
            F.log1p(F.count_if(in_history & (age <= history_days / n)))
            for n in (1, 2, 8)
        ),
        F.try_divide(total("paid", in_history), total("events", in_history)),
        F.signum(total("closures", in_history)),
    ]
    return (
        events.filter(present("userid") & F.col("ts").between(start, end - 1))
        .groupBy("userid", period_index(f"ts - {origin}", DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_paid()).alias("paid"),
            F.count_if(F.col("page") == CLOSE_PAGE).alias("closures"),
        )
        .withColumn("cut", F.explode(F.lit(offsets)))
        .withColumn("age", F.col("cut") - F.col("day"))
        .filter(age.between(1 - horizon_days, history_days))
        .groupBy("userid", "cut")
        .agg(
            total("events", in_history).alias("recent_events"),
            F.bool_and(in_history).alias("churned"),
            F.array(*features).alias("features"),
        )
        .filter("recent_events > 0")
    )
