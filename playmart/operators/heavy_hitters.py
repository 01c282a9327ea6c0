"""Find the most frequent rows in a single pass, shuffling only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import get_parallelism


def heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return the distinct rows that each account for at least ``min_share`` of the input.

    Adds each row's estimated ``count`` and the ``total`` row count. Spark's frequent-items sketch
    overcounts by less than 3 / ``max_tracked`` of the total, here a quarter of ``min_share``. There
    are thus no false negatives, and no row below three quarters of ``min_share`` is reported.
    Per-partition sketches are merged in two stages so that no single task receives them all.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    num_merge_buckets = math.isqrt(get_parallelism(df.sparkSession)) + 1
    return (
        df.select(
            F.to_json(F.struct("*")).alias("item"),
            (F.spark_partition_id() % num_merge_buckets).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .filter(F.col("count") / F.col("total") >= min_share)
        .select(F.from_json("item", df.schema).alias("row"), "count", "total")
        .select("row.*", "count", "total")
    )
