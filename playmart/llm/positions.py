"""Per-key running totals that scale to arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import get_parallelism


def with_offsets(df: DataFrame, key: str, amount: Column, output_col: str) -> DataFrame:
    """Add the sum of ``amount`` over preceding rows with the same ``key``, which must be non-null.

    Rows are ordered by ``rank``, a 64-bit hash, and then by ``doc``. The leading bits of the rank
    split each key into ordered buckets that are summed in parallel, so the result does not depend
    on the number of buckets. The input is read twice.
    """
    bucket_bits = get_parallelism(df.sparkSession).bit_length()
    bucketed = df.withColumn("lane", F.shiftright("rank", 64 - bucket_bits))

    def sum_preceding(value: Column, keys: list[str], order: list[str]) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    bucket_offsets = (
        bucketed.groupBy(key, "lane")
        .agg(F.sum(amount).alias("total"))
        .select(
            key,
            "lane",
            sum_preceding(F.col("total"), [key], ["lane"]).alias("lane_start"),
        )
    )
    offset = F.col("lane_start") + sum_preceding(amount, [key, "lane"], ["rank", "doc"])
    return bucketed.join(bucket_offsets, [key, "lane"]).select(
        *df.columns, offset.alias(output_col)
    )
