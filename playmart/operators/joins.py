"""Joins that handle key skew.

``lookup`` and ``salted_lookup`` both return the same result as ``rows.join(table, keys, how)``.
They fall back to that plain join when either side is within
``spark.sql.autoBroadcastJoinThreshold``: either the table is broadcast, or there are too few rows
for skew to matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import (
    estimated_bytes,
    fits_broadcast,
    create_literal_df,
    get_parallelism,
)

# Target sample size for estimating key frequencies, and the maximum number of keys to salt.
_PROBE_BYTES = 32 * 2**20
_MAX_HOT_KEYS = 20_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join in a way that always lets adaptive execution split skewed partitions.

    Spark does not split them if either side comes directly from an aggregation on the join keys, or
    if the next operator relies on the join's partitioning. An extra derived key prevents both. Use
    this for rows that are already aggregated or are expensive to compute twice.
    """
    if (joined := _join_if_small(rows, table, keys, how)) is not None:
        return joined
    key_hash = _key_hash(rows, table, keys)
    left, right = (df.withColumn("_key", key_hash) for df in (rows, table))
    # Spark takes its sort prefix from the first key. Structs have none, so put the hash first.
    first_key_is_struct = dict(rows.dtypes).get(keys[0], "").startswith("struct")
    return left.join(
        right, ["_key", *keys] if first_key_is_struct else [*keys, "_key"], how
    ).drop("_key")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join by salting hot keys of ``rows`` proportionally and replicating their ``table`` rows.

    Use this for inputs as large as the event log: above 2,000 shuffle partitions, Spark by default
    records only average block sizes, which can hide even severe skew from adaptive execution. Hot
    keys are detected in an initial pass over the key columns of ``rows``, or of ``like``, a similar
    DataFrame that is cheaper to compute.

    The salt is the input partition ID. Unlike a row hash, it also spreads exact duplicates, and
    unlike a random number, it is stable across task retries.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if (joined := _join_if_small(rows, table, keys, how)) is not None:
        return joined
    key_hash = _key_hash(rows, table, keys)
    matches = table if how in ("inner", "left") else None
    hot_keys = F.broadcast(
        _find_hot_keys(rows if like is None else like, matches, key_hash)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_bucket_counts.select(*df.columns, F.expr(salt_sql).alias("_salt"))

    return (
        add_salt(rows, "spark_partition_id() % coalesce(_ways, 1)")
        .join(
            add_salt(table, "explode(sequence(0, coalesce(_ways, 1) - 1))"),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def unseen(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Null-safe anti-join ``rows`` against a much larger ``history``, preserving duplicates.

    If the hashes of ``rows`` are small enough to broadcast, they pre-filter the history to possible
    matches, so the full history is scanned but not shuffled.
    """
    row_struct = F.struct(*rows.columns).alias("row")
    fingerprint = F.xxhash64(*rows.columns).alias("fingerprint")
    row_fingerprints = rows.select(fingerprint)
    if fits_broadcast(row_fingerprints):
        history = history.select("*", fingerprint).join(
            F.broadcast(row_fingerprints), "fingerprint", "semi"
        )
    existing_rows = history.select(*rows.columns).distinct().select(row_struct)
    return lookup(rows.select(row_struct), existing_rows, ["row"], "anti").select(
        "row.*"
    )


def _join_if_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame | None:
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return rows.join(table, list(keys), how) if fits_broadcast(rows) else None


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to a common type so equal keys hash the same on both sides."""
    common_schema = rows.select(*keys).union(table.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _find_hot_keys(
    rows: DataFrame, matches: DataFrame | None, key_hash: Column
) -> DataFrame:
    """Return the hash and salt bucket count of each key costing over a quarter of a task's load.

    A key's cost is its row count times its count in ``matches``. The sampled estimate affects only
    partitioning; the join itself always processes every row.
    """
    num_buckets = min(4 * get_parallelism(rows.sparkSession), _MAX_HOT_KEYS)
    fraction = min(1.0, max(_PROBE_BYTES / (estimated_bytes(rows) + 1), 1e-4))
    key = key_hash.alias("_key")
    key_sample = rows.select(key, F.lit(True).alias("is_row")).sample(fraction, seed=0)
    if matches is not None:
        key_sample = key_sample.union(matches.select(key, F.lit(False)))
    cost = F.count_if("is_row") * F.greatest(F.count_if(~F.col("is_row")), F.lit(1))
    top_key_costs = dict(
        key_sample.groupBy("_key")
        .agg(cost.alias("work"))
        .filter("work > 0")
        .rollup("_key")
        .agg(F.sum("work").alias("work"))
        .orderBy(F.desc("work"), "_key")
        .take(num_buckets)
    )
    scale = num_buckets / top_key_costs.pop(None, 1)
    hot_keys = (
        {"_key": k, "_ways": math.ceil(n * scale)}
        for k, n in top_key_costs.items()
        if n * scale > 1
    )
    return create_literal_df(rows.sparkSession, hot_keys, "_key bigint, _ways int")
