"""Set similarity join using MinHash LSH candidate generation and exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import get_parallelism
from playmart.operators.joins import lookup
from playmart.sources.storage import materialize

# Assumed similarity of unrelated sets, used to choose the LSH band size.
_BACKGROUND_SIMILARITY = 0.05

# MinHash values per aggregation row; more would exceed whole-stage code generation limits.
_MINHASHES_PER_ROW = 64
_ROWS_PER_TASK = 100_000


def find_similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_shared: int = 1,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Find owner pairs whose sets meet a minimum Jaccard similarity and intersection size.

    ``members`` is a materialized table of distinct (``owner``, ``element``) rows. Returns
    ``owner_a`` < ``owner_b`` with exact ``shared`` and ``similarity`` values. The false negative
    rate is ``miss_rate`` at the threshold and much lower for more similar pairs. Identical sets
    are never missed: they are deduplicated by a 128-bit fingerprint and searched as one set.
    """
    fingerprints = materialize(
        members.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            *(
                F.bit_xor(F.xxhash64(F.lit(n), "element")).alias(f"print_{n}")
                for n in (1, 2)
            ),
        )
        .filter(F.col("size") >= min_shared)
    )
    fingerprint_keys = ["size", "print_1", "print_2"]
    distinct_sets = fingerprints.groupBy(*fingerprint_keys).agg(
        F.min("owner").alias("set")
    )
    hashes = members.selectExpr("owner AS set", "xxhash64(element) AS element")
    elements = lookup(hashes, distinct_sets.select("set", "size"), ["set"])
    candidates = materialize(
        _find_lsh_candidates(elements, fingerprints.count(), min_similarity, miss_rate)
    )

    small_members = members.selectExpr("owner AS small", "element")
    large_members = members.selectExpr("owner AS large", "element")
    similar_pairs = (
        lookup(
            lookup(small_members, candidates, ["small"]),
            large_members,
            ["large", "element"],
            "semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "small", "large", "shared", "shared / (sizes - shared) AS similarity"
        )
        .filter(
            (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
        )
        .union(distinct_sets.select("set", "set", "size", F.lit(1.0)))
    )
    set_owners = lookup(fingerprints, distinct_sets, fingerprint_keys)
    for side in ("small", "large"):
        similar_pairs = lookup(
            set_owners.selectExpr(f"set AS {side}", f"owner AS {side}_owner"),
            similar_pairs,
            [side],
        )
    return similar_pairs.filter(
        "small <> large OR small_owner < large_owner"
    ).selectExpr(
        "least(small_owner, large_owner) AS owner_a",
        "greatest(small_owner, large_owner) AS owner_b",
        "shared",
        "similarity",
    )


def _find_lsh_candidates(
    elements: DataFrame, set_count: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Return set pairs that collide in an LSH band and whose size ratio meets the threshold.

    Band size grows with the number of sets, so each set has about one random collision per band.
    Hashed elements are repartitioned by set first: otherwise every task holding one of a set's
    elements would shuffle hundreds of partial MinHash aggregates for it.
    """
    band_size = max(
        4, math.ceil(math.log(set_count + 1) / -math.log(_BACKGROUND_SIMILARITY))
    )
    collision_prob = min(threshold**band_size, 0.5)
    band_count = math.log(miss_rate) / math.log1p(-collision_prob)
    bands_per_row = _MINHASHES_PER_ROW // band_size
    band_keys = ", ".join(
        f"xxhash64({', '.join(f'min(xxhash64(seed, {band * band_size + n}))' for n in range(band_size))})"
        for band in range(bands_per_row)
    )
    rows_per_set = math.ceil(band_count / bands_per_row)
    partition_count = max(
        get_parallelism(elements.sparkSession),
        set_count * rows_per_set // _ROWS_PER_TASK,
    )
    buckets = materialize(
        elements.repartition(partition_count, "set")
        .selectExpr("*", f"explode(sequence(1, {rows_per_set})) AS row")
        .selectExpr("set", "size", "row", "xxhash64(element, row) AS seed")
        .groupBy("set", "size", "row")
        .agg(F.expr(f"array({band_keys})").alias("bands"))
        .select(F.explode("bands").alias("band"), "size", "set")
        .withColumn("sharers", F.count("*").over(Window.partitionBy("band")))
        .filter("sharers > 1")
        .drop("sharers")
    )
    return (
        lookup(buckets, buckets.toDF("band", "other_size", "other"), ["band"])
        .filter("size < other_size OR (size = other_size AND set < other)")
        .filter(F.col("size") / F.col("other_size") >= threshold)
        .selectExpr("set AS small", "other AS large", "size + other_size AS sizes")
        .distinct()
    )
