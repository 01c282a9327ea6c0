"""Exact top-k inner product search over non-negative vectors, without scoring all pairs.

Implements the threshold algorithm (Fagin, Lotem and Naor, 2003). Columns are ranked once per
dimension. Each row scans the top of the rankings for its non-zero dimensions, and scans deeper
only while an unseen column could still exceed its k-th best score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import fits_broadcast, get_parallelism, union_all
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import with_running_total
from playmart.sources.storage import ScratchSpace, materialize

# Columns per page, chosen so that a page's exclusion bitmask fits in one bigint.
_PAGE_SIZE = 64
_DEPTH_GROWTH = 4
_CANDIDATES_PER_TASK = 2_000_000


def top_k_dot_products(
    rows: DataFrame,
    columns: DataFrame,
    excluded: DataFrame,
    dimensions: int,
    places: int,
) -> DataFrame:
    """Return the top ``places`` dot products per ``row`` as ``column``, ``score`` and ``place``.

    Both inputs are materialized tables with a ``vector``, and ``excluded`` lists pairs to skip.
    A row gets fewer results only if too few eligible columns remain. Ties at the cutoff are broken
    arbitrarily.
    """
    with ScratchSpace(rows.sparkSession) as scratch:
        rankings = scratch.keep(_rank_columns_by_dimension(columns))
        pending, results, page_count = (
            rows.selectExpr("row", "vector AS liking", "-1D AS bar"),
            [],
            1,
        )
        while True:
            candidates = scratch.keep(
                rankings.filter(F.col("page") < page_count).drop("weight")
            )
            candidates = scratch.keep(
                lookup(columns.select("column", "vector"), candidates, ["column"])
            )
            top_k = scratch.keep(
                _top_columns_per_row(
                    pending, candidates, excluded, dimensions, page_count, places
                )
            )
            unscanned = (
                rankings.filter(F.col("page") >= page_count)
                .groupBy("dimension")
                .max("weight")
            )
            if not (max_weights := sorted(unscanned.collect())):
                return materialize(union_all([*results, top_k]))
            upper_bound = sum(
                F.col("liking")[n].cast("double") * weight for n, weight in max_weights
            )
            kth_scores = top_k.filter(F.col("place") == places).select("row", "score")
            pending = pending.join(kth_scores, "row", "left").withColumn(
                "bar", F.coalesce("score", "bar")
            )
            pending = scratch.keep(
                pending.filter(F.col("bar") < upper_bound).drop("score")
            )
            results.append(lookup(top_k, pending.select("row"), ["row"], "anti"))
            if pending.isEmpty():
                return materialize(union_all(results))
            page_count *= _DEPTH_GROWTH


def _top_columns_per_row(
    rows: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    dimensions: int,
    page_count: int,
    places: int,
) -> DataFrame:
    """Return each row's top-k columns from the first ``page_count`` pages of the rankings.

    Each task prunes its scores before the shuffle, dropping excluded pairs, scores below the row's
    current k-th best (``bar``), and scores outside the task's local top k.
    """
    page_keys = ["dimension", "page"]
    exclusion_masks = (
        lookup(excluded.select("row", "column"), candidates.drop("vector"), ["column"])
        .groupBy("row", *page_keys)
        .agg(F.expr("bit_or(shiftleft(1L, line)) AS barred"))
    )
    probes = (
        rows.selectExpr("*", "posexplode(liking) AS (dimension, share)")
        .filter("share > 0 OR dimension = 0 AND array_max(liking) = 0")
        .withColumn("page", F.expr(f"explode(sequence(0L, {page_count - 1}))"))
        .join(exclusion_masks, ["row", *page_keys], "left")
    )
    if fits_broadcast(candidates):
        partition_count = rows.count() * candidates.count() // _CANDIDATES_PER_TASK
        probes = probes.repartition(
            max(partition_count, get_parallelism(rows.sparkSession)), "row"
        )
    dot_product_sql = " + ".join(
        f"double(liking[{n}]) * vector[{n}]" for n in range(dimensions)
    )
    # A column retrieved through several dimensions gets the same dense rank each time.
    rank = F.dense_rank().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "column")
    )
    return (
        salted_lookup(probes, candidates, page_keys)
        .filter("barred IS NULL OR getbit(barred, line) = 0")
        .withColumn("score", F.expr(dot_product_sql))
        .filter("score >= bar")
        .select("row", "column", "score", rank.alias("place"))
        .filter(F.col("place") <= places)
        .distinct()
    )


def _rank_columns_by_dimension(columns: DataFrame) -> DataFrame:
    """Rank all columns by descending weight in each dimension and split the rankings into pages.

    Weights within two percent are treated as ties and ordered by hash, which distributes the long
    tail of a ranking across many tasks.
    """
    weights = columns.selectExpr("column", "posexplode(vector) AS (dimension, weight)")
    weights = weights.withColumn(
        "slice",
        F.expr("floor(-50 * ln(weight + 1e-9)) * 256 + pmod(hash(column), 256)"),
    )
    ranked = with_running_total(
        weights, "rank", F.lit(1), ["dimension"], ["column"], "slice"
    )
    page_exprs = (
        f"(rank - 1) div {_PAGE_SIZE} AS page",
        f"int((rank - 1) % {_PAGE_SIZE}) AS line",
    )
    return ranked.selectExpr("column", "dimension", "weight", *page_exprs)
