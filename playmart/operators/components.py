"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup
from playmart.sources.storage import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting those root nodes.

    ``edges`` has two columns. The number of passes is logarithmic in the path length. High-degree
    nodes are reduced by a map-side minimum, so their neighbors are never collected in one task.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("child"),
        F.least(*endpoint_cols).alias("parent"),
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.keep(links.filter("child <> parent").distinct())
        while not _is_star_forest(links):
            links = scratch.keep(
                _merge_parents(scratch.keep(_skip_to_grandparents(links)))
            )
        return materialize(links.toDF("node", "component"))


def _min_parents(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(F.col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _skip_to_grandparents(links: DataFrame) -> DataFrame:
    return (
        lookup(links, _min_parents(links, "parent"), ["parent"], "left")
        .selectExpr("child", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _merge_parents(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    return (
        lookup(links, _min_parents(links, "child"), ["child"])
        .selectExpr("if(parent = least, child, parent) AS child", "least AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one link."""
    return (
        links.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
