"""Weighted PageRank by power iteration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import total
from playmart.operators.frames import (
    cached,
    fits_broadcast,
    create_literal_df,
    get_parallelism,
    union_all,
)
from playmart.operators.joins import lookup, salted_lookup
from playmart.sources.storage import ScratchSpace, materialize

_STEPS_PER_CHECK = 6
_MAX_CHECKS = 100
_RELATIVE_CHANGE = "abs(score - before) / score"

# When at most this fraction of nodes is unconverged, iterate on them alone, with one virtual node
# representing the rest of the graph.
_UNCONVERGED_FRACTION = 0.05
_VIRTUAL_NODE_ID = -1


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each ``node`` with its ``in_weight``, ``out_weight`` and ``score``. Scores sum to 1.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; ``nodes`` may add isolated
    nodes. Dangling nodes teleport uniformly to all nodes. Iteration stops when no score's relative
    change in one step exceeds ``tolerance``.

    Larger graphs are more likely to contain a nearly closed cycle, which takes four times as many
    iterations to converge. Once only a few nodes remain unconverged, those extra iterations run
    on their links only.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        nodes = scratch.keep(_index_nodes(nodes, edges))
        scores = nodes.selectExpr(
            "id", "lanes", "in_weight + 1D AS score", "0D AS before"
        )
        materialized_links = scratch.keep(_build_salted_links(nodes, edges))
        with _broadcast_or_cache(materialized_links) as links:
            for _ in range(_MAX_CHECKS):
                node_count, total_mass, dangling_mass, unconverged_count = (
                    scores.selectExpr(
                        "count(*)",
                        "sum(score)",
                        "sum(if(lanes = 0, score, 0))",
                        f"count_if({_RELATIVE_CHANGE} > {tolerance!r}D)",
                    ).first()
                )
                if unconverged_count == 0:
                    normalized = scores.select(
                        "id", (F.col("score") / F.lit(total_mass)).alias("score")
                    )
                    return materialize(nodes.join(normalized, "id").drop("id", "lanes"))
                # The teleport term only scales the fixed point, so it can be held constant for
                # several iterations, avoiding a global aggregation in each one.
                teleport = (
                    (1 - damping) * total_mass + damping * dangling_mass
                ) / node_count
                if unconverged_count <= _UNCONVERGED_FRACTION * node_count:
                    scores = _iterate_unconverged(
                        scores,
                        materialized_links,
                        damping,
                        teleport,
                        tolerance,
                        scratch,
                    )
                scores = scratch.keep(_run_iterations(scores, links, damping, teleport))
    raise RuntimeError("PageRank did not converge")


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a numeric id, its weight totals and a salt bucket count (``lanes``).

    High-degree nodes get enough buckets that each holds at most one task's share of the edges.
    """
    edges_per_bucket = edges.count() // (4 * get_parallelism(edges.sparkSession)) + 1
    endpoints = edges.selectExpr(
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, out, in)"
    )
    return (
        union_all([endpoints, nodes.toDF("node")])
        .groupBy("node")
        .agg(
            total("in").alias("in_weight"),
            total("out").alias("out_weight"),
            F.ceil(F.count("out") / edges_per_bucket).alias("lanes"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_salted_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edges to node ids, adding a salt (``lane``) and a source-normalized weight (``share``).

    Every node also gets a zero-weight self-loop, so that an iteration retains nodes with no
    incoming edges. Only these self-loops have a non-null ``own_lanes``.
    """
    sources = nodes.selectExpr("node AS source", "id", "lanes", "out_weight")
    targets = nodes.selectExpr("node AS target", "id AS to")
    links = salted_lookup(edges, sources, ["source"])
    links = salted_lookup(links, targets, ["target"], like=edges).selectExpr(
        "id", "pmod(xxhash64(to), lanes) AS lane", "to", "weight / out_weight AS share"
    )
    return union_all([links, _self_loops(nodes)])


def _self_loops(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "id", "0L AS lane", "id AS to", "0D AS share", "lanes AS own_lanes"
    )


@contextmanager
def _broadcast_or_cache(links: DataFrame) -> Iterator[DataFrame]:
    """Prepare links for repeated joins: broadcast if small, otherwise repartition and cache."""
    if fits_broadcast(links):
        yield F.broadcast(links)
    else:
        with cached(
            links.repartition("id", "lane").sortWithinPartitions("id", "lane")
        ) as cached_links:
            yield cached_links


def _iterate_unconverged(
    scores: DataFrame,
    links: DataFrame,
    damping: float,
    teleport: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Iterate on unconverged nodes only and return all scores (Kamvar et al., 2004).

    Contributions from converged nodes are held constant as links from a virtual node. That node
    has no incoming edges, so its score stays at ``teleport``.
    """
    is_unconverged = F.expr(_RELATIVE_CHANGE) > tolerance
    unconverged = scratch.keep(scores.filter(is_unconverged))
    in_links = scratch.keep(
        lookup(links, unconverged.selectExpr("id AS to"), ["to"], "semi")
    )
    in_links = lookup(in_links, scores.withColumn("is_slow", is_unconverged), ["id"])
    virtual_links = (
        in_links.filter("NOT is_slow")
        .groupBy("to")
        .agg((F.expr("sum(score * share)") / teleport).alias("share"))
        .withColumns({"id": F.lit(_VIRTUAL_NODE_ID), "lane": F.lit(0)})
    )
    virtual_node = create_literal_df(
        scores.sparkSession,
        [{"id": _VIRTUAL_NODE_ID, "lanes": 1, "score": teleport}],
        "id bigint, lanes bigint, score double",
    )
    subgraph = union_all(
        [
            in_links.filter("is_slow").select(links.columns),
            virtual_links,
            _self_loops(virtual_node),
        ]
    )
    unconverged = union_all([unconverged, virtual_node])
    with _broadcast_or_cache(scratch.keep(subgraph)) as subgraph:
        for _ in range(_MAX_CHECKS):
            unconverged = scratch.keep(
                _run_iterations(unconverged, subgraph, damping, teleport)
            )
            if unconverged.filter(is_unconverged).isEmpty():
                break
    return scores.filter(~is_unconverged).unionByName(
        unconverged.filter(F.col("id") != _VIRTUAL_NODE_ID)
    )


def _run_iterations(
    scores: DataFrame, links: DataFrame, damping: float, teleport: float
) -> DataFrame:
    for _ in range(_STEPS_PER_CHECK):
        scores = _propagate_scores(scores, links, damping, teleport)
    return scores


def _propagate_scores(
    scores: DataFrame, links: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one power iteration. Only the scores are shuffled, not the links."""
    salt_sql = "explode(sequence(0, greatest(lanes - 1, 0))) AS lane"
    return (
        links.join(scores.selectExpr("id", "score", salt_sql), ["id", "lane"])
        .groupBy(F.col("to").alias("id"))
        .agg(
            F.expr("max(own_lanes) AS lanes"),
            F.expr(f"{teleport!r}D + {damping!r}D * sum(score * share) AS score"),
            F.expr("max(if(own_lanes IS NULL, NULL, score)) AS before"),
        )
    )
