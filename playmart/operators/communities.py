"""Louvain community detection (Blondel et al., 2008) for items that share groups.

Each group of n items adds weight 1 / (n - 1) to the edge between every pair of its items, so all
memberships have equal weight. Edges are never materialized: a node's edge weight to a community is
derived from the number of that community's members in each of the node's groups.

Every item starts in a singleton community. Nodes move while modularity improves, then each
community is collapsed into one node and the process repeats. The implementation uses only joins and
aggregations on numeric node IDs, and each pass materializes only one row per node.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import get_parallelism
from playmart.operators.joins import lookup
from playmart.operators.ordered import top_n_per_group
from playmart.sources.storage import ScratchSpace, materialize

# Each group proposes only its most frequent communities, with a new tie-breaker on every pass. This
# keeps the work linear for very large groups. Gains may be found later but are never overestimated.
_PROPOSALS = 16

# Groups with more items than this are never collected into a single task.
_GATHERED_SIZE = 1000


class ConvergenceError(RuntimeError):
    """Raised when modularity has not converged within the maximum number of passes."""


def communities(
    memberships: DataFrame, min_gain: float = 0.002, max_passes: int = 200
) -> DataFrame:
    """Return each ``item`` with its ``community`` and ``affinity`` (intra-community weight share).

    ``memberships`` is a materialized table of distinct (``group``, ``item``) rows. Every item that
    shares a group gets an output row, and each community is labeled with an item. Iteration stops
    when the modularity gain falls below ``min_gain``.
    """
    with ScratchSpace(memberships.sparkSession) as scratch:
        group_sizes = (
            memberships.groupBy("group")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        shared_memberships = scratch.keep(
            lookup(memberships, group_sizes, ["group"]).selectExpr(
                "xxhash64(group) AS group", "size", "item"
            )
        )
        # Node IDs follow item order, so tie-breaking is independent of partitioning.
        node_ids = (
            shared_memberships.groupBy("item")
            .agg(F.count("*").alias("degree"))
            .orderBy("item")
        )
        node_ids = scratch.keep(
            node_ids.withColumn("node", F.monotonically_increasing_id())
        )
        node_groups = lookup(shared_memberships, node_ids, ["item"]).selectExpr(
            "group", "size", "node", "1L AS mass"
        )
        node_groups = scratch.keep(node_groups)
        labels = node_ids.selectExpr("node AS community", "item AS title")
        search = _CommunitySearch(
            scratch, labels, node_groups.count(), min_gain, max_passes
        )
        assignments, gain = search.settle(
            node_groups, node_ids.selectExpr("node", "degree", "node AS community")
        )
        while gain >= min_gain:
            supernode_groups = (
                lookup(node_groups, assignments, ["node"])
                .groupBy("group", "size", F.col("community").alias("node"))
                .agg(F.sum("mass").alias("mass"))
            )
            singletons = assignments.groupBy("community").agg(
                F.sum("degree").alias("degree")
            )
            singletons = singletons.withColumn("node", F.col("community"))
            merged, gain = search.settle(scratch.keep(supernode_groups), singletons)
            merged = merged.selectExpr("node AS part", "community")
            assignments = lookup(
                assignments.withColumnRenamed("community", "part"), merged, ["part"]
            )
            assignments = scratch.keep(assignments.drop("part"))
            if gain >= min_gain:
                assignments, _ = search.settle(node_groups, assignments)
        assigned_memberships = lookup(node_groups, assignments, ["node"])
        affinities = (
            lookup(
                assigned_memberships,
                _community_mass_by_group(assigned_memberships),
                ["group", "community"],
            )
            .groupBy("node", "community")
            .agg(F.expr("avg((present - 1) / (size - 1)) AS affinity"))
        )
        labeled = lookup(affinities.join(node_ids, "node"), labels, ["community"])
        return materialize(labeled.selectExpr("item", "title AS community", "affinity"))


class _CommunitySearch:
    """Runs the local-moving phase of the Louvain method.

    ``node_groups`` holds the ``mass`` of each ``node`` in each ``group``, and the group's ``size``.
    ``assignments`` holds each node's ``community`` and ``degree`` (its total mass).
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        labels: DataFrame,
        total_mass: int,
        min_gain: float,
        max_passes: int,
    ):
        self._scratch = scratch
        self._min_gain = min_gain
        self._max_passes = max_passes
        self._titles = labels
        self._whole = max(total_mass, 1)
        self._passes = count(1)

    def settle(
        self, node_groups: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, float]:
        """Move nodes until convergence and return the assignments and the modularity gain.

        Each pass moves nodes only to larger or only to smaller communities, which prevents two
        nodes from swapping. A pass that lowers modularity overall is discarded. The search stops
        once both directions stall.
        """
        has_large_groups = not node_groups.filter(
            F.col("size") > _GATHERED_SIZE
        ).isEmpty()
        moves, modularity = self._options(node_groups, assignments, has_large_groups)
        initial_modularity = modularity
        to_larger = True
        stalls = 0
        while stalls < 2:
            target = F.col("larger" if to_larger else "smaller")
            gain = 0.0
            if not moves.filter(target.isNotNull()).isEmpty():
                reassigned = moves.withColumn(
                    "community", F.coalesce(target, "community")
                )
                new_moves, new_modularity = self._options(
                    node_groups, reassigned, has_large_groups
                )
                if (gain := new_modularity - modularity) > 0:
                    moves, modularity = new_moves, new_modularity
            if gain >= self._min_gain:
                stalls = 0
            else:
                to_larger, stalls = not to_larger, stalls + 1
        return (
            moves.select("node", "degree", "community"),
            modularity - initial_modularity,
        )

    def _options(
        self, node_groups: DataFrame, assignments: DataFrame, has_large_groups: bool
    ) -> tuple[DataFrame, float]:
        """Return each node's current, best ``larger`` and best ``smaller`` community.

        Also returns the modularity, excluding self-loops, which no move can affect.
        """
        if (pass_no := next(self._passes)) > self._max_passes:
            raise ConvergenceError(
                f"communities still changed after {self._max_passes} passes"
            )
        volumes = (
            assignments.groupBy("community")
            .agg(F.sum("degree").alias("volume"))
            .join(self._titles, "community")
            .select(
                "community", "volume", F.xxhash64("title", F.lit(pass_no)).alias("draw")
            )
        )
        assignments = lookup(
            assignments.select("node", "degree", "community"), volumes, ["community"]
        )
        state = lookup(node_groups, self._scratch.keep(assignments), ["node"])
        is_large_group = F.col("size") > _GATHERED_SIZE
        proposals = _proposals_by_window(state.filter(~is_large_group))
        if has_large_groups:
            proposals = proposals.unionByName(
                _proposals_by_join(state.filter(is_large_group))
            )
        moves = self._scratch.keep(
            _select_best_moves(
                _compute_community_affinities(proposals, self._whole), self._whole
            )
        )
        sums = moves.selectExpr("sum(inside)", "sum(double(degree) * volume)").first()
        internal_weight, sum_squared_volumes = (value or 0 for value in sums)
        return moves, round(
            internal_weight / self._whole - sum_squared_volumes / self._whole**2, 12
        )


def _community_mass_by_group(state: DataFrame, *extra_cols: str) -> DataFrame:
    return state.groupBy("group", "community", *extra_cols).agg(
        F.sum("mass").alias("present")
    )


def _proposal_struct() -> Column:
    return F.expr(
        "struct(community AS toward, volume AS their_volume, present AS their_mass)"
    )


def _proposals_by_window(state: DataFrame) -> DataFrame:
    """Add each membership's in-group community mass (``present``) and its group's proposals."""
    group_window = Window.partitionBy("group")
    is_proposed = F.col("place") <= _PROPOSALS
    # Small groups propose all their communities, so null out the tie-breaker to shrink the shuffle.
    return (
        state.withColumn("draw", F.when(F.col("size") > _PROPOSALS, F.col("draw")))
        .repartition("group")
        .withColumn(
            "present", F.sum("mass").over(Window.partitionBy("group", "community"))
        )
        .withColumn(
            "place",
            F.dense_rank().over(group_window.orderBy(F.desc("present"), "draw")),
        )
        .withColumn(
            "proposed",
            F.collect_set(F.when(is_proposed, _proposal_struct())).over(group_window),
        )
        .drop("place")
    )


def _proposals_by_join(state: DataFrame) -> DataFrame:
    """Like ``_proposals_by_window``, but handles any group size at the cost of extra shuffles."""
    community_mass = _community_mass_by_group(state, "volume", "draw")
    proposals = (
        top_n_per_group(
            community_mass, ["group"], [F.desc("present"), "draw"], _PROPOSALS
        )
        .groupBy("group")
        .agg(F.collect_list(_proposal_struct()).alias("proposed"))
    )
    with_mass = lookup(
        state, community_mass.drop("volume", "draw"), ["group", "community"]
    )
    return lookup(with_mass, proposals, ["group"])


def _compute_community_affinities(proposals: DataFrame, total_mass: int) -> DataFrame:
    """Compute each node's edge weight (``pull``) to its own community and its best candidates.

    The result includes at least the best candidate in each direction. A node's memberships are
    aggregated in one task, which emits only those two and the current community. High-degree nodes
    are salted into buckets, whose partial sums are all emitted and then combined.
    """
    bucket_size = max(
        total_mass // (4 * get_parallelism(proposals.sparkSession)), _GATHERED_SIZE
    )
    with_current = F.when(
        F.array_contains("proposed", _proposal_struct()), F.col("proposed")
    )
    with_current = with_current.otherwise(
        F.array_append("proposed", _proposal_struct())
    )
    target_key = F.struct("their_volume", "toward")
    current_key = F.struct("volume", "community")
    weight_sql = "mass * (their_mass - if(toward = community, mass, 0)) / (size - 1)"
    move_cols = [
        "node",
        "degree",
        "community",
        "volume",
        "toward",
        "their_volume",
        "upward",
    ]
    partial_sums = (
        proposals.withColumn("proposed", with_current)
        .withColumn("lane", F.expr(f"pmod(group, degree div {bucket_size} + 1)"))
        .repartition("node", "lane")
        .select("*", F.inline("proposed"))
        .withColumn(
            "upward", F.when(F.expr("toward <> community"), target_key > current_key)
        )
        .groupBy(*move_cols, "lane")
        .agg(F.expr(f"sum({weight_sql}) AS pull"))
        .withColumn(
            "unfinished", F.when(F.col("degree") >= bucket_size, F.col("toward"))
        )
    )
    order = [_move_sort_key(total_mass).desc(), F.desc("toward")]
    top_candidates = top_n_per_group(
        partial_sums, ["node", "lane", "upward", "unfinished"], order, 1
    )
    return top_candidates.groupBy(*move_cols).agg(F.sum("pull").alias("pull"))


def _move_sort_key(total_mass: int) -> Column:
    """Return a key that sorts a node's moves by gain, rounded so summation order has no effect."""
    return F.expr(f"rint((pull - degree * (their_volume / {total_mass})) * 1e9)")


def _select_best_moves(affinities: DataFrame, total_mass: int) -> DataFrame:
    """Return each node's internal edge weight (``inside``) and best moves (null if no gain)."""
    move = F.struct(
        _move_sort_key(total_mass).alias("worth"), "toward", "pull", "their_volume"
    )

    def get_improving_target(direction: str) -> Column:
        volume_delta = f"({direction}.their_volume - volume + degree) / {total_mass}"
        gain = f"round({direction}.pull - inside - degree * ({volume_delta}), 9)"
        return F.expr(f"if({gain} > 0, {direction}.toward, NULL)")

    return (
        affinities.groupBy("node", "degree", "community", "volume")
        .agg(
            F.expr("max(if(upward IS NULL, pull, NULL)) AS inside"),
            F.max(F.when(F.col("upward"), move)).alias("larger"),
            F.max(F.when(~F.col("upward"), move)).alias("smaller"),
        )
        .withColumns(
            {
                direction: get_improving_target(direction)
                for direction in ("larger", "smaller")
            }
        )
    )
