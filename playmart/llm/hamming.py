"""Hamming-distance search using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and give each a radius of at least -1, so that the radii sum to
d - m + 1. Two fingerprints within distance d are then within the radius in at least one partition.
Radii are chosen per fingerprint to minimize the estimated cost: large where its partition key is
rare, small or -1 (no probes) where it is common. Correlated bits share a partition, which confines
skew to that partition and lets the search avoid it by probing the others.

Three partitions need about 45 probes per fingerprint at distance 4, and each probe returns one
false positive per two million fingerprints. Above about two billion fingerprints, the search uses
two partitions instead: about 560 probes, with one false positive per four billion fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import sum_over_batches
from playmart.operators.frames import get_parallelism
from playmart.operators.joins import lookup
from playmart.sources.storage import ScratchSpace

# Candidate counts are estimated from exact histograms over bit fields of this width.
_FIELD_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 64
_CELL_ROWS = 200_000
_TASK_ROWS = 20_000_000
# Minimum number of candidate pairs for a tile to justify a separate blockwise search.
_DENSE_TILE_PAIRS = 20_000
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and the statistics used to estimate candidates per probe.

    ``nearby[partition, field, value, d]`` is the fraction of fingerprints whose field differs from
    the value in exactly d bits.
    """

    partitions: list[list[int]]
    nearby: np.ndarray
    population: int
    max_distance: int

    def radii(self, keys: np.ndarray) -> np.ndarray:
        """Return the radii with the lowest estimated cost for each fingerprint's partition keys."""
        costs = [self._costs(i, keys[:, i]) for i in range(len(self.partitions))]
        return find_min_cost_allocation(costs) - 1

    def postings(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per partition key and a probe for every key within its radius."""
        keys = partition_keys(fingerprints, self.partitions)
        radii = self.radii(keys)
        for partition_id, bits in enumerate(self.partitions):
            entry_keys = keys[:, partition_id] | partition_id << 32
            yield _build_postings_batch(entry_keys, fingerprints, is_probe=False)
            for radius in set(radii[:, partition_id].tolist()) - {-1}:
                masks = _bit_flip_masks(len(bits), radius)
                rows = np.flatnonzero(radii[:, partition_id] == radius)
                for chunk in np.array_split(
                    rows, 1 + len(rows) * len(masks) // _CELL_ROWS
                ):
                    probe_keys = (entry_keys[chunk, None] ^ masks).ravel()
                    yield _build_postings_batch(
                        probe_keys,
                        fingerprints[chunk].repeat(len(masks)),
                        is_probe=True,
                    )

    def _costs(self, partition_id: int, keys: np.ndarray) -> np.ndarray:
        """Estimate the cost of each radius from -1 up, assuming the bit fields are independent."""
        n_distances = self.max_distance + 1
        distance_probs = np.tile(np.eye(1, n_distances), (len(keys), 1))
        for field, table in enumerate(self.nearby[partition_id]):
            field_probs = table[_extract_bit_field(keys, field)]
            terms = (
                distance_probs[:, : d + 1] * field_probs[:, d::-1]
                for d in range(n_distances)
            )
            distance_probs = np.stack([term.sum(axis=1) for term in terms], axis=1)
        n_probes = np.array(
            [comb(len(self.partitions[partition_id]), d) for d in range(n_distances)]
        )
        radius_costs = np.cumsum(
            self.population * distance_probs + _PROBE_COST * n_probes, axis=1
        )
        return np.pad(radius_costs, ((0, 0), (1, 0)))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None,
    scratch: ScratchSpace,
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each near-duplicate cluster.

    The edges form the same connected components as the full set of pairs within ``max_distance``.

    A hot key with over ``tile_size`` entries or probes is split into a grid of tiles, and tiles are
    hashed to cells of bounded size. Each cell returns a spanning forest of its verified pairs, so
    the pairs in a large cluster are never enumerated, and most are not even compared.
    """
    plan = plan_search(fingerprints, max_distance, n_partitions)

    def generate_postings(batches):
        for batch in filter(len, batches):
            yield from plan.postings(batch["fingerprint"].to_numpy())

    def verify_candidates(cell: pa.Table) -> pa.Table:
        return _spanning_forest(cell, max_distance)

    parallelism = get_parallelism(fingerprints.sparkSession)
    n_postings = _estimate_posting_count(plan)
    # Size tasks by their estimated postings, since the output is far larger than the input.
    fingerprints = fingerprints.repartition(
        max(parallelism, n_postings // _TASK_ROWS), "fingerprint"
    )
    postings = fingerprints.mapInArrow(
        generate_postings, "key bigint, fingerprint bigint, is_probe boolean"
    )
    grids = postings.groupBy("key").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_size).alias("height"),
        F.ceil(F.count_if("is_probe") / tile_size).alias("width"),
    )
    hot_keys = scratch.keep(grids.filter("height > 1 OR width > 1"))
    n_cells = max(4 * parallelism, n_postings // _CELL_ROWS)
    return (
        _assign_tiles(postings, hot_keys)
        .groupBy(F.pmod("tile", F.lit(n_cells)))
        .applyInArrow(verify_candidates, "fingerprint bigint, root bigint")
    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None
) -> SearchPlan:
    """Partition the bits and build the field histograms in two passes over the fingerprints."""
    if n_partitions not in (None, *range(2, 65)) or max_distance < 0:
        raise ValueError(
            "the search needs 2 to 64 partitions and a distance of at least 0"
        )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.c_[_bits(batch["fingerprint"].to_numpy()), np.ones(len(batch))]
        return bits.T @ bits

    moments = sum_over_batches(fingerprints, compute_moments, (65, 65))
    population = max(int(moments[64, 64]), 1)
    n_partitions = n_partitions or choose_partition_count(population, max_distance)
    means = moments[64, :64] / population
    groups = group_bits(
        moments[:64, :64] / population - np.outer(means, means), n_partitions
    )
    shape = (n_partitions, -(-len(groups[0]) // _FIELD_BITS), 2**_FIELD_BITS)

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        keys = partition_keys(batch["fingerprint"].to_numpy(), groups)
        counts = np.zeros(shape)
        for partition_id, field in np.ndindex(shape[:2]):
            counts[partition_id, field] = np.bincount(
                _extract_bit_field(keys[:, partition_id], field), minlength=shape[2]
            )
        return counts

    nearby = np.zeros((*shape, max_distance + 1))
    nearby[..., 0] = (
        sum_over_batches(fingerprints, compute_histograms, shape) / population
    )
    for bit in range(_FIELD_BITS):
        nearby[..., 1:] += nearby[:, :, np.arange(shape[2]) ^ 1 << bit, :-1]
    return SearchPlan(groups, nearby, population, max_distance)


def choose_partition_count(population: int, max_distance: int) -> int:
    """Choose two or three partitions to minimize the cost of probes and false positives.

    Assumes uniformly distributed fingerprints.
    """

    def estimate_cost(n_partitions: int) -> float:
        widths, allocation = (
            map(len, np.array_split(range(n), n_partitions)) for n in (64, budget)
        )
        return sum(
            comb(width, flips) * (_PROBE_COST + population / 2**width)
            for width, units in zip(widths, allocation)
            for flips in range(units)
        )

    budget = max_distance + 1
    return min((2, 3), key=estimate_cost)


def group_bits(covariance: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Build bit partitions of near-equal width by greedily adding the most correlated bit."""
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(64))
    unassigned, groups = list(range(64)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def find_min_cost_allocation(costs: list[np.ndarray]) -> np.ndarray:
    """Allocate each row's budget across partitions at minimum cost, using dynamic programming.

    ``costs[partition][row, units]`` covers every allocation from zero units to the full budget.
    """
    n_rows, n_choices = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : total + 1] + min_costs[:, total::-1] for total in range(n_choices)
        ]
        backpointers.append(
            np.stack([option.argmin(axis=1) for option in options], axis=1)
        )
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_rows, n_choices - 1)
    allocation = []
    for best_units in reversed(backpointers):
        allocation.insert(0, best_units[np.arange(n_rows), remaining])
        remaining = remaining - allocation[0]
    return np.stack([remaining, *allocation], axis=1)


def find_dense_tile_roots(
    entries: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Indices refer to the entries followed by the probes. Each side is compared with the other in
    blocks, in order of distance from the cluster centroid. The entry nearest the centroid is the
    pivot. A pair is skipped only if both fingerprints are already connected to the pivot, in which
    case it cannot merge any components. Only outliers are therefore compared exhaustively.
    """
    values = np.concatenate([entries, probes])
    centroid = (_bits(entries[:_BLOCK_ROWS]).mean(axis=0) > 0.5) @ (1 << np.arange(64))
    order = np.argsort(_hamming_distances(values, centroid), kind="stable")
    sides = order[order < len(entries)], order[order >= len(entries)]
    pivot, roots = sides[0][0], np.arange(len(values))
    for start in range(0, max(map(len, sides)), _BLOCK_ROWS):
        for side, other in (sides, sides[::-1]):
            pending = side[roots[side] != roots[pivot]]
            block = other[start : start + _BLOCK_ROWS]
            is_match = (
                _hamming_distances(values[block, None], values[pending]) <= max_distance
            )
            # A single edge to the pivot replaces all edges into its component.
            in_pivot_component = roots[block] == roots[pivot]
            matched = pending[is_match[in_pivot_component].any(axis=0)]
            roots = _union_roots(roots, matched, np.full(len(matched), pivot))
            rows, columns = np.divmod(
                np.flatnonzero(is_match[~in_pivot_component]), max(len(pending), 1)
            )
            roots = _union_roots(
                roots, block[~in_pivot_component][rows], pending[columns]
            )
    return roots


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(64) & 1


def partition_keys(fingerprints: np.ndarray, partitions: list[list[int]]) -> np.ndarray:
    bits = _bits(fingerprints)
    return np.stack(
        [bits[:, group] @ (1 << np.arange(len(group))) for group in partitions], 1
    )


def _extract_bit_field(keys: np.ndarray, field: int) -> np.ndarray:
    return (keys >> field * _FIELD_BITS) % 2**_FIELD_BITS


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [sum(combo) for n in range(radius + 1) for combo in combinations(bit_masks, n)]
    )


def _build_postings_batch(
    keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    probe_flags = np.full(len(keys), is_probe)
    return pa.record_batch(
        {"key": keys, "fingerprint": fingerprints, "is_probe": probe_flags}
    )


def _estimate_posting_count(plan: SearchPlan) -> int:
    radius = plan.max_distance // len(plan.partitions)
    n_probes = sum(
        comb(len(bits), d) for bits in plan.partitions for d in range(radius + 1)
    )
    return plan.population * (n_probes + len(plan.partitions))


def _assign_tiles(postings: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each entry across one row of its key's grid and each probe across one column.

    Every entry-probe pair for a key then shares exactly one tile.
    """
    is_probe = F.col("is_probe")
    height, width = (F.coalesce(name, F.lit(1)) for name in ("height", "width"))
    salt = F.pmod(F.xxhash64("fingerprint"), F.when(is_probe, width).otherwise(height))
    replica_ids = F.sequence(F.lit(0), F.when(is_probe, height).otherwise(width) - 1)
    tile_index = F.when(is_probe, F.col("other") * width + salt).otherwise(
        salt * width + F.col("other")
    )
    return (
        lookup(postings, hot_keys, ["key"], "left")
        .filter(height * width > 0)
        .withColumn("other", F.explode(replica_ids))
        .select(F.xxhash64("key", tile_index).alias("tile"), "is_probe", "fingerprint")
    )


def _spanning_forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the cell's matching pairs as (fingerprint, root) edges.

    Dense tiles are searched individually. The rest share one scan, vectorized across all probes.
    """
    tiles = cell["tile"].to_numpy()
    is_probe = cell["is_probe"].to_numpy()
    values, nodes = np.unique(cell["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(tiles)
    entries, probes = order[~is_probe[order]], order[is_probe[order]]
    cursor, end = (
        np.searchsorted(tiles[entries], tiles[probes], side)
        for side in ("left", "right")
    )
    _, starts, widths = np.unique(tiles[probes], return_index=True, return_counts=True)
    entries, probes = nodes[entries], nodes[probes]

    is_dense = widths * (end - cursor)[starts] >= _DENSE_TILE_PAIRS
    edges = [np.zeros((2, 0), np.int64)]
    for start, width in zip(starts[is_dense], widths[is_dense]):
        sides = entries[cursor[start] : end[start]], probes[start : start + width]
        members = np.concatenate(sides)
        edges.append(
            [
                members,
                members[find_dense_tile_roots(*map(values.take, sides), max_distance)],
            ]
        )
        cursor[start : start + width] = end[start]
    roots = _union_roots(np.arange(len(values)), *np.concatenate(edges, axis=1))

    while (active := cursor < end).any():
        probes, cursor, end = probes[active], cursor[active], end[active]
        candidates = entries[cursor]
        # Every matching pair is found in both directions, so checking one is enough.
        is_match = (candidates < probes) & (
            _hamming_distances(values[probes], values[candidates]) <= max_distance
        )
        roots = _union_roots(roots, probes[is_match], candidates[is_match])
        cursor += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"fingerprint": values[non_roots], "root": values[roots[non_roots]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest node in each node's component."""
    while (disjoint := (left := roots[left]) != (right := roots[right])).any():
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
