"""An exact edit-distance join that avoids comparing all pairs.

Based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). If a string is split into k + 1 segments,
k edits leave at least one segment intact and shift it by only a few positions. An equi-join on
length, segment index and segment therefore yields the candidate pairs, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join rows that have equal ``keys`` and strings within ``max_edits`` of each other.

    Adds the Levenshtein distance in code points as ``edits``. A pair that matches on several
    segments is returned once per match.
    """
    num_segments = max_edits + 1
    start = f"(_piece * _length div {num_segments})"
    width = f"((_piece + 1) * _length div {num_segments} - {start})"

    def build_segment_hash(text_col: str, shift: str) -> str:
        return f"xxhash64(substring({text_col}, int({start} + {shift} + 1), int({width}))) AS _segment"

    segment_index = lookup_df.selectExpr(
        "*",
        f"length({lookup_col}) AS _length",
        f"explode(sequence(0, {max_edits})) AS _piece",
    ).selectExpr("*", build_segment_hash(lookup_col, "0"))
    positions = ", ".join(
        f"struct({a}, {b}, {c})" for a, b, c in _segment_probe_positions(max_edits)
    )
    probe_segments = (
        probe_df.selectExpr(
            "*", f"inline(array({positions})) AS (_growth, _piece, _shift)"
        )
        .selectExpr("*", f"length({probe_col}) - _growth AS _length")
        .filter(
            f"_length >= 0 AND {start} + _shift BETWEEN 0 AND length({probe_col}) - {width}"
        )
        .selectExpr(
            *probe_df.columns,
            "_length",
            "_piece",
            build_segment_hash(probe_col, "_shift"),
        )
    )
    return (
        lookup(probe_segments, segment_index, [*keys, "_length", "_piece", "_segment"])
        .withColumn("edits", F.levenshtein(probe_col, lookup_col, max_edits))
        .filter("edits >= 0")
        .drop("_length", "_piece", "_segment")
    )


def _segment_probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return each (length difference, segment index, shift) to probe for an intact segment.

    At least one intact segment has no more edits than segments before it, and likewise after it.
    """
    return [
        (length_diff, segment_idx, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]
