"""Summarize timestamps or ids as a few min/max ranges for data skipping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import week_partition

# An inclusive (min, max) range.
Span = tuple[int, int]

# Limited so that the encoded spans fit in a file name.
_MAX_SPANS = 6


def compute_spans_by_group(
    df: DataFrame, group: Column, value: Column
) -> dict[object, list[Span]]:
    """Compute spans covering each group's non-null integer values, split at the widest gaps.

    A single min/max range is not enough: one bad timestamp could stretch it over decades.
    """
    weekly_bounds = (
        df.select(group.alias("group"), value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("group", week_partition("value"), F.col("value") < 0)
        .agg(F.min("value"), F.max("value"))
    )
    spans_by_group = defaultdict(list)
    for key, *_, low, high in weekly_bounds.collect():
        spans_by_group[key].append((low, high))
    return {
        key: _coalesce_spans(sorted(spans)) for key, spans in spans_by_group.items()
    }


def compute_spans(df: DataFrame, value: Column) -> list[Span]:
    return compute_spans_by_group(df, F.lit(True), value).get(True, [])


def is_within_spans(
    value: Column, spans: Sequence[Span | tuple[Column, Column]]
) -> Column:
    condition = F.lit(False)
    for low, high in spans:
        condition |= value.between(low, high)
    return condition


def find_overlapping_names(
    spans_by_name: Mapping[str, Sequence[Span]], spans: Sequence[Span]
) -> set[str]:
    return {
        name
        for name, candidate_spans in spans_by_name.items()
        if any(
            a[0] <= b[1] and b[0] <= a[1] for a, b in product(candidate_spans, spans)
        )
    }


def encode_spans(spans: Sequence[Span]) -> str:
    return "_".join(f"{bound:x}" for span in spans for bound in span)


def parse(text: str) -> list[Span]:
    bounds = [int(bound, 16) for bound in text.split("_") if bound]
    return list(zip(bounds[::2], bounds[1::2]))


def _coalesce_spans(spans: list[Span]) -> list[Span]:
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_SPANS - 1]), len(spans)]
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]
