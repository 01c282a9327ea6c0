"""Window functions over groups too large for a single task.

A plain window sorts an entire group in one task, and a single account or session can make up a
third of the log. These functions split each group into slices along its sort order, such as hours
of event time. A first pass aggregates each slice to one row and computes the carry-over from the
preceding slices. The window then runs per slice, with the carry-over prepended as an extra row. No
task sorts more than one slice of a group, or one row for each of its slices.

``slice_by`` must name a non-null column that is non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup


def with_previous(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
) -> DataFrame:
    """Add the last non-null ``value`` before each row in its group; nulls sort first."""
    return _with_nearest(rows, name, value, keys, order, slice_by, F.max, F.asc)


def with_next(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
) -> DataFrame:
    """Add the first non-null ``value`` after each row in its group; nulls sort first."""
    return _with_nearest(rows, name, value, keys, order, slice_by, F.min, F.desc)


def with_running_total(
    rows: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    rows = rows.withColumn(name, amount)
    total = F.sum(name)
    return _carry_across_slices(
        rows, name, keys, order, slice_by, total, total, F.asc, Window.currentRow
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, slice_width: int
) -> DataFrame:
    """Return the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. Spark's built-in exact median is avoided
    because it holds all of a group's values in one task's memory.
    """
    value_counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
        .withColumn("slice", F.floor(F.col(value) / slice_width))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = with_running_total(
        value_counts, "last_rank", F.col("copies"), keys, [value], "slice"
    )
    return (
        lookup(ranked, group_sizes, keys)
        .filter("last_rank >= (size + 1) div 2 AND last_rank - copies <= size div 2")
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies this limit on the map side, so each input partition shuffles at most ``n``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _with_nearest(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    boundary_agg: Callable[[Column], Column],
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    rows = rows.withColumn(name, value)
    boundary_value = boundary_agg(
        F.when(F.col(name).isNotNull(), F.struct(*order, name))
    )[name]
    last_non_null = F.last(name, ignorenulls=True)
    return _carry_across_slices(
        rows,
        name,
        keys,
        order,
        slice_by,
        boundary_value,
        last_non_null,
        sort_direction,
        -1,
    )


def _carry_across_slices(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    slice_agg: Column,
    window_agg: Column,
    sort_direction: Callable[[str], Column],
    frame_end: int,
) -> DataFrame:
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_direction(slice_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        rows.groupBy(*keys, slice_by)
        .agg(slice_agg.alias(name))
        .withColumns(
            {name: window_agg.over(preceding_slices_window), "_is_carry": F.lit(True)}
        )
        .filter(F.col(name).isNotNull())
    )
    slice_window = (
        Window.partitionBy(*keys, slice_by)
        .orderBy(F.desc("_is_carry"), *map(sort_direction, order))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        rows.withColumn("_is_carry", F.lit(False))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, window_agg.over(slice_window))
        .filter("NOT _is_carry")
        .drop("_is_carry")
    )
