"""Column helpers for null handling, set membership and text normalization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_RANGES = 32


def present(*columns: str) -> Column:
    """Check that all of the columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_in_values(column: str, values: Iterable[int | str | None]) -> Column:
    """Check whether the column matches one of the values, which may include null.

    Integers that form a few consecutive runs become range predicates, enabling data skipping with
    Parquet statistics.
    """
    values = set(values)
    conditions = [f"`{column}` IS NULL"] if None in values else []
    non_null = sorted(values - {None})
    if (
        non_null
        and isinstance(non_null[0], int)
        and len(ranges := _consecutive_ranges(non_null)) <= _MAX_RANGES
    ):
        conditions += [
            f"`{column}` >= {start} AND `{column}` <= {end}" for start, end in ranges
        ]
    elif non_null:
        conditions.append(f"`{column}` IN ({', '.join(map(sql_literal, non_null))})")
    return F.expr(" OR ".join(conditions) or "false")


def _consecutive_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Return the inclusive (start, end) of each run of consecutive integers."""
    numbers = set(numbers)
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number for number in numbers if number + 1 not in numbers)
    return list(zip(starts, ends))


def sql_literal(value: int | str) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(number) < float("inf")


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders nulls last, for use with ``min`` over whole rows."""
    fields = ", ".join(f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in columns)
    return F.expr(f"struct({fields})")


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(lower_and_trim(text), " {2,}", " ")
