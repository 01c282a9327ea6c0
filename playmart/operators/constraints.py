"""Validate rows against a table's declared constraints and generate surrogate keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import nulls_last
from playmart.schema import Table


class Check(NamedTuple):
    """A constraint on one column; ``broken`` is the SQL predicate that matches violating rows."""

    column: str
    rule: str
    broken: str


class ConstraintViolation(Exception):
    """Raised when a row violates a table constraint during a strict write."""

    def __init__(self, table: str, column: str, rule: str):
        super().__init__(f"{table}.{column} breaks the rule {rule}")
        self.table = table
        self.column = column
        self.rule = rule


def build_checks(table: Table, rule: str | None = None) -> list[Check]:
    """Return the checks for a table, optionally filtered by ``rule``."""
    checks = []
    for field in table.supplied_fields:
        name = field.name
        if field.required:
            checks.append(Check(name, "not_null", f"`{name}` IS NULL"))
        if field.max_bytes is not None:
            checks.append(
                Check(name, "too_long", f"octet_length(`{name}`) > {field.max_bytes}")
            )
        if field.rounded:
            # Spark treats NaN as greater than any number, so this also catches NaN.
            checks.append(Check(name, "out_of_range", f"abs(double(`{name}`)) >= 1e18"))
    return [check for check in checks if rule in (None, check.rule)]


def violates_constraints(table: Table, rule: str | None = None) -> Column:
    """Return a non-null predicate for rows that violate any constraint, or ``rule`` if given."""
    predicates = (f"(({check.broken}) <=> true)" for check in build_checks(table, rule))
    return F.expr(" OR ".join(["false", *predicates]))


def select_valid_rows(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Return the rows that pass all checks, with the table's columns and ``extra_cols``.

    Values are cast to the declared types, rounding half away from zero.
    """
    casts = (
        f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in table.supplied_fields
    )
    return df.filter(~violates_constraints(table)).selectExpr(*casts, *extra_cols)


def select_invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return each invalid row as JSON ``content``, with its first failing column and rule."""
    cases = " ".join(
        f"WHEN {c.broken} THEN array('{c.column}', '{c.rule}')"
        for c in build_checks(table)
    )
    first_violation = F.expr(f"CASE {cases} WHEN true THEN array('', '') END")
    return df.filter(violates_constraints(table)).select(
        F.lit(table.name).alias("table_name"),
        first_violation[0].alias("column_name"),
        first_violation[1].alias("rule"),
        F.to_json(F.struct(*(field.name for field in table.supplied_fields))).alias(
            "content"
        ),
    )


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if any row violates a constraint."""
    violation = (
        select_invalid_rows(df, table)
        .agg(F.min(F.array("column_name", "rule")))
        .first()[0]
    )
    if violation:
        raise ConstraintViolation(table.name, *violation)


def count_violations(df: DataFrame, table: Table, rule: str | None = None) -> DataFrame:
    """Count violations per column and rule, with the maximum byte length of oversized values."""
    check_structs = ", ".join(
        f"""named_struct(
            'column_name', '{c.column}', 'rule', '{c.rule}', 'broken', {c.broken},
            'bytes', {f"octet_length(`{c.column}`)" if c.rule == "too_long" else "int(NULL)"})"""
        for c in build_checks(table, rule)
    )
    return (
        df.filter(violates_constraints(table, rule))
        .selectExpr(f"'{table.name}' AS table_name", f"inline(array({check_structs}))")
        .filter("broken")
        .groupBy("table_name", "column_name", "rule")
        .agg(F.count("*").alias("violating_rows"), F.max("bytes").alias("max_bytes"))
    )


def repeated_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts.

    Tables with a generated key are large and rarely have duplicates, so row hashes are shuffled
    instead of full rows.
    """
    non_key_cols = [name for name in table.columns if name != table.key]
    variant_cols = (
        [F.xxhash64(nulls_last(*non_key_cols))] if table.generated_key else non_key_cols
    )
    return (
        df.groupBy(table.key, *variant_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy(table.key)
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter("n_rows > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({table.key} AS string) AS key_value",
            "n_rows",
            "n_variants",
        )
    )


def generate_surrogate_ids(start_id: int = 0) -> Column:
    """Generate unique IDs from ``start_id``. Allowing gaps lets tasks assign IDs independently."""
    return F.monotonically_increasing_id() + start_id


def next_id(df: DataFrame, key: str) -> int:
    """Return the maximum ``key`` plus one, or 0 if ``df`` is empty."""
    max_id = df.agg(F.max(key)).first()[0]
    return 0 if max_id is None else max_id + 1
