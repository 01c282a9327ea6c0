"""Audit star schema constraints that Parquet does not enforce: checks, primary and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import total
from playmart.operators import constraints
from playmart.operators.frames import create_literal_df, union_all
from playmart.plans.etl.star import DerivedStar, StarReader, time_rows
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIMES, USERS
from playmart.sources.storage import materialize

_DIMENSIONS = (USERS, SONGS, ARTISTS, TIMES)


def constraint_violations(star: DerivedStar, rule: str | None = None) -> DataFrame:
    """Dry-run the build and count violations per table and rule, optionally for ``rule`` only.

    The fact table is computed once. Only fact rows with a null ``start_time`` can cause a
    violation in ``times``.
    """
    may_violate = constraints.violates_constraints(SONGPLAYS, rule)
    if constraints.build_checks(TIMES, rule):
        may_violate |= F.col("start_time").isNull()
    facts = materialize(star.offered(SONGPLAYS).filter(may_violate))
    candidates_by_table = {
        SONGPLAYS: facts,
        TIMES: time_rows(constraints.select_valid_rows(facts, SONGPLAYS)),
    }
    candidates_by_table |= {
        table: star.offered(table) for table in (USERS, SONGS, ARTISTS)
    }
    return union_all(
        constraints.count_violations(df, table, rule)
        for table, df in candidates_by_table.items()
        if constraints.build_checks(table, rule)
    )


def repeated_keys(star: StarReader) -> DataFrame:
    """Find duplicate primary keys in each of the five tables of a stored star schema."""
    return union_all(
        constraints.repeated_keys(star(table), table) for table in STAR_TABLES
    )


def references(star: StarReader) -> DataFrame:
    """Count null foreign keys, orphans, fact rows with join fan-out and unused keys per dimension.

    Fact and dimension rows are unioned and counted per key, so the fact table is scanned once and
    never joined.
    """
    stack_args = ", ".join(
        f"'{table.name}', string({table.key})" for table in _DIMENSIONS
    )
    fact_keys = star(SONGPLAYS).selectExpr(
        f"stack(4, {stack_args}) AS (dimension, key)", "1 AS fact"
    )
    dimension_keys = (
        star(t).selectExpr(
            f"'{t.name}' AS dimension", f"string({t.key}) AS key", "1 AS entry"
        )
        for t in _DIMENSIONS
    )
    dimension_names = ({"dimension": table.name} for table in _DIMENSIONS)
    dimension_placeholders = create_literal_df(
        fact_keys.sparkSession, dimension_names, "dimension string"
    )
    is_orphan = F.expr("key IS NOT NULL AND entries = 0")
    return (
        union_all([fact_keys, *dimension_keys, dimension_placeholders])
        .groupBy("dimension", "key")
        .agg(F.count("fact").alias("facts"), F.count("entry").alias("entries"))
        .groupBy("dimension")
        .agg(
            total("facts", F.col("key").isNull()).alias("null_key_facts"),
            total("facts", is_orphan).alias("orphan_facts"),
            F.count_if(is_orphan).alias("orphan_keys"),
            total("facts", F.col("entries") > 1).alias("multiplied_facts"),
            F.count_if(F.expr("entries > 0 AND facts = 0")).alias("unused_keys"),
        )
    )
