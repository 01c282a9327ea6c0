"""Erase the personal data of closed accounts from a warehouse and anonymize their plays.

Closed ids are retained in ``closed_accounts``, a suppression list applied to every later write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import CLOSE_PAGE
from playmart.functions.values import present, total
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup
from playmart.schema import (
    CLOSED_ACCOUNTS,
    CORE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    Table,
    fields,
)
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse, new_load_name, with_owner_id

# Ids of anonymized fact rows: an erasure audit trail that contains no personal data.
ERASED_FACTS = Table("erased_facts", fields(songplay_id="bigint"))


def erase_closed_accounts(
    warehouse: Warehouse, events: DataFrame | None = None
) -> None:
    """Erase accounts closed in ``events`` (staged events by default) or in an earlier run.

    Covers every warehouse table with user data, including its abandoned writes. Only loads and
    partitions containing a closed account are rewritten, in the same order, and their old files
    are deleted. The operation is idempotent and safe to retry after an interruption.
    """
    tables = {table.name: table for table in warehouse.tables()}
    tables |= {table.name: table for table in CORE_TABLES if warehouse.exists(table)}
    pii_tables = [table for table in tables.values() if table.owner]
    for table in pii_tables:
        warehouse.tidy(table)
    warehouse.create(CLOSED_ACCOUNTS)
    events = warehouse.read(STAGING_EVENTS) if events is None else events
    closures_df = events.filter((F.col("page") == CLOSE_PAGE) & present("userid"))
    closures_df = closures_df.selectExpr("userid AS closed_id").subtract(
        warehouse.read(CLOSED_ACCOUNTS)
    )
    _append_if_not_empty(warehouse, CLOSED_ACCOUNTS, closures_df)

    def select_closed_account_rows(df: DataFrame, table: Table) -> DataFrame:
        closed_df = warehouse.read(CLOSED_ACCOUNTS)
        return lookup(with_owner_id(df, table), closed_df, ["closed_id"], "semi")

    if SONGPLAYS in pii_tables:
        facts_df = select_closed_account_rows(warehouse.read(SONGPLAYS), SONGPLAYS)
        _append_if_not_empty(warehouse, ERASED_FACTS, facts_df.select(SONGPLAYS.key))
    for table in pii_tables:
        # Rewriting the rows is sufficient because every write applies the suppression list.
        warehouse.revise(table, lambda df: select_closed_account_rows(df, table))


def facts_with_erasures(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with an ``erased`` flag marking anonymized rows."""
    warehouse.create(ERASED_FACTS)
    erased_df = (
        warehouse.read(ERASED_FACTS).distinct().withColumn("erased", F.lit(True))
    )
    return (
        warehouse.read(SONGPLAYS)
        .join(erased_df, "songplay_id", "left")
        .fillna({"erased": False})
    )


def count_users_by_table(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count rows, distinct users, anonymous rows and closed-account rows in each table."""
    closed_df = warehouse.read(CLOSED_ACCOUNTS).withColumn("is_closed", F.lit(True))

    def summarize_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        user_counts_df = (
            (with_owner_id(df, table) if table.owner else df)
            .groupBy("closed_id")
            .count()
        )
        return lookup(user_counts_df, closed_df, ["closed_id"], "left").agg(
            F.lit(table.name).alias("table_name"),
            total("count").alias("row_count"),
            F.count("closed_id").alias("user_count"),
            total("count", F.col("closed_id").isNull()).alias("anonymous_rows"),
            total("count", F.col("is_closed")).alias("closed_rows"),
        )

    return union_all(map(summarize_table, tables))


def _append_if_not_empty(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    with ScratchSpace(warehouse.spark) as scratch:
        if not (df := scratch.keep(df)).isEmpty():
            warehouse.append(table, df, new_load_name())
