"""Data quality checks for the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from playmart.functions.values import present
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.ordered import with_previous

_ITEMS_PER_SLICE = 4096


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts, widths and ranges of string and numeric columns.

    Columns are unpivoted and counted by value in one shuffle. A separate distinct count per column
    would replicate every full row once for each column.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    unpivoted_df = union_all(
        _unpivot_cells(
            df,
            [
                (index, field)
                for index, (table, field) in enumerate(columns)
                if table == name
            ],
        )
        for name, df in tables.items()
    )
    is_not_null = F.expr(
        "text IS NOT NULL OR whole IS NOT NULL OR fraction IS NOT NULL"
    )
    numeric_value = F.expr("coalesce(double(whole), nanvl(fraction, NULL))")
    column_stats = (
        unpivoted_df.groupBy("column_no", "text", "whole", "fraction")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("nulls"),
            F.count_if(is_not_null).alias("values"),
            F.sum(F.when(F.trim("text") == "", F.col("count"))).alias("empties"),
            F.max(F.octet_length("text")).alias("max_bytes"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    column_metadata = (
        {
            "column_no": index,
            "table": table,
            "name": f.name,
            "is_text": f.dataType == StringType(),
        }
        for index, (table, f) in enumerate(columns)
    )
    schema = "column_no int, table string, name string, is_text boolean"
    return (
        create_literal_df(unpivoted_df.sparkSession, column_metadata, schema)
        .join(column_stats, "column_no", "left")
        .selectExpr(
            "table AS table_name",
            "name AS column_name",
            "coalesce(rows, 0) AS row_count",
            "coalesce(nulls, 0) AS null_count",
            "coalesce(values, 0) AS distinct_count",
            "if(is_text, coalesce(empties, 0), NULL) AS empty_count",
            "max_bytes",
            "min_value",
            "max_value",
        )
    )


def broken_sessions(events: DataFrame) -> DataFrame:
    """Find sessions with missing, duplicate or out-of-order events, or multiple users."""
    session_events = events.filter(present("sessionid") & (F.col("iteminsession") >= 0))
    items = (
        session_events.groupBy("sessionid", "iteminsession")
        .agg(F.count("*").alias("copies"), F.min("ts").alias("ts"))
        .withColumn("slice", F.expr(f"iteminsession div {_ITEMS_PER_SLICE}"))
    )
    items = with_previous(
        items, "ts_before", F.col("ts"), ["sessionid"], ["iteminsession"], "slice"
    )
    session_users = (
        session_events.filter(present("userid"))
        .select("sessionid", "userid")
        .distinct()
    )
    distinct_item_count = F.count("iteminsession")
    return (
        union_all([items, session_users])
        .groupBy("sessionid")
        .agg(
            F.sum("copies").alias("events"),
            (F.max("iteminsession") - distinct_item_count + 1).alias("missing_items"),
            (F.sum("copies") - distinct_item_count).alias("repeated_items"),
            F.count_if(F.col("ts") < F.col("ts_before")).alias("backward_steps"),
            F.count("userid").alias("user_count"),
        )
        .filter(
            "missing_items > 0 OR repeated_items > 0 OR backward_steps > 0 OR user_count > 1"
        )
    )


def _unpivot_cells(df: DataFrame, indexed_fields: list) -> DataFrame:
    """Unpivot to one row per cell, with a separate value column per type to preserve precision."""
    stack_args = []
    for column_index, field in indexed_fields:
        if field.dataType == StringType():
            target_type = "string"
        else:
            target_type = (
                "bigint" if isinstance(field.dataType, IntegralType) else "double"
            )
        value_exprs = (
            (
                f"{sql_type}(`{field.name}`)"
                if sql_type == target_type
                else f"{sql_type}(NULL)"
            )
            for sql_type in ("string", "bigint", "double")
        )
        stack_args.append(f"{column_index}, {', '.join(value_exprs)}")
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, text, whole, fraction)"
    )
