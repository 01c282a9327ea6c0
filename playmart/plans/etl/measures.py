"""Volume and data quality metrics for stored warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import total
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.joins import lookup
from playmart.plans.etl.job import read_quarantined
from playmart.schema import CORE_TABLES, Table
from playmart.sources.warehouse import Warehouse


def compute_table_metrics(
    warehouse: Warehouse,
    tables: Sequence[Table] = CORE_TABLES,
    with_rejects: bool = True,
) -> DataFrame:
    """Count the rows, distinct keys, null cells, text bytes and rejected rows of each table.

    Quarantined rows persist across resets, so only those from the table's current loads count.
    If ``with_rejects`` is false, that column is omitted and the quarantine tables are not read.
    """
    partials = [_table_names(warehouse, tables).withColumn("rejected", F.lit(0))]
    for table in tables:
        if with_rejects:
            rejects = read_quarantined(warehouse, table, warehouse.history(table))
            partials.append(
                rejects.selectExpr(f"'{table.name}' AS table_name", "1 AS rejected")
            )
        partials.append(_key_counts(warehouse.read(table), table))
    metrics = (
        union_all(partials)
        .groupBy("table_name")
        .agg(
            total("rows").alias("row_count"),
            total("keys").alias("distinct_keys"),
            total("nulls").alias("null_cells"),
            total("bytes").alias("text_bytes"),
            total("rejected").alias("rejected_rows"),
        )
    )
    return metrics if with_rejects else metrics.drop("rejected_rows")


def snapshot(warehouse: Warehouse, tables: Sequence[Table], label: str) -> DataFrame:
    """Collect the current table metrics, with ``label`` in the ``moment`` column."""
    metric_names = ("row_count", "distinct_keys", "null_cells", "text_bytes")
    metrics = compute_table_metrics(warehouse, tables, with_rejects=False).collect()
    rows = (row.asDict() | {"moment": label} for row in metrics)
    columns = [
        "table_name string",
        "moment string",
        *(f"{name} bigint" for name in metric_names),
    ]
    return create_literal_df(warehouse.spark, rows, ", ".join(columns))


def compute_load_metrics(
    warehouse: Warehouse, table: Table, loads: Collection[str]
) -> DataFrame:
    """Return a one-row summary of what the given loads wrote to a table and quarantined."""
    rejects = read_quarantined(warehouse, table, loads).selectExpr("1 AS rejected")
    return union_all(
        [_row_metrics(warehouse.read_loads(table, loads), table), rejects]
    ).agg(
        F.count("nulls").alias("loaded"),
        F.count("rejected").alias("rejected"),
        total("nulls").alias("null_cells"),
        total("bytes").alias("text_bytes"),
    )


def row_counts(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return the ``row_count`` of each table."""
    rows = (
        warehouse.read(t).selectExpr(f"'{t.name}' AS table_name", "1 AS one")
        for t in tables
    )
    return (
        union_all([_table_names(warehouse, tables), *rows])
        .groupBy("table_name")
        .agg(F.count("one").alias("row_count"))
    )


def describe_columns(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return the position, name and type of every column, along with its table's row count."""
    columns = (
        {
            "table_name": table.name,
            "ordinal": ordinal,
            "column_name": column.name.lower(),
            "data_type": column.dataType.simpleString(),
        }
        for table in tables
        for ordinal, column in enumerate(warehouse.read(table).schema, start=1)
    )
    schema = "table_name string, ordinal int, column_name string, data_type string"
    column_metadata = create_literal_df(warehouse.spark, columns, schema)
    return column_metadata.join(row_counts(warehouse, tables), "table_name")


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add zero-based ``file_no`` and ``row_no`` columns giving the storage order of one load."""
    names = [path.rsplit("/", 1)[1] for path in df.inputFiles()]
    # Part numbers are padded to five digits, so a longer name means a later part.
    names.sort(key=lambda name: (len(name), name))
    file_rows = (
        {"file_name": name, "file_no": file_no} for file_no, name in enumerate(names)
    )
    files = create_literal_df(
        df.sparkSession, file_rows, "file_name string, file_no int"
    )
    with_metadata = df.selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index AS row_no"
    )
    return lookup(with_metadata, files, ["file_name"]).select(
        *df.columns, "file_no", "row_no"
    )


def _table_names(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table, so that empty tables are reported too."""
    names = ({"table_name": table.name} for table in tables)
    return create_literal_df(warehouse.spark, names, "table_name string")


def _key_counts(df: DataFrame, table: Table) -> DataFrame:
    """Return partial counts of distinct non-null ``keys``, ``rows``, ``nulls`` and ``bytes``.

    Integer keys and epoch seconds are bucketed into 64-bit bitmaps, so consecutive keys shuffle few
    rows. The same aggregation computes the other sums, which saves a second scan. Other key types
    are scanned separately, as they would need those sums once per key.
    """
    metrics = _row_metrics(df, table, f"`{table.key}` AS key", "1 AS rows")
    sum_columns = ("rows", "nulls", "bytes")
    key_type = dict(metrics.dtypes)["key"]

    def aggregate_by_bucket(keyed_metrics: DataFrame, *group_columns: str) -> DataFrame:
        key_count = F.expr("bit_count(bit_or(shiftleft(1L, int(key & 63)))) AS keys")
        sums = (F.sum(name).alias(name) for name in sum_columns)
        return keyed_metrics.groupBy(F.shiftright("key", 6), *group_columns).agg(
            key_count, *sums
        )

    if key_type in ("int", "bigint"):
        counts = aggregate_by_bucket(metrics)
    elif key_type == "timestamp_ntz":
        # Unlike ``timestampdiff``, subtraction does not depend on the session time zone.
        since_epoch = "key - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS age"
        keyed_by_second = metrics.selectExpr(*sum_columns, since_epoch).selectExpr(
            *sum_columns,
            "bigint(age) AS key",
            "age - INTERVAL 1 SECOND * bigint(age) AS fraction",
        )
        counts = aggregate_by_bucket(keyed_by_second, "fraction")
    else:
        keys = metrics.select("key").filter("key IS NOT NULL").distinct()
        counts = union_all([metrics.select(*sum_columns), keys.selectExpr("1 AS keys")])
    return counts.selectExpr(f"'{table.name}' AS table_name", "keys", *sum_columns)


def _row_metrics(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    null_count = " + ".join(f"int(`{name}` IS NULL)" for name in table.columns)
    lengths = [
        f"coalesce(octet_length(`{f.name}`), 0)"
        for f in table.fields
        if f.type == "string"
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{null_count} AS nulls",
        f"{' + '.join(['0L', *lengths])} AS bytes",
        *extra_exprs,
    )
