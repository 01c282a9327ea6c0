"""Audits that detect raw feed issues the load would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.json_text import key_types
from playmart.operators.frames import create_literal_df
from playmart.operators.records import JsonPath, extract_json_paths
from playmart.plans.etl.staging import Feed
from playmart.schema import STAGING_EVENTS
from playmart.sources import mappings


def audit_schema_drift(feed: Feed, records: DataFrame) -> DataFrame:
    """List each top-level key and JSON type, when it was seen and whether the load reads it."""
    return (
        records.select("delivered_at", F.inline(key_types("content")))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.col("json_key").isin([path[0] for path in feed.paths]).alias("declared"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .select(F.lit(feed.name).alias("feed"), "*")
    )


def audit_mapping_coverage(
    mapping_files: dict[str, str], log_records: DataFrame
) -> DataFrame:
    """Count the log records that have a value at each JSON path of each mapping.

    ``mapping_files`` maps file paths to their contents. An invalid mapping produces one row with
    ordinal 0. All paths are evaluated in one pass over the log, using the load's extraction logic.
    """
    path_indexes: dict[JsonPath, int] = {}
    entries = []
    for file_path, content in mapping_files.items():
        try:
            json_paths = mappings.parse_mapping_paths(content)
        except mappings.MappingError:
            entries.append({"file_path": file_path, "ordinal": 0, "usable": False})
            continue
        for ordinal, (column, path) in enumerate(
            zip(STAGING_EVENTS.columns, json_paths), start=1
        ):
            entries.append(
                {
                    "file_path": file_path,
                    "ordinal": ordinal,
                    "usable": True,
                    "column_name": column,
                    "json_path": path,
                    "path_no": path_indexes.setdefault(
                        mappings.split_json_path(path), len(path_indexes)
                    ),
                }
            )
    report_schema = "file_path string, ordinal int, usable boolean, column_name string, json_path string"
    entries_df = create_literal_df(
        log_records.sparkSession, entries, f"{report_schema}, path_no int"
    )
    if not path_indexes:
        return entries_df.drop("path_no").withColumn(
            "found", F.lit(None).cast("bigint")
        )
    count_exprs = ", ".join(f"count(value_{index})" for index in path_indexes.values())
    path_counts = (
        extract_json_paths(log_records.select("content"), list(path_indexes))
        .selectExpr(f"array({count_exprs}) AS counts")
        .select(F.posexplode("counts").alias("path_no", "found"))
    )
    return entries_df.join(path_counts, "path_no", "left").drop("path_no")
