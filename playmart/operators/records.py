"""Parse raw JSON records into typed table rows, with a rejection reason for invalid records."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_text
from playmart.schema import Field, Table

# The sequence of keys from the root of a record to a value.
JsonPath = tuple[str, ...]

LOADED = "loaded"
REJECTED = "rejected"
BLANK = "blank"

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def extract_json_paths(
    records: DataFrame, paths: Sequence[JsonPath], text_paths: Collection[JsonPath] = ()
) -> DataFrame:
    """Parse ``content``, adding ``is_object`` and a type-marked ``value_<n>`` column per path.

    Unquoted numbers keep their original text at ``text_paths`` and their numeric value elsewhere.
    Only records with an ambiguous value, which are rare, are parsed twice.
    """
    keys = list(dict.fromkeys(path[0] for path in paths))
    value_exprs = []
    for position, path in enumerate(paths):
        value_sql = f"v{keys.index(path[0])}"
        for key in path[1:]:
            value_sql = json_text.get_member(value_sql, key)
        value_exprs.append(f"{value_sql} AS value_{position}")
    ambiguity_checks = (
        json_text.is_ambiguous(f"plain.v{n}", (k,) in text_paths)
        for n, k in enumerate(keys)
    )
    content = F.col("content")
    fast_parse = F.when(
        F.is_valid_utf8(content), json_text.extract_object_values(content, keys)
    )
    fallback_parse = json_text.extract_object_values(
        json_text.add_type_markers(content), keys
    )
    parsed = F.when(F.col("doubtful"), fallback_parse).otherwise(F.col("plain"))
    # Generator expressions stop predicate pushdown from re-parsing the JSON in downstream filters.
    return (
        records.withColumn("plain", F.explode(F.array(fast_parse)))
        .withColumn(
            "doubtful", F.expr(f"explode(array({' OR '.join(ambiguity_checks)}))")
        )
        .withColumn("is_object", F.col("plain").isNotNull())
        .select(*records.columns, "is_object", F.inline(F.array(parsed)))
        .selectExpr(*records.columns, "is_object", *value_exprs)
    )


def convert(records: DataFrame, table: Table, paths: Sequence[JsonPath]) -> DataFrame:
    """Map ``paths`` to the table's columns by position, returning one validated row per record.

    ``verdict`` is ``LOADED``, ``REJECTED`` or ``BLANK``. Only rejected records retain ``content``.
    Their ``reason`` is either 'not_one_object' or one of 'nested_value', 'bad_number' and
    'too_long', with the first invalid column in ``column_name``. Other input columns pass through.
    """
    if len(paths) != len(table.fields):
        raise ValueError(
            f"{table.name} needs {len(table.fields)} paths, not {len(paths)}"
        )
    field_values = [
        (field, f"value_{position}") for position, field in enumerate(table.fields)
    ]
    text_paths = {
        path for path, field in zip(paths, table.fields) if field.type == "string"
    }
    # The lambda keeps Spark from fusing casts and checks into a method too long for Java's JIT.
    is_blank = f"exists(array(content), text -> {json_text.is_blank('text')})"
    rejection_sql = f"""CASE
        WHEN NOT is_object THEN if({is_blank}, NULL, array('not_one_object'))
        {" ".join(_rejection_cases_sql(field, value) for field, value in field_values)}
    END"""
    status_sql = (
        f"if(fault IS NOT NULL, '{REJECTED}', if(is_object, '{LOADED}', '{BLANK}'))"
    )
    return (
        extract_json_paths(records, paths, text_paths)
        .selectExpr(
            "*",
            *(
                f"{_cast_field_sql(field, value)} AS `{field.name}`"
                for field, value in field_values
            ),
        )
        .selectExpr("*", f"{rejection_sql} AS fault")
        .selectExpr(
            *(name for name in records.columns if name != "content"),
            *table.columns,
            f"{status_sql} AS verdict",
            "get(fault, 0) AS reason",
            "get(fault, 1) AS column_name",
            "if(fault IS NOT NULL, content, NULL) AS content",
        )
    )


def select_accepted_records(converted: DataFrame) -> DataFrame:
    return converted.filter(F.col("verdict") == LOADED).drop(
        "verdict", "reason", "column_name", "content"
    )


def rejected(converted: DataFrame) -> DataFrame:
    return converted.filter(F.col("verdict") == REJECTED)


def _cast_field_sql(field: Field, value: str) -> str:
    """Build SQL that casts the value to the field's type, or yields null if it is invalid.

    Numbers are validated by regex first because Spark's casts would accept 'NaN' and '1d'.
    """
    if field.type == "string":
        return json_text.scalar_text(value)
    pattern = _INTEGER if field.type in ("int", "bigint") else _DECIMAL
    return f"if({value} RLIKE r'{pattern}', try_cast({value} AS {field.type}), NULL)"


def _rejection_cases_sql(field: Field, value: str) -> str:
    if field.type == "string":
        reason = "too_long"
        is_invalid = f"octet_length(`{field.name}`) > {field.max_bytes or 'NULL'}"
    else:
        reason = "bad_number"
        is_invalid = f"(`{field.name}` IS NULL AND trim({value}) <> '')"
        if field.type in ("float", "double"):
            is_invalid += f" OR abs(`{field.name}`) = double('inf')"
    return (
        f"WHEN {json_text.is_nested(value)} THEN array('nested_value', '{field.name}') "
        f"WHEN {is_invalid} THEN array('{reason}', '{field.name}')"
    )
