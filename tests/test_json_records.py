"""Test JSON record conversion against a Python reference implementation.

All records, including the corrupted ones, are synthetic.
"""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.operators.records import convert
from playmart.plans.etl.staging import EVENT_FEED, Feed
from playmart.plans.quality.feed_audits import audit_schema_drift
from playmart.schema import Field, Table, text
from tests.support import make_log_records

pytestmark = pytest.mark.usefixtures("side_by_side")

TABLE = Table(
    "sample",
    (
        text("t", max_bytes=8),
        Field("i", "int"),
        Field("d", "double"),
        Field("f", "float"),
    ),
)
FEED = Feed("sample", TABLE, (("t",), ("i",), ("d",), ("F",)))

VALUES = r"""
    null true false 0 -0 7 -7 1.50 1e3 1E+400 1e39 -0.0 2147483647 2147483648 01 +1 .5 1. NaN tru
    [] [1,"a"] {} {"t":1.50} 'a' "" "a" "=a" "==" "[1]" "{}" "[" "=a" "\"[" "\\" "é😀"
    "éééé" "ééééa" "é" "\q" "7" "+7" "007" "7.0" "1e3" ".5" "5." "NaN" "Infinity" "1d" "0x1"
    "٣" "7\n" "\t7" ":1.5," "a\":1.5}" "true"
""".split() + ['" 7 "', '"  "', '"a\tb"']
ENVELOPES = [
    "",
    " \t\r\n",
    " ",
    "null",
    '"text"',
    '""',
    '[{"t":"a"}]',
    '{"t":"a"}{"t":"b"}',
    '{"t":"a"},{"t":"b"}',
    '{"t":"a"}]}',
    '{"t":"a"}],"x":[1',
    '{"t":"a"} x',
    '{"t":"a",}',
    '{"t":"a\t,"i":1}',
    '﻿{"t":"a"}',
    ' {\n"t" : "a" ,\r\n"d" : 1.50 }\n',
    '{"T":"a","f":1}',
    '{"\\u0074":1.0}',
    '{"x":{"y":1,"y":2},"t":"a"}',
    '{"t":"a","t":"a"}',
    '{"malformed":"a","":1,"=":2,"[":3}',
    '{"i":"x","t":[]}',
    '{/*c*/"t":"a"}',
]


class RawJsonNumber(str):
    """An unquoted JSON number that preserves its source text."""


def parse(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            content,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_to_field_type(value, field):
    """Cast the value to the field's type, or raise ValueError with the rejection reason."""
    if isinstance(value, (list, dict)):
        raise ValueError("nested_value")
    if isinstance(value, bool):
        value = json.dumps(value)
    if value is None:
        return None
    if field.type == "string":
        if len(value.encode()) > field.max_bytes:
            raise ValueError("too_long")
        return str(value)
    value = value.strip(" ")
    if not value:
        return None
    if field.type == "int":
        if re.fullmatch(r"[+-]?[0-9]+", value) and -(2**31) <= int(value) < 2**31:
            return int(value)
    elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        with np.errstate(over="ignore"):
            number = float(np.float32(value)) if field.type == "float" else float(value)
        if math.isfinite(number):
            return number
    raise ValueError("bad_number")


def expected_outcome(content):
    if not content.strip(" \t\r\n"):
        return ("blank",)
    record, values = parse(content), []
    if record is None:
        return "rejected", "not_one_object", None, content
    for field, (key,) in zip(TABLE.fields, FEED.paths):
        try:
            values.append(cast_to_field_type(record.get(key), field))
        except ValueError as error:
            return "rejected", str(error), field.name, content
    return "loaded", *values


def actual_outcome(row):
    if row.verdict == "rejected":
        return row.verdict, row.reason, row.column_name, row.content
    return (
        (row.verdict, row.t, row.i, row.d, row.f)
        if row.verdict == "loaded"
        else (row.verdict,)
    )


@pytest.fixture(scope="module")
def contents():
    """Return edge-case records, every key/value combination, and thousands of fuzzed records."""
    rng = random.Random(1)
    records = ENVELOPES + [
        f'{{"{key}":{value}}}' for key in "tidFx" for value in VALUES
    ]
    for _ in range(6000):
        record = f'{{"t":{rng.choice(VALUES)},"x":{rng.choice(VALUES)},"d":1.50}}'
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(record))
            noise = rng.choice(["", *'"\\{}[],:=. 0e-\t'])
            record = record[:offset] + noise + record[offset + rng.randrange(2) :]
        records.append(record)
    return records


def test_conversion_matches_python_reference(spark, contents):
    converted = FEED.convert(make_log_records(spark, contents)).collect()
    assert len(converted) == len(contents)
    assert {row.verdict for row in converted} == {"loaded", "rejected", "blank"}
    for row in converted:
        content = contents[row.line_no - 1]
        assert actual_outcome(row) == expected_outcome(content), content


def test_schema_drift_key_types_match_python_reference(spark, contents):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, type_names.get(type(value), "null"))
        for content in contents
        for key, value in (parse(content) or {}).items()
    )
    drift = audit_schema_drift(FEED, make_log_records(spark, contents)).collect()
    assert {(row.json_key, row.json_type): row.records for row in drift} == expected
    assert {row.json_key for row in drift if row.declared} == {"t", "i", "d", "F"}


def test_json_paths_traverse_only_objects(spark):
    lines = [
        '{"a":{"b":{"c":"[x"}}}',
        '{"a":{"b":{"c":1.50}}}',
        '{"a":{"B":{"c":"case"}}}',
        '{"a":" {\\"b\\":{\\"c\\":\\"text\\"}}"}',
        '{"a":[{"b":{"c":"array"}}]}',
        '{"a":{"b":{"c":{}}}}',
    ]
    converted_df = convert(
        make_log_records(spark, lines), Table("deep", (text("t"),)), [("a", "b", "c")]
    )
    actual = [row.reason or row.t for row in converted_df.orderBy("line_no").collect()]
    assert actual == ["[x", "1.50", None, None, None, "nested_value"]


def test_conversion_requires_one_path_per_column(spark):
    with pytest.raises(ValueError, match="needs 18 paths"):
        convert(make_log_records(spark, []), EVENT_FEED.table, EVENT_FEED.paths[:-1])
