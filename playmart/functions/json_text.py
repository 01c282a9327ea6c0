r"""Strict parsing of a single JSON object with Spark's built-in parser.

``from_json`` is lenient in three ways that would corrupt a load. This module works around each
without leaving the JVM:

* It ignores trailing content after the first value. The record is therefore wrapped in an envelope
  whose sentinel entry only lands in the expected position if the record is exactly one value.
* It normalizes numbers read as strings, so ``1.50`` becomes ``1.5``. ``add_type_markers`` therefore
  quotes numbers with a fraction or an exponent.
* It returns the same text for the array ``[1]`` and the string ``"[1]"``. ``add_type_markers``
  therefore prepends ``=`` to strings that start with ``[``, ``{`` or ``=``.

Adding markers costs more than parsing, so use ``is_ambiguous`` to find the few records that need it.

Per-column functions return SQL strings, because a load applies them to dozens of columns and one
``selectExpr`` is much cheaper to build than hundreds of ``Column`` calls.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Randomized so that a record cannot close the envelope and forge the sentinel entry.
_SENTINEL_KEY = f"s{uuid.uuid4().hex[:12]}"

# A quote after a word character ends a key; a backslash-escaped quote does not start a string.
_REWRITTEN_NUMBER = r'"(?<=\w")(\s*:\s*)(-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}])'
_AMBIGUOUS_STRING = r'"(?=[\[{=]|\\u00(?:5[bB]|7[bB]|3[dD]))(?<!\\")'
_ANY_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def is_blank(content: str) -> str:
    """Return a SQL predicate for text that is empty or only spaces, tabs and line breaks."""
    return rf"{content} RLIKE r'\A[ \t\r\n]*+\z'"


def extract_object_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of top-level ``keys`` as strings into a struct of ``v0``, ``v1``, ...

    Keys match case-sensitively. The struct is null unless the text is exactly one JSON object.
    """
    named_fields = ", ".join(f"`{key}`: string" for key in keys)
    positional_fields = ", ".join(
        f"v{position}: string" for position in range(len(keys))
    )
    values = _parse_single_object(
        text, f"struct<{named_fields}, {_SENTINEL_KEY}: string>"
    )
    return values.cast(f"struct<{positional_fields}, seal: string>")


def add_type_markers(text: Column) -> Column:
    """Mark ambiguous JSON values so that ``is_nested`` and ``scalar_text`` read them correctly."""
    quoted = F.regexp_replace(text, _REWRITTEN_NUMBER, '"$1"$2"')
    return F.regexp_replace(quoted, _AMBIGUOUS_STRING, '"=')


def is_ambiguous(value: str, preserve_number_format: bool) -> str:
    """Return a SQL predicate for an unmarked value that may parse differently with type markers."""
    if not preserve_number_format:
        return _starts_with_any(value, "[{=")
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    return (
        _starts_with_any(value, "[{=-0123456789")
        + f""" OR endswith({value}, 'Infinity"')"""
    )


def is_nested(value: str) -> str:
    """Return a SQL predicate for a type-marked value that is an array or an object."""
    return _starts_with_any(value, "[{")


def get_member(value: str, key: str) -> str:
    """Return SQL that extracts ``key``, markers intact, from a marked object; null for non-objects."""
    members = "from_json(if(startswith(v, '{'), v, NULL), 'map<string,string>')"
    return f"transform(array({value}), v -> {members}['{key}'])[0]"


def scalar_text(value: str) -> str:
    """Return SQL for the text of a string, number or boolean, with any type marker stripped."""
    return f"if(startswith({value}, '='), substring({value}, 2), {value})"


def key_types(content: str) -> Column:
    """Return an array of (json_key, json_type) per top-level key; null unless one JSON object."""
    members = _parse_single_object(
        F.regexp_replace(content, _ANY_STRING, '"=$1'), "map<string,string>"
    )

    def describe_key(key: Column, value: Column) -> Column:
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("="), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(key, F.lit(2)).alias("json_key"), json_type.alias("json_type")
        )

    return _evaluate_once(
        members,
        lambda m: F.transform(
            F.array_distinct(F.map_keys(m)), lambda k: describe_key(k, m[k])
        ),
    )


def _starts_with_any(value: str, characters: str) -> str:
    return f"ascii({value}) IN ({', '.join(str(ord(character)) for character in characters)})"


def _parse_single_object(text: Column, object_type: str) -> Column:
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":"end"}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        entries = parsed[_SENTINEL_KEY]
        is_valid = parsed["malformed"].isNull() & (F.size(entries) == 2)
        return F.when(
            is_valid & (F.get(entries, 1)[_SENTINEL_KEY] == "end"), F.get(entries, 0)
        )

    schema = f"{_SENTINEL_KEY} array<{object_type}>, malformed string"
    return _evaluate_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
