"""Read mapping files, which map each event table column to a JSON path in a log record.

A mapping is ``{"jsonpaths": ["$['artist']", "$.client.userId", ...]}`` with one path per column,
in table order.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from playmart.operators.records import JsonPath
from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources import feeds

# The keys of a log record, in the order of the event table's columns.
EVENT_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

EVENT_PATHS = tuple((key,) for key in EVENT_KEYS)
SONG_PATHS = tuple((name,) for name in STAGING_SONGS.columns)

_PATH = re.compile(r"\$(?:\['\w+'\]|\.\w+)+", re.ASCII)


class MappingError(ValueError):
    """A mapping file is missing, malformed or does not match the event table's schema."""


def read_mapping(spark: SparkSession, path: str) -> tuple[JsonPath, ...]:
    """Read the JSON paths from the mapping file at ``path``, which may be inside an archive."""
    rows = feeds.read_document(spark, path).select("content").take(2)
    if len(rows) != 1:
        raise MappingError(f"{path} is not one mapping file")
    return tuple(
        split_json_path(json_path) for json_path in parse_mapping_paths(rows[0].content)
    )


def parse_mapping_paths(content: str) -> list[str]:
    """Return a mapping's raw JSON path strings, or raise ``MappingError`` if it is invalid."""
    try:
        mapping = json.loads(content, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise MappingError(f"the mapping is not JSON: {error}") from error
    paths = mapping.get("jsonpaths") if isinstance(mapping, dict) else None
    if not isinstance(paths, list):
        raise MappingError(
            "the mapping must be an object with a list under 'jsonpaths'"
        )
    if len(paths) != len(STAGING_EVENTS.fields):
        raise MappingError(
            f"{len(paths)} paths cannot fill {len(STAGING_EVENTS.fields)} columns"
        )
    for path in paths:
        if not isinstance(path, str) or not _PATH.fullmatch(path):
            raise MappingError(f"{path!r} is not a path of ['name'] and .name steps")
    return paths


def split_json_path(json_path: str) -> JsonPath:
    """Split a valid JSON path string into its keys."""
    return tuple(re.findall(r"\w+", json_path))


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")
