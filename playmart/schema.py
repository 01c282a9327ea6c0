"""Warehouse table schemas: types, required columns, text widths and keys.

Parquet enforces none of these constraints, so they are declared here once and applied by
``operators.records`` when JSON is loaded and by ``operators.constraints`` when the star schema
is built.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

# Text widths in UTF-8 bytes: the default, and the wider limit used by the staged catalog.
TEXT_BYTES = 256
WIDE_TEXT_BYTES = 65_535

WHOLE_NUMBER = "decimal(18,0)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``rounded`` marks an integer rounded from a floating-point value."""

    name: str
    type: str
    required: bool = False
    max_bytes: int | None = None
    rounded: bool = False


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    ``key`` is the column that identifies a row. It is audited, never enforced; with
    ``generated_key`` it is a surrogate key assigned on write. ``sort_by`` orders each load within
    and across its files. ``partition_by`` lists the partition columns, which must come last.

    Rows of closed accounts are deleted, unless the table lists ``personal`` (PII) columns to null
    out instead. ``user_sql`` extracts the user ID in tables that have no user ID column.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    generated_key: bool = False
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    personal: tuple[str, ...] = ()
    user_sql: str | None = None

    def __post_init__(self) -> None:
        trailing_columns = self.columns[len(self.fields) - len(self.partition_by) :]
        if tuple(trailing_columns) != self.partition_by:
            raise ValueError(
                f"the partition columns of {self.name} must come last, in order"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that a writer must provide, which excludes a generated key."""
        return [
            f for f in self.fields if not (self.generated_key and f.name == self.key)
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def owner(self) -> str | None:
        """The SQL expression for a row's user ID, or ``None`` if the table has none."""
        return next(
            (c for c in self.columns if c in ("userid", "user_id")), self.user_sql
        )

    def part(self, *columns: str) -> Table:
        """Return a subset of the columns with their constraints, for validation before a join."""
        return Table(
            self.name, tuple(field for field in self.fields if field.name in columns)
        )

    def widened(self, width: int) -> Table:
        """Return a copy in which every text column allows at least ``width`` bytes."""
        wide = (
            replace(f, max_bytes=f.max_bytes and max(f.max_bytes, width))
            for f in self.fields
        )
        return replace(self, fields=tuple(wide))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> Table:
        attrs = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in json.loads(json_str).items()
        }
        return cls(
            **attrs | {"fields": tuple(Field(**field) for field in attrs["fields"])}
        )

    def unsorted(self) -> Table:
        """Return a copy without ``sort_by``, so that writes skip the sort shuffle."""
        return replace(self, sort_by=())


def text(name: str, required: bool = False, max_bytes: int = TEXT_BYTES) -> Field:
    return Field(name, "string", required, max_bytes)


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name="type"`` arguments."""
    return tuple(Field(name, type_) for name, type_ in types.items())


STAGING_EVENTS = Table(
    "staging_events",
    (
        text("artist"),
        text("auth"),
        text("firstname"),
        text("gender", max_bytes=1),
        Field("iteminsession", "int"),
        text("lastname"),
        Field("length", "double"),
        text("level"),
        text("location"),
        text("method"),
        text("page"),
        Field("registration", "double"),
        Field("sessionid", "bigint"),
        text("song"),
        Field("status", "int"),
        Field("ts", "bigint"),
        text("useragent"),
        Field("userid", "bigint"),
    ),
    key="sessionid",
    sort_by=("sessionid", "ts"),
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        text("artist_id", max_bytes=WIDE_TEXT_BYTES),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        text("artist_location", max_bytes=WIDE_TEXT_BYTES),
        text("artist_name", max_bytes=WIDE_TEXT_BYTES),
        text("song_id", max_bytes=WIDE_TEXT_BYTES),
        text("title", max_bytes=WIDE_TEXT_BYTES),
        Field("duration", "float"),
        Field("year", "int"),
    ),
    key="song_id",
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp_ntz"),
        Field("user_id", "bigint"),
        text("level"),
        text("song_id"),
        text("artist_id"),
        Field("session_id", "bigint"),
        text("location"),
        text("user_agent"),
    ),
    key="songplay_id",
    generated_key=True,
    personal=("user_id", "session_id", "location", "user_agent"),
)

USERS = Table(
    "users",
    (
        text("user_id", required=True),
        text("first_name", required=True),
        text("last_name", required=True),
        text("gender", max_bytes=1),
        text("level"),
    ),
    key="user_id",
)

SONGS = Table(
    "songs",
    (
        text("song_id", required=True),
        text("title", required=True),
        text("artist_id", required=True),
        Field("year", "int", required=True),
        Field("duration", WHOLE_NUMBER, required=True, rounded=True),
    ),
    key="song_id",
)

ARTISTS = Table(
    "artists",
    (
        text("artist_id", required=True),
        text("name", required=True),
        text("location"),
        Field("latitude", WHOLE_NUMBER, rounded=True),
        Field("longitude", WHOLE_NUMBER, rounded=True),
    ),
    key="artist_id",
)

TIMES = Table(
    "times",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", WHOLE_NUMBER),
        Field("day", WHOLE_NUMBER),
        Field("week", WHOLE_NUMBER),
        Field("month", WHOLE_NUMBER),
        Field("year", WHOLE_NUMBER),
        Field("weekday", WHOLE_NUMBER),
    ),
    key="start_time",
)

# Staged events with lineage columns: the source file and line number.
TRACED_EVENTS = Table(
    "traced_events",
    fields(file_path="string", line_no="bigint") + STAGING_EVENTS.fields,
)

# Raw records that could not be staged, with their original text.
REJECTED_RECORDS = Table(
    "rejected_records",
    fields(
        feed="string",
        file_path="string",
        line_no="bigint",
        reason="string",
        column_name="string",
        content="string",
    ),
    user_sql=r"""regexp_extract(content, r'(?i)"user_?id"\s*:\s*"?\s*([+-]?\d+)')""",
)

# Rows that violated a constraint of their target table, serialized as JSON.
REJECTED_ROWS = Table(
    "rejected_rows",
    fields(table_name="string", column_name="string", rule="string", content="string"),
    user_sql="get_json_object(content, '$.user_id')",
)

# The IDs of erased users. No other data about them is retained.
CLOSED_ACCOUNTS = Table("closed_accounts", fields(closed_id="bigint"))

# Listed in commit order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIMES)
CORE_TABLES = STAGING_TABLES + STAR_TABLES
