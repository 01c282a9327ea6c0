"""Load raw records into staging tables and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import is_play
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.records import (
    BLANK,
    LOADED,
    REJECTED,
    JsonPath,
    select_accepted_records,
    convert,
    rejected,
)
from playmart.schema import (
    CLOSED_ACCOUNTS,
    REJECTED_RECORDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    fields,
)
from playmart.sources.feeds import with_line_numbers
from playmart.sources.mappings import EVENT_PATHS, SONG_PATHS, read_mapping
from playmart.sources.storage import ScratchSpace, materialize
from playmart.sources.warehouse import Warehouse, with_owner_id

# Audit table with the loaded, rejected and blank record counts of each file.
LOADED_FILES = Table(
    "loaded_files",
    fields(
        feed="string",
        file_path="string",
        loaded="bigint",
        rejected="bigint",
        blank="bigint",
    ),
)

# Anonymized plays of closed accounts, which must not be staged but still count in the fact table.
ANONYMOUS_PLAYS = Table(
    "anonymous_plays",
    STAGING_EVENTS.part("artist", "song", "length", "level", "page", "ts").fields,
)


@dataclass(frozen=True)
class Feed:
    """A source of raw records, with its target table and the JSON path of each column."""

    name: str
    table: Table
    paths: tuple[JsonPath, ...]

    def convert(self, records: DataFrame) -> DataFrame:
        return convert(records, self.table, self.paths)


EVENT_FEED = Feed("events", STAGING_EVENTS, EVENT_PATHS)
SONG_FEED = Feed("songs", STAGING_SONGS, SONG_PATHS)


def build_event_feed(warehouse: Warehouse, mapping_path: str | None) -> Feed:
    """Build the event feed from an optional mapping file. Raise ``MappingError`` if invalid."""
    if mapping_path is None:
        return EVENT_FEED
    return replace(EVENT_FEED, paths=read_mapping(warehouse.spark, mapping_path))


class BadRecordError(Exception):
    """Raised when a strict load encounters a record that cannot be loaded."""

    def __init__(self, file_path: str, line_no: int, reason: str, column: str | None):
        column_suffix = f" in {column}" if column else ""
        super().__init__(f"{file_path}, line {line_no}: {reason}{column_suffix}")
        self.file_path = file_path
        self.line_no = line_no
        self.reason = reason
        self.column = column


@contextmanager
def receive(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load: str,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Parse a batch once, quarantine its bad records, and yield the parsed records.

    They are materialized as Parquet in shared storage, so losing an executor causes no reparsing.
    With ``strict``, the first bad record raises ``BadRecordError`` before any table is written.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        parsed = scratch.keep(feed.convert(records))
        rejects = with_line_numbers(rejected(parsed), parsed)
        if strict:
            error_details = F.struct("file_path", "line_no", "reason", "column_name")
            if first_error := rejects.agg(F.min(error_details)).first()[0]:
                raise BadRecordError(*first_error)
        else:
            rejects = rejects.withColumn("feed", F.lit(feed.name))
            warehouse.append(REJECTED_RECORDS, rejects, f"{load}.{feed.name}")
        yield parsed


def stage(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load: str,
    strict: bool = False,
    account_files: bool = False,
) -> None:
    """Append a batch to staging, and optionally write per-file counts to ``loaded_files``."""
    with receive(warehouse, feed, records.drop("delivered_at"), load, strict) as parsed:
        append_to_staging(warehouse, feed.table, select_accepted_records(parsed), load)
        if account_files:
            file_stats = parsed.groupBy(
                F.lit(feed.name).alias("feed"), "file_path"
            ).agg(*(_count(status) for status in (LOADED, REJECTED, BLANK)))
            warehouse.append(LOADED_FILES, file_stats, f"{load}.{feed.name}")


def append_to_staging(
    warehouse: Warehouse, table: Table, rows: DataFrame, load: str
) -> None:
    """Append materialized rows to a staging table. Closed accounts retain only anonymized plays."""
    if table.name == STAGING_EVENTS.name and warehouse.exists(CLOSED_ACCOUNTS):
        plays = with_owner_id(rows.filter(is_play()), table)
        closed = warehouse.read(CLOSED_ACCOUNTS)
        warehouse.append(
            ANONYMOUS_PLAYS, lookup(plays, closed, ["closed_id"], "semi"), load
        )
    warehouse.append(table, rows, load)


def staged_events(
    warehouse: Warehouse, loads: Collection[str] | None = None
) -> DataFrame:
    """Read the star schema's input: events and anonymized plays from the given loads, or all."""
    if loads is None:
        events = warehouse.read(STAGING_EVENTS)
        loads = warehouse.history(STAGING_EVENTS)
    else:
        events = warehouse.read_loads(STAGING_EVENTS, loads)
    if not warehouse.loads(ANONYMOUS_PLAYS):
        return events
    return union_all([events, warehouse.read_loads(ANONYMOUS_PLAYS, loads)])


def stage_with_folder_report(
    warehouse: Warehouse, feed: Feed, records: DataFrame, load: str
) -> DataFrame:
    """Stage a batch, and count the files, loaded records and distinct keys of each folder."""
    with receive(warehouse, feed, records.drop("delivered_at"), load) as parsed:
        append_to_staging(warehouse, feed.table, select_accepted_records(parsed), load)
        loaded_key = F.when(F.col("verdict") == LOADED, F.col(feed.table.key))
        return materialize(
            parsed.groupBy(F.lit(feed.name).alias("feed"), _folder()).agg(
                F.count_distinct("file_path").alias("files"),
                _count(LOADED),
                F.count_distinct(loaded_key).alias("distinct_keys"),
            )
        )


def stage_clean_folders(
    warehouse: Warehouse, feed: Feed, records: DataFrame, load: str
) -> DataFrame:
    """Load each folder atomically, and report the first bad record in each failed folder.

    All folders are validated in one pass and the valid ones appended in one write, so the cost does
    not depend on the number of folders.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        parsed = scratch.keep(
            feed.convert(records.drop("delivered_at")).select("*", _folder())
        )
        first_errors = (
            with_line_numbers(rejected(parsed), parsed)
            .groupBy("folder")
            .agg(F.min(F.struct("file_path", "line_no")).alias("bad"))
        )
        report = materialize(
            parsed.groupBy("folder")
            .agg(_count(LOADED))
            .join(first_errors, "folder", "left")
            .selectExpr(
                "folder",
                "if(bad IS NULL, 'loaded', 'failed') AS status",
                "if(bad IS NULL, loaded, 0) AS rows_written",
                "bad.file_path AS bad_file",
                "bad.line_no AS bad_line_no",
            )
        )
        valid_folders = report.filter("status = 'loaded'").select("folder")
        rows = salted_lookup(
            select_accepted_records(parsed), valid_folders, ["folder"], "semi"
        )
        append_to_staging(warehouse, feed.table, rows, load)
        return report


def _count(status: str) -> Column:
    return F.count_if(F.col("verdict") == status).alias(status)


def _folder() -> Column:
    name_length = "length(substring_index(file_path, '/', -1))"
    return F.expr(f"left(file_path, length(file_path) - {name_length})").alias("folder")
