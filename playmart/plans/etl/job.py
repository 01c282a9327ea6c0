"""Warehouse entry points: reset tables, stage feeds, build the star schema, or run the full ETL.

Writes are append-only: running twice appends the data twice, and a full refresh is ``reset``
followed by ``run_etl``. Each table commits independently, so a failure does not roll back earlier
tables. Every run is a named load; reusing the name of an interrupted run resumes it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.operators import constraints
from playmart.operators.joins import unseen
from playmart.plans.etl.staging import SONG_FEED, build_event_feed, stage, staged_events
from playmart.plans.etl.star import DerivedStar, suspect_songplay_rows, time_rows
from playmart.schema import (
    CORE_TABLES,
    REJECTED_RECORDS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIMES,
    USERS,
    Table,
)
from playmart.sources import feeds
from playmart.sources.journal import Journal
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse, new_load_name


@dataclass(frozen=True)
class Sources:
    """Path prefixes or archives for both feeds, and an optional mapping file for the log.

    The catalog may be split into multiple parts; see ``load_catalog``.
    """

    log: str
    catalog: str | Iterable[str]
    mapping: str | None = None


@dataclass(frozen=True)
class Options:
    """Options for an ETL run.

    ``strict`` fails a table's write on the first record or row that would be quarantined.
    ``sort_events`` sorts stored events by session, at the cost of one shuffle.
    ``account_files`` writes per-file record counts by status to ``loaded_files``.
    """

    strict: bool = False
    sort_events: bool = True
    account_files: bool = False


def reset(warehouse: Warehouse) -> None:
    """Drop the staging and star schema tables, including their data, and recreate them empty."""
    warehouse.drop(*CORE_TABLES)
    warehouse.create(*CORE_TABLES)


def run_etl(
    warehouse: Warehouse,
    sources: Sources,
    load: str | None = None,
    options: Options = Options(),
) -> None:
    """Append both feeds to staging, then append star schema rows built from all staged data."""
    load = load or new_load_name()
    warehouse.create(*CORE_TABLES)
    Journal(warehouse, load).begin_attempt()
    load_staging(warehouse, sources, load, options)
    events = staged_events(warehouse)
    catalog = warehouse.read(STAGING_SONGS)
    build_star(warehouse, events, catalog, load, options.strict)


def load_staging(
    warehouse: Warehouse,
    sources: Sources,
    load: str | None = None,
    options: Options = Options(),
) -> None:
    """Append the log to ``staging_events``, then the catalog to ``staging_songs``."""
    load = load or new_load_name()
    load_log(warehouse, sources.log, sources.mapping, load, options)
    load_catalog(warehouse, sources.catalog, load, options)


def load_log(
    warehouse: Warehouse,
    source: str | DataFrame,
    mapping_path: str | None,
    load: str,
    options: Options = Options(),
) -> None:
    """Append JSON Lines files or raw records to ``staging_events``, using a mapping file."""
    feed = build_event_feed(warehouse, mapping_path)
    if not options.sort_events:
        feed = replace(feed, table=STAGING_EVENTS.unsorted())

    def write() -> None:
        records = (
            feeds.read_lines(warehouse.spark, source)
            if isinstance(source, str)
            else source
        )
        stage(warehouse, feed, records, load, options.strict, options.account_files)

    Journal(warehouse, load).once(STAGING_EVENTS, write)


def load_catalog(
    warehouse: Warehouse,
    source: str | Iterable[str],
    load: str,
    options: Options = Options(),
) -> None:
    """Append single-record JSON files to ``staging_songs``, matching keys to column names.

    Multiple prefixes are read sequentially and committed as one load, so a generator can fetch and
    release one part at a time. A resumed load must be given all the parts again.
    """

    def write() -> None:
        with feeds.delivered_documents(warehouse.spark, source) as records:
            stage(
                warehouse,
                SONG_FEED,
                records,
                load,
                options.strict,
                options.account_files,
            )

    Journal(warehouse, load).once(STAGING_SONGS, write)


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load: str | None = None,
    strict: bool = False,
    tables: Sequence[Table] = STAR_TABLES,
) -> None:
    """Append to each star table in order. ``times`` is built from the full stored fact table."""
    load = load or new_load_name()
    star = DerivedStar(events, catalog)
    journal = Journal(warehouse, load)

    def write(table: Table) -> None:
        rows = (
            time_rows(warehouse.read(SONGPLAYS))
            if table == TIMES
            else star.offered(table)
        )
        if table == USERS:
            # Materialize this small result so that validation does not rescan the whole log.
            with ScratchSpace(warehouse.spark) as scratch:
                insert(warehouse, table, scratch.keep(rows), load, strict)
        else:
            suspects = partial(suspect_songplay_rows, events, catalog)
            insert(
                warehouse,
                table,
                rows,
                load,
                strict,
                suspects if table == SONGPLAYS else None,
            )

    for table in tables:
        journal.once(table, partial(write, table))


def insert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    load: str,
    strict: bool = False,
    suspects: Callable[[], DataFrame] | None = None,
) -> None:
    """Validate and append rows, generating surrogate keys above the existing ones.

    Rows that violate a constraint go to ``rejected_rows``. With ``strict`` they raise
    ``ConstraintViolation`` instead, and the table is left unchanged. ``suspects`` returns a subset
    of the rows that is cheaper to check for violations.
    """
    warehouse.create(table)
    if strict:
        constraints.enforce_constraints(suspects() if suspects else rows, table)
    with checked(warehouse, table, rows, load, suspects=suspects) as valid_rows:
        warehouse.append(table, valid_rows, load)


def insert_new(
    warehouse: Warehouse, table: Table, rows: DataFrame, known: DataFrame, load: str
) -> None:
    """Append the distinct rows not in ``known``. Each invalid row is quarantined only once."""
    with ScratchSpace(warehouse.spark) as scratch:
        new_rows = scratch.keep(unseen(rows, known))
        warehouse.append(table, constraints.select_valid_rows(new_rows, table), load)
        if not (
            invalid_rows := constraints.select_invalid_rows(new_rows, table)
        ).isEmpty():
            existing = read_quarantined(
                warehouse, table, set(warehouse.history(table)) - {load}
            )
            warehouse.append(
                REJECTED_ROWS, unseen(invalid_rows, existing), f"{load}.{table.name}"
            )


@contextmanager
def checked(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    load: str,
    keep: Sequence[str] = (),
    suspects: Callable[[], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield the valid rows for the caller to write, then quarantine the invalid ones.

    Violations are counted during that write and queried only if there are any, so a fact table
    without violations is computed once and never cached.
    """
    metrics = Observation()
    observed = rows.observe(
        metrics, F.count_if(constraints.violates_constraints(table)).alias("broken")
    )
    yield constraints.select_valid_rows(observed, table, *keep)
    try:
        all_valid = metrics.get["broken"] == 0
    except (KeyError, Py4JJavaError):
        # Spark reports no metric when it optimizes away an empty part of the plan.
        all_valid = False
    if all_valid:
        warehouse.clear_load(REJECTED_ROWS, f"{load}.{table.name}")
    else:
        quarantine_invalid_rows(
            warehouse, table, suspects() if suspects else rows, load
        )


def quarantine_invalid_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, load: str
) -> None:
    """Append the rows that violate the table's constraints to ``rejected_rows``."""
    warehouse.append(
        REJECTED_ROWS,
        constraints.select_invalid_rows(rows, table),
        f"{load}.{table.name}",
    )


def read_quarantined(
    warehouse: Warehouse, table: Table, loads: Collection[str]
) -> DataFrame:
    """Return the records or rows that the given loads quarantined for a table."""
    suffix = table.name.removeprefix("staging_")
    quarantine_table = REJECTED_RECORDS if table in STAGING_TABLES else REJECTED_ROWS
    return warehouse.read_loads(
        quarantine_table, [f"{load}.{suffix}" for load in loads]
    )
