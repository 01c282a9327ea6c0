"""Load a log delivery incrementally, at a cost proportional to its size, or roll one back.

Loading reads earlier loads only where their time ranges overlap the delivery, and rewrites none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    calendar_parts,
    timestamp_to_epoch_ms,
    timestamp_literal,
)
from playmart.functions.values import present
from playmart.operators import constraints, spans
from playmart.operators.joins import lookup, unseen
from playmart.operators.records import select_accepted_records
from playmart.plans.etl import job
from playmart.plans.etl.staging import (
    ANONYMOUS_PLAYS,
    build_event_feed,
    receive,
    staged_events,
    append_to_staging,
)
from playmart.plans.etl.star import time_rows, user_rows
from playmart.plans.upkeep import erasure
from playmart.schema import (
    REJECTED_RECORDS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    USERS,
    Table,
)
from playmart.sources.journal import Journal
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse


class LoadRetractionError(ValueError):
    """Raised when a load's rows cannot be distinguished from those of other loads."""


def deliver(
    warehouse: Warehouse,
    log_records: DataFrame,
    catalog: DataFrame,
    load: str,
    **staging_options,
) -> None:
    """Stage a delivery with ``stage_delivery``, then add its fact, time and user rows."""
    stage_delivery(warehouse, log_records, load, **staging_options)
    add_to_star(warehouse, catalog, load)


def stage_delivery(
    warehouse: Warehouse,
    log_records: DataFrame,
    load: str,
    mapping: str | None = None,
    keep_repeats: bool = False,
    earlier_events: DataFrame | None = None,
    erase: bool = False,
) -> None:
    """Append a delivery's records to ``staging_events``, using a mapping file if one is given.

    Unless ``keep_repeats`` is set, drop exact duplicates of staged events or of ``earlier_events``,
    a history stored outside the warehouse. Duplicates within the delivery are preserved.
    If ``erase`` is set, erase the accounts closed in this delivery before storing any of its rows.
    """
    feed = build_event_feed(warehouse, mapping)

    def write() -> None:
        with receive(warehouse, feed, log_records, load) as converted_df:
            events = select_accepted_records(converted_df).select(
                *STAGING_EVENTS.columns
            )
            if erase:
                erasure.erase_closed_accounts(warehouse, events)
            if not keep_repeats:
                existing_df = _find_duplicate_candidates(
                    warehouse, events, load, earlier_events
                )
                events = unseen(events, existing_df)
            append_to_staging(warehouse, STAGING_EVENTS, events, load)

    Journal(warehouse, load).once(STAGING_EVENTS, write)


def add_to_star(warehouse: Warehouse, catalog: DataFrame, load: str) -> None:
    """Append a staged load's fact rows and any new time and user dimension rows."""
    add_plays(warehouse, staged_events(warehouse, [load]), catalog, load)
    add_users(warehouse, load)


def add_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, load: str
) -> None:
    """Append fact rows for the given events and add any new timestamps to ``times``."""
    job.build_star(warehouse, events, catalog, load, tables=[SONGPLAYS])
    add_times(warehouse, warehouse.read_load(SONGPLAYS, load), load)


def add_times(warehouse: Warehouse, facts: DataFrame, load: str) -> None:
    def write() -> None:
        epoch_ms = timestamp_to_epoch_ms("start_time")
        stored_spans = warehouse.load_spans(TIMES, "times", epoch_ms)
        incoming_spans = spans.compute_spans(facts, epoch_ms) if stored_spans else []
        overlapping_df = warehouse.read_loads(
            TIMES, spans.find_overlapping_names(stored_spans, incoming_spans) - {load}
        )
        # Literal bounds push down to Parquet. Pad them because spans are truncated to milliseconds.
        bounds = [
            (timestamp_literal(low - 1), timestamp_literal(high + 1))
            for low, high in incoming_spans
        ]
        existing_df = overlapping_df.filter(
            spans.is_within_spans(F.col("start_time"), bounds)
        ).select("start_time")
        new_df = lookup(time_rows(facts), existing_df, ["start_time"], "anti")
        # Only the null start_time row can violate a constraint, and it is quarantined only once.
        # Any fact with a null start_time produces it, so validation need not rescan every fact.
        null_time_df = facts.select("start_time").filter("start_time IS NULL").limit(1)
        if not job.read_quarantined(
            warehouse, TIMES, set(warehouse.history(TIMES)) - {load}
        ).isEmpty():
            new_df = new_df.filter(present("start_time"))
            null_time_df = null_time_df.limit(0)
        reject_candidates_df = null_time_df.withColumns(calendar_parts("start_time"))
        job.insert(
            warehouse, TIMES, new_df, load, suspects=lambda: reject_candidates_df
        )

    Journal(warehouse, load).once(TIMES, write)


def add_users(warehouse: Warehouse, load: str) -> None:
    def write() -> None:
        users_df = user_rows(warehouse.read_load(STAGING_EVENTS, load))
        job.insert_new(
            warehouse, USERS, users_df, warehouse.read_other_loads(USERS, load), load
        )

    Journal(warehouse, load).once(USERS, write)


def retract(warehouse: Warehouse, load: str) -> None:
    """Roll back a delivery's events, facts, rejects and any dimension rows that only it produced.

    Other loads keep their rows and ids. Dimension rows are deleted first, while they can still be
    derived from the load, so the rollback is idempotent and safe to retry after an interruption.
    """
    warehouse.create(STAGING_EVENTS, SONGPLAYS)
    _require_retractable(warehouse, load)
    dimensions = ((USERS, STAGING_EVENTS, user_rows), (TIMES, SONGPLAYS, time_rows))
    for table, source, derive_rows in dimensions:
        load_df = warehouse.read_load(source, load)
        other_loads_df = warehouse.read_other_loads(source, load)
        delete_unreferenced_rows(
            warehouse, table, derive_rows(load_df), derive_rows(other_loads_df)
        )
    warehouse.clear_load(REJECTED_ROWS, f"{load}.{SONGPLAYS.name}")
    warehouse.clear_load(REJECTED_RECORDS, f"{load}.events")
    for table in (SONGPLAYS, ANONYMOUS_PLAYS, STAGING_EVENTS):
        warehouse.clear_load(table, load)


def unmatched_load_name(load: str) -> str:
    """Return the load name for a streaming batch's facts that have no matching song."""
    return f"{load}.waiting"


def delete_unreferenced_rows(
    warehouse: Warehouse,
    table: Table,
    candidates_df: DataFrame,
    referenced_df: DataFrame,
) -> None:
    """Delete candidate rows absent from ``referenced_df`` from a dimension and its quarantine.

    Rows of ``times`` are compared by timestamp only, since it determines the calendar columns.
    """
    compare_cols = [TIMES.key] if table == TIMES else list(table.columns)
    with ScratchSpace(warehouse.spark) as scratch:
        if (
            candidates_df := scratch.keep(candidates_df.select(compare_cols))
        ).isEmpty():
            return
        unreferenced_df = scratch.keep(
            unseen(candidates_df, referenced_df.select(compare_cols))
        )
        if table == TIMES:
            unreferenced_df = unreferenced_df.withColumns(calendar_parts(TIMES.key))
        warehouse.delete(
            table,
            constraints.select_valid_rows(unreferenced_df, table).select(compare_cols),
        )
        warehouse.delete(
            REJECTED_ROWS, constraints.select_invalid_rows(unreferenced_df, table)
        )


def _find_duplicate_candidates(
    warehouse: Warehouse, events: DataFrame, load: str, earlier_events: DataFrame | None
) -> DataFrame:
    """Return existing events in the incoming time ranges, using the session id if ``ts`` is null."""
    span_key = F.coalesce("ts", "sessionid", F.lit(0))
    incoming_spans = spans.compute_spans(events, span_key)
    overlapping_loads = spans.find_overlapping_names(
        warehouse.load_spans(STAGING_EVENTS, "times", span_key), incoming_spans
    )
    existing_df = warehouse.read_loads(STAGING_EVENTS, overlapping_loads - {load})
    existing_df = (
        existing_df
        if earlier_events is None
        else existing_df.unionByName(earlier_events)
    )
    return existing_df.filter(
        spans.is_within_spans(F.col("ts"), incoming_spans) | F.col("ts").isNull()
    )


def _require_retractable(warehouse: Warehouse, load: str) -> None:
    id_spans = warehouse.load_spans(SONGPLAYS, "ids", F.col(SONGPLAYS.key))
    if load not in id_spans or load not in warehouse.loads(STAGING_EVENTS):
        raise LoadRetractionError(f"{load} is unknown, unfinished or compacted")
    if unmatched_load_name(load) in id_spans:
        raise LoadRetractionError(
            f"{load} is a stream's batch, whose facts later batches add to"
        )
    later_loads = (
        name for name in id_spans if id_spans[load] and id_spans[name] > id_spans[load]
    )
    for name in (load, *later_loads):
        if Journal(warehouse, name).is_full_run():
            raise LoadRetractionError(
                f"the full run {name} built its facts from all loads at once"
            )
