"""Reprocess quarantined records after a column width or a mapping has been corrected."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.records import select_accepted_records, rejected
from playmart.plans.etl.staging import Feed, append_to_staging
from playmart.schema import REJECTED_RECORDS, Table
from playmart.sources.journal import Journal
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse


def replay_rejects(
    warehouse: Warehouse,
    feed: Feed,
    load: str,
    text_bytes: int | None = None,
    into: Table | None = None,
) -> None:
    """Revalidate quarantined records with the feed's JSON paths, optionally widening text columns.

    Records that now pass move to the staging table, or to ``into`` if their original load targeted
    that table. The rest stay quarantined with an updated rejection reason. The source files are
    not read. An interrupted replay must be resumed with the same load name; rerunning a completed
    replay is a no-op.
    """
    table = into or feed.table
    widened_feed = replace(feed, table=feed.table.widened(text_bytes or 0))
    warehouse.create(table, REJECTED_RECORDS)
    # Skip records quarantined before the table's last reset, as their loads no longer exist.
    quarantine_loads = {
        f"{previous_load}.{feed.name}" for previous_load in warehouse.history(table)
    }
    quarantine_loads &= set(warehouse.loads(REJECTED_RECORDS))

    def revalidate(records: DataFrame) -> DataFrame:
        old_error = F.struct("reason", "column_name").alias("earlier")
        return widened_feed.convert(
            records.select("*", old_error).drop("reason", "column_name")
        )

    def stage_valid_records() -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            records = warehouse.read_loads(REJECTED_RECORDS, quarantine_loads)
            append_to_staging(
                warehouse,
                table,
                scratch.keep(select_accepted_records(revalidate(records))),
                load,
            )

    def update_quarantine() -> None:
        warehouse.revise(
            REJECTED_RECORDS,
            lambda records: revalidate(records).filter(
                "earlier <> struct(reason, column_name)"
            ),
            lambda records: rejected(revalidate(records)),
            quarantine_loads,
        )

    Journal(warehouse, load).once(table, stage_valid_records)
    Journal(warehouse, f"{load}.released").once(table, update_quarantine)
