"""A durable log of the tables that a named load has committed, so that it can be resumed."""

from __future__ import annotations

from collections.abc import Callable

from playmart.schema import STAGING_EVENTS, Table
from playmart.sources import storage
from playmart.sources.warehouse import Warehouse, validate_load_name


class Journal:
    """The commit log of one load. All state is stored on the file system.

    Each entry is an empty marker folder, created atomically. It is stored inside the table it
    refers to, so dropping a table also removes its entries. Attempts are counted in the first
    table that a run writes.
    """

    def __init__(self, warehouse: Warehouse, load: str):
        self._warehouse = warehouse
        self._load = validate_load_name(load)

    def begin_attempt(self) -> None:
        """Record the start of a new load attempt."""
        self._warehouse.create(STAGING_EVENTS)
        self._record(STAGING_EVENTS, "started", self._starts() + 1)

    def committed_in(self, table: Table) -> int | None:
        """Return the 1-based attempt that committed the table, or ``None`` if uncommitted."""
        return min(self._attempts(table, "committed"), default=None)

    def is_full_run(self) -> bool:
        """Return whether the load builds the star schema from the full staging tables."""
        return self._starts() > 0

    def once(self, table: Table, write: Callable[[], object]) -> None:
        """Run ``write`` unless the load has already committed the table.

        A failure before the entry is recorded leaves the table uncommitted; the next attempt then
        overwrites the load's own folder.
        """
        self._warehouse.create(table)
        if self.committed_in(table) is None:
            write()
            self._record(table, "committed", max(self._starts(), 1))

    def _starts(self) -> int:
        return max(self._attempts(STAGING_EVENTS, "started"), default=0)

    def _folder(self, table: Table) -> str:
        return f"{self._warehouse.journal_folder(table)}/{self._load}"

    def _record(self, table: Table, state: str, attempt: int) -> None:
        storage.make_folder(
            self._warehouse.spark, f"{self._folder(table)}/{state}-{attempt}"
        )

    def _attempts(self, table: Table, state: str) -> list[int]:
        entries = storage.list_names(self._warehouse.spark, self._folder(table))
        return [
            int(name.split("-")[1]) for name in entries if name.startswith(f"{state}-")
        ]
