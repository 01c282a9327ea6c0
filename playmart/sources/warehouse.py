"""A database of managed Parquet tables with atomic, idempotent writes.

Every table is registered in the session catalog, so ``spark.sql`` can query it. Rows are staged
next to their table and moved in on commit, so readers never see a partial load. Existing data is
kept until its replacement is fully written, and the next writer recovers an interrupted swap.
The warehouse assumes one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.values import is_in_values, sql_literal
from playmart.operators import spans
from playmart.operators.constraints import generate_surrogate_ids
from playmart.operators.frames import fits_broadcast, create_literal_df
from playmart.operators.joins import lookup
from playmart.schema import CLOSED_ACCOUNTS, Table
from playmart.sources import storage

# The temporary column holding a row's load name, and the subfolder for an overwritten load's data.
_LOAD, _SUCCESSOR = "_load", "-rows"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


def new_load_name() -> str:
    return f"load-{uuid.uuid4().hex}"


def validate_load_name(name: str) -> str:
    """Return the load name, or raise ``ValueError`` if it is not a safe folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits and, after the first, _ . -"
        )
    return name


@dataclass(frozen=True)
class PendingWrite:
    """A staged, uncommitted write. Its rows are not visible to readers until published."""

    table: Table
    files: storage.ScratchSpace


class Warehouse:
    """A database whose tables are written by partition or, if unpartitioned, by named load.

    Every write is checked against ``closed_accounts``, so no job can reintroduce an erased user.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Open the database; if it is missing, create it at ``location`` or Spark's default."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a database name")
        self.spark, self.database = spark, database
        location_clause = f"LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        self.location = unquote(spark.catalog.getDatabase(database).locationUri)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse in the cluster's shared folder, dropped after the run."""
        folder = storage.new_shared_folder(spark)
        db = cls(spark, folder.rsplit("/", 1)[1], folder)
        storage.register_run_cleanup(
            lambda: spark.sql(f"DROP DATABASE `{db.database}` CASCADE")
        )
        return db

    # Tables

    def name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def journal_folder(self, table: Table) -> str:
        """Return the journal and definition folder, which marks a table as warehouse-managed."""
        return f"{self.folder(table)}/_journal"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, re-registering it if an earlier session created it."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if storage.exists(self.spark, self.journal_folder(table)):
            self._attach(table)
            return True
        return False

    def tables(self) -> set[Table]:
        """Return the stored definitions of all tables created in this warehouse by any job."""
        names = storage.list_names(self.spark, self.location)
        paths = (self._declaration(Table(name, ())) for name in names)
        existing_paths = (path for path in paths if storage.exists(self.spark, path))
        return {
            Table.from_json(storage.read_text(self.spark, path))
            for path in existing_paths
        }

    def create(self, *tables: Table) -> None:
        """Prepare tables for writing: create missing ones and recover interrupted swaps."""
        for table in tables:
            if self.exists(table):
                if not storage.exists(self.spark, self.journal_folder(table)):
                    raise ValueError(
                        f"{self.name(table)} exists but is not a warehouse table"
                    )
                self._finish_commits(table)
            elif self.exists(_retired_table(table)) and self.exists(
                _draft_table(table)
            ):
                # Complete a rewrite that was interrupted between its two renames.
                self._rename(_draft_table(table), table)
                self._drop(_retired_table(table))
            else:
                self._declare(table)
            if not storage.exists(self.spark, self._declaration(table)):
                storage.write_text(
                    self.spark, self._declaration(table), table.to_json()
                )

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist, with their data and leftovers from interrupted writes."""
        for table in tables:
            self._drop(_retired_table(table), _draft_table(table), table)

    def tidy(self, table: Table) -> None:
        """Complete the table's committed writes and discard uncommitted ones."""
        self.create(table)
        self._drop(_retired_table(table), _draft_table(table))

    # Reading

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name(table))

    def loads(self, table: Table) -> list[str]:
        """List the table's current loads. A rewrite consolidates all earlier loads into one."""
        return _filter_visible_names(storage.list_names(self.spark, self.folder(table)))

    def history(self, table: Table) -> list[str]:
        """List every load committed to the table since it was created."""
        return _filter_visible_names(
            storage.list_names(self.spark, self.journal_folder(table))
        )

    def read_load(self, table: Table, load: str) -> DataFrame:
        """Read the rows of one load. The result is empty once a rewrite has consolidated it."""
        return self.read_loads(table, [validate_load_name(load)])

    def read_loads(self, table: Table, loads: Collection[str]) -> DataFrame:
        folders = [
            f"{self.folder(table)}/{load}"
            for load in set(loads) & set(self.loads(table))
        ]
        if not folders:
            return self._no_rows(table)
        return self.spark.read.schema(table.ddl).parquet(
            *sorted(folders), recursiveFileLookup=True
        )

    def read_other_loads(self, table: Table, *loads: str) -> DataFrame:
        """Read the table excluding ``loads``, so a retry does not see its own earlier output."""
        return self.read_loads(table, set(self.loads(table)) - set(loads))

    def load_spans(
        self, table: Table, label: str, value: Column
    ) -> dict[str, list[spans.Span]]:
        """Return each load's value ranges, computed once and cached in a marker in its folder."""
        folder = storage.escape_glob(self.folder(table))
        prefix = f"_{label}@"
        by_load = {}
        for path in storage.matches(self.spark, f"{folder}/*/{prefix}*"):
            *_, load, marker = path.split("/")
            by_load[load] = spans.parse(marker.removeprefix(prefix))
        if uncached := set(self.loads(table)) - set(by_load):
            load_col = F.lit(*uncached) if len(uncached) == 1 else _load_name_column()
            computed = spans.compute_spans_by_group(
                self.read_loads(table, uncached), load_col, value
            )
            for load in uncached:
                by_load[load] = computed.get(load, [])
                marker = prefix + spans.encode_spans(by_load[load])
                storage.make_folder(self.spark, f"{self.folder(table)}/{load}/{marker}")
        return by_load

    def next_id(self, table: Table) -> int:
        """Return an ID greater than any in an unpartitioned table, or 0 if it is empty."""
        by_load = self.load_spans(table, "ids", F.col(table.key))
        return max(
            (high + 1 for id_spans in by_load.values() for _, high in id_spans),
            default=0,
        )

    # Writing

    def append(self, table: Table, df: DataFrame, load: str) -> None:
        """Append rows to an unpartitioned table, in a folder named after the load.

        A generated key is added if its column is missing. Writing the same load again overwrites
        it, so a retry never creates duplicates. Other loads are unaffected.
        """
        self.publish(self.prepare(table, df, load))

    def prepare(self, table: Table, df: DataFrame, load: str) -> PendingWrite:
        """Stage rows without exposing them to readers. This is the first phase of ``append``."""
        if table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned; overwrite or merge its partitions"
            )
        pending = self._begin(table)
        df = _range_partition_and_sort(self._admitted(table, df), table.sort_by)
        df.write.parquet(f"{pending.files.folder}/{_LOAD}={validate_load_name(load)}")
        return pending

    def publish(self, pending: PendingWrite) -> None:
        """Commit a staged write and move its files into the table."""
        storage.make_folder(self.spark, f"{pending.files.folder}/_committed")
        self._install(pending.table, pending.files.folder)
        pending.files.remove()

    def overwrite_partitions(
        self, table: Table, df: DataFrame, rebalance: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Each task writes one file per partition it has rows for. At the cost of a shuffle,
        ``rebalance`` writes a small partition as one file while still splitting a large one.
        """
        if not table.partition_by:
            raise ValueError(
                f"{table.name} is not partitioned; append to it or rewrite it"
            )
        self._replace(table, df, (), rebalance)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys`` and delete existing rows whose keys appear in ``removed``.

        Keys must not be null. The table must have one partition column, present in both DataFrames;
        only the affected partitions are read and rewritten. The merge is idempotent.
        ``removed`` is read more than once, so it should be materialized.
        """
        self.create(table)
        (partition_col,) = table.partition_by
        with storage.ScratchSpace(self.spark) as scratch:
            df = scratch.keep(_cast_to_schema(df, table))
            keys_df = df.select(partition_col, *keys)
            if removed is not None:
                keys_df = keys_df.unionByName(removed.select(partition_col, *keys))
            affected = partition_values(keys_df, partition_col)
            existing_df = self.read(table).filter(is_in_values(partition_col, affected))
            merged_df = existing_df.join(
                keys_df.select(*keys), list(keys), "anti"
            ).unionByName(df)
            # With one or two partitions, the output files are large enough without rebalancing.
            self._replace(
                table, merged_df, [(value,) for value in affected], len(affected) > 2
            )

    def revise(
        self,
        table: Table,
        row_filter: Transform,
        transform: Transform | None = None,
        loads: Collection[str] | None = None,
    ) -> None:
        """Apply ``transform`` only to loads or partitions with a row matching ``row_filter``.

        Both functions must preserve their input columns. ``loads`` narrows the search. Without a
        ``transform``, only closed-account erasure is reapplied.
        """
        self.create(table)
        if table.partition_by:
            columns = list(table.partition_by)
            partitions = (
                row_filter(self.read(table)).select(columns).distinct().collect()
            )
            df = self.read(table)
            for column, values in zip(columns, zip(*partitions)):
                df = df.filter(is_in_values(column, values))
        else:
            loads = self.loads(table) if loads is None else loads
            if not (loads := loads and self._search(table, row_filter, loads)):
                return
            if transform is None and self._screen_keeps_order(table):
                self._screen_files(table, loads)
                return
            partitions = [(load,) for load in loads]
            df = self._with_loads(table, loads)
        if partitions:
            self._replace(table, transform(df) if transform else df, partitions)

    def delete(
        self, table: Table, keys_df: DataFrame, loads: Collection[str] | None = None
    ) -> None:
        """Delete rows that match the materialized ``keys_df`` on all its columns (null-safe)."""
        key = F.struct(*keys_df.columns).alias("_row")

        def make_join(how: str) -> Transform:
            return lambda df: lookup(
                df.select("*", key), keys_df.select(key), ["_row"], how
            )

        if not keys_df.isEmpty():
            self.revise(table, make_join("semi"), make_join("anti"), loads)

    def clear_load(self, table: Table, load: str) -> None:
        """Truncate a load if it contains any rows."""
        if load in self.loads(table) and not self.read_load(table, load).isEmpty():
            self.append(table, self._no_rows(table), load)

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the same table.

        The rows are written to a draft table that is then swapped in, so a failure leaves the old
        data intact and success removes all its files. Load boundaries are lost, so any
        interrupted load must be completed first.
        """
        draft = _draft_table(table)
        retired = _retired_table(table)
        self.tidy(table)
        self._declare(draft)
        df = _range_partition_and_sort(self._admitted(table, df), table.sort_by)
        if table.partition_by:
            df.write.insertInto(self.name(draft))
        else:
            df.write.parquet(f"{self.folder(draft)}/{new_load_name()}")
        storage.copy_folder(self.spark, self.journal_folder(table), self.folder(draft))
        self._rename(table, retired)
        self._rename(draft, table)
        self._drop(retired)

    def compact(self, table: Table) -> None:
        """Compact the small files of completed loads, applying the table's sort order."""
        self.create(table)
        df = self.read(table)
        self.rewrite(
            table, df if table.sort_by else df.hint("rebalance", *table.partition_by)
        )

    def _admitted(self, table: Table, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Redact or drop closed accounts' rows, add any generated key and cast to the schema."""
        if table.owner and self.loads(CLOSED_ACCOUNTS):
            df = lookup(with_owner_id(df, table), self._closed(), ["closed_id"], "left")
            is_open = F.col("is_closed").isNull()
            redacted_cols = {
                name: F.when(is_open, F.col(name)) for name in table.personal
            }
            df = df.withColumns(redacted_cols) if redacted_cols else df.filter(is_open)
        if table.generated_key and table.key not in df.columns:
            df = df.withColumn(table.key, generate_surrogate_ids(self.next_id(table)))
        return _cast_to_schema(df, table, *extra_cols)

    def _closed(self) -> DataFrame:
        return self.read_other_loads(CLOSED_ACCOUNTS).selectExpr(
            "*", "true AS is_closed"
        )

    def _search(
        self, table: Table, row_filter: Transform, loads: Collection[str]
    ) -> list[str]:
        """Return the loads with matching rows. For a single load, tasks stop at the first match."""
        matched_df = row_filter(self._with_loads(table, loads))
        if len(loads) == 1:
            return [] if matched_df.isEmpty() else list(loads)
        return [load for (load,) in matched_df.select(_LOAD).distinct().collect()]

    def _screen_keeps_order(self, table: Table) -> bool:
        """Return whether closed-account erasure neither shuffles rows nor redacts a sort column."""
        return fits_broadcast(self._closed()) and set(table.sort_by).isdisjoint(
            table.personal
        )

    def _screen_files(self, table: Table, loads: Collection[str]) -> None:
        """Erase closed accounts' data by rewriting loads file by file, in one commit.

        Output files are numbered in source order, so a sorted load stays sorted within
        and across its files without being sampled, shuffled and sorted again.
        """
        pending = self._begin(table)
        copy_folder = f"{pending.files.folder}/copies"
        writer = Warehouse(_without_write_sort(self.spark), self.database)
        file_cols = (_LOAD, "_file", "_start")
        df = writer._with_loads(table, loads).selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.file_block_start AS _start"
        )
        writer._admitted(table, df, *file_cols).write.partitionBy(*file_cols).parquet(
            copy_folder
        )
        for load in loads:
            folder = f"{pending.files.folder}/{_LOAD}={load}"
            storage.make_folder(self.spark, folder)
            pattern = f"{storage.escape_glob(copy_folder)}/{_LOAD}={load}/*/*/part-*"
            files = sorted(storage.matches(self.spark, pattern), key=_source_position)
            for index, file in enumerate(files):
                name = f"part-{index:05}-{uuid.uuid4().hex}.parquet"
                storage.move(self.spark, file, f"{folder}/{name}")
        self.publish(pending)

    def _begin(self, table: Table) -> PendingWrite:
        """Start a write in a hidden folder of the draft table, so dropping it cleans up both."""
        self.create(table)
        storage.make_folder(self.spark, self.journal_folder(_draft_table(table)))
        return PendingWrite(
            table, storage.ScratchSpace(self.spark, self._pending_folder(table))
        )

    def _replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[tuple],
        rebalance: bool = False,
    ) -> None:
        """In one commit, overwrite ``df``'s loads or partitions and clear other ``partitions``."""
        pending = self._begin(table)
        columns = table.partition_by or (_LOAD,)
        df = self._admitted(table, df, *set(columns) - set(table.columns))
        if rebalance:
            df = df.hint("rebalance", *columns)
        df = _range_partition_and_sort(df, table.sort_by and (*columns, *table.sort_by))
        df.write.partitionBy(*columns).parquet(pending.files.folder)
        written = set(map(unquote, self._parts_in(pending.files.folder, len(columns))))
        for values in partitions:
            encoded = (
                _NULL_PARTITION if v is None else quote(str(v), safe="") for v in values
            )
            if (
                unquote(part := "/".join(map("{}={}".format, columns, encoded)))
                not in written
            ):
                storage.make_folder(self.spark, f"{pending.files.folder}/{part}")
        self.publish(pending)

    def _install(self, table: Table, folder: str) -> None:
        """Move a committed write's remaining files into the table. Safe to retry at any point."""
        parts = self._parts_in(folder, len(table.partition_by) or 1)
        if table.partition_by:
            nonempty = [
                p for p in parts if storage.list_names(self.spark, f"{folder}/{p}")
            ]
            self._alter(table, "DROP IF EXISTS", ", ".join(map(_partition_spec, parts)))
            for part in nonempty:
                storage.move(
                    self.spark, f"{folder}/{part}", f"{self.folder(table)}/{part}"
                )
            self._alter(
                table, "ADD IF NOT EXISTS", " ".join(map(_partition_spec, nonempty))
            )
        else:
            for part in parts:
                load = part.removeprefix(f"{_LOAD}=")
                if storage.exists(self.spark, target := f"{self.folder(table)}/{load}"):
                    self._no_rows(table).write.mode("overwrite").parquet(target)
                    target = f"{target}/{_SUCCESSOR}"
                storage.make_folder(self.spark, f"{self.journal_folder(table)}/{load}")
                storage.move(self.spark, f"{folder}/{part}", target)
        self.spark.catalog.refreshTable(self.name(table))

    def _finish_commits(self, table: Table) -> None:
        for name in storage.list_names(self.spark, self._pending_folder(table)):
            folder = f"{self._pending_folder(table)}/{name}"
            markers = storage.list_names(self.spark, folder)
            if "_committed" in markers and "_installed" not in markers:
                self._install(table, folder)
                if table.partition_by:
                    self.spark.catalog.recoverPartitions(self.name(table))
                storage.make_folder(self.spark, f"{folder}/_installed")

    def _parts_in(self, folder: str, depth: int) -> list[str]:
        paths = storage.matches(
            self.spark, storage.escape_glob(folder) + "/*=*" * depth
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def _with_loads(self, table: Table, loads: Collection[str]) -> DataFrame:
        return self.read_loads(table, loads).withColumn(_LOAD, _load_name_column())

    def _no_rows(self, table: Table) -> DataFrame:
        return create_literal_df(self.spark, [], table.ddl).limit(0)

    def _pending_folder(self, table: Table) -> str:
        return f"{self.folder(_draft_table(table))}/_pending"

    def _declaration(self, table: Table) -> str:
        return f"{self.journal_folder(table)}/_table.json"

    def _declare(self, table: Table) -> None:
        self._register(table)
        storage.make_folder(self.spark, self.journal_folder(table))

    def _register(self, table: Table) -> None:
        if table.partition_by:
            layout = f"PARTITIONED BY ({', '.join(table.partition_by)})"
        else:
            layout = "OPTIONS (recursiveFileLookup 'true')"
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({table.ddl}) USING parquet {layout}"
        )

    def _attach(self, table: Table) -> None:
        """Re-register a table's folder, since without a metastore the catalog is session-scoped.

        A managed table must be created at an empty location, so its real location is set afterwards.
        """
        set_location_sql = f"ALTER DATABASE `{self.database}` SET LOCATION "
        self.spark.sql(set_location_sql + sql_literal(f"{self.location}/_attaching"))
        try:
            self._register(table)
        finally:
            self.spark.sql(set_location_sql + sql_literal(self.location))
        self._alter(table, "SET LOCATION", sql_literal(self.folder(table)))
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _drop(self, *tables: Table) -> None:
        for table in filter(self.exists, tables):
            self.spark.sql(f"DROP TABLE {self.name(table)}")

    def _rename(self, table: Table, target: Table) -> None:
        self._alter(table, "RENAME TO", self.name(target))

    def _alter(self, table: Table, action: str, clause: str) -> None:
        if clause:
            self.spark.sql(f"ALTER TABLE {self.name(table)} {action} {clause}")


def with_owner_id(df: DataFrame, table: Table) -> DataFrame:
    """Add each row's user ID as ``closed_id``, the join key for ``closed_accounts``."""
    return df.withColumn("closed_id", F.expr(table.owner).try_cast("bigint"))


def partition_values(df: DataFrame, column: Column | str) -> set:
    """Collect the distinct values of a low-cardinality column, such as a date or partition key."""
    return {row[0] for row in df.select(column).distinct().collect()}


def _draft_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__draft")


def _retired_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__retired")


def _filter_visible_names(names: list[str]) -> list[str]:
    return sorted(name for name in names if name[0] not in "_.")


def _load_name_column() -> Column:
    """Extract the load name from the file path. A regex would cost more than reading the row."""

    def parent_folder(levels_up: int) -> Column:
        path_suffix = F.substring_index("_metadata.file_path", "/", -levels_up - 1)
        return F.substring_index(path_suffix, "/", 1)

    return F.when(parent_folder(1) == _SUCCESSOR, parent_folder(2)).otherwise(
        parent_folder(1)
    )


def _without_write_sort(spark: SparkSession) -> SparkSession:
    """Clone the session with concurrent output writers, avoiding the sort by partition columns.

    This suits partitioning by input file: Spark assigns a task only about 30 files, however small.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2**31 - 1)
    return session


def _source_position(copy: str) -> tuple:
    """Return a key that sorts copied files in source order. Longer names are later part files."""
    source_file, offset, name = (
        segment.rpartition("=")[2] for segment in copy.split("/")[-3:]
    )
    return len(source_file), source_file, int(offset), name


def _partition_spec(part: str) -> str:
    pairs = (segment.split("=", 1) for segment in part.split("/"))
    assignments = (
        f"`{column}` = {'NULL' if value == _NULL_PARTITION else sql_literal(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _cast_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    casts = (
        f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
        for field in table.fields
    )
    return df.selectExpr(*casts, *extra_cols)


def _range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    if not sort_cols:
        return df
    # Break ties by input partition ID so rows with equal sort keys can span multiple files.
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
