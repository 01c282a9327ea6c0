"""Tests for idempotent writes, crash recovery and table persistence across sessions."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.schema import Table, fields
from playmart.sources import storage
from playmart.sources.journal import Journal
from playmart.sources.warehouse import Warehouse
from tests.support import data_files, make_df, local_path, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

UNPARTITIONED_TABLE = Table("plain", fields(id="bigint", part="string"))
PARTITIONED_TABLE = Table("split", UNPARTITIONED_TABLE.fields, partition_by=("part",))


def rows(spark, *values):
    return make_df(spark, values, UNPARTITIONED_TABLE.ddl)


def test_rerun_load_replaces_only_its_own_rows(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (2, "a")), "two")
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (3, "a")), "two")
    assert collect_sorted_rows(
        spark.sql(f"SELECT id FROM {warehouse.database}.plain")
    ) == [(1,), (3,)]
    assert collect_sorted_rows(warehouse.read_load(UNPARTITIONED_TABLE, "two")) == [
        (3, "a")
    ]
    assert collect_sorted_rows(
        warehouse.read_other_loads(UNPARTITIONED_TABLE, "two")
    ) == [(1, "a")]


@pytest.mark.parametrize("load", ["", "..", "../other", "_journal", "a/b"])
def test_append_rejects_unsafe_load_ids(spark, warehouse, load):
    with pytest.raises(ValueError):
        warehouse.append(UNPARTITIONED_TABLE, rows(spark), load)


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(spark, warehouse):
    warehouse.overwrite_partitions(
        PARTITIONED_TABLE, rows(spark, (1, "a"), (2, "a"), (3, "b"), (4, "c"))
    )
    unaffected_files = data_files(f"{warehouse.folder(PARTITIONED_TABLE)}/part=c")
    for _ in range(2):
        warehouse.merge(
            PARTITIONED_TABLE,
            rows(spark, (2, "a"), (5, "d")),
            ["id"],
            rows(spark, (3, "b")),
        )
        assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
            (1, "a"),
            (2, "a"),
            (4, "c"),
            (5, "d"),
        ]
    assert (
        data_files(f"{warehouse.folder(PARTITIONED_TABLE)}/part=c") == unaffected_files
    )


def test_compaction_preserves_rows_and_journal(spark, warehouse):
    for i in range(3):
        load_id = f"load-{i}"
        write_fn = partial(
            warehouse.append, UNPARTITIONED_TABLE, rows(spark, (i, "a")), load_id
        )
        Journal(warehouse, load_id).once(UNPARTITIONED_TABLE, write_fn)
    warehouse.compact(UNPARTITIONED_TABLE)
    Journal(warehouse, load_id).once(UNPARTITIONED_TABLE, write_fn)
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(data_files(warehouse.location)) == 1


def test_failed_rewrite_preserves_existing_rows(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    with pytest.raises(PySparkException):
        warehouse.rewrite(
            UNPARTITIONED_TABLE,
            warehouse.read(UNPARTITIONED_TABLE).withColumn("id", F.expr("id div 0")),
        )
    warehouse.rewrite(
        UNPARTITIONED_TABLE,
        warehouse.read(UNPARTITIONED_TABLE).withColumn("id", F.col("id") + 1),
    )
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)) == [(2, "a")]


def test_create_completes_rewrite_interrupted_between_renames(
    spark, warehouse, monkeypatch
):
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    original_rename = warehouse._rename

    def rename_then_interrupt(table, to):
        original_rename(table, to)
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse, "_rename", rename_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        warehouse.rewrite(UNPARTITIONED_TABLE, rows(spark, (2, "b")))
    reopened_warehouse = Warehouse(spark, warehouse.database)
    reopened_warehouse.create(UNPARTITIONED_TABLE)
    assert collect_sorted_rows(reopened_warehouse.read(UNPARTITIONED_TABLE)) == [
        (2, "b")
    ]


def test_drop_removes_files_left_by_interrupted_rewrite(spark, warehouse):
    class InterruptedRenameWarehouse(Warehouse):
        def _rename(self, table, to):
            super()._rename(table, to)
            raise KeyboardInterrupt

    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    with pytest.raises(KeyboardInterrupt):
        InterruptedRenameWarehouse(spark, warehouse.database).compact(
            UNPARTITIONED_TABLE
        )
    warehouse.drop(UNPARTITIONED_TABLE)
    warehouse.create(UNPARTITIONED_TABLE)
    assert collect_sorted_rows(
        warehouse.read(UNPARTITIONED_TABLE)
    ) == [] and not data_files(warehouse.location)


def test_uncommitted_and_abandoned_loads_are_not_visible(spark, warehouse):
    def read_visible_ids():
        return collect_sorted_rows(
            spark.newSession().sql(f"SELECT id FROM {warehouse.database}.plain")
        )

    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    warehouse.prepare(UNPARTITIONED_TABLE, rows(spark, (2, "a")), "abandoned")
    pending_load = warehouse.prepare(UNPARTITIONED_TABLE, rows(spark, (3, "a")), "one")
    assert read_visible_ids() == [(1,)]
    warehouse.publish(pending_load)
    warehouse.tidy(UNPARTITIONED_TABLE)
    assert read_visible_ids() == [(3,)]
    assert data_files(warehouse.location) == data_files(
        warehouse.folder(UNPARTITIONED_TABLE)
    )


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["loads", "partitions"]
)
@pytest.mark.parametrize("moves", [0, 1, 2])
def test_recovers_from_crash_during_swap_without_data_loss(
    spark, warehouse, monkeypatch, table, moves
):
    for partition_value in "abc":
        initial_df = rows(
            spark,
            (1, partition_value),
            *[(2, partition_value)] * (partition_value != "c"),
        )
        if table.partition_by:
            warehouse.overwrite_partitions(table, initial_df)
        else:
            warehouse.append(table, initial_df, partition_value)
    original_move, completed_moves = storage.move, []

    def move_with_interrupt(spark, source, to):
        is_warehouse_path = to.startswith(warehouse.location)
        if not is_warehouse_path or len(completed_moves) < moves:
            original_move(spark, source, to)
            completed_moves.extend([to] * is_warehouse_path)
        if is_warehouse_path and len(completed_moves) == moves:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "move", move_with_interrupt)
        warehouse.delete(table, rows(spark, (1, "any")).select("id"))
    warehouse.create(table)
    assert collect_sorted_rows(warehouse.read(table)) == [(2, "a"), (2, "b")]


def test_partition_values_support_nulls_and_special_characters(spark, warehouse):
    partition_values = [None, "a b", "it's 100%", "x/y=z", "[*]"]
    warehouse.overwrite_partitions(
        PARTITIONED_TABLE,
        rows(
            spark, *((row_id, part) for part in partition_values for row_id in (1, 2))
        ),
    )
    for id_to_delete, remaining_ids in ((1, [2]), (2, [])):
        warehouse.delete(
            PARTITIONED_TABLE, rows(spark, (id_to_delete, "any")).select("id")
        )
        assert set(collect_sorted_rows(warehouse.read(PARTITIONED_TABLE))) == {
            (row_id, part) for part in partition_values for row_id in remaining_ids
        }


def test_create_registers_existing_tables_in_new_database(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    warehouse.overwrite_partitions(PARTITIONED_TABLE, rows(spark, (2, "b")))
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.database}_later", warehouse.location
    )
    reopened_warehouse.create(UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    assert collect_sorted_rows(reopened_warehouse.read(PARTITIONED_TABLE)) == [(2, "b")]
    reopened_warehouse.rewrite(
        UNPARTITIONED_TABLE,
        reopened_warehouse.read(UNPARTITIONED_TABLE).withColumn("part", F.lit("c")),
    )
    assert collect_sorted_rows(reopened_warehouse.read(UNPARTITIONED_TABLE)) == [
        (1, "c")
    ]


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, "oddly_placed", str(tmp_path / "Ada's 100% house"))
    warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)) == [(1, "a")]
    assert len(list(tmp_path.iterdir())) == 1


def test_drop_and_create_preserve_non_warehouse_directory(spark, warehouse):
    unrelated_file = local_path(warehouse.folder(UNPARTITIONED_TABLE)) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    warehouse.drop(UNPARTITIONED_TABLE)
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        warehouse.create(UNPARTITIONED_TABLE)
    assert unrelated_file.exists()


def test_append_rejects_non_warehouse_table(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.name(UNPARTITIONED_TABLE)} ({UNPARTITIONED_TABLE.ddl}) USING parquet"
    )
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.append(UNPARTITIONED_TABLE, rows(spark, (1, "a")), "one")


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = storage.materialize(rows(spark, (1, "a")))
    with storage.ScratchSpace(spark) as scratch:
        assert scratch.keep(materialized_df).count() == 1
        assert local_path(scratch.folder).parent == checkpoint_dir
    assert not local_path(scratch.folder).exists()
    assert materialized_df.count() == 1


def test_run_scope_cleans_up_only_its_own_materialized_files(spark):
    preexisting_df = storage.materialize(rows(spark, (1, "a")))
    with storage.run_scope():
        scoped_files = storage.materialize(preexisting_df).inputFiles()
        warehouse = Warehouse.scratch(spark)
        warehouse.append(UNPARTITIONED_TABLE, preexisting_df, "one")
        scoped_files += warehouse.read(UNPARTITIONED_TABLE).inputFiles()
    assert scoped_files and not any(local_path(file).exists() for file in scoped_files)
    assert preexisting_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
