"""Test that erasure rewrites a load's files without re-sorting. All user data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from playmart.plans.upkeep import erasure
from playmart.schema import STAGING_EVENTS, Table, fields
from playmart.sources.warehouse import Warehouse
from tests.support import (
    data_files,
    make_events_df,
    make_df,
    sort_rows,
    make_play,
    collect_sorted_rows,
)

VISITS = Table("visits", fields(at="bigint", user_id="bigint"), sort_by=("at",))


@pytest.fixture
def many_files(spark):
    """Return a warehouse that writes multiple files per load and reads them in multiple splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("parquet.block.size", 512)
    return Warehouse.scratch(session)


def close(warehouse, user_id):
    closure_df = make_events_df(
        warehouse.spark, [make_play(userid=user_id, page="Close Account")]
    )
    erasure.erase_closed_accounts(warehouse, closure_df)


def read_in_file_order(warehouse, table, load_name):
    files = sorted(
        path for path, _ in data_files(f"{warehouse.folder(table)}/{load_name}")
    )
    return [
        tuple(row.values()) for path in files for row in pq.read_table(path).to_pylist()
    ]


def test_erasure_preserves_file_order_without_shuffle(many_files, writes):
    visits = [(ts, ts % 5) for ts in range(3000)]
    many_files.append(
        VISITS, make_df(many_files.spark, visits[::-1], VISITS.ddl), "first"
    )
    writes.clear()
    for user_id in (0, 1):
        close(many_files, user_id)
        assert read_in_file_order(many_files, VISITS, "first") == [
            v for v in visits if v[1] > user_id
        ]
    plans = [write.plan for write in writes if "at" in write.columns and write.rows]
    assert len(plans) == 2
    assert not any(re.search(r"Exchange \w+partitioning|Sort ", plan) for plan in plans)


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_erasure_preserves_nulls_and_duplicates_and_can_empty_a_load(request, session):
    warehouse = Warehouse.scratch(request.getfixturevalue(session))
    retained_events = [
        make_play(userid=None),
        make_play(sessionid=None, ts=None),
        make_play(),
        make_play(),
    ]
    loads = {
        "mixed": [*retained_events, make_play(userid=7)],
        "only": [make_play(userid=7)] * 2,
        "none": [],
    }
    for load_name, events in loads.items():
        warehouse.append(
            STAGING_EVENTS, make_events_df(warehouse.spark, events), load_name
        )
    close(warehouse, 7)
    assert warehouse.loads(STAGING_EVENTS) == sorted(loads)
    expected = collect_sorted_rows(make_events_df(warehouse.spark, retained_events))
    assert collect_sorted_rows(warehouse.read(STAGING_EVENTS)) == expected
    assert sort_rows(read_in_file_order(warehouse, STAGING_EVENTS, "mixed")) == expected


def test_load_is_sorted_again_when_erasure_nulls_sort_key(spark, warehouse):
    table = Table("visits", VISITS.fields, sort_by=("user_id",), personal=("user_id",))
    warehouse.append(
        table, make_df(spark, [(1, 1), (2, 2), (3, 3)], table.ddl), "first"
    )
    close(warehouse, 2)
    assert read_in_file_order(warehouse, table, "first") == [(2, None), (1, 1), (3, 3)]


def test_single_load_scan_stops_at_first_match_per_task(spark, warehouse):
    visits_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS at", "id AS user_id"
    )
    warehouse.append(VISITS.unsorted(), visits_df, "first")
    scan_guard = (
        "if(_metadata.row_index < 10000, true, raise_error('searched too far'))"
    )
    warehouse.revise(
        VISITS, lambda df: df.filter(scan_guard), lambda df: df.filter("at < 5")
    )
    assert warehouse.read(VISITS).count() == 5
