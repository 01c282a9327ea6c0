from datetime import datetime, timedelta

import pytest

from playmart.plans.etl import job, measures
from playmart.schema import REJECTED_ROWS, USERS, Table, fields
from tests.support import data_files, make_df, collect_sorted_rows

KEYS = {
    "bigint": [*range(-70, 70), 2**63 - 1, -(2**63)],
    "timestamp_ntz": [
        *(datetime(1970, 1, 1) + timedelta(seconds=n / 2) for n in range(-140, 140)),
        # The first value below falls in the daylight saving gap of the session time zone.
        datetime(2018, 9, 30, 3),
        datetime(2018, 9, 30, 4),
        datetime.min,
        datetime.max,
    ],
    "string": ["", " ", "a", "A"],
}


@pytest.mark.parametrize("key_type", ["bigint", "timestamp_ntz"])
def test_table_metrics_use_single_scan(warehouse, key_type):
    table = Table("notes", fields(id=key_type, note="string"), key="id")
    warehouse.create(table)
    plan = (
        measures.compute_table_metrics(warehouse, [table])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("FileScan") == 1


@pytest.mark.parametrize("key_type", KEYS)
def test_table_metrics_handle_null_and_duplicate_keys_and_empty_tables(
    spark, warehouse, key_type
):
    table = Table("notes", fields(id=key_type, note="string"), key="id")
    keys = KEYS[key_type]
    warehouse.create(table)
    assert collect_sorted_rows(measures.compute_table_metrics(warehouse, [table])) == [
        ("notes", 0, 0, 0, 0, 0)
    ]

    rows = [(key, note) for key in [*keys, None] for note in ("é", "", None)]
    string_rows = [(None if key is None else str(key), note) for key, note in rows]
    warehouse.append(
        table, make_df(spark, string_rows, "id string, note string"), "first"
    )
    cells = [cell for row in rows for cell in row]
    text_bytes = sum(len(cell.encode()) for cell in cells if isinstance(cell, str))
    expected = ("notes", len(rows), len(keys), cells.count(None), text_bytes, 0)
    assert collect_sorted_rows(measures.compute_table_metrics(warehouse, [table])) == [
        expected
    ]


def test_snapshot_does_not_read_quarantine_table(spark, warehouse):
    # Synthetic users, one of which is missing the required last name.
    users = [("1", "Ada", "Vale", "F", None), ("2", "Bo", None, "M", "free")]
    job.insert(warehouse, USERS, make_df(spark, users, USERS.ddl), "first")
    for path, _ in data_files(warehouse.folder(REJECTED_ROWS)):
        path.write_text(
            "deliberately unreadable"
        )  # Corrupt the file so that any read fails.
    assert collect_sorted_rows(measures.snapshot(warehouse, [USERS], "now")) == [
        ("users", "now", 1, 1, 1, 9)
    ]
