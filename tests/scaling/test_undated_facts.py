from playmart.plans.upkeep import deliveries
from playmart.schema import REJECTED_ROWS, TIMES
from tests.support import (
    MONDAY_MS,
    make_catalog_df,
    make_events_df,
    make_play,
    collect_sorted_rows,
    song,
)


def test_null_start_time_is_rejected_once_using_limit_one(spark, warehouse, writes):
    loads = {
        "none": [],
        "first": [None, None, MONDAY_MS, MONDAY_MS],
        "undated": [None],
        "old": [MONDAY_MS],
    }
    for load, timestamps in loads.items():
        events_df = make_events_df(spark, [make_play(ts=ts) for ts in timestamps])
        deliveries.add_plays(
            warehouse, events_df, make_catalog_df(spark, [song()]), load
        )
    assert collect_sorted_rows(warehouse.read(TIMES), "day") == [(5,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS)) == [
        ("times", "start_time", "not_null", "{}")
    ]
    (rejects_write,) = (
        write for write in writes if write.rows and "rule" in write.columns
    )
    assert "Limit 1" in rejects_write.plan
