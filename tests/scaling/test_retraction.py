from playmart.plans.etl import measures
from playmart.plans.upkeep import deliveries
from playmart.schema import TIMES, Table, fields
from tests.support import (
    make_catalog_df,
    make_df,
    make_log_records,
    make_play,
    collect_sorted_rows,
    song,
)


def test_integer_keys_are_counted_exactly_without_string_cast(spark, warehouse):
    table = Table("numbers", fields(id="bigint"), key="id")
    ids = [*range(-130, 130), 63, 64, -1, 2**33, 2**63 - 1, -(2**63), None, None]
    warehouse.append(table, make_df(spark, [(n,) for n in ids], table.ddl), "first")
    metrics_df = measures.compute_table_metrics(warehouse, [table])
    assert collect_sorted_rows(metrics_df) == [
        ("numbers", len(ids), len(set(ids) - {None}), 2, 0, 0)
    ]
    assert (
        "as string" not in metrics_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_retraction_compares_times_on_start_time_only(spark, warehouse, monkeypatch):
    catalog_df = make_catalog_df(spark, [song()])
    compared_columns = []
    original_unseen = deliveries.unseen

    def spy_unseen(df, history_df):
        compared_columns.append(df.columns)
        return original_unseen(df, history_df)

    for load, hours in (("bad", [1, 2]), ("good", [2, 3])):
        records_df = make_log_records(
            spark, [make_play(ts=hour * 3_600_000) for hour in hours]
        )
        deliveries.deliver(warehouse, records_df, catalog_df, load, keep_repeats=True)
    assert collect_sorted_rows(warehouse.read(TIMES), "hour") == [(1,), (2,), (3,)]
    monkeypatch.setattr(deliveries, "unseen", spy_unseen)
    deliveries.retract(warehouse, "bad")
    assert collect_sorted_rows(warehouse.read(TIMES), "hour") == [(2,), (3,)]
    assert compared_columns[-1] == ["start_time"]
