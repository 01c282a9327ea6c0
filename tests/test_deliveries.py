"""Tests for incremental loads, retraction, replay and permanent user erasure. All data is synthetic."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from playmart.functions.clock import DAY_MS
from playmart.plans.etl import job, measures
from playmart.plans.etl.staging import EVENT_FEED
from playmart.plans.upkeep import (
    daily_summary,
    deliveries,
    dimensions,
    erasure,
    level_history,
)
from playmart.plans.upkeep.replay import replay_rejects
from playmart.schema import (
    CLOSED_ACCOUNTS,
    CORE_TABLES,
    REJECTED_RECORDS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
)
from playmart.sources.mappings import EVENT_KEYS, EVENT_PATHS, MappingError
from playmart.streaming import listeners, totals
from tests.support import (
    MONDAY_MS,
    make_catalog_df,
    data_files,
    make_events_df,
    log_line,
    make_log_records,
    make_play,
    collect_sorted_rows,
    song,
    write_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

CLOSED_ACCOUNT_USER = dict(
    userid=424242, firstname="Zelda", location="Hidden Hollow", useragent="Rare/1"
)


def deliver(warehouse, load, lines, **options):
    spark = warehouse.spark
    warehouse.create(*CORE_TABLES)
    catalog_df = make_catalog_df(spark, [song()])
    deliveries.deliver(
        warehouse, make_log_records(spark, lines), catalog_df, load, **options
    )


def read_warehouse_text(warehouse):
    """Return the contents of all data files as a string, excluding the closed accounts table."""
    files = data_files(warehouse.location) - data_files(
        warehouse.folder(CLOSED_ACCOUNTS)
    )
    return str([pq.read_table(path).to_pylist() for path, _ in files])


def test_delivery_does_not_scan_loads_from_other_days(warehouse):
    def make_daily_plays(day_offset):
        timestamps = (
            MONDAY_MS + day_offset * DAY_MS,
            (MONDAY_MS + day_offset * DAY_MS) // 1000,
            None,
        )
        return [make_play(ts=ts, sessionid=day_offset) for ts in timestamps]

    deliver(warehouse, "monday", make_daily_plays(0))
    deliver(warehouse, "tuesday", make_daily_plays(1))
    tables = (STAGING_EVENTS, SONGPLAYS, TIMES)
    for table in tables:
        for path, _ in data_files(f"{warehouse.folder(table)}/monday"):
            path.write_text("deliberately unreadable")
    deliver(warehouse, "wednesday", make_daily_plays(1) + make_daily_plays(2))
    assert [warehouse.read_load(table, "wednesday").count() for table in tables] == [
        3,
        3,
        2,
    ]


def test_delivery_applies_mapping_and_writes_nothing_if_mapping_is_invalid(
    warehouse, tmp_path
):
    paths = [f"$.event.{key}" for key in EVENT_KEYS]
    write_files(tmp_path, {"nested": json.dumps({"jsonpaths": paths}), "broken": "{}"})
    lines = [f'{{"event": {log_line(make_play())}}}']
    with pytest.raises(MappingError):
        deliver(warehouse, "first", lines, mapping=f"{tmp_path}/broken")
    assert not data_files(warehouse.location)
    deliver(warehouse, "first", lines, mapping=f"{tmp_path}/nested")
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "song_id") == [
        (1, "SO1")
    ]


def test_retraction_matches_warehouse_built_from_remaining_loads(spark, warehouse):
    shared_lines = [
        make_play(userid=2, ts=MONDAY_MS + 1000),
        make_play(userid=5, lastname=None),
    ]
    bad_only_lines = [
        make_play(userid=3, ts=MONDAY_MS + 2000),
        make_play(userid=4, lastname=None, ts=None),
        "{",
    ]
    loads = {
        "first": [make_play()],
        "bad": [make_play(), *shared_lines, *bad_only_lines],
        "later": shared_lines,
    }
    baseline = warehouse.scratch(spark)
    for load, lines in loads.items():
        for target in [warehouse] if load == "bad" else [warehouse, baseline]:
            deliver(target, load, lines, keep_repeats=True)
    expected_facts = collect_sorted_rows(warehouse.read_other_loads(SONGPLAYS, "bad"))

    deliveries.retract(warehouse, "bad")
    files = data_files(warehouse.location)
    assert collect_sorted_rows(
        measures.compute_table_metrics(warehouse)
    ) == collect_sorted_rows(measures.compute_table_metrics(baseline))
    assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == expected_facts
    deliveries.retract(warehouse, "bad")
    assert data_files(warehouse.location) == files


def test_retraction_fails_after_full_etl_or_compaction(warehouse, tmp_path):
    deliver(warehouse, "first", [make_play()])
    job.run_etl(
        warehouse, job.Sources(f"{tmp_path}/none", f"{tmp_path}/none"), "nightly"
    )
    with pytest.raises(deliveries.LoadRetractionError, match="nightly"):
        deliveries.retract(warehouse, "first")
    warehouse.compact(SONGPLAYS)
    with pytest.raises(deliveries.LoadRetractionError, match="compacted"):
        deliveries.retract(warehouse, "first")


def test_replay_is_idempotent_and_updates_remaining_reject_reasons(warehouse):
    town = {"town": "Weston"}
    lines = [
        make_play(),
        make_play(gender="XY"),
        make_play(location=town),
        make_play(gender="XY", status="?"),
        "[",
    ]
    deliver(warehouse, "first", lines)
    replay_rejects(warehouse, EVENT_FEED, "wider", text_bytes=2)
    rejects = collect_sorted_rows(warehouse.read(REJECTED_RECORDS), "line_no", "reason")
    assert rejects == [(3, "nested_value"), (4, "bad_number"), (5, "not_one_object")]

    nested_paths = tuple(
        (*path, "town") if path == ("location",) else path for path in EVENT_PATHS
    )
    for load in ("remapped", "remapped", "once-more"):
        replay_rejects(
            warehouse, replace(EVENT_FEED, paths=nested_paths), load, text_bytes=2
        )
        staged_rows = collect_sorted_rows(
            warehouse.read(STAGING_EVENTS), "gender", "location"
        )
        assert staged_rows == [("F", "Easton"), ("F", "Weston"), ("XY", "Easton")]
        assert collect_sorted_rows(warehouse.read(REJECTED_RECORDS), "line_no") == [
            (4,),
            (5,),
        ]


def test_erased_user_is_excluded_from_subsequent_loads(spark, warehouse, tmp_path):
    deliver(
        warehouse,
        "first",
        [
            make_play(**CLOSED_ACCOUNT_USER),
            make_play(**CLOSED_ACCOUNT_USER, page="Close Account"),
        ],
    )
    erasure.erase_closed_accounts(warehouse)
    deliver(
        warehouse,
        "late",
        [
            make_play(**CLOSED_ACCOUNT_USER, ts=MONDAY_MS - DAY_MS),
            make_play(**CLOSED_ACCOUNT_USER, gender="??"),
        ],
    )
    dimensions.merge_users(
        warehouse,
        make_events_df(spark, [make_play(**CLOSED_ACCOUNT_USER), make_play()]),
    )
    assert (
        collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "song_id")
        == [(None, "SO1")] * 2
    )
    assert not any(
        str(value) in read_warehouse_text(warehouse)
        for value in CLOSED_ACCOUNT_USER.values()
    )

    job.reset(warehouse)
    write_files(
        tmp_path,
        {
            "log": f"{log_line(make_play(**CLOSED_ACCOUNT_USER))}\n{log_line(make_play())}"
        },
    )
    job.run_etl(warehouse, job.Sources(f"{tmp_path}/log", f"{tmp_path}/songs"))
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id") == [(None,), (1,)]
    assert not any(
        str(value) in read_warehouse_text(warehouse)
        for value in CLOSED_ACCOUNT_USER.values()
    )


def test_erasure_covers_derived_tables_and_uncommitted_writes_but_skips_unrelated_loads(
    spark, warehouse
):
    history = [
        make_play(sessionid=-n, userid=n % 2 or CLOSED_ACCOUNT_USER["userid"])
        for n in range(40)
    ]
    deliver(warehouse, "mixed", [*history, make_play(**CLOSED_ACCOUNT_USER)])
    deliver(warehouse, "unrelated", [make_play(userid=9, ts=MONDAY_MS + 30 * DAY_MS)])
    events_df = warehouse.read(STAGING_EVENTS)
    dimensions.merge_users(warehouse, events_df)
    level_history.merge_events(warehouse, events_df, "all")
    daily_summary.add_events(warehouse, events_df, "all")
    for stream in (listeners.Visits(warehouse), totals.HourlyPlays(warehouse)):
        stream.write(stream.prepare(events_df), 0)
    warehouse.prepare(STAGING_EVENTS, events_df, "abandoned")
    unrelated_files = {
        file for file in data_files(warehouse.location) if "unrelated" in str(file[0])
    }

    deliver(
        warehouse,
        "closing",
        [make_play(**CLOSED_ACCOUNT_USER, page="Close Account")],
        erase=True,
    )
    assert not any(
        str(value) in read_warehouse_text(warehouse)
        for value in CLOSED_ACCOUNT_USER.values()
    )
    assert unrelated_files and unrelated_files < data_files(warehouse.location)
    assert (
        warehouse.read(daily_summary.DAILY_LISTENERS).groupBy().sum("plays").first()[0]
        == 42
    )
    files = sorted(
        path for path, _ in data_files(f"{warehouse.folder(STAGING_EVENTS)}/mixed")
    )
    session_ids = [
        value
        for path in files
        for value in pq.read_table(path)["sessionid"].to_pylist()
    ]
    assert session_ids == list(range(-39, 0, 2))
