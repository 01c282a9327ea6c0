"""Tests that batch loads are idempotent and incremental, and erasure removes all personal data.

The users and malformed log lines in these tests are synthetic.
"""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from playmart.functions.clock import DAY_MS, SECOND_MS
from playmart.plans.etl import job
from playmart.plans.etl.staging import EVENT_FEED, stage
from playmart.plans.upkeep import (
    daily_summary,
    deliveries,
    dimensions,
    erasure,
    facts,
    level_history,
)
from playmart.schema import (
    CLOSED_ACCOUNTS,
    REJECTED_RECORDS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    USERS,
)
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
    make_song_records,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_incremental_load_appends_only_new_facts_and_timestamps(spark, warehouse):
    events_df = make_events_df(spark, [make_play()])
    catalog_df = make_catalog_df(spark, [song()])
    later_play = make_play(ts=MONDAY_MS + SECOND_MS)
    batch_df = make_log_records(
        spark, [make_play(), make_play(userid=2), later_play, later_play, "{"]
    )
    deliveries.add_plays(warehouse, events_df, catalog_df, "first")
    initial_files = data_files(warehouse.folder(SONGPLAYS))
    deliveries.deliver(
        warehouse, batch_df, catalog_df, "second", earlier_events=events_df
    )
    fact_rows = collect_sorted_rows(warehouse.read(SONGPLAYS))
    assert len({row[0] for row in fact_rows}) == len(fact_rows) == 4
    assert initial_files < data_files(warehouse.folder(SONGPLAYS))

    for load_id in ("second", "under-another-name"):
        assert warehouse.read(REJECTED_RECORDS).count() == 1
        deliveries.deliver(
            warehouse, batch_df, catalog_df, load_id, earlier_events=events_df
        )
        assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == fact_rows
        assert warehouse.read(TIMES).count() == 2


def test_repair_preserves_ids_and_does_not_rewrite_matched_facts(spark, warehouse):
    table = facts.REPAIRABLE_SONGPLAYS
    events_df = make_events_df(spark, [make_play(), make_play(userid=2, song="Snow")])
    facts.build_repairable(
        warehouse, events_df, make_catalog_df(spark, [song()]), "first"
    )
    original_ids = set(
        collect_sorted_rows(warehouse.read(table), "user_id", "songplay_id")
    )
    matched_files = data_files(f"{warehouse.folder(table)}/match_state=original")
    late_songs = [
        song(title="Snow", song_id=song_id) for song_id in ("x" * 300, "SO2", "SO3")
    ]
    late_songs.append(song(song_id="SO9"))

    results = []
    for _ in range(2):
        facts.repair_unmatched(warehouse, make_song_records(spark, late_songs), "late")
        results.append(collect_sorted_rows(warehouse.read(table)))
    facts_df = warehouse.read(table)
    assert results[0] == results[1]
    assert collect_sorted_rows(facts_df, "song_id", "match_state") == [
        ("SO1", "original"),
        ("SO2", "repaired"),
        ("SO3", "repaired"),
    ]
    assert original_ids < set(collect_sorted_rows(facts_df, "user_id", "songplay_id"))
    assert matched_files == data_files(
        f"{warehouse.folder(table)}/match_state=original"
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS), "column_name") == [
        ("song_id",)
    ]


def test_user_upsert_ignores_stale_and_replayed_events(spark, warehouse):
    dimensions.merge_users(
        warehouse, make_events_df(spark, [make_play(userid=1), make_play(userid=2)])
    )
    ts_by_user = {1: MONDAY_MS - 1, 2: MONDAY_MS + 1, 3: 0}
    batch_df = make_log_records(
        spark,
        [
            make_play(userid=user_id, ts=ts, level="paid")
            for user_id, ts in ts_by_user.items()
        ],
    )
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        dimensions.merge_user_delivery(warehouse, batch_df, "delivery")
        user_rows = collect_sorted_rows(
            warehouse.read(dimensions.CURRENT_USERS), "user_id", "level", "action"
        )
        assert user_rows == list(zip("123", ["free", "paid", "paid"], expected_actions))


def test_song_upsert_ignores_stale_catalog_batch(spark, warehouse):
    old_batch_df = make_song_records(
        spark, [song(year=1990), song(title=None)], datetime(2019, 1, 1)
    )
    new_batch_df = make_song_records(spark, [song(year=1980)], datetime(2019, 2, 1))
    dimensions.merge_songs(warehouse, make_catalog_df(spark, [song()]), "staged")
    for batch_df, load_id in (
        (old_batch_df, "old"),
        (new_batch_df, "new"),
        (old_batch_df, "old"),
    ):
        dimensions.merge_song_delivery(warehouse, batch_df, load_id)
    assert collect_sorted_rows(
        warehouse.read(dimensions.CURRENT_SONGS), "year", "action"
    ) == [(1980, "kept")]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_ROWS), "column_name", "rule"
    ) == [("title", "not_null")]


def test_late_arriving_event_splits_validity_period(spark, warehouse):
    events_df = make_events_df(
        spark,
        [
            make_play(ts=10),
            make_play(ts=30),
            make_play(ts=40),
            make_play(userid=2, ts=5),
        ],
    )
    level_history.merge_events(warehouse, events_df, "first")
    for _ in range(2):
        late_batch_df = make_log_records(spark, [make_play(ts=20, level="paid")])
        level_history.merge_delivery(warehouse, late_batch_df, "late")
        assert sorted(
            warehouse.read(level_history.LEVEL_HISTORY).drop("week_no").collect()
        ) == [
            (1, 1, "free", 10, 20, False),
            (1, 2, "paid", 20, 30, False),
            (1, 3, "free", 30, None, True),
            (2, 1, "free", 5, None, True),
        ]


def test_level_change_rewrites_only_affected_week_partitions(spark, warehouse):
    def merge_and_list_files(load_id, *level_events):
        plays = [
            make_play(userid=user_id, ts=MONDAY_MS + day * DAY_MS, level=level)
            for user_id, day, level in level_events
        ]
        level_history.merge_events(warehouse, make_events_df(spark, plays), load_id)
        return data_files(warehouse.folder(level_history.LEVEL_HISTORY))

    initial_files = merge_and_list_files(
        "first", (1, 0, "free"), (1, 10, "paid"), (2, 20, "free")
    )
    assert (
        merge_and_list_files("same", (1, 30, "paid"), (2, 30, "free")) == initial_files
    )
    final_files = merge_and_list_files("changed", (1, 40, "free"))
    assert (len(initial_files - final_files), len(final_files - initial_files)) == (
        1,
        2,
    )


def test_summary_refresh_preserves_unaffected_date_partitions(spark, warehouse):
    table = daily_summary.DAILY_SUMMARY
    tuesday_play = make_play(ts=MONDAY_MS + DAY_MS)
    daily_summary.add_events(
        warehouse, make_events_df(spark, [make_play(), tuesday_play]), "first"
    )
    monday_files = data_files(f"{warehouse.folder(table)}/play_date=2018-11-05")
    for _ in range(2):
        daily_summary.add_delivery(
            warehouse, make_log_records(spark, [tuesday_play]), "late"
        )
        assert collect_sorted_rows(warehouse.read(table), "plays", "listeners") == [
            (1, 1),
            (2, 1),
        ]
    assert monday_files and monday_files < data_files(warehouse.folder(table))


def test_erasure_removes_pii_from_data_files(spark, warehouse):
    user_pii = dict(
        userid=424242, firstname="Zelda", location="Hidden Hollow", useragent="Rare/1"
    )
    lines = [
        make_play(),
        make_play(userid=""),
        make_play(**user_pii),
        make_play(**user_pii, page="Close Account", lastname=None),
        log_line(make_play(**user_pii, gender="??")),
    ]
    stage(warehouse, EVENT_FEED, make_log_records(spark, lines), "first")
    events_df = warehouse.read(STAGING_EVENTS)
    catalog_df = make_catalog_df(spark, [song()])
    job.build_star(warehouse, events_df, catalog_df, tables=[SONGPLAYS, USERS])
    original_ids = collect_sorted_rows(
        warehouse.read(SONGPLAYS), "songplay_id", "song_id"
    )

    erasure.erase_closed_accounts(warehouse)
    files_after_erasure = data_files(warehouse.location)
    assert collect_sorted_rows(warehouse.read(CLOSED_ACCOUNTS)) == [(424242,)]
    files_to_scan = files_after_erasure - data_files(warehouse.folder(CLOSED_ACCOUNTS))
    file_contents = str([pq.read_table(path).to_pylist() for path, _ in files_to_scan])
    assert "Ada" in file_contents and not any(
        str(value) in file_contents for value in user_pii.values()
    )
    assert (
        collect_sorted_rows(warehouse.read(SONGPLAYS), "songplay_id", "song_id")
        == original_ids
    )
    erasure_flags = collect_sorted_rows(
        erasure.facts_with_erasures(warehouse), "user_id", "erased"
    )
    assert erasure_flags == [(None, False), (None, True), (1, False)]

    erasure.erase_closed_accounts(warehouse)
    assert data_files(warehouse.location) == files_after_erasure
