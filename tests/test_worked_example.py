"""Test all report, behaviour and quality queries against hand-computed results for eight synthetic events."""

from datetime import date, datetime

import pytest

from playmart.functions.clock import DAY_MS, HOUR_MS
from playmart.plans.behaviour import queries as behaviour
from playmart.plans.quality import queries as quality
from playmart.plans.reports import queries as reports
from playmart.sources.mappings import EVENT_KEYS
from tests.support import (
    MONDAY_MS,
    assert_same_rows,
    make_play,
    public_functions,
    song,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

ADA = dict(registration=MONDAY_MS - 10.0 * DAY_MS, useragent='"App/1 (Sys; 2)"')
BO = dict(
    userid=2,
    firstname="Bo",
    lastname="Reed",
    sessionid=3,
    registration=float(MONDAY_MS),
)
NEXT_WEEK = MONDAY_MS + 7 * DAY_MS
NEXT_MONTH = MONDAY_MS + 30 * DAY_MS
EVENTS = [
    make_play(**ADA),
    make_play(**ADA, iteminsession=1, ts=MONDAY_MS + 50_000, song="Snow", length=100.0),
    make_play(**ADA, iteminsession=2, ts=MONDAY_MS + HOUR_MS, page="Upgrade"),
    make_play(
        **ADA,
        iteminsession=4,
        ts=MONDAY_MS + 2 * HOUR_MS,
        page="Submit Upgrade",
        level="paid",
    ),
    make_play(
        **ADA, sessionid=2, ts=NEXT_WEEK, song="Snow", length=100.0, level="paid"
    ),
    make_play(**BO, ts=MONDAY_MS + 100_000, song="Snwo", length=100.0),
    make_play(
        **BO, iteminsession=1, ts=NEXT_MONTH, song="snow", length=100.0, status=500
    ),
    make_play(
        userid=None, sessionid=4, ts=MONDAY_MS + DAY_MS, page="Error", status=404
    ),
]
CATALOG = [
    song(),
    song(song_id="SO2", artist_id="AR2", year=1999),
    song(song_id="SO3", title="Snow", year=2009),
    song(song_id="SO4", title="Echo", artist_id="AR3", artist_name="Cedar", year=0),
    song(song_id="SO5", title="Hail", year=None),
]
ARRIVAL = datetime(2019, 1, 7)
LINES = ['{"userId": "7"}', '{"userid": 8, "status": "OK"}', "[]", ""]

OCT, NOV, DEC = (date(2018, month, 1) for month in (10, 11, 12))
NOV_5, NOV_6, NOV_12, DEC_5 = (
    date(2018, *month_day) for month_day in ((11, 5), (11, 6), (11, 12), (12, 5))
)
FIRST, SECOND, THIRD = (
    datetime(2018, 11, 5, 0, *min_sec) for min_sec in ((0, 0), (0, 50), (1, 40))
)
BY_ADA = ("Ada", "Vale")
BY_BO = ("free", None, None, 3, "Bo", "Reed", None, None, None)

EXPECTED = {
    reports.top_users: [("1", "Ada", "Vale", 3), ("2", "Bo", "Reed", 0)],
    reports.top_months: [(11, 2018, 3), (12, 2018, 0)],
    reports.top_artists: [
        ("AR1", "Alder", 2),
        ("AR2", "Alder", 1),
        ("AR3", "Cedar", 0),
    ],
    reports.user_listening_totals: [
        (1, 3, 3, 3, 2, 400.0, "AR1"),
        (2, 2, 0, 0, 0, 200.0, None),
    ],
    reports.artist_monthly_share: [
        (NOV, "AR1", 3, 1, 1, 2.5, 2.5 / 3),
        (NOV, "AR2", 1, 0, 1, 0.5, 0.5 / 3),
    ],
    reports.weekly_song_chart: [
        (NOV_5, 1, "SO1", 1, None, 1),
        (NOV_5, 2, "SO2", 1, None, 1),
        (NOV_5, 3, "SO3", 1, None, 1),
        (NOV_12, 1, "SO3", 1, 3, 2),
    ],
    reports.calendar_rollup: [
        ("day", 2018, 11, 5, 4, 3, 2, 3, 2),
        ("day", 2018, 11, 12, 1, 1, 1, 1, 1),
        ("day", 2018, 12, 5, 1, 0, 1, 0, 0),
        ("month", 2018, 11, None, 5, 4, 2, 3, 2),
        ("month", 2018, 12, None, 1, 0, 1, 0, 0),
        ("year", 2018, None, None, 6, 4, 2, 3, 2),
        ("all", None, None, None, 6, 4, 2, 3, 2),
    ],
    # All plays occur in hour 0, so rolling up the hour dimension gives the same aggregates.
    reports.listening_hours_cube: [
        (grouping_id + 2 * (hour is None), weekday, hour, *rest)
        for hour in (0, None)
        for grouping_id, weekday, *rest in [
            (0, 1, "free", 3, 2, 400.0),
            (0, 1, "paid", 1, 1, 100.0),
            (0, 3, "free", 1, 1, 100.0),
            (1, 1, None, 4, 2, 500.0),
            (1, 3, None, 1, 1, 100.0),
            (4, None, "free", 4, 2, 500.0),
            (4, None, "paid", 1, 1, 100.0),
            (5, None, None, 5, 2, 600.0),
        ]
    ],
    reports.top_artists_by_location: [
        ("Easton", 1, "AR1", "Alder", 1, 1.0),
        ("Easton", 2, "AR2", "Alder", 1, 1.0),
    ],
    reports.catalog_use_by_decade: [
        (1990, 1, 1, 1, 1, 1.0),
        (2000, 2, 2, 3, 1, 1.0),
        (None, 1, 0, 0, 0, 0.0),
    ],
    reports.plays_by_client: [
        (NOV, "App", "Sys", 3, 1, 0.75),
        (NOV, "unknown", "unknown", 1, 1, 0.25),
        (DEC, "unknown", "unknown", 1, 1, 1.0),
    ],
    reports.export_wide_plays: [
        (
            FIRST,
            1,
            "free",
            "SO1",
            "AR1",
            1,
            *BY_ADA,
            "Rain",
            2004,
            "Alder",
            2018,
            11,
            0,
            1,
        ),
        (
            FIRST,
            1,
            "free",
            "SO2",
            "AR2",
            1,
            *BY_ADA,
            "Rain",
            1999,
            "Alder",
            2018,
            11,
            0,
            1,
        ),
        (
            SECOND,
            1,
            "free",
            "SO3",
            "AR1",
            1,
            *BY_ADA,
            "Snow",
            2009,
            "Alder",
            2018,
            11,
            0,
            1,
        ),
        (datetime(2018, 11, 12), 1, "paid", "SO3", "AR1", 2, *BY_ADA)
        + ("Snow", 2009, "Alder", 2018, 11, 0, 1),
        (THIRD, 2, *BY_BO, 2018, 11, 0, 1),
        (datetime(2018, 12, 5), 2, *BY_BO, 2018, 12, 0, 3),
    ],
    behaviour.rolling_active_users: [
        (NOV_5, 2, 2, 2, 2),
        (NOV_12, 1, 1, 2, 0),
        (DEC_5, 1, 1, 2, 0),
    ],
    behaviour.cohort_retention: [
        (OCT, 1, 1, 1, 1.0),
        (NOV, 0, 1, 1, 1.0),
        (NOV, 1, 1, 1, 1.0),
    ],
    behaviour.upgrade_funnel: [(NOV, 2, 1, 1, 1, 2.0)],
    behaviour.subscriber_movement: [(NOV, 1, 1, 0), (DEC, 1, 0, 0)],
    behaviour.peak_concurrent_plays: [
        (NOV_5, 3, 3, MONDAY_MS + 100_000),
        (NOV_12, 1, 1, NEXT_WEEK),
        (DEC_5, 1, 1, NEXT_MONTH),
    ],
    behaviour.error_spike_days: [
        (NOV_5, 5, 0, 0, 0.0, None, False),
        (NOV_6, 1, 1, 0, 1.0, 0.0, True),
        (NOV_12, 1, 0, 0, 0.0, 1 / 6, False),
        (DEC_5, 1, 1, 1, 1.0, None, False),
    ],
    quality.constraint_violations: [("songs", "year", "not_null", 1, None)],
    quality.audit_primary_keys: [("users", "1", 2, 2)],
    quality.audit_star_references: [
        ("users", 0, 0, 0, 4, 0),
        ("songs", 2, 0, 0, 0, 1),
        ("artists", 2, 0, 0, 0, 1),
        ("times", 0, 0, 0, 0, 0),
    ],
    quality.reconcile_plays_to_facts: [
        (NOV_5, 3, 1, 1, 1, 4, 2 / 3),
        (NOV_12, 1, 0, 1, 0, 1, 1.0),
        (DEC_5, 1, 1, 0, 0, 1, 0.0),
    ],
    quality.unmatched_tracks: [
        ("Alder", "Snwo", 1, 1, None),
        ("Alder", "snow", 1, 1, "SO3"),
    ],
    quality.fuzzy_match_tracks: [("alder", "snwo", "SO3", 2, 1)],
    quality.audit_session_sequence: [(1, 4, 1, 0, 0, 1)],
    quality.load_rejects: [
        ("events", "log/a.json", 2, "bad_number", "status", LINES[1]),
        ("events", "log/a.json", 3, "not_one_object", None, "[]"),
        ("songs", "songs/a.json", 1, "nested_value", "year", '{"year": {}}'),
    ],
    quality.feed_schema_drift: [
        ("events", "userId", "string", 1, True, ARRIVAL, ARRIVAL),
        ("events", "userid", "number", 1, False, ARRIVAL, ARRIVAL),
        ("events", "status", "string", 1, True, ARRIVAL, ARRIVAL),
        ("songs", "year", "object", 1, True, ARRIVAL, ARRIVAL),
    ],
    quality.check_path_mappings: [
        (
            "mappings/current.json",
            position,
            True,
            key.lower(),
            f"$['{key}']",
            key in ("status", "userId"),
        )
        for position, key in enumerate(EVENT_KEYS, start=1)
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("example"),
        staged_events=EVENTS,
        staged_songs=CATALOG,
        log_lines=[
            ("log/a.json", line_no, ARRIVAL, line)
            for line_no, line in enumerate(LINES, start=1)
        ],
        song_files=[("songs/a.json", ARRIVAL, '{"year": {}}')],
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, example, query):
    assert_same_rows(query(spark, example).collect(), EXPECTED[query])


def test_profile_staging_returns_expected_column_stats(spark, example):
    profile = {
        row[:2]: row[2:] for row in quality.profile_staging(spark, example).collect()
    }
    assert len(profile) == 28
    assert profile["staged_events", "page"] == (8, 0, 4, 0, 14, None, None)
    assert profile["staged_events", "auth"] == (8, 8, 0, 0, None, None, None)
    assert profile["staged_songs", "year"] == (5, 1, 4, None, None, 0.0, 2009.0)


def test_all_public_queries_are_covered():
    assert public_functions(reports, behaviour, quality) == {
        *EXPECTED,
        quality.profile_staging,
    }
