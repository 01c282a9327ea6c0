"""End-to-end tests for the ETL job, from JSON files to reports. All data is synthetic."""

import json
from datetime import datetime

import pytest

from playmart.operators.constraints import ConstraintViolation
from playmart.plans.etl import job, measures, queries
from playmart.plans.etl.staging import LOADED_FILES, BadRecordError
from playmart.plans.quality import star_audits
from playmart.plans.reports import rankings
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    REJECTED_RECORDS,
    REJECTED_ROWS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIMES,
    USERS,
)
from playmart.sources.journal import Journal
from playmart.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_MAPPING,
    assert_same_rows,
    make_catalog_df,
    data_files,
    make_events_df,
    log_line,
    make_play,
    collect_sorted_rows,
    song,
    write_dataset,
    write_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

ADA = dict(userid="7", firstname="Ada", lastname="Vale", level="paid")
BO = dict(userid=8, firstname="Bo", lastname="Reed", gender="M", level="paid")
CY = dict(userid="9", firstname="Cy", lastname="Moss", gender=None)
EVENTS = [
    make_play(**ADA | dict(level="free"), ts=1546214399100),
    make_play(**BO, ts=1546214399999),
    make_play(**ADA, ts=1546214400000, song="Snow"),
    make_play(**ADA, ts=1546300800000, artist="Bjørn", song="Echo", length=180.4),
    make_play(**BO, ts=1546304400000, artist="alder"),
    make_play(**BO, ts=1546308000000, artist="Alder "),
    make_play(**CY, ts=1543622399000, artist="Nobody"),
    make_play(**CY, ts=1543622399000, artist="Nobody"),
    make_play(page="Home", userid="10", firstname="Di", lastname="Fern"),
    make_play(page="Home", userid=""),
    make_play(ts=1546311600000, userid=""),
    make_play(**BO, ts=1546315200000, artist=None, song=None),
]
ALDER = dict(artist_latitude=35.149, artist_longitude=-90.049)
BJORN = dict(artist_id="AR2", artist_name="Bjørn", title="Echo")
CEDAR = dict(
    artist_id="AR3", artist_name="Cedar", artist_latitude=-2.5, artist_longitude=2.5
)
CATALOG = [
    song(**ALDER, duration=218.93),
    song(**ALDER, song_id="SO2", title="Snow", duration=100.5, year=0),
    song(**ALDER, song_id="SO2", title="Snow", duration=100.5, year=0),
    song(**BJORN, song_id="SO3", duration=180.4),
    song(**BJORN, song_id="SO4", duration=240.0),
    song(
        artist_id="AR2",
        artist_name="Bjørn & Co",
        song_id="SO5",
        duration=60.0,
        extra=True,
    ),
    song(**CEDAR, song_id="SO6", duration=90.1),
    song(**CEDAR, song_id="SO6", duration=90.2),
]


def write_sources(source_dir, extra_lines=()):
    lines = [log_line(event) for event in EVENTS]
    files = {
        f"songs/A/{i % 3}/{i}.json": json.dumps(record)
        for i, record in enumerate(CATALOG)
    }
    files["log/2018/12/a.json"] = "\n".join(lines[:5])
    files["log/2019/b.json"] = "\n".join([*lines[5:], "", *extra_lines]) + "\n"
    files["paths.json"] = DEFAULT_MAPPING
    write_files(source_dir, files)
    return job.Sources(
        f"{source_dir}/log", f"{source_dir}/songs", f"{source_dir}/paths.json"
    )


def counts(warehouse):
    counts_by_table = dict(measures.row_counts(warehouse).collect())
    return [counts_by_table[table.name] for table in CORE_TABLES]


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    warehouse = Warehouse.scratch(spark)
    sources = write_sources(tmp_path_factory.mktemp("feeds"), ['{"page": "cut'])
    job.run_etl(warehouse, sources, options=job.Options(account_files=True))
    return warehouse


def test_fact_table_keeps_duplicate_anonymous_and_unmatched_plays(filled):
    facts = filled.read(SONGPLAYS).collect()
    assert counts(filled) == [12, 8, 12, 5, 7, 4, 8]
    assert sum(fact.song_id is None for fact in facts) == 4
    assert sum(fact.user_id is None for fact in facts) == 1


def test_dimensions_round_half_away_from_zero_after_deduplication(filled):
    durations = [
        duration
        for _, duration in collect_sorted_rows(
            filled.read(SONGS), "song_id", "duration"
        )
    ]
    assert durations == [219, 101, 180, 240, 60, 90, 90]
    coordinates = collect_sorted_rows(
        filled.read(ARTISTS), "artist_id", "latitude", "longitude"
    )
    assert coordinates[2:] == [("AR1", 35, -90), ("AR3", -3, 3)]


def test_time_dimension_uses_iso_week_and_calendar_year(filled):
    times = {row[0]: row[1:] for row in filled.read(TIMES).collect()}
    assert times[datetime(2018, 12, 30, 23, 59, 59)] == (23, 30, 52, 12, 2018, 0)
    assert times[datetime(2018, 12, 31)] == (0, 31, 1, 12, 2018, 1)


def test_rankings_count_distinct_songs_and_break_ties_lexicographically(filled):
    assert rankings.top_users(filled.read).collect() == [
        ("7", "Ada", "Vale", 4),
        ("8", "Bo", "Reed", 1),
        ("10", "Di", "Fern", 0),
        ("9", "Cy", "Moss", 0),
    ]
    months = rankings.top_months(filled.read).collect()
    assert months == [(1, 2019, 3), (12, 2018, 2), (11, 2018, 0)]
    assert rankings.top_artists(filled.read).collect() == [
        ("AR1", "Alder", 2),
        ("AR2", "Bjørn", 2),
        ("AR2", "Bjørn & Co", 2),
        ("AR3", "Cedar", 0),
    ]


def test_file_audit_counts_loaded_rejected_and_blank_records(filled):
    (reject,) = filled.read(REJECTED_RECORDS).collect()
    assert reject.file_path.endswith("log/2019/b.json")
    assert (reject.line_no, reject.reason, reject.content) == (
        9,
        "not_one_object",
        '{"page": "cut',
    )
    log_files_df = filled.read(LOADED_FILES).filter("feed = 'events'")
    assert collect_sorted_rows(log_files_df, "loaded", "rejected", "blank") == [
        (5, 0, 0),
        (7, 1, 1),
    ]


def test_rerun_appends_and_reset_truncates_only_core_tables(warehouse, tmp_path):
    sources = write_sources(tmp_path, ["[]"])
    job.run_etl(warehouse, sources)
    first_run_facts = set(warehouse.read(SONGPLAYS).collect())
    job.run_etl(warehouse, sources)
    facts = warehouse.read(SONGPLAYS).collect()
    assert counts(warehouse) == [24, 16, 52, 10, 14, 8, 16]
    assert len({fact.songplay_id for fact in facts}) == 52 and first_run_facts < set(
        facts
    )

    job.reset(warehouse)
    assert counts(warehouse) == [0] * 7
    assert not any(data_files(warehouse.folder(table)) for table in CORE_TABLES)
    assert warehouse.read(REJECTED_RECORDS).count() == 2


def test_full_refresh_metrics_match_first_run(warehouse, tmp_path):
    sources = write_sources(
        tmp_path, ["[]", log_line(make_play(page="Home", firstname=None))]
    )
    run_metrics = []
    for load in ("first", "second"):
        job.run_etl(warehouse, sources, load)
        run_metrics.append(
            collect_sorted_rows(measures.compute_table_metrics(warehouse))
        )
        job.reset(warehouse)
        assert {
            row[1:] for row in measures.compute_table_metrics(warehouse).collect()
        } == {(0,) * 5}
    assert (
        run_metrics[0] == run_metrics[1] and sum(row[-1] for row in run_metrics[0]) == 2
    )
    job.run_etl(warehouse, write_sources(tmp_path), "first")
    assert (
        measures.compute_table_metrics(warehouse).filter("rejected_rows > 0").isEmpty()
    )


def test_key_audit_detects_duplicate_id_in_fact_table(spark, warehouse):
    job.build_star(
        warehouse,
        make_events_df(spark, [make_play()]),
        make_catalog_df(spark, [song()]),
    )
    fact_df = warehouse.read(SONGPLAYS)
    expected = [("songplays", str(fact_df.first().songplay_id), 2, 2)]
    warehouse.append(SONGPLAYS, fact_df.replace("free", "paid"), "planted")
    assert star_audits.repeated_keys(warehouse.read).collect() == expected


def test_interrupted_run_resumes_without_duplicate_writes(spark, warehouse, tmp_path):
    class InterruptedWarehouse(Warehouse):
        def append(self, table, df, load):
            super().append(table, df, load)
            if table == USERS:
                raise KeyboardInterrupt

    sources = write_sources(
        tmp_path, ["[]", log_line(make_play(page="Home", firstname=None))]
    )
    with pytest.raises(KeyboardInterrupt):
        job.run_etl(InterruptedWarehouse(spark, warehouse.database), sources, "nightly")
    committed_files = data_files(warehouse.folder(SONGPLAYS))
    job.run_etl(warehouse, sources, "nightly")
    files_after_resume = data_files(warehouse.location)
    job.run_etl(warehouse, sources, "nightly")

    assert counts(warehouse) == [13, 8, 12, 5, 7, 4, 8]
    assert committed_files < files_after_resume == data_files(warehouse.location)
    assert (
        warehouse.read(REJECTED_RECORDS).count()
        == warehouse.read(REJECTED_ROWS).count()
        == 1
    )
    journal = Journal(warehouse, "nightly")
    assert [journal.committed_in(table) for table in CORE_TABLES] == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    "line, reason, column",
    [
        ('{"page": "cut', "not_one_object", None),
        (log_line(make_play(userid="abc")), "bad_number", "userid"),
        (log_line(make_play(gender="FM")), "too_long", "gender"),
        (log_line(make_play(artist="é" * 129)), "too_long", "artist"),
    ],
    ids=["cut", "number", "gender", "artist"],
)
def test_strict_load_fails_on_bad_record_and_writes_nothing(
    warehouse, tmp_path, line, reason, column
):
    with pytest.raises(BadRecordError) as exc_info:
        job.load_staging(
            warehouse, write_sources(tmp_path, [line]), None, job.Options(strict=True)
        )
    error = exc_info.value
    assert (error.line_no, error.reason, error.column) == (9, reason, column)
    assert not data_files(warehouse.location) and not warehouse.exists(STAGING_SONGS)


@pytest.mark.parametrize(
    "event, record, table, column",
    [
        (make_play(), song(song_id="x" * 257), SONGPLAYS, "song_id"),
        (make_play(firstname=None), song(), USERS, "first_name"),
        (make_play(), song(year=None), SONGS, "year"),
        (make_play(), song(artist_name=None), ARTISTS, "name"),
        (make_play(ts=None), song(), TIMES, "start_time"),
    ],
    ids=[table.name for table in STAR_TABLES],
)
def test_strict_build_stops_at_first_constraint_violation(
    spark, tmp_path, event, record, table, column
):
    dataset_dir = write_dataset(tmp_path, staged_events=[event], staged_songs=[record])
    report_df = queries.strict_build_star(spark, dataset_dir).orderBy("step_no")
    committed_count = STAR_TABLES.index(table)
    assert report_df.select("status", "row_count", "bad_column").collect() == (
        [("committed", 1, None)] * committed_count
        + [("failed", 0, column)]
        + [("skipped", 0, None)] * (4 - committed_count)
    )


def test_strict_build_allows_duplicate_keys_but_fails_on_invalid_rows(spark, warehouse):
    events_df = make_events_df(spark, [make_play(), make_play(level="paid")])
    catalog_df = make_catalog_df(spark, [])
    job.build_star(warehouse, events_df, catalog_df, strict=True, tables=[USERS])
    null_name_df = make_events_df(spark, [make_play(), make_play(lastname=None)])
    with pytest.raises(ConstraintViolation, match="users.last_name"):
        job.build_star(warehouse, null_name_df, catalog_df, strict=True, tables=[USERS])
    assert collect_sorted_rows(warehouse.read(USERS), "user_id") == [("1",), ("1",)]


def test_reset_creates_all_declared_columns(spark, datasets):
    expected_columns = [
        (table.name, ordinal, field.name, field.type, 0)
        for table in CORE_TABLES
        for ordinal, field in enumerate(table.fields, start=1)
    ]
    assert len(expected_columns) == 59
    assert collect_sorted_rows(
        queries.reset_schema(spark, datasets["sample"])
    ) == sorted(expected_columns)


def test_events_are_sorted_by_session_and_skewed_session_spans_files(
    spark, cluster_spark, datasets
):
    written_df = queries.write_events_by_session(cluster_spark, datasets["awkward"])
    rows = written_df.orderBy("file_no", "row_no").collect()
    session_ids = [-1 if row.sessionid is None else row.sessionid for row in rows]
    assert session_ids == sorted(session_ids)
    assert len({(row.file_no, row.row_no) for row in rows}) == len(rows)
    assert len({row.file_no for row in rows if row.sessionid == 1}) > 2
    source_df = spark.read.parquet(f"{datasets['awkward']}/staged_events.parquet")
    assert_same_rows(
        [row[: len(STAGING_EVENTS.fields)] for row in rows], source_df.collect()
    )
