"""Test that streaming jobs produce the same tables regardless of arrival order or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart import sql_specs
from playmart.plans.etl import measures
from playmart.schema import REJECTED_RECORDS, SONGPLAYS, STAGING_EVENTS, TIMES
from playmart.sources import dataset, feeds
from playmart.sources.warehouse import Warehouse
from playmart.streaming import listeners, loads, star, totals
from playmart.streaming.runner import read_parquet_stream
from tests.support import (
    DATASET_SCHEMAS,
    RECORD_SCHEMA,
    assert_matches_sql,
    data_files,
    make_events_df,
    local_path,
    log_line,
    make_log_records,
    make_play,
    collect_sorted_rows,
    song,
    make_song_records,
    write_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

JOBS = {
    "stream_load_events": loads.EventLoad,
    "stream_late_records": loads.LateRecordRouting,
    "stream_distinct_events": loads.DistinctEvents,
    "star_songplays": loads.Songplays,
    "stream_current_users": listeners.CurrentUsers,
    "stream_listening_sessions": listeners.Visits,
    "stream_hourly_plays": totals.HourlyPlays,
    "stream_trending_tracks": totals.TrendingTracks,
    "stream_advert_upgrades": totals.AdvertUpgrades,
}
RAW_LOG_JOBS = (loads.EventLoad, loads.LateRecordRouting)


class CrashingWarehouse(Warehouse):
    """Warehouse that raises once per table, right after its first write while ``armed`` is set."""

    def __init__(self, *args):
        super().__init__(*args)
        self.armed, self.crashed = False, set()

    def publish(self, pending):
        super().publish(pending)
        self._crash(pending.table)

    def _crash(self, table):
        if self.armed and table not in self.crashed:
            self.crashed.add(table)
            raise RuntimeError("injected crash")


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_data_and_crashes(
    spark, datasets, tmp_path, name
):
    dataset_dir = datasets["awkward"]
    warehouse = CrashingWarehouse.scratch(spark)
    source = "log_lines" if JOBS[name] in RAW_LOG_JOBS else "staged_events"
    extra_args = (
        [dataset.catalog(spark, dataset_dir)] if JOBS[name] is loads.Songplays else []
    )
    rows = pq.read_table(f"{dataset_dir}/{source}.parquet")
    order = random.Random(1).sample(range(len(rows)), len(rows))
    for batch_id in range(3):
        pq.write_table(rows.take(order[batch_id::3]), tmp_path / f"{batch_id}.parquet")
        warehouse.armed = batch_id == 1
        while True:
            job = JOBS[name](warehouse, *extra_args)
            stream = read_parquet_stream(spark, str(tmp_path), DATASET_SCHEMAS[source])
            try:
                job.start(stream).awaitTermination()
                break
            except StreamingQueryException as error:
                assert "injected crash" in str(error)

    assert set(job.tables) <= warehouse.crashed
    assert_matches_sql(job.result(), sql_specs.load_statement(name), dataset_dir)
    if TIMES in job.tables:
        assert_matches_sql(
            warehouse.read(TIMES), sql_specs.load_statement("star_times"), dataset_dir
        )
    if JOBS[name] in RAW_LOG_JOBS:
        rejects_sql = sql_specs.expand_ctes(
            "SELECT * FROM load_rejects WHERE feed = 'events'"
        )
        assert_matches_sql(warehouse.read(REJECTED_RECORDS), rejects_sql, dataset_dir)


def test_restart_loads_only_new_json_files(spark, warehouse, tmp_path):
    def run_load():
        job = loads.EventLoad(warehouse)
        job.start(feeds.stream_lines(spark, str(tmp_path))).awaitTermination()
        return collect_sorted_rows(job.result(), "userid", "line_no")

    write_files(
        tmp_path,
        {"2019/01/a.json": f"{log_line(make_play())}\n\n{log_line(make_play())}\n"},
    )
    assert run_load() == [(1, 1), (1, 3)]
    write_files(tmp_path, {"2019/02/b.json": f"[]\r\n{log_line(make_play(userid=2))}"})
    assert run_load() == [(1, 1), (1, 3), (2, 2)]
    files = data_files(warehouse.location)
    run_load()
    assert data_files(warehouse.location) == files


def test_streaming_star_schema_matches_batch_despite_out_of_order_data_and_crashes(
    spark, datasets, tmp_path
):
    dataset_dir = datasets["awkward"]
    warehouse = CrashingWarehouse.scratch(spark)
    sources = ("log_lines", "song_files")
    for batch_id in range(3):
        for source in sources:
            rows = pq.read_table(f"{dataset_dir}/{source}.parquet")
            order = random.Random(2).sample(range(len(rows)), len(rows))
            (tmp_path / source).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(order[batch_id::3]), tmp_path / source / f"{batch_id}.parquet"
            )
        warehouse.armed = batch_id == 1
        while True:
            streams = (
                read_parquet_stream(spark, str(tmp_path / name), RECORD_SCHEMA)
                for name in sources
            )
            try:
                star.StarMaintenance(warehouse).start(
                    star.union_feeds(*streams)
                ).awaitTermination()
                break
            except StreamingQueryException as error:
                assert "injected crash" in str(error)

    assert set(star.StarMaintenance.tables) <= warehouse.crashed
    metrics_df = measures.compute_table_metrics(warehouse)
    assert_matches_sql(
        metrics_df, sql_specs.load_statement("warehouse_measures"), dataset_dir
    )


def test_late_arriving_songs_replace_unmatched_facts_and_append_new_matches(
    spark, warehouse
):
    job = star.StarMaintenance(warehouse)
    plays = [
        make_play(),
        make_play(song="Snow", ts=5000),
        make_play(song="Snow", ts=None),
        make_play(song="Hail"),
    ]
    oversized_id_song = song(title="Snow", song_id="x" * 300)
    for batch_id, (events, songs, expected_song_ids) in enumerate(
        [
            (plays, [], [None] * 4),
            ([], [song(), oversized_id_song], [None, "SO1"]),
            ([], [song(song_id="SO2")], [None, "SO1", "SO2"]),
        ]
    ):
        batch_df = star.union_feeds(
            make_log_records(spark, events), make_song_records(spark, songs)
        )
        for _ in range(2):
            job.write(batch_df, batch_id)
            assert collect_sorted_rows(job.result(), "song_id") == [
                (song_id,) for song_id in expected_song_ids
            ]
        warehouse.compact(STAGING_EVENTS)
        warehouse.compact(SONGPLAYS)
    metrics_df = measures.compute_table_metrics(warehouse, [SONGPLAYS, TIMES])
    assert collect_sorted_rows(
        metrics_df, "row_count", "distinct_keys", "rejected_rows"
    ) == [(1, 1, 0), (3, 3, 2)]


def test_user_batch_does_not_rewrite_files_of_other_users(spark, warehouse, tmp_path):
    job = listeners.CurrentUsers(warehouse, settle_every=3)
    files = []
    for batch_id, users in enumerate([range(50), [7], [7]]):
        events_df = make_events_df(spark, [make_play(userid=user) for user in users])
        events_df.write.parquet(str(tmp_path / str(batch_id)))
        job.start(
            read_parquet_stream(spark, str(tmp_path), events_df.schema)
        ).awaitTermination()
        files.append(data_files(warehouse.folder(listeners.USER_STATES)))
        assert job.result().filter("userid = 7").first().events == batch_id + 1
    assert files[0] < files[1] and warehouse.read(listeners.USER_STATES).count() == 50


@pytest.mark.parametrize(
    "kind", [loads.DistinctEvents, listeners.Visits, totals.AdvertUpgrades]
)
def test_out_of_range_timestamps_are_written_to_one_partition(spark, warehouse, kind):
    out_of_range_events = [
        make_play(page="Submit Upgrade", ts=n * 10**14 + 10**13)
        for n in range(-5000, 5000)
    ]
    job = kind(warehouse)
    job.write(job.prepare(make_events_df(spark, out_of_range_events)), 0)
    assert job.result().count() == 10_000
    assert len(list(local_path(warehouse.folder(job.tables[0])).glob("week_no=*"))) == 1
