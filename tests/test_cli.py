"""End-to-end tests for the command-line interface."""

import json

import pytest

from playmart.cli import main
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources import dataset
from playmart.sources.mappings import EVENT_KEYS
from playmart.sources.warehouse import Warehouse
from playmart.sql_specs import load_statement
from tests.support import (
    log_line,
    make_play,
    collect_sorted_rows,
    song,
    write_dataset,
    write_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def run(warehouse, *args):
    main([*map(str, args), "--database", warehouse.database])


@pytest.fixture(scope="module")
def filled(spark, datasets):
    warehouse = Warehouse.scratch(spark)
    dataset_dir = datasets["medium"]
    log_path = dataset.log_archive(dataset_dir)
    catalog_path = dataset.song_archive(dataset_dir)
    run(warehouse, "reset")
    run(warehouse, "etl", "--log", log_path, "--catalog", catalog_path)
    return warehouse


@pytest.fixture(scope="module")
def staged(filled, tmp_path_factory):
    events, songs = (
        filled.read(t).toArrow().to_pylist() for t in (STAGING_EVENTS, STAGING_SONGS)
    )
    dataset_dir = tmp_path_factory.mktemp("staged")
    return write_dataset(dataset_dir, staged_events=events, staged_songs=songs)


def test_report_prints_to_stdout_by_default(filled, capsys):
    run(filled, "report", "top-users")
    assert "num_songplays" in capsys.readouterr().out


def test_deliver_and_stream_do_not_restore_erased_user(warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "a.json": f"{log_line(make_play())}\n{log_line(make_play(page='Close Account'))}"
        },
    )
    run(warehouse, "deliver", "--log", f"{tmp_path}/", "--load", "monday")
    run(warehouse, "erase")
    run(warehouse, "compact")
    for load in ("monday", "tuesday"):
        run(warehouse, "deliver", "--log", f"{tmp_path}/", "--load", load)
    run(warehouse, "stream", "--log", tmp_path)
    assert [fact.user_id for fact in warehouse.read(SONGPLAYS).collect()] == [None] * 3
    assert warehouse.read(STAGING_EVENTS).count() == 0


def test_stream_applies_mapping_and_reloads_star_schema_after_reset(
    warehouse, tmp_path
):
    mapping = {"jsonpaths": [f"$.event.{key}" for key in EVENT_KEYS]}
    files = {"paths": json.dumps(mapping), "songs/a.json": json.dumps(song())}
    feed_args = ("--log", tmp_path / "log", "--catalog", tmp_path / "songs")
    for title, song_id in (("Unknown", None), ("Rain", "SO1")):
        write_files(
            tmp_path,
            files | {"log/a.json": f'{{"event": {log_line(make_play(song=title))}}}'},
        )
        run(warehouse, "reset")
        run(warehouse, "stream", *feed_args, "--mapping", tmp_path / "paths")
        assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "song_id") == [
            (1, song_id)
        ]


def test_replayed_rejects_load_into_star_schema_and_can_be_retracted(
    warehouse, tmp_path
):
    write_files(
        tmp_path,
        {"a": log_line(make_play()), "b": log_line(make_play(userid=2, gender="XY"))},
    )
    run(warehouse, "deliver", "--log", f"{tmp_path}/", "--load", "monday")
    run(warehouse, "replay", "--load", "wider", "--text-bytes", 2)
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id") == [(1,), (2,)]
    run(warehouse, "retract", "--load", "wider")
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id") == [(1,)]


def test_strict_failure_reports_file_line_and_reason(warehouse, tmp_path):
    write_files(tmp_path, {"a.json": "{}\n[]"})
    with pytest.raises(SystemExit, match="a.json, line 2: not_one_object"):
        run(
            warehouse,
            "etl",
            "--strict",
            "--log",
            f"{tmp_path}/",
            "--catalog",
            f"{tmp_path}/",
        )
