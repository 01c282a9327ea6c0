"""Tests for reading feeds and mappings from files and archives."""

import gzip
import json

import pytest

from playmart.operators.frames import cached
from playmart.plans.etl import job
from playmart.plans.etl.staging import LOADED_FILES, SONG_FEED
from playmart.sources import dataset, feeds
from playmart.sources.mappings import (
    EVENT_KEYS,
    EVENT_PATHS,
    MappingError,
    read_mapping,
)
from playmart.streaming.loads import EventLoad
from tests.support import collect_sorted_rows, write_files

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_prefix_matches_literally_and_recursively(spark, tmp_path):
    names = ["2018/11/deep/a", "2018-extra", "2019/01/b", "201[8]/c"]
    write_files(tmp_path, {name: name for name in names})

    def read_contents(prefix):
        return {
            row.content
            for row in feeds.read_lines(spark, f"{tmp_path}/{prefix}").collect()
        }

    assert read_contents("2018") == {"2018/11/deep/a", "2018-extra"}
    assert read_contents("2018/") == {"2018/11/deep/a"}
    assert read_contents("201[8]") == {"201[8]/c"}
    assert read_contents("") == set(names)
    assert read_contents("2020") == set()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    text = "".join(
        f"{line_no}\n" if line_no % 7 else "\n" for line_no in range(1, 2001)
    )
    write_files(tmp_path, {"a.json": text, "sub/b.json": text.replace("\n", "\r\n")})
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(text.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    with cached(feeds.read_lines(session, f"{tmp_path}/")) as records_df:
        assert records_df.select("split_start").distinct().count() > 10
        numbered_rows = feeds.with_line_numbers(
            records_df.filter("content LIKE '%0'"), records_df
        ).collect()
    assert len(numbered_rows) == 3 * len([n for n in range(10, 2001, 10) if n % 7])
    assert all(row.line_no == int(row.content) for row in numbered_rows)


def test_documents_can_be_multiline_but_must_be_utf8(spark, tmp_path):
    write_files(tmp_path, {"A/B/pretty.json": json.dumps({"title": "Rain"}, indent=2)})
    # Synthetic Latin-1 file that is not valid UTF-8.
    (tmp_path / "latin.json").write_bytes('{"title": "Bjørn"}'.encode("latin-1"))
    parsed_df = SONG_FEED.convert(feeds.read_documents(spark, f"{tmp_path}/"))
    assert set(collect_sorted_rows(parsed_df, "title", "verdict")) == {
        ("Rain", "loaded"),
        (None, "rejected"),
    }


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    write_files(tmp_path, {f"{n % 5}/{n}.json": "{}" for n in range(70 * cores)})
    # Allow one read task per core, plus one per core to list the files that Spark skips.
    assert (
        feeds.read_documents(spark, f"{tmp_path}/").rdd.getNumPartitions() <= 2 * cores
    )


@pytest.mark.parametrize(
    "prefix", ["my feed/2018", "my feed/2018/", "my feed/", "my", ""]
)
def test_file_audit_records_hidden_and_empty_files_once(warehouse, tmp_path, prefix):
    names = ["a.json", "_x.json", ".x.json", "_dir/b.json", "1/2/_dir/3/.c.json"]
    source_files = dict.fromkeys(names, "{}")
    source_files |= {
        "_day=1/d.json": "{}",
        "empty.json": "",
        "1/2/3/_empty.json": "",
        "1/_bad.json": "[",
    }
    ignored_files = {
        "_SUCCESS": "",
        "1/.gone.json.crc": "x",
        "1/_temporary/e.json": "{}",
    }
    write_files(tmp_path / "my feed/2018", source_files | ignored_files)
    sources = job.Sources(f"{tmp_path}/{prefix}", f"{tmp_path}/{prefix}")
    job.load_staging(warehouse, sources, options=job.Options(account_files=True))
    assert collect_sorted_rows(warehouse.read(LOADED_FILES)) == sorted(
        (
            feed,
            f"file:{tmp_path}/my%20feed/2018/{name}",
            text == "{}",
            text == "[",
            text == "",
        )
        for feed in ("events", "songs")
        for name, text in source_files.items()
    )


def test_bom_and_line_endings_are_consistent_across_batch_stream_and_hidden_files(
    spark, warehouse, tmp_path
):
    text = '\ufeff{"ts": 1}\r\n\n{"ts": 3}\r{"ts": 4}\n'
    write_files(tmp_path, {"plain/a.json": text, "hidden/_a.json": text})
    (tmp_path / "_packed.json.gz").write_bytes(gzip.compress(text.encode()))
    for prefix in ("plain", "hidden", "_packed"):
        records_df = feeds.read_lines(spark, f"{tmp_path}/{prefix}")
        numbered_rows = collect_sorted_rows(
            feeds.with_line_numbers(records_df, records_df), "line_no", "content"
        )
        assert numbered_rows == [
            (1, '{"ts": 1}'),
            (2, ""),
            (3, '{"ts": 3}'),
            (4, '{"ts": 4}'),
        ]
    load = EventLoad(warehouse)
    load.start(feeds.stream_lines(spark, f"{tmp_path}/plain")).awaitTermination()
    assert collect_sorted_rows(load.result(), "line_no", "ts") == [
        (1, 1),
        (3, 3),
        (4, 4),
    ]


def test_archived_feed_matches_source_files(spark, tmp_path):
    write_files(tmp_path, {"log/2018/a": "one\n\nthree", "log/2019/b": "four"})
    feeds.pack(feeds.read_lines(spark, f"{tmp_path}/log"), f"{tmp_path}/packed.parquet")
    archived_df = feeds.read_lines(
        spark, f"{tmp_path}/packed.parquet!/file:{tmp_path}/log/2018"
    )
    assert collect_sorted_rows(archived_df, "line_no", "content") == [
        (1, "one"),
        (2, ""),
        (3, "three"),
    ]


def test_mapping_is_read_by_exact_path(spark, tmp_path, datasets):
    mapping = json.dumps({"jsonpaths": [f"$.{key}" for key in EVENT_KEYS]})
    write_files(tmp_path, {"paths.json": mapping, "paths.json.bak": "{}"})
    archived_path = (
        f"{dataset.mapping_archive(datasets['awkward'])}!/mappings/current.json"
    )
    assert read_mapping(spark, f"{tmp_path}/paths.json") == EVENT_PATHS
    assert read_mapping(spark, archived_path) == EVENT_PATHS


@pytest.mark.parametrize("name", ["short", "indexed", "text", "missing"])
def test_invalid_or_missing_mapping_raises(spark, datasets, name):
    with pytest.raises(MappingError):
        read_mapping(
            spark,
            f"{dataset.mapping_archive(datasets['awkward'])}!/mappings/{name}.json",
        )
