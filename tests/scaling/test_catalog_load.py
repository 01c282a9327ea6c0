import json
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest

from playmart.plans.etl import job
from playmart.schema import REJECTED_RECORDS, STAGING_SONGS
from playmart.sources import listing
from tests.support import collect_sorted_rows, write_files


def test_multi_batch_catalog_is_read_in_one_directory_traversal(
    warehouse, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(listing, "_BATCH_ENTRIES", 7)
    monkeypatch.setattr(listing, "_BATCH_BYTES", 30)
    write_files(
        tmp_path, {f"A/B/{n}.json": json.dumps({"year": n}) for n in range(100)}
    )
    job.load_catalog(warehouse, f"{tmp_path}/", "catalog")
    assert collect_sorted_rows(warehouse.read(STAGING_SONGS), "year") == [
        (n,) for n in range(100)
    ]
    assert not any("binaryFile" in write.plan for write in writes)


def test_temporary_parts_are_committed_as_one_load(warehouse, tmp_path):
    def generate_parts():
        for year in (1990, 1990, 2005):
            with TemporaryDirectory(dir=tmp_path) as part_dir:
                write_files(
                    part_dir,
                    {"A/B/song.json": json.dumps({"year": year}), "A/blank": ""},
                )
                # Synthetic file with the wrong encoding.
                Path(part_dir, "latin.json").write_bytes(
                    '{"title": "Bjørn"}'.encode("latin-1")
                )
                yield f"{part_dir}/"

    job.load_catalog(warehouse, generate_parts(), "catalog")
    assert collect_sorted_rows(warehouse.read(STAGING_SONGS), "year") == [
        (1990,),
        (1990,),
        (2005,),
    ]
    assert (
        collect_sorted_rows(warehouse.read(REJECTED_RECORDS), "reason")
        == [("not_one_object",)] * 3
    )
    assert warehouse.loads(STAGING_SONGS) == ["catalog"]


def test_missing_part_leaves_load_uncommitted(warehouse, tmp_path):
    write_files(tmp_path, {f"{n}/song.json": json.dumps({"year": n}) for n in (1, 2)})

    def generate_parts():
        yield f"{tmp_path}/1/"
        raise OSError("no second part")

    with pytest.raises(OSError, match="no second part"):
        job.load_catalog(warehouse, generate_parts(), "catalog")
    job.load_catalog(warehouse, [], "no-parts")
    assert warehouse.read(STAGING_SONGS).isEmpty()
    job.load_catalog(warehouse, [f"{tmp_path}/1/", f"{tmp_path}/2/"], "catalog")
    assert collect_sorted_rows(warehouse.read(STAGING_SONGS), "year") == [(1,), (2,)]
