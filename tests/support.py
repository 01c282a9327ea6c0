"""Test data builders and assertion helpers."""

import inspect
import json
import math
import threading
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.mappings import EVENT_KEYS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
RECORD_SCHEMA = (
    "file_path string, line_no bigint, delivered_at timestamp_ntz, content string"
)
DATASET_SCHEMAS = {
    "staged_events": STAGING_EVENTS.ddl,
    "staged_songs": STAGING_SONGS.ddl,
    "log_lines": RECORD_SCHEMA,
    "song_files": "file_path string, delivered_at timestamp_ntz, content string",
    "log_jsonpaths": "file_path string, content string",
}

DEFAULT_MAPPING = json.dumps({"jsonpaths": [f"$['{key}']" for key in EVENT_KEYS]})

# 2018-11-05 00:00 UTC, a Monday.
MONDAY_MS = 1_541_376_000_000


def make_arrow_table(rows, ddl):
    column_defs = (column.replace("`", "").split() for column in ddl.split(","))
    schema = pa.schema([(name, ARROW_TYPES[type_]) for name, type_ in column_defs])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_play(**overrides):
    """Build a valid play event for a synthetic user, with optional field overrides."""
    defaults = dict(
        artist="Alder",
        song="Rain",
        page="NextSong",
        userid=1,
        firstname="Ada",
        lastname="Vale",
        gender="F",
        level="free",
        sessionid=1,
        iteminsession=0,
        length=200.0,
        location="Easton",
        status=200,
        ts=MONDAY_MS,
    )
    return defaults | overrides


def song(**overrides):
    """Build the catalog record that matches ``make_play()``, with optional field overrides."""
    defaults = dict(
        song_id="SO1",
        title="Rain",
        artist_id="AR1",
        artist_name="Alder",
        duration=200.0,
        year=2004,
    )
    return defaults | overrides


def make_events_df(spark, rows):
    return make_df(spark, rows, STAGING_EVENTS.ddl)


def make_catalog_df(spark, rows):
    return make_df(spark, rows, STAGING_SONGS.ddl)


def log_line(event):
    return json.dumps(
        {key: event[key.lower()] for key in EVENT_KEYS if key.lower() in event}
    )


def make_log_records(spark, lines, delivered_at=datetime(2019, 1, 7)):
    """Build the raw records of a single log file from event dicts or raw strings."""
    contents = (line if isinstance(line, str) else log_line(line) for line in lines)
    rows = [
        ("log/a.json", line_no, delivered_at, text)
        for line_no, text in enumerate(contents, start=1)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def make_song_records(spark, files, delivered_at=datetime(2019, 1, 7)):
    """Build raw catalog records, one file per song dict or raw string."""
    contents = (file if isinstance(file, str) else json.dumps(file) for file in files)
    rows = [
        (f"songs/{i:04}.json", 1, delivered_at, text) for i, text in enumerate(contents)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def write_dataset(dataset_dir, **tables):
    """Write a Parquet dataset, defaulting to the standard mapping and otherwise empty tables."""
    tables.setdefault("log_jsonpaths", [("mappings/current.json", DEFAULT_MAPPING)])
    for name, ddl in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl),
            Path(dataset_dir) / f"{name}.parquet",
        )
    return str(dataset_dir)


def write_files(base_dir, contents_by_path):
    for name, text in contents_by_path.items():
        path = Path(base_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def local_path(uri):
    return Path(urlparse(uri).path)


def data_files(uri):
    """Return the path and modification time of every Parquet file under a directory."""
    return {
        (path, path.stat().st_mtime_ns) for path in local_path(uri).rglob("*.parquet")
    }


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping local shuffle outputs and cached blocks every two seconds."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()

    def drop_executor_state():
        while not stop_event.wait(2):
            jsc.env().mapOutputTracker().removeOutputsOnExecutor("driver")
            for rdd_id in list(jsc.getPersistentRDDs()):
                jsc.env().blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_executor_state)
    fault_injector.start()
    try:
        yield
        assert fault_injector.is_alive()
    finally:
        stop_event.set()
        fault_injector.join()


def run_sql(sql, dataset_dir):
    """Run a DuckDB query on a dataset and return its column (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        dtypes = [
            (c[0], SQL_TYPES.get(str(c[1]), str(c[1]).lower()))
            for c in result.description
        ]
        return dtypes, result.fetchall()


def sql_rows(sql, dataset_dir):
    return run_sql(sql, dataset_dir)[1]


def public_functions(*modules):
    return {
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    """Sort rows with nulls first, using float values only to break ties."""

    def sort_key(row):
        non_floats = [
            (v is not None, v)
            for v in row
            if not isinstance(v, float) and v is not None
        ]
        floats = [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return [v is not None for v in row], non_floats, floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(df, sql, dataset_dir):
    """Assert that schema and rows match DuckDB's. Surrogate keys need only be unique and non-negative."""
    expected_dtypes, expected_rows = run_sql(sql, dataset_dir)
    dtypes, rows = df.dtypes, df.collect()
    if dtypes[0] == ("songplay_id", "bigint"):
        ids = {row[0] for row in rows}
        assert len(ids) == len(rows) and min(ids, default=0) >= 0
        dtypes, rows = dtypes[1:], [row[1:] for row in rows]
    assert dtypes == expected_dtypes, f"{dtypes} != {expected_dtypes}"
    assert_same_rows(rows, expected_rows)


def _same(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
