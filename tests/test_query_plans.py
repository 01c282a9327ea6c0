"""Test the query plans that the jobs would run on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from playmart.plans.behaviour import queries as behaviour
from playmart.plans.etl.staging import EVENT_FEED
from playmart.plans.etl.star import DerivedStar
from playmart.plans.quality import queries as quality
from playmart.plans.reports import queries as reports
from playmart.plans.reports import star_reports
from playmart.plans.steps import queries as steps
from playmart.schema import SONGPLAYS
from playmart.sources import dataset, feeds

TRACK_JOIN = re.compile(r"Join \w+, .*\(song#\d+ = song#")


def get_logical_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_table_pushes_down_play_filter_and_prunes_columns(spark, datasets, plan):
    plan_text = plan(
        DerivedStar(*dataset.staged(spark, datasets["sample"])).read(SONGPLAYS)
    )
    assert "EqualTo(page,NextSong)" in plan_text and "BroadcastHashJoin" in plan_text
    assert [
        schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan_text)
    ] == [9, 4]


def test_large_catalog_uses_salted_join_instead_of_broadcast(
    cluster_spark, datasets, plan
):
    plan_text = plan(
        DerivedStar(*dataset.staged(cluster_spark, datasets["sample"])).read(SONGPLAYS)
    )
    assert (
        len(re.findall(r"hashpartitioning\(artist#\d+, song#\d+, _salt", plan_text))
        == 2
    )
    assert "firstname" not in plan_text


@pytest.mark.parametrize(
    "query", [reports.top_artists, reports.top_months, steps.songs_per_artist]
)
def test_rankings_aggregate_by_track_before_single_join(cluster_spark, datasets, query):
    plan_text = get_logical_plan(query(cluster_spark, datasets["sample"]))
    (join_match,) = TRACK_JOIN.finditer(plan_text)
    assert (
        "Aggregate [artist#"
        in plan_text[join_match.end() : plan_text.index("NextSong")]
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.export_wide_plays,
        quality.audit_primary_keys,
        quality.audit_star_references,
        quality.constraint_violations,
        steps.missing_required_values,
        steps.over_wide_texts,
        steps.songs_per_second,
    ],
)
def test_events_are_joined_to_catalog_once(cluster_spark, datasets, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_logical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_logical_plan(query(cluster_spark, datasets["sample"])))
    assert len(TRACK_JOIN.findall("\n".join(plans))) == 1


def test_wide_export_shuffles_plays_twice(cluster_spark, datasets, plan):
    plan_text = plan(
        star_reports.build_wide_plays(
            *dataset.staged(cluster_spark, datasets["sample"])
        )
    )
    assert (
        sorted(re.findall(r"hashpartitioning\((\w+)", plan_text))
        == ["artist"] * 2 + ["user_id"] * 2
    )


def test_prefix_filter_is_pushed_to_archive_scan_and_json_is_parsed_once(
    spark, datasets, plan
):
    records_df = feeds.read_lines(
        spark, f"{dataset.log_archive(datasets['sample'])}!/log-data/2018"
    )
    plan_text = plan(
        EVENT_FEED.convert(records_df).where("verdict = 'loaded' AND page = 'Home'")
    )
    assert "StringStartsWith(file_path,log-data/2018)" in plan_text
    primary_parse, fallback_parse = (
        line for line in plan_text.splitlines() if "from_json" in line
    )
    assert primary_parse.count("from_json") == fallback_parse.count("from_json") == 1
    assert "CASE WHEN doubtful" in fallback_parse


@pytest.mark.parametrize(
    "query",
    [
        reports.top_users,
        reports.top_months,
        reports.top_artists,
        reports.calendar_rollup,
        reports.user_listening_totals,
        quality.feed_schema_drift,
        quality.fuzzy_match_tracks,
        quality.audit_star_references,
        behaviour.rolling_active_users,
        behaviour.peak_concurrent_plays,
        behaviour.error_spike_days,
    ],
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    cluster_spark, datasets, plan, query
):
    plan_text = plan(query(cluster_spark, datasets["sample"]))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_text
    )
