"""Queries that run each step of the warehouse job in isolation on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.listening import TRACK_KEYS, is_play, track
from playmart.functions.values import present
from playmart.operators import constraints
from playmart.plans.etl import job, measures, star
from playmart.plans.etl.queries import restored_warehouse
from playmart.plans.etl.staging import SONG_FEED
from playmart.plans.quality.star_audits import constraint_violations
from playmart.plans.reports import rankings
from playmart.schema import (
    CORE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIMES,
    USERS,
)
from playmart.sources import dataset
from playmart.sources.storage import ScratchSpace, materialize
from playmart.sources.warehouse import Warehouse

# Feed ingestion


def stage_events_with_mapping(
    spark: SparkSession, folder: str, mapping: str = "mappings/current.json"
) -> DataFrame:
    """Stage the pending event log using one of the dataset's mapping files."""
    warehouse = Warehouse.scratch(spark)
    mapping_path = f"{dataset.mapping_archive(folder)}!/{mapping}"
    job.load_log(warehouse, dataset.log_archive(folder), mapping_path, "log")
    return warehouse.read(STAGING_EVENTS)


def stage_songs_by_key_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the pending catalog by matching its record keys to column names."""
    warehouse = Warehouse.scratch(spark)
    job.load_catalog(warehouse, dataset.song_archive(folder), "catalog")
    return warehouse.read(STAGING_SONGS)


def converted_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending catalog file's load status and, if loaded, its cast numeric values."""
    numeric_cols = (
        field.name for field in STAGING_SONGS.fields if field.type != "string"
    )
    return SONG_FEED.convert(dataset.song_records(spark, folder)).selectExpr(
        "file_path",
        "verdict",
        *(f"if(verdict = 'loaded', {c}, NULL) AS {c}" for c in numeric_cols),
    )


# Table storage


def catalog_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query the staged catalog by table name through Spark SQL."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_SONGS, dataset.catalog(spark, folder), "snapshot")
    return spark.sql(f"SELECT songs.* FROM {warehouse.name(STAGING_SONGS)} AS songs")


def tables_after_create(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts after creating all core tables; the two existing ones keep their rows."""
    warehouse = restored_warehouse(spark, folder)
    warehouse.create(*CORE_TABLES)
    return measures.row_counts(warehouse)


def tables_after_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts after dropping the staged catalog and the nonexistent star tables."""
    warehouse = restored_warehouse(spark, folder)
    warehouse.drop(STAGING_SONGS, *STAR_TABLES)
    return measures.row_counts(
        warehouse, [t for t in CORE_TABLES if warehouse.exists(t)]
    )


def songs_after_two_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song dimension after loading the same rows twice; inserts are append-only."""
    warehouse = Warehouse.scratch(spark)
    songs_df = star.song_rows(dataset.catalog(spark, folder))
    for load in ("first", "second"):
        job.insert(warehouse, SONGS, songs_df, load)
    return warehouse.read(SONGS)


def stored_session_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's event count and the number of rows it spans in the sorted table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, dataset.events(spark, folder), "snapshot")
    row_span = F.max("_metadata.row_index") - F.min("_metadata.row_index") + 1
    return (
        warehouse.read(STAGING_EVENTS)
        .groupBy("sessionid", "_metadata.file_path")
        .agg(F.count("*").alias("events"), row_span.alias("rows_covered"))
        .groupBy("sessionid")
        .agg(
            F.sum("events").alias("events"), F.sum("rows_covered").alias("rows_covered")
        )
    )


def ids_after_two_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows, distinct ids and negative ids after appending the same plays twice."""
    warehouse = Warehouse.scratch(spark)
    facts_df = _build_star(spark, folder).offered(SONGPLAYS)
    with ScratchSpace(spark) as scratch:
        # Materialize the event-catalog join once for both inserts and their validation passes.
        facts_df = scratch.keep(
            facts_df.select(*(field.name for field in SONGPLAYS.supplied_fields))
        )
        for load in ("first", "second"):
            job.insert(warehouse, SONGPLAYS, facts_df, load)
    return warehouse.read(SONGPLAYS).selectExpr(
        "count(*) AS facts",
        "count(DISTINCT songplay_id) AS distinct_ids",
        "count_if(songplay_id < 0) AS negative_ids",
    )


# Constraints


def missing_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report NOT NULL violations for each required column in the star schema."""
    return constraint_violations(_build_star(spark, folder), "not_null").drop(
        "rule", "max_bytes"
    )


def over_wide_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report length violations and the required width for each text column in the star schema."""
    return constraint_violations(_build_star(spark, folder), "too_long").drop("rule")


def duplicate_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return user keys that have multiple rows because of a name or level change."""
    return constraints.repeated_keys(_build_star(spark, folder).read(USERS), USERS)


def rounded_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's staged duration and the rounded value stored in the dimension."""
    songs_df = (
        _build_star(spark, folder)
        .offered(SONGS)
        .withColumn("staged_duration", F.col("duration"))
    )
    valid_df = constraints.select_valid_rows(songs_df, SONGS, "staged_duration")
    return valid_df.select("song_id", "staged_duration", "duration")


# Star schema transformations


def plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play events used to build the fact table."""
    return dataset.events(spark, folder).filter(is_play())


def events_of_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events with a user id, used to build the user dimension."""
    return dataset.events(spark, folder).filter(present("userid"))


def plays_in_fact_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return plays with the fact table's column names, before the catalog join."""
    return star.select_plays(dataset.events(spark, folder))


def plays_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play's track with the ids of every matching catalog record."""
    facts_df = _build_star(spark, folder).offered(SONGPLAYS)
    return facts_df.select(*TRACK_KEYS, "start_time", "user_id", "song_id", "artist_id")


def candidate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user rows before invalid ones are quarantined."""
    return _build_star(spark, folder).offered(USERS)


def user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dimension's keys: the log's numeric ids cast to strings."""
    return _build_star(spark, folder).offered(USERS).select("user_id").distinct()


# Dates and times


def event_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each event's ``ts`` toward zero to whole seconds."""
    return dataset.events(spark, folder).select(
        "ts", clock.truncate_to_seconds("ts").alias("seconds")
    )


def event_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each event's ``ts`` to the UTC timestamp stored in the fact table."""
    return dataset.events(spark, folder).select(
        "ts", clock.start_time("ts").alias("start_time")
    )


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by UTC hour of the day."""
    return _count_plays_by("hour", spark, folder)


def plays_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by day of the month."""
    return _count_plays_by("day", spark, folder)


def plays_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by ISO week."""
    return _count_plays_by("week", spark, folder)


def plays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by month of the year."""
    return _count_plays_by("month", spark, folder)


def plays_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by calendar year; timestamps sent in epoch seconds fall in 1970."""
    return _count_plays_by("year", spark, folder)


def plays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by day of the week, where 0 is Sunday."""
    return _count_plays_by("weekday", spark, folder)


# Reporting aggregations


def songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return all song counts underlying the user ranking, including users with no plays."""
    return rankings.songs_per_user(_build_distinct_star(spark, folder, "user_id"))


def songs_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension with the number of distinct songs started in each second."""
    grouped = _build_star(spark, folder).read(SONGPLAYS).groupBy("start_time")
    counts_df = materialize(grouped.agg(F.count_distinct("song_id").alias("songs")))
    return constraints.select_valid_rows(star.time_rows(counts_df), TIMES).join(
        counts_df, "start_time", "left"
    )


def songs_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Return all song counts underlying the artist ranking, including artists with no plays."""
    return rankings.songs_per_artist(_build_distinct_star(spark, folder))


def facts_by_location_and_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows and distinct songs by location and subscription level."""
    grouped = _build_star(spark, folder).read(SONGPLAYS).groupBy("location", "level")
    return grouped.agg(
        F.count("*").alias("facts"), F.count_distinct("song_id").alias("songs")
    )


def distinct_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users, songs and artists referenced by the fact table."""
    counts = (
        F.count_distinct(f"{k}_id").alias(f"{k}s") for k in ("user", "song", "artist")
    )
    return _build_distinct_star(spark, folder, "user_id")(SONGPLAYS).agg(*counts)


def most_played_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most played tracks, which are the hot keys in the catalog join."""
    plays_df = plays(spark, folder).filter(present(*TRACK_KEYS))
    return rankings.top_n(
        plays_df.groupBy(*track()).agg(F.count("*").alias("plays")), 10
    )


def _build_star(spark: SparkSession, folder: str) -> star.DerivedStar:
    return star.DerivedStar(*dataset.staged(spark, folder))


def _build_distinct_star(
    spark: SparkSession, folder: str, *grain: str
) -> star.StarReader:
    return star.build_distinct_star(*dataset.staged(spark, folder), *grain)


def _count_plays_by(part: str, spark: SparkSession, folder: str) -> DataFrame:
    part_col = clock.calendar_parts("start_time")[part].alias(part)
    return (
        plays_in_fact_columns(spark, folder)
        .groupBy(part_col)
        .agg(F.count("*").alias("plays"))
    )
