"""Reports and exports that read the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_parts
from playmart.functions.values import present, total
from playmart.operators.constraints import violates_constraints
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import top_n_per_group
from playmart.plans.etl.star import (
    RECORD_COLUMNS,
    DerivedStar,
    StarReader,
    select_catalog_tracks,
    matched,
    select_plays,
)
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, USERS, Table, fields
from playmart.sources.storage import materialize

WIDE_PLAYS = Table(
    "wide_plays",
    fields(
        start_time="timestamp_ntz",
        user_id="bigint",
        level="string",
        song_id="string",
        artist_id="string",
        session_id="bigint",
        first_name="string",
        last_name="string",
        title="string",
        release_year="int",
        artist_name="string",
        hour="int",
        weekday="int",
        play_year="int",
        play_month="int",
    ),
    partition_by=("play_year", "play_month"),
    personal=("user_id", "session_id", "first_name", "last_name"),
)


def calendar_rollup(star: StarReader) -> DataFrame:
    """Count fact rows and distinct listeners, songs and artists by day, month, year and overall.

    Distinct counts are exact. The fact table is pre-aggregated to one row per day and user, song
    or artist, so only those rows are replicated for the coarser grains.
    """
    daily_counts = (
        star(SONGPLAYS)
        .filter(present("start_time"))
        .selectExpr(
            "date(start_time) AS date",
            """stack(3, 'user', user_id, NULL, 'song', NULL, song_id, 'artist', NULL, artist_id)
               AS (kind, user_id, catalog_id)""",
        )
        .groupBy("date", "kind", "user_id", "catalog_id")
        .count()
        .selectExpr(
            "*", "year(date) AS year", "month(date) AS month", "day(date) AS day"
        )
    )
    entity_cols = ["kind", "user_id", "catalog_id"]
    period_cols = ["year", "month", "day"]
    period_counts = (
        daily_counts.groupingSets(
            [entity_cols + period_cols[:depth] for depth in range(4)],
            *entity_cols,
            *period_cols,
        )
        .agg(F.sum("count").alias("facts"))
        .withColumn("known", F.expr("user_id IS NOT NULL OR catalog_id IS NOT NULL"))
    )
    grand_total_placeholder = create_literal_df(
        daily_counts.sparkSession, [{"facts": 0}], "facts bigint"
    )
    is_user, is_song, is_artist = (
        F.expr(f"known AND kind = '{k}'") for k in ("user", "song", "artist")
    )
    return (
        union_all([period_counts, grand_total_placeholder])
        .groupBy(*period_cols)
        .agg(
            total("facts", F.col("kind") == "user").alias("facts"),
            total("facts", is_song).alias("matched_facts"),
            F.count_if(is_user).alias("listeners"),
            F.count_if(is_song).alias("distinct_songs"),
            F.count_if(is_artist).alias("distinct_artists"),
        )
        .selectExpr(
            """CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year'
                    WHEN day IS NULL THEN 'month' ELSE 'day' END AS grain""",
            "*",
        )
    )


def top_artists_by_location(star: StarReader, n: int = 3) -> DataFrame:
    """Return each location's top ``n`` artists by listeners, with their share of its listeners."""
    listener_counts = materialize(
        star(SONGPLAYS)
        .filter(present("location", "artist_id", "user_id"))
        .groupingSets(
            [["location", "artist_id"], ["location"]], "location", "artist_id"
        )
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    location_totals = listener_counts.filter("artist_id IS NULL").selectExpr(
        "location", "listeners AS residents"
    )
    top_artists = top_n_per_group(
        listener_counts.filter(present("artist_id")),
        ["location"],
        [F.desc("listeners"), "artist_id"],
        n,
    )
    return (
        top_artists.join(location_totals, "location")
        .join(_artist_names(star), "artist_id", "left")
        .withColumn("reach", F.col("listeners") / F.col("residents"))
        .select("location", "place", "artist_id", "artist_name", "listeners", "reach")
    )


def catalog_use_by_decade(star: StarReader) -> DataFrame:
    """Count catalog songs and songs played at least once, by release decade."""
    songs = (
        star(SONGS)
        .groupBy("song_id")
        .agg(F.max("year").alias("year"))
        .selectExpr("song_id", "if(year > 0, year - year % 10, NULL) AS decade")
    )
    fact_counts = (
        star(SONGPLAYS).filter(present("song_id")).groupBy("song_id", "user_id").count()
    )
    catalog_entries = songs.selectExpr("decade", "true AS listed")
    return (
        union_all([lookup(fact_counts, songs, ["song_id"]), catalog_entries])
        .groupBy("decade")
        .agg(
            F.count("listed").alias("song_count"),
            F.count_distinct("song_id").alias("played_songs"),
            total("count").alias("facts"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .withColumn("played_share", F.col("played_songs") / F.col("song_count"))
    )


def wide_plays(star: StarReader) -> DataFrame:
    """Denormalize the star schema to one row per fact, with its dimension attributes.

    Dimensions are deduplicated by keeping the minimum row per key. Calendar columns are derived
    from ``start_time`` with the same logic as the time dimension, which avoids a join.
    """
    facts = star(SONGPLAYS)
    # Struct fields compare null-safely, so one join covers both catalog dimensions.
    join_key = F.struct(*RECORD_COLUMNS).alias("ids")
    catalog_attrs = _with_catalog_attributes(
        facts.select(*RECORD_COLUMNS).distinct(), star
    )
    catalog_attrs = materialize(
        catalog_attrs.select("*", join_key).drop(*RECORD_COLUMNS)
    )
    return _with_user_attributes(
        salted_lookup(facts.select("*", join_key), catalog_attrs, ["ids"]), star, facts
    )


def build_wide_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build ``wide_plays`` directly from staging, joining plays once by track and once by user."""
    star = DerivedStar(events, catalog).read
    plays = select_plays(events)
    enriched_catalog = materialize(
        _with_catalog_attributes(select_catalog_tracks(catalog, *RECORD_COLUMNS), star)
    )
    return _with_user_attributes(
        matched(plays, enriched_catalog).filter(~violates_constraints(SONGPLAYS)),
        star,
        plays,
    )


def _with_catalog_attributes(df: DataFrame, star: StarReader) -> DataFrame:
    songs = _min_row_per_key(star(SONGS), "song_id", "title", "year")
    df = lookup(
        df, songs.withColumnRenamed("year", "release_year"), ["song_id"], "left"
    )
    return lookup(df, _artist_names(star), ["artist_id"], "left")


def _with_user_attributes(
    facts: DataFrame, star: StarReader, skew_reference_df: DataFrame
) -> DataFrame:
    users = _min_row_per_key(star(USERS), "user_id", "first_name", "last_name")
    users = materialize(
        users.withColumn("user_id", F.col("user_id").try_cast("bigint"))
    )
    plays = salted_lookup(facts, users, ["user_id"], "left", like=skew_reference_df)
    date_parts = calendar_parts("start_time")
    calendar_cols = {
        "play_year": date_parts["year"],
        "play_month": date_parts["month"],
        "hour": date_parts["hour"],
        "weekday": date_parts["weekday"],
    }
    return plays.withColumns(calendar_cols).select(*WIDE_PLAYS.columns)


def _artist_names(star: StarReader) -> DataFrame:
    return star(ARTISTS).groupBy("artist_id").agg(F.min("name").alias("artist_name"))


def _min_row_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*columns)).alias("least"))
        .select(key, "least.*")
    )
