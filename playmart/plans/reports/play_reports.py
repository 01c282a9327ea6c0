"""Reports that count each play once.

These read the staging tables because the fact table has one row per play and matching catalog
record, which would overcount plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    epoch_ms_to_date,
    is_valid_epoch_ms,
    epoch_ms_to_month,
    period_index,
    weekday,
)
from playmart.functions.listening import (
    TRACK_KEYS,
    is_paid,
    is_play,
    seconds_listened,
    track,
)
from playmart.functions.values import present, total
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import top_n_per_group
from playmart.plans.etl.star import select_catalog_tracks
from playmart.sources.storage import materialize


def user_listening_totals(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute per-user plays, matched plays, distinct songs and artists, seconds and top artist.

    The catalog is unpivoted to a bridge table with one row per track, song and artist, so a single
    join serves all measures without double counting.
    """
    catalog_bridge = (
        select_catalog_tracks(catalog, "song_id", "artist_id")
        .selectExpr(
            *TRACK_KEYS,
            "stack(3, 'track', '', 'song', song_id, 'artist', artist_id) AS (kind, id)",
        )
        .filter(present("id"))
        .distinct()
    )
    user_events = events.filter(present("userid")).withColumnRenamed(
        "userid", "user_id"
    )
    plays = user_events.filter(is_play()).select(
        "user_id", *track(), "length", F.lit(1).alias("plays")
    )
    non_play_events = user_events.filter(~is_play().eqNullSafe(True)).select("user_id")
    kind = F.col("kind")
    is_track_level = kind.isNull() | (kind == "track")
    top_artist_id = F.min(F.when(kind == "artist", F.struct(-F.col("plays"), "id")))[
        "id"
    ]
    return (
        salted_lookup(plays, catalog_bridge, TRACK_KEYS, "left")
        .unionByName(non_play_events, allowMissingColumns=True)
        .groupBy("user_id", "kind", "id")
        .agg(F.count("plays").alias("plays"), F.sum("length").alias("length"))
        .groupBy("user_id")
        .agg(
            total("plays", is_track_level).alias("plays"),
            total("plays", kind == "track").alias("matched_plays"),
            F.count_if(kind == "song").alias("distinct_songs"),
            F.count_if(kind == "artist").alias("distinct_artists"),
            seconds_listened(F.when(is_track_level, F.col("length"))).alias("seconds"),
            top_artist_id.alias("top_artist_id"),
        )
    )


def artist_monthly_share(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly plays, listeners and share of plays for each artist.

    When a track has k artists, each is credited with 1/k of a play.
    """
    credits = (
        select_catalog_tracks(catalog, "artist_id")
        .filter(present("artist_id"))
        .distinct()
    )
    artists_per_track = credits.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("k"), F.min("artist_id").alias("lead")
    )
    credits = lookup(credits, artists_per_track, TRACK_KEYS).selectExpr(
        *TRACK_KEYS, "artist_id", "1 / k AS credit", "artist_id = lead AS is_lead"
    )
    plays = _filter_dated_plays(events).select(
        epoch_ms_to_month("ts").alias("month_start"),
        *track(),
        "userid",
        is_paid().alias("paid"),
    )
    monthly_df = (
        salted_lookup(plays, credits, TRACK_KEYS)
        .groupBy("month_start", "artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_if("paid").alias("paid_plays"),
            F.count_distinct("userid").alias("listeners"),
            F.sum("credit").alias("credited_plays"),
            F.count_if("is_lead").alias("led_plays"),
        )
    )
    return _with_monthly_share(monthly_df, "credited_plays", of="led_plays").drop(
        "led_plays"
    )


def weekly_song_chart(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` songs, with prior-week rank and cumulative weeks in the chart.

    The prior-week rank may fall outside the top ``n``. It is computed by counting the songs ahead
    of each chart entry, which avoids ranking every song in the week.
    """
    songs = (
        select_catalog_tracks(catalog, "song_id").filter(present("song_id")).distinct()
    )
    weekly_plays = materialize(
        _filter_dated_plays(events)
        .groupBy(F.trunc(epoch_ms_to_date("ts"), "week").alias("week_start"), *track())
        .count()
        .join(songs, TRACK_KEYS)
        .groupBy("week_start", "song_id")
        .agg(F.sum("count").alias("plays"))
    )
    chart = top_n_per_group(
        weekly_plays, ["week_start"], [F.desc("plays"), "song_id"], n
    )
    join_keys = ["week_start", "song_id"]
    prior_week_plays = weekly_plays.withColumn(
        "week_start", F.date_add("week_start", 7)
    )
    # Both broadcast DataFrames have at most `n` rows per calendar week.
    chart_prior_plays = prior_week_plays.join(
        F.broadcast(chart.select(*join_keys)), join_keys
    )
    prior_ranks = (
        prior_week_plays.toDF("week_start", "rival_id", "rival_plays")
        .join(F.broadcast(chart_prior_plays), "week_start")
        .filter("rival_plays > plays OR (rival_plays = plays AND rival_id <= song_id)")
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    weeks_in_chart = F.row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(prior_ranks, join_keys, "left").select(
        "week_start",
        "place",
        "song_id",
        "plays",
        "previous_place",
        weeks_in_chart.alias("weeks_in_chart"),
    )


def listening_hours_cube(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and seconds by weekday, hour and level, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up columns: 4 for weekday, 2 for hour
    and 1 for level.
    """
    hour = F.pmod(period_index("ts", HOUR_MS), F.lit(24)).cast("int")
    return (
        _filter_dated_plays(events)
        .groupBy(
            weekday(epoch_ms_to_date("ts")).alias("weekday"),
            hour.alias("hour"),
            "level",
            "userid",
        )
        .agg(F.count("*").alias("plays"), F.sum("length").alias("length"))
        .cube("weekday", "hour", "level")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            seconds_listened().alias("seconds"),
        )
        .select(
            "rolled_up", "weekday", "hour", "level", "plays", "listeners", "seconds"
        )
    )


def plays_by_client(events: DataFrame) -> DataFrame:
    """Count monthly plays and listeners by app and platform.

    App and platform are parsed from user agents of the form ``App/1.2 (Platform; ...)``.
    """
    user_agent = F.replace("useragent", F.lit('"'))
    paren_pos = F.instr(user_agent, "(")
    app = _substring_before(user_agent, "/", " ")
    platform = F.when(
        paren_pos > 0,
        F.trim(_substring_before(F.substr(user_agent, paren_pos + 1), ";", ")")),
    )
    monthly_df = (
        _filter_dated_plays(events)
        .groupBy(
            epoch_ms_to_month("ts").alias("month_start"),
            _or_unknown(app).alias("app"),
            _or_unknown(platform).alias("platform"),
        )
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))
    )
    return _with_monthly_share(monthly_df, "plays", of="plays")


def _filter_dated_plays(events: DataFrame) -> DataFrame:
    return events.filter(is_play() & is_valid_epoch_ms("ts"))


def _with_monthly_share(
    monthly_df: DataFrame, numerator_col: str, of: str
) -> DataFrame:
    monthly_df = materialize(monthly_df)
    totals = monthly_df.groupBy("month_start").agg(F.sum(of).alias("whole"))
    joined_df = lookup(monthly_df, totals, ["month_start"])
    return joined_df.select(
        *monthly_df.columns, (F.col(numerator_col) / F.col("whole")).alias("share")
    )


def _substring_before(text: Column, *delimiters: str) -> Column:
    for delimiter in delimiters:
        text = F.substring_index(text, delimiter, 1)
    return text


def _or_unknown(text: Column) -> Column:
    return F.when(text != "", text).otherwise("unknown")
