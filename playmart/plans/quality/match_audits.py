"""Audit plays with no catalog match or multiple matches, and suggest likely matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import epoch_ms_to_date
from playmart.functions.listening import TRACK_KEYS, is_play, track
from playmart.functions.values import lower_and_trim, present, normalize_text, total
from playmart.operators.edit_distance import fuzzy_join
from playmart.operators.joins import lookup
from playmart.plans.etl.star import select_catalog_tracks


def reconcile_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count daily plays with zero, one or multiple catalog matches, and the resulting fact rows."""
    catalog_counts = (
        select_catalog_tracks(catalog)
        .groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("records"))
    )
    return (
        events.filter(is_play())
        .groupBy(epoch_ms_to_date("ts").alias("play_date"), *track())
        .count()
        .join(catalog_counts, TRACK_KEYS, "left")
        .groupBy("play_date")
        .agg(
            total("count").alias("plays"),
            total("count", F.col("records").isNull()).alias("unmatched"),
            total("count", F.col("records") == 1).alias("matched_once"),
            total("count", F.col("records") > 1).alias("matched_many"),
            total(F.expr("count * coalesce(records, 1)")).alias("facts"),
        )
        .withColumn("match_rate", F.expr("(plays - unmatched) / plays"))
    )


def unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played tracks missing from the catalog, with any match ignoring case and spacing."""
    normalized_keys = {
        "loose_artist": normalize_text("artist"),
        "loose_song": normalize_text("song"),
    }
    normalized_songs = (
        select_catalog_tracks(catalog, "song_id")
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(F.min("song_id").alias("loose_song_id"))
    )
    unmatched_df = (
        events.filter(is_play() & present(*TRACK_KEYS))
        .groupBy(*track())
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))
        .transform(_exclude_known_tracks, select_catalog_tracks(catalog).distinct())
        .withColumns(normalized_keys)
    )
    return lookup(unmatched_df, normalized_songs, list(normalized_keys), "left").drop(
        *normalized_keys
    )


def find_fuzzy_matches(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unmatched title to its artist's closest song by case-insensitive edit distance."""
    normalized_keys = [lower_and_trim(name).alias(name) for name in TRACK_KEYS]
    has_artist_and_title = F.expr("trim(artist) <> '' AND trim(song) <> ''")
    songs = (
        select_catalog_tracks(catalog, "song_id")
        .filter(has_artist_and_title & present("song_id"))
        .groupBy(*normalized_keys)
        .agg(F.min("song_id").alias("song_id"))
    )
    unmatched_df = (
        events.filter(is_play() & has_artist_and_title)
        .groupBy(*normalized_keys)
        .agg(F.count("*").alias("plays"))
        .transform(_exclude_known_tracks, songs)
    )
    titles = songs.withColumnRenamed("song", "title")
    return (
        fuzzy_join(unmatched_df, "song", titles, "title", ["artist"], max_edits)
        .groupBy(*TRACK_KEYS, "plays")
        .agg(F.min(F.struct("edits", "song_id")).alias("best"))
        .select(*TRACK_KEYS, "best.song_id", "best.edits", "plays")
    )


def _exclude_known_tracks(played: DataFrame, known: DataFrame) -> DataFrame:
    """Return the per-track aggregates in ``played`` that have no match in ``known``.

    Uses a left join and a filter because Spark may push an anti join below the preceding
    aggregation, which would shuffle every play of a popular track to a single task.
    """
    known_flags = known.select(*TRACK_KEYS, F.lit(True).alias("is_known"))
    return (
        played.join(known_flags, TRACK_KEYS, "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )
