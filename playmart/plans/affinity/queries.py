"""Entry points that run the affinity jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.affinity import artists, listeners
from playmart.plans.etl.star import build_distinct_star
from playmart.schema import ARTISTS, SONGPLAYS
from playmart.sources import dataset


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist ids that share names."""
    return artists.group_artist_identities(dataset.catalog(spark, folder))


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by PageRank over play transitions."""
    return artists.rank_artists_by_pagerank(dataset.events(spark, folder))


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's ten most similar artists by session co-occurrence."""
    star = build_distinct_star(*dataset.staged(spark, folder), "user_id", "session_id")
    return artists.related_artists(star(SONGPLAYS))


def frequent_artist_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of two to four artists that are frequently played in the same session."""
    return artists.find_frequent_artist_sets(dataset.events(spark, folder))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect artist communities as a proxy for genres, which the catalog lacks."""
    star = build_distinct_star(*dataset.staged(spark, folder), "user_id", "session_id")
    return artists.detect_artist_communities(star(SONGPLAYS), star(ARTISTS))


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs whose track sets have a Jaccard similarity of at least 0.5."""
    return listeners.similar_listeners(dataset.events(spark, folder))
