"""Artist relationships based on shared names, session co-occurrence and play transitions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import SESSION_KEYS, is_play
from playmart.functions.values import lower_and_trim, present
from playmart.operators.communities import communities
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import (
    find_top_similar_items,
    find_frequent_itemsets,
)
from playmart.operators.joins import lookup
from playmart.operators.pagerank import pagerank
from playmart.plans.behaviour.sessions import sequenced_plays, transitions
from playmart.sources.storage import materialize


def group_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group artist ids that are connected by shared names, directly or transitively.

    Plays are matched to artists by name only, so ids in a group can be credited with each other's
    plays.
    """
    names = materialize(
        catalog.filter(present("artist_id"))
        .select(
            "artist_id",
            F.nullif(lower_and_trim("artist_name"), F.lit("")).alias("name"),
        )
        .distinct()
    )
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_id_by_name = names.groupBy("name").agg(F.min("artist_id").alias("first"))
    edges = lookup(names, min_id_by_name, ["name"]).select("artist_id", "first")
    components = connected_components(edges).toDF("artist_id", "root")
    grouped = lookup(names, components, ["artist_id"], "left").selectExpr(
        "artist_id", "name", "coalesce(root, artist_id) AS group_id"
    )
    group_stats = grouped.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("group_size"),
        F.count_distinct("name").alias("group_names"),
    )
    artists = grouped.select("artist_id", "group_id").distinct()
    return lookup(artists, group_stats, ["group_id"]).select(
        "artist_id", *group_stats.columns
    )


def rank_artists_by_pagerank(events: DataFrame) -> DataFrame:
    """Rank artist names by PageRank over artist-to-artist transitions within sessions."""
    edges = transitions(events, ["artist"]).toDF("source", "target", "weight")
    nodes = sequenced_plays(events, ["artist"]).select("artist")
    return pagerank(nodes, edges).withColumnRenamed("node", "artist")


def related_artists(
    songplays: DataFrame, top_k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's ``top_k`` related artists by Jaccard similarity of their sessions."""
    return find_top_similar_items(
        _session_artists(songplays), top_k, min_shared
    ).selectExpr(
        "item AS artist_id",
        "place",
        "partner AS related_artist_id",
        "shared AS shared_sessions",
        "similarity",
    )


def find_frequent_artist_sets(
    events: DataFrame,
    max_size: int = 4,
    min_sessions: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` artist names, treating sessions as baskets."""
    basket_items = materialize(
        events.filter(is_play() & present(*SESSION_KEYS, "artist"))
        .select(F.struct(*SESSION_KEYS).alias("group"), F.rtrim("artist").alias("item"))
        .distinct()
    )
    session_count = basket_items.select("group").distinct().count()
    min_support_count = max(min_sessions, math.ceil(min_support * session_count))
    return find_frequent_itemsets(basket_items, min_support_count, max_size).select(
        *(
            F.get("items", position).alias(f"artist_{position + 1}")
            for position in range(max_size)
        ),
        F.col("shared").alias("sessions"),
        (F.col("shared") / session_count).alias("support"),
    )


def detect_artist_communities(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Assign artists to genre-like communities, each identified by its minimum artist id.

    ``affinity`` is the fraction of an artist's session co-occurrences within its own community.
    The community columns are null for artists not linked to any community by shared sessions.
    """
    assignments = communities(_session_artists(songplays)).withColumnRenamed(
        "item", "artist_id"
    )
    community_stats = assignments.groupBy("community").agg(
        F.min("artist_id").alias("community_id"), F.count("*").alias("community_size")
    )
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return names.join(
        lookup(assignments, community_stats, ["community"]), "artist_id", "full"
    ).select("artist_id", "artist_name", "community_id", "community_size", "affinity")


def _session_artists(songplays: DataFrame) -> DataFrame:
    return materialize(
        songplays.filter(present("user_id", "session_id", "artist_id"))
        .selectExpr("struct(user_id, session_id) AS group", "artist_id AS item")
        .distinct()
    )
