"""Similarity between listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import TRACK_KEYS, is_play, track
from playmart.functions.values import present
from playmart.operators.similar_sets import find_similar_sets
from playmart.sources.storage import materialize


def similar_listeners(
    events: DataFrame, min_similarity: float = 0.5, min_shared: int = 10
) -> DataFrame:
    """Find user pairs with similar track sets, suggesting shared playlists or second accounts."""
    user_tracks = materialize(
        events.filter(is_play() & present("userid", *TRACK_KEYS))
        .select(F.col("userid").alias("owner"), F.struct(*track()).alias("element"))
        .distinct()
    )
    pairs = find_similar_sets(user_tracks, min_similarity, min_shared)
    return pairs.toDF("user_a", "user_b", "shared_tracks", "similarity")
