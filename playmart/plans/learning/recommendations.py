"""Recommend songs that a user has not played yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from playmart.functions.values import present
from playmart.operators.factors import factorize
from playmart.operators.top_products import top_k_dot_products
from playmart.sources.storage import materialize


def recommend_songs(
    songplays: DataFrame, cutoff: date, k: int = 10, rank: int = 16
) -> DataFrame:
    """Return each user's top ``k`` unplayed songs, training only on plays before ``cutoff``.

    Non-negative ALS represents users and songs as vectors of latent factors. This allows the exact
    top songs to be found from the highest-ranked songs of each factor, without scoring every song.
    """
    interactions = materialize(
        songplays.filter(present("user_id", "song_id"))
        .filter(f"start_time < TIMESTAMP_NTZ '{cutoff.isoformat()} 00:00:00'")
        .selectExpr("user_id AS row", "song_id AS column", "1F AS strength")
        .distinct()
    )
    user_factors, song_factors = factorize(
        interactions, rank, iterations=6, alpha=3.0, nonnegative=True
    )
    top_songs = top_k_dot_products(user_factors, song_factors, interactions, rank, k)
    return top_songs.selectExpr("row AS user_id", "place", "column AS song_id", "score")
