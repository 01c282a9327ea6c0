"""Activity log constants and column expressions for plays, tracks and listening time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the log's page and level columns that the jobs act on.
PLAY_PAGE = "NextSong"
ADVERT_PAGE = "Advert"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
CLOSE_PAGE = "Close Account"
FREE_LEVEL = "free"
PAID_LEVEL = "paid"

TRACK_KEYS = ["artist", "song"]
SESSION_KEYS = ["userid", "sessionid"]


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    return F.col("level") == PAID_LEVEL


def track(artist_col: str = "artist", title_col: str = "song") -> list[Column]:
    """Return the ``TRACK_KEYS`` for joining plays to the catalog, trimming only trailing spaces."""
    return [F.rtrim(artist_col).alias("artist"), F.rtrim(title_col).alias("song")]


def seconds_listened(length_col: Column | str = "length") -> Column:
    """Sum track lengths, treating nulls as 0."""
    return F.coalesce(F.sum(length_col), F.lit(0.0))
