"""Star schema transforms: the songplays fact table and the user, song, artist and time dimensions.

The ``*_rows`` functions return each table's input rows, before constraints and casts are applied.
Dimensions are deduplicated on all columns, so a key repeats when an attribute varies. Rounding
happens only after deduplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_parts, start_time
from playmart.functions.listening import TRACK_KEYS, is_play, track
from playmart.functions.values import present
from playmart.operators.constraints import violates_constraints, select_valid_rows
from playmart.operators.joins import lookup, salted_lookup
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIMES, USERS, Table
from playmart.sources.storage import materialize

# Reads a star schema table: ``Warehouse.read`` for stored tables, or ``DerivedStar.read``.
StarReader = Callable[[Table], DataFrame]

# Fact table columns that come from the catalog; the others come from the play event.
RECORD_COLUMNS = ("song_id", "artist_id")


def select_plays(events: DataFrame) -> DataFrame:
    """Select each play's track keys, length and the fact columns that come from the event."""
    return events.filter(is_play()).select(
        *track(),
        "length",
        start_time("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def select_catalog_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select the track keys and given columns of catalog records with an artist name and title."""
    return catalog.filter(present("artist_name", "title")).select(
        *track("artist_name", "title"), *columns
    )


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join plays to the catalog, one row per match. Unmatched plays have null ``matched``."""
    return matched(
        select_plays(events), select_catalog_tracks(catalog, *RECORD_COLUMNS)
    )


def suspect_songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a superset of the invalid ``songplay_rows``, without shuffling the log."""
    plays = select_plays(events)
    tracks = select_catalog_tracks(catalog, *RECORD_COLUMNS)
    invalid_tracks = tracks.filter(
        violates_constraints(SONGPLAYS.part(*RECORD_COLUMNS))
    )
    flagged = matched(plays, materialize(invalid_tracks.select(TRACK_KEYS).distinct()))
    candidates = flagged.filter(
        F.col("matched") | violates_constraints(SONGPLAYS.part(*plays.columns))
    )
    return matched(candidates.drop("matched"), tracks, lookup)


def matched(
    plays: DataFrame, tracks: DataFrame, join_fn: Callable = salted_lookup
) -> DataFrame:
    return join_fn(plays, tracks.withColumn("matched", F.lit(True)), TRACK_KEYS, "left")


def user_rows(events: DataFrame) -> DataFrame:
    return (
        events.filter(present("userid"))
        .select("userid", "firstname", "lastname", "gender", "level")
        .distinct()
        .withColumn("userid", F.col("userid").cast("string"))
        .toDF(*USERS.columns)
    )


def song_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONGS.columns).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    attributes = (F.col(f"artist_{name}").alias(name) for name in ARTISTS.columns[1:])
    return catalog.select("artist_id", *attributes).distinct()


def time_rows(songplays: DataFrame) -> DataFrame:
    return (
        songplays.select("start_time")
        .distinct()
        .withColumns(calendar_parts("start_time"))
    )


class DerivedStar:
    """The star schema as lazy views over the staging tables, for queries that need not persist it.

    The fact table has no ``songplay_id``, which is only generated on write.
    """

    def __init__(self, events: DataFrame, catalog: DataFrame):
        self._offers = {
            SONGPLAYS: lambda: songplay_rows(events, catalog),
            USERS: lambda: user_rows(events),
            SONGS: lambda: song_rows(catalog),
            ARTISTS: lambda: artist_rows(catalog),
            TIMES: lambda: time_rows(self.read(SONGPLAYS)),
        }

    def offered(self, table: Table) -> DataFrame:
        """Return the table's rows before validation."""
        return self._offers[table]()

    def read(self, table: Table) -> DataFrame:
        """Return the valid rows that would be written to the table."""
        return select_valid_rows(self.offered(table), table)


def build_distinct_star(
    events: DataFrame, catalog: DataFrame, *grain: Column | str
) -> StarReader:
    """Build a star schema for distinct counts, with only ``grain`` and catalog IDs as fact columns.

    Plays are deduplicated by track at that grain before the catalog join, so a popular track is
    joined once per group, not once per play.
    """
    plays = select_plays(events)
    plays = plays.filter(~violates_constraints(SONGPLAYS.part(*plays.columns))).select(
        *TRACK_KEYS, *grain
    )
    tracks = select_catalog_tracks(catalog, *RECORD_COLUMNS)
    facts = matched(plays.distinct(), tracks.distinct(), lookup)
    facts = select_valid_rows(facts, SONGPLAYS.part(*facts.columns))
    dimensions = DerivedStar(events, catalog)
    return lambda table: facts if table == SONGPLAYS else dimensions.read(table)
