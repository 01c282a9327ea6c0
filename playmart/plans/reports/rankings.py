"""The three standard rankings: users, months and artists by distinct songs played.

``num_songplays`` counts distinct catalog songs, not plays, so duplicate fact or dimension rows do
not inflate it. The fact table is aggregated to one count per key before joining to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_parts
from playmart.functions.values import present
from playmart.operators.frames import union_all
from playmart.plans.etl.star import StarReader
from playmart.schema import ARTISTS, SONGPLAYS, USERS, WHOLE_NUMBER


def songs_per_user(star: StarReader) -> DataFrame:
    """Count distinct songs per user. An ID with multiple names gets its full count under each."""
    counts = _count_distinct_songs(star(SONGPLAYS), "user_id")
    counts = counts.withColumn("user_id", F.col("user_id").cast("string"))
    return _with_counts(
        star(USERS).select("user_id", "first_name", "last_name"), counts
    )


def songs_per_month(star: StarReader) -> DataFrame:
    """Count distinct songs played in each month that has plays.

    The time dimension contains exactly the fact table's timestamps, so joining to it would only
    add a shuffle.
    """
    date_parts = calendar_parts("start_time")
    return (
        star(SONGPLAYS)
        .filter(present("start_time"))
        .groupBy(
            *(
                date_parts[name].cast(WHOLE_NUMBER).alias(name)
                for name in ("month", "year")
            )
        )
        .agg(F.count_distinct("song_id").alias("num_songplays"))
    )


def songs_per_artist(star: StarReader) -> DataFrame:
    """Count distinct songs played per artist, with one row per artist ID and name."""
    artist_names = star(ARTISTS).select("artist_id", F.col("name").alias("artist_name"))
    return _with_counts(
        artist_names, _count_distinct_songs(star(SONGPLAYS), "artist_id")
    )


def top_users(star: StarReader, n: int = 10) -> DataFrame:
    return top_n(songs_per_user(star), n)


def top_months(star: StarReader, n: int = 5) -> DataFrame:
    return top_n(songs_per_month(star), n)


def top_artists(star: StarReader, n: int = 10) -> DataFrame:
    return top_n(songs_per_artist(star), n)


def top_n(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by the last column, using the other columns to break ties."""
    *label_cols, measure_col = counts.columns
    return counts.orderBy(F.desc(measure_col), *label_cols).limit(n)


def all_rankings(star: StarReader) -> DataFrame:
    """Union the three rankings into one DataFrame of report, rank, entity, label and count."""
    month_expr = "format_string('%04d-%02d', int(year), int(month))"
    return union_all(
        [
            _format_ranking(
                "top_users",
                top_users(star),
                "user_id",
                "first_name || ' ' || last_name",
            ),
            _format_ranking("top_months", top_months(star), month_expr, "string(NULL)"),
            _format_ranking(
                "top_artists", top_artists(star), "artist_id", "artist_name"
            ),
        ]
    )


def _count_distinct_songs(facts: DataFrame, key: str) -> DataFrame:
    matched_facts = facts.filter(present(key, "song_id"))
    return matched_facts.groupBy(key).agg(
        F.count_distinct("song_id").alias("num_songplays")
    )


def _with_counts(dimension_df: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        dimension_df.distinct()
        .join(counts, counts.columns[0], "left")
        .select(
            *dimension_df.columns,
            F.coalesce("num_songplays", F.lit(0)).alias("num_songplays"),
        )
    )


def _format_ranking(
    report_name: str, ranking: DataFrame, entity_expr: str, label_expr: str
) -> DataFrame:
    """Assign ranks and select the report columns. ``ranking`` must fit in a single array."""
    row = F.struct((-F.col("num_songplays")).alias("rank_key"), *ranking.columns)
    return (
        ranking.agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(F.posexplode("rows").alias("position", "row"))
        .select("position", "row.*")
        .selectExpr(
            f"'{report_name}' AS report",
            "position + 1 AS place",
            f"{entity_expr} AS entity_id",
            f"{label_expr} AS label",
            "num_songplays",
        )
    )
