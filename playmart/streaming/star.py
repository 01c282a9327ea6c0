"""Incrementally update both staging tables and the star schema as log and catalog files arrive."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import TRACK_KEYS
from playmart.operators import constraints, spans
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup, salted_lookup
from playmart.plans.etl import job
from playmart.plans.etl.staging import (
    EVENT_FEED,
    SONG_FEED,
    build_event_feed,
    stage,
    staged_events,
)
from playmart.plans.etl.star import (
    RECORD_COLUMNS,
    artist_rows,
    select_catalog_tracks,
    select_plays,
    song_rows,
    songplay_rows,
    time_rows,
)
from playmart.plans.upkeep import deliveries
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIMES,
    fields,
)
from playmart.sources.journal import Journal
from playmart.sources.storage import ScratchSpace
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamJob

# Streamed facts with no catalog match, plus the join keys needed to match them later.
UNMATCHED_PLAYS = replace(
    SONGPLAYS,
    name="waiting_plays",
    fields=SONGPLAYS.fields + fields(artist="string", song="string"),
)


def union_feeds(
    log_stream: DataFrame, catalog_stream: DataFrame | None = None
) -> DataFrame:
    """Union the log and catalog streams so that the warehouse has a single writer."""
    streams = {EVENT_FEED.name: log_stream, SONG_FEED.name: catalog_stream}
    return union_all(
        df.withColumn("feed", F.lit(name))
        for name, df in streams.items()
        if df is not None
    )


class StarMaintenance(StreamJob):
    """Keep the seven tables equivalent to a single batch run over all streamed files.

    A streamed play produces one fact row per matching catalog record, regardless of arrival order.
    Unmatched facts are stored in separate loads, so a late-arriving record rewrites only the loads
    with unmatched plays of its track. Facts loaded by batch jobs are left unchanged.
    """

    name = "star"
    tables = (*CORE_TABLES, UNMATCHED_PLAYS)

    def __init__(self, warehouse: Warehouse, mapping: str | None = None):
        self._feeds = (build_event_feed(warehouse, mapping), SONG_FEED)
        super().__init__(warehouse)

    def begin(self) -> None:
        """Clear the unmatched plays, which are no longer in the fact table after a reset."""
        self.warehouse.drop(UNMATCHED_PLAYS)
        self.warehouse.create(UNMATCHED_PLAYS)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        warehouse = self.warehouse
        load_name = self.load_name(batch_no)
        journal = Journal(warehouse, load_name)
        for feed in self._feeds:
            records = batch_df.filter(F.col("feed") == feed.name).drop("feed")
            journal.once(
                feed.table, partial(stage, warehouse, feed, records, load_name)
            )

        new_catalog = warehouse.read_load(STAGING_SONGS, load_name)
        old_catalog = warehouse.read_other_loads(STAGING_SONGS, load_name)
        for table, build_rows in ((SONGS, song_rows), (ARTISTS, artist_rows)):
            insert_rows = partial(
                job.insert_new,
                warehouse,
                table,
                build_rows(new_catalog),
                build_rows(old_catalog),
                load_name,
            )
            journal.once(table, insert_rows)
        deliveries.add_users(warehouse, load_name)

        records = select_catalog_tracks(new_catalog, "song_id", "artist_id")
        unmatched_load = deliveries.unmatched_load_name(load_name)
        Journal(warehouse, unmatched_load).once(
            SONGPLAYS, lambda: self._add_facts(records, old_catalog, load_name)
        )
        deliveries.add_times(
            warehouse,
            warehouse.read_loads(SONGPLAYS, [load_name, unmatched_load]),
            load_name,
        )
        self._end_waiting(records)

    def result(self) -> DataFrame:
        return self.warehouse.read(SONGPLAYS)

    def _add_facts(
        self, new_records: DataFrame, old_catalog: DataFrame, load_name: str
    ) -> None:
        """Insert matched facts for new plays and new catalog records, then the unmatched facts."""
        warehouse = self.warehouse
        journal = Journal(self.warehouse, load_name)

        def insert_matched() -> None:
            late_matches = self._late_matches(
                new_records, old_catalog, load_name, scratch
            )
            job.insert(
                warehouse,
                SONGPLAYS,
                union_all([facts.filter("matched"), late_matches]),
                load_name,
            )

        def insert_unmatched() -> None:
            ids = constraints.generate_surrogate_ids(warehouse.next_id(SONGPLAYS))
            unmatched = facts.filter("matched IS NULL").withColumn(SONGPLAYS.key, ids)
            warehouse.append(UNMATCHED_PLAYS, unmatched, load_name)

        with ScratchSpace(warehouse.spark) as scratch:
            events = staged_events(warehouse, [load_name])
            facts = scratch.keep(songplay_rows(events, warehouse.read(STAGING_SONGS)))
            journal.once(SONGPLAYS, insert_matched)
            journal.once(UNMATCHED_PLAYS, insert_unmatched)
        unmatched_plays = warehouse.read_load(UNMATCHED_PLAYS, load_name)
        warehouse.append(
            SONGPLAYS, unmatched_plays, deliveries.unmatched_load_name(load_name)
        )

    def _late_matches(
        self,
        new_records: DataFrame,
        old_catalog: DataFrame,
        load_name: str,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Join earlier plays to new catalog records, rescanning the log only for known tracks."""
        unmatched_plays = self.warehouse.read_other_loads(UNMATCHED_PLAYS, load_name)
        play_dfs = [unmatched_plays.drop(SONGPLAYS.key, *RECORD_COLUMNS)]
        known_tracks = scratch.keep(
            new_records.select(TRACK_KEYS).intersect(select_catalog_tracks(old_catalog))
        )
        if not known_tracks.isEmpty():
            streamed_plays = select_plays(
                staged_events(self.warehouse, self._streamed_loads() - {load_name})
            )
            play_dfs.append(
                salted_lookup(streamed_plays, known_tracks, TRACK_KEYS, "semi")
            )
        return lookup(union_all(play_dfs), new_records, TRACK_KEYS)

    def _streamed_loads(self) -> set[str]:
        """Return the names of this stream's event loads and the loads they were compacted into."""
        warehouse = self.warehouse
        compacted_loads = set(warehouse.loads(STAGING_EVENTS)) - set(
            warehouse.history(STAGING_EVENTS)
        )
        return compacted_loads.union(warehouse.history(UNMATCHED_PLAYS))

    def _end_waiting(self, new_records: DataFrame) -> None:
        """Delete unmatched facts whose track is now in the catalog.

        ``UNMATCHED_PLAYS`` is updated last so that an interrupted batch can be replayed.
        """
        warehouse = self.warehouse
        key = F.col(SONGPLAYS.key)
        is_valid = ~constraints.violates_constraints(
            SONGPLAYS.part("song_id", "artist_id")
        )
        tracks = new_records.groupBy(TRACK_KEYS).agg(
            F.bool_or(is_valid).alias("gives_fact")
        )
        with ScratchSpace(warehouse.spark) as scratch:
            resolved_plays = scratch.keep(
                lookup(warehouse.read(UNMATCHED_PLAYS), tracks, TRACK_KEYS)
            )
            if not (id_spans := spans.compute_spans(resolved_plays, key)):
                return
            affected_loads = spans.find_overlapping_names(
                warehouse.load_spans(SONGPLAYS, "ids", key), id_spans
            )
            warehouse.delete(SONGPLAYS, resolved_plays.select(key), affected_loads)
            # Deleting a play whose matches were all rejected may orphan its time dimension row.
            orphan_candidates = time_rows(resolved_plays.filter("NOT gives_fact"))
            deliveries.delete_unreferenced_rows(
                warehouse,
                TIMES,
                orphan_candidates,
                time_rows(warehouse.read(SONGPLAYS)),
            )
            warehouse.delete(UNMATCHED_PLAYS, resolved_plays.select(key))
