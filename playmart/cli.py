"""CLI entry point. Run ``python -m playmart``, or ``playmart/__main__.py`` via ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from playmart.operators.constraints import ConstraintViolation
from playmart.plans.affinity import artists, listeners
from playmart.plans.behaviour import audience, service, sessions
from playmart.plans.etl import job, measures
from playmart.plans.etl.staging import BadRecordError, build_event_feed
from playmart.plans.etl.star import DerivedStar
from playmart.plans.learning import churn, forecast, recommendations, segments
from playmart.plans.quality import match_audits, staging_audits, star_audits
from playmart.plans.reports import play_reports, rankings, star_reports
from playmart.plans.sketches import estimates
from playmart.plans.upkeep import deliveries, erasure, replay
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.session import build_session
from playmart.sources import feeds, storage
from playmart.sources.mappings import MappingError
from playmart.sources.warehouse import Warehouse, new_load_name
from playmart.streaming.star import StarMaintenance, union_feeds


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to a report: the warehouse tables and the prediction cutoff date."""

    warehouse: Warehouse
    cut: date

    def star(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    @property
    def events(self) -> DataFrame:
        return self.warehouse.read(STAGING_EVENTS)

    @property
    def catalog(self) -> DataFrame:
        return self.warehouse.read(STAGING_SONGS)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "tables": lambda i: measures.compute_table_metrics(i.warehouse),
    "top-users": lambda i: rankings.top_users(i.star),
    "top-months": lambda i: rankings.top_months(i.star),
    "top-artists": lambda i: rankings.top_artists(i.star),
    "calendar": lambda i: star_reports.calendar_rollup(i.star),
    "local-artists": lambda i: star_reports.top_artists_by_location(i.star),
    "catalog-use": lambda i: star_reports.catalog_use_by_decade(i.star),
    "wide-plays": lambda i: star_reports.wide_plays(i.star),
    "user-totals": lambda i: play_reports.user_listening_totals(i.events, i.catalog),
    "artist-shares": lambda i: play_reports.artist_monthly_share(i.events, i.catalog),
    "weekly-chart": lambda i: play_reports.weekly_song_chart(i.events, i.catalog),
    "listening-hours": lambda i: play_reports.listening_hours_cube(i.events),
    "clients": lambda i: play_reports.plays_by_client(i.events),
    "profile": lambda i: staging_audits.profile(
        {STAGING_EVENTS.name: i.events, STAGING_SONGS.name: i.catalog}
    ),
    "broken-sessions": lambda i: staging_audits.broken_sessions(i.events),
    "violations": lambda i: star_audits.constraint_violations(
        DerivedStar(i.events, i.catalog)
    ),
    "repeated-keys": lambda i: star_audits.repeated_keys(i.star),
    "references": lambda i: star_audits.references(i.star),
    "match-rates": lambda i: match_audits.reconcile_plays(i.events, i.catalog),
    "unmatched-tracks": lambda i: match_audits.unmatched_tracks(i.events, i.catalog),
    "mistyped-tracks": lambda i: match_audits.find_fuzzy_matches(i.events, i.catalog),
    "sessions": lambda i: sessions.session_summary(i.events),
    "skip-rates": lambda i: sessions.skip_rates(i.events),
    "next-tracks": lambda i: sessions.next_tracks(i.events),
    "active-users": lambda i: audience.rolling_active_users(i.events),
    "retention": lambda i: audience.cohort_retention(i.events),
    "upgrade-funnel": lambda i: audience.upgrade_funnel(i.events),
    "subscribers": lambda i: audience.subscriber_movement(i.events),
    "peak-load": lambda i: service.peak_concurrent_plays(i.events),
    "error-spikes": lambda i: service.error_spike_days(i.events),
    "reach": lambda i: estimates.monthly_reach(estimates.daily_reach(i.events)),
    "session-lengths": lambda i: estimates.session_quantiles(i.events),
    "heavy-tracks": lambda i: estimates.heavy_tracks(i.events),
    "artist-identities": lambda i: artists.group_artist_identities(i.catalog),
    "artist-flow": lambda i: artists.rank_artists_by_pagerank(i.events),
    "related-artists": lambda i: artists.related_artists(i.star(SONGPLAYS)),
    "artist-sets": lambda i: artists.find_frequent_artist_sets(i.events),
    "communities": lambda i: artists.detect_artist_communities(
        i.star(SONGPLAYS), i.star(ARTISTS)
    ),
    "similar-listeners": lambda i: listeners.similar_listeners(i.events),
    "segments": lambda i: segments.segment_listeners(i.events),
    "recommendations": lambda i: recommendations.recommend_songs(
        i.star(SONGPLAYS), i.cut
    ),
    "churn": lambda i: churn.predict_churn(i.events, i.cut),
    "forecast": lambda i: forecast.forecast_plays(i.events, i.cut),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(), args.database, args.location)
    try:
        with storage.run_scope():
            args.run(warehouse, args)
    except (
        BadRecordError,
        ConstraintViolation,
        MappingError,
        deliveries.LoadRetractionError,
    ) as error:
        raise SystemExit(f"playmart: {error}") from error


def _run_reset(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Drop the staging and star tables with their data, and create them empty."""
    job.reset(warehouse)


def _run_etl(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage both feeds, and append the star built from the whole staging tables."""
    load_name = args.load or new_load_name()
    print(f"Running {load_name}; give this name as --load to resume it.")
    sources = job.Sources(args.log, args.catalog, args.mapping)
    options = job.Options(args.strict, not args.unsorted, args.account_files)
    job.run_etl(warehouse, sources, load_name, options)


def _run_deliver(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage the new records of a log delivery, and add their facts, times and users."""
    warehouse.create(*CORE_TABLES)
    records = feeds.read_lines(warehouse.spark, args.log)
    catalog = warehouse.read(STAGING_SONGS)
    staging_options = dict(
        mapping=args.mapping, keep_repeats=args.keep_repeats, erase=args.erase
    )
    deliveries.deliver(warehouse, records, catalog, args.load, **staging_options)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bring the log and catalog files that are new in their folders into all seven tables."""
    log_stream = feeds.stream_lines(warehouse.spark, args.log)
    catalog_stream = (
        feeds.stream_documents(warehouse.spark, args.catalog) if args.catalog else None
    )
    maintenance = StarMaintenance(warehouse, args.mapping)
    maintenance.start(
        union_feeds(log_stream, catalog_stream), args.every
    ).awaitTermination()


def _run_replay(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the quarantined log records that fit a corrected mapping or width."""
    warehouse.create(*CORE_TABLES)
    feed = build_event_feed(warehouse, args.mapping)
    replay.replay_rejects(warehouse, feed, args.load, args.text_bytes)
    deliveries.add_to_star(warehouse, warehouse.read(STAGING_SONGS), args.load)


def _run_retract(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take a delivery back out of staging and the star."""
    deliveries.retract(warehouse, args.load)


def _run_erase(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Remove the personal data of closed accounts, and keep it out from now on."""
    warehouse.create(*CORE_TABLES)
    erasure.erase_closed_accounts(warehouse)


def _run_compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Merge the files that many deliveries left in the staging and star tables."""
    for table in CORE_TABLES:
        warehouse.compact(table)


def _run_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show a report, or write all of it as Parquet."""
    if not all(map(warehouse.exists, CORE_TABLES)):
        raise SystemExit(f"playmart: {args.database} holds no warehouse yet")
    report = REPORTS[args.name](ReportInputs(warehouse, args.cut))
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A music-listening warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--database", required=True, help="the warehouse's database"
        )
        subparser.add_argument(
            "--location", help="its folder, if the catalog does not know it yet"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("reset", _run_reset)

    etl_cmd = add_command("etl", _run_etl)
    etl_cmd.add_argument(
        "--log", required=True, help="path prefix or archive of the activity log"
    )
    etl_cmd.add_argument(
        "--catalog", required=True, help="path prefix or archive of the song files"
    )
    etl_cmd.add_argument(
        "--load", help="the run's name; a stopped run of that name is resumed"
    )
    etl_cmd.add_argument(
        "--strict", action="store_true", help="fail on bad data, not quarantine it"
    )
    etl_cmd.add_argument(
        "--unsorted", action="store_true", help="do not sort events by session"
    )
    etl_cmd.add_argument(
        "--account-files", action="store_true", help="fill the table loaded_files"
    )

    deliver_cmd = add_command("deliver", _run_deliver)
    deliver_cmd.add_argument(
        "--log", required=True, help="path prefix or archive of the delivery"
    )
    deliver_cmd.add_argument("--load", required=True, help="the delivery's name")
    deliver_cmd.add_argument(
        "--keep-repeats", action="store_true", help="also load known records"
    )
    deliver_cmd.add_argument(
        "--erase", action="store_true", help="erase the accounts that it closes"
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument(
        "--log", required=True, help="the folder in which log files arrive"
    )
    stream_cmd.add_argument("--catalog", help="the folder in which song files arrive")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    replay_cmd = add_command("replay", _run_replay)
    replay_cmd.add_argument("--load", required=True, help="the replay's name")
    replay_cmd.add_argument(
        "--text-bytes", type=int, help="a greater width for all text columns"
    )

    for load_cmd in (etl_cmd, deliver_cmd, stream_cmd, replay_cmd):
        load_cmd.add_argument(
            "--mapping", help="a file with one JSON path per event column"
        )

    add_command("retract", _run_retract).add_argument(
        "--load", required=True, help="the delivery's name"
    )
    add_command("erase", _run_erase)
    add_command("compact", _run_compact)

    report_cmd = add_command("report", _run_report)
    report_cmd.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_cmd.add_argument("--output", help="a new folder for the whole report")
    report_cmd.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    report_cmd.add_argument(
        "--cut",
        type=date.fromisoformat,
        default=date.today(),
        help="the first day to predict",
    )
    return parser
