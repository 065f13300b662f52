"""Maintain a music release catalog and queue a daily digest of new releases."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from firstspin.operators.digest import DEFAULT_MAX_CARDS, DEFAULT_TITLE
from firstspin.plans.announce import MailingConfig, announce
from firstspin.plans.compaction import compact_catalog, find_expired_paths
from firstspin.plans.daily import DailyReport, run_daily, run_daily_from_json
from firstspin.plans.export import export_cards
from firstspin.plans.ingest import collected_on, ingest_batch
from firstspin.plans.personal import queue_personalized_digests
from firstspin.plans.raw_lines import ingest_json_files
from firstspin.queries import find_queries
from firstspin.runtime.staging import staging_scope
from firstspin.schemas import INTERESTS, RESPONSES
from firstspin.session import build_session
from firstspin.sources.catalog import (
    DEFAULT_BUCKETS,
    Layout,
    copy_catalog,
    init_catalog,
    row_counts,
)
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_tables, scan_recipients, table_path
from firstspin.streaming.completion import CompletionIngest
from firstspin.streaming.ingest import DailyRuns
from firstspin.streaming.runner import Schedule

Arguments = argparse.Namespace


def _build_mailing(args: Arguments) -> MailingConfig:
    return MailingConfig(args.sender, args.subject, args.max_cards)


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(
        f"{args.state}/progress", args.interval, compact_every=args.compact_every
    )


def _summarize_report(report: DailyReport) -> dict:
    return {"ingest": asdict(report.ingest), "announced": report.announced}


def _cmd_init(spark: SparkSession, args: Arguments) -> dict:
    """Create a catalog, either empty or as a copy of existing tables."""
    layout = Layout(buckets=args.buckets or None)
    if args.copy_from:
        catalog = copy_catalog(
            spark, read_tables(spark, args.copy_from), args.catalog, layout
        )
    else:
        catalog = init_catalog(spark, args.catalog, layout)
    return row_counts(catalog.tables())


def _cmd_daily(spark: SparkSession, args: Arguments) -> dict:
    """Ingest one day's poll and queue its digest."""
    report = run_daily(
        spark,
        args.run_date,
        landing=args.landing,
        catalog=args.catalog,
        recipients=args.recipients,
        outbox=args.outbox,
        mailing=_build_mailing(args),
        limit=args.limit,
    )
    return _summarize_report(report)


def _cmd_daily_json(spark: SparkSession, args: Arguments) -> dict:
    """Ingest new JSON Lines files and queue a digest of the releases they add."""
    report = run_daily_from_json(
        spark,
        args.run_date,
        files=args.files,
        state=args.state,
        quarantine=args.quarantine,
        catalog=args.catalog,
        recipients=args.recipients,
        outbox=args.outbox,
        mailing=_build_mailing(args),
    )
    return _summarize_report(report)


def _cmd_ingest(spark: SparkSession, args: Arguments) -> dict:
    """Ingest all landed polls."""
    landing = read_tables(spark, args.landing)
    if args.collected_on:
        landing = collected_on(landing, args.collected_on)
    return asdict(ingest_batch(landing, init_catalog(spark, args.catalog), args.limit))


def _cmd_ingest_json(spark: SparkSession, args: Arguments) -> dict:
    """Ingest JSON Lines files and quarantine malformed lines."""
    catalog = init_catalog(spark, args.catalog)
    return asdict(ingest_json_files(args.files, catalog, args.quarantine, args.limit))


def _cmd_announce(spark: SparkSession, args: Arguments) -> dict:
    """Requeue the digests for the given dates, or for all dates."""
    tables = read_tables(spark, args.catalog)
    recipients = scan_recipients(spark, args.recipients)
    outbox = Outbox(spark, args.outbox)
    return {
        "announced": announce(
            tables, recipients, outbox, _build_mailing(args), args.dates
        )
    }


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest each poll as it lands and queue its digest."""
    runs = DailyRuns(
        init_catalog(spark, args.catalog),
        lookups=args.landing,
        recipients=args.recipients,
        outbox=Outbox(spark, args.outbox),
        journal=f"{args.state}/journal",
        mailing=_build_mailing(args),
        limit=args.limit,
    )
    runs.start(
        table_path(args.landing, "release_pages"), _build_schedule(args)
    ).awaitTermination()


def _cmd_complete(spark: SparkSession, args: Arguments) -> dict:
    """Ingest pages, track lists and profiles that may arrive out of order."""
    ingest = CompletionIngest(init_catalog(spark, args.catalog))
    source_paths = (table_path(args.landing, response.table) for response in RESPONSES)
    ingest.start(*source_paths, _build_schedule(args)).awaitTermination()
    return {"unrated_artists": ingest.unrated_artists().count()}


def _cmd_compact(spark: SparkSession, args: Arguments) -> dict:
    """Compact the small files created by appends to the catalog."""
    reports = {
        name: asdict(stats)
        for name, stats in compact_catalog(spark, args.catalog).items()
    }
    summaries = {name: stats.pop("summaries_merged") for name, stats in reports.items()}
    return reports | {"summaries_merged": summaries}


def _cmd_expired(spark: SparkSession, args: Arguments) -> dict:
    """List the files and directories that the catalog no longer uses."""
    return {"expired": find_expired_paths(spark, args.catalog)}


def _cmd_personal(spark: SparkSession, args: Arguments) -> None:
    """Queue a personalized digest of the day's top releases in each subscriber's genres."""
    interests = spark.read.schema(INTERESTS).parquet(args.interests)
    tables = read_tables(spark, args.catalog)
    outbox = Outbox(spark, args.outbox)
    mailing = MailingConfig(args.sender, args.subject)
    queue_personalized_digests(tables, interests, outbox, mailing, args.run_date)


def _cmd_export(spark: SparkSession, args: Arguments) -> None:
    """Export the cards for the given dates, or for all dates, as a nested table."""
    export_cards(spark, args.dates, catalog=args.catalog, output=args.cards)


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and show its first rows or write the full result as Parquet."""
    result = find_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _option_specs() -> dict[str, dict]:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "--landing": {
            "required": True,
            "help": "folder with the three tables of responses",
        },
        "--catalog": {"required": True, "help": "folder of the catalog"},
        "--recipients": {"required": True, "help": "Parquet table of sign-ups"},
        "--outbox": {"required": True, "help": "folder for messages and deliveries"},
        "--sender": {"required": True, "help": "address that the digest comes from"},
        "--subject": {
            "default": DEFAULT_TITLE,
            "help": "subject and heading of the digest",
        },
        "--max-cards": {
            "type": int,
            "default": DEFAULT_MAX_CARDS,
            "help": "cards per section",
        },
        "--limit": {
            "type": int,
            "help": "ingest only this many leading entries of each poll",
        },
        "--run-date": {
            **date_spec,
            "default": datetime.now(UTC).date(),
            "help": "default: today (UTC)",
        },
        "--dates": {
            **date_spec,
            "nargs": "+",
            "help": "default: every date in the catalog",
        },
        "--collected-on": {
            **date_spec,
            "help": "count all polls as collected on this date",
        },
        "--files": {
            "required": True,
            "help": "folder with a kind=... folder per kind of line",
        },
        "--quarantine": {"required": True, "help": "table for rejected lines"},
        "--state": {
            "required": True,
            "help": "folder in which the job keeps its progress",
        },
        "--interests": {
            "required": True,
            "help": "Parquet table of address and followed genre",
        },
        "--cards": {"required": True, "help": "folder of the nested table"},
        "--interval": {"help": "such as '10 minutes'; without it, stop once caught up"},
        "--compact-every": {
            "type": int,
            "help": "merge small files after so many batches",
        },
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "per table; 0 for none",
        },
        "--copy-from": {"help": "folder with the seven tables to start from"},
        "--tables": {"required": True, "help": "folder with the input tables"},
        "--output": {"help": "new folder for the result as Parquet"},
        "name": {
            "choices": sorted(find_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }


_MAIL_OPTIONS = "--recipients --outbox --sender --subject --max-cards"
_STREAM_OPTIONS = "--landing --catalog --state --interval --compact-every"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], dict | None], str]] = {
    "init": (_cmd_init, "--catalog --buckets --copy-from"),
    "daily": (_cmd_daily, f"--run-date --landing --catalog --limit {_MAIL_OPTIONS}"),
    "daily-json": (
        _cmd_daily_json,
        f"--run-date --files --state --quarantine --catalog {_MAIL_OPTIONS}",
    ),
    "ingest": (_cmd_ingest, "--landing --catalog --limit --collected-on"),
    "ingest-json": (_cmd_ingest_json, "--files --catalog --quarantine --limit"),
    "announce": (_cmd_announce, f"--dates --catalog {_MAIL_OPTIONS}"),
    "stream": (_cmd_stream, f"{_STREAM_OPTIONS} --limit {_MAIL_OPTIONS}"),
    "complete": (_cmd_complete, _STREAM_OPTIONS),
    "compact": (_cmd_compact, "--catalog"),
    "expired": (_cmd_expired, "--catalog"),
    "personal": (
        _cmd_personal,
        "--run-date --catalog --interests --outbox --sender --subject",
    ),
    "export": (_cmd_export, "--dates --catalog --cards"),
    "query": (_cmd_query, "name --tables --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firstspin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    options = _option_specs()
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firstspin").setLevel(logging.INFO)
    with staging_scope():
        report = args.run(build_session(f"firstspin {args.command}"), args)
    if report is not None:
        print(json.dumps(report, default=str))
