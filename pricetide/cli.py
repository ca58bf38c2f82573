"""Command-line interface with one subcommand per schedulable task."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from pricetide import queries, schemas
from pricetide.operators.catalog import CATALOG_READERS
from pricetide.plans import alerts, audit, end_to_end, polling, stages, upkeep
from pricetide.session import build_session
from pricetide.sources.chat import RateLimitPolicy, WebhookTransport
from pricetide.sources.files import scan_table
from pricetide.sources.journal import Journal
from pricetide.sources.search import HttpSearch, LiveSearchService
from pricetide.sources.tables import ROWS_PER_FILE, Store
from pricetide.sources.writes import KeyViolationError

JOBS = {
    "drop-alerts": end_to_end.responses_to_drop_alerts,
    "buy-signals": end_to_end.responses_to_buy_signals,
    "anomalies": end_to_end.responses_to_anomalies,
    "two-hourly-models": end_to_end.responses_to_two_hourly_models,
    "minute-history": end_to_end.responses_to_minute_history,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a subcommand and return its exit status. Callers that pass `spark` must configure logging themselves."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:30} {query.__doc__}\n"
                for name, query in queries.get_query_registry().items()
            )
        )
        return 0
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("pricetide").setLevel(logging.INFO)
    return options.run(spark or build_session(options.master), options)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    result = queries.get_query_registry()[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _run_poll_command(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    catalog = polling.read_catalog(
        store,
        scan_table(spark, options.watch_lists, schemas.WATCH_LIST),
        options.setting,
    )
    headers = (
        json.loads(options.headers_file.read_text()) if options.headers_file else {}
    )
    service = LiveSearchService(
        HttpSearch(options.url, headers), options.connections, options.pause
    )
    polling.poll(
        store, catalog, service, options.run_at, options.tries, options.retry_pause
    )
    return 0


def _run_job_command(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = end_to_end.JobPaths(
        options.store, options.watch_lists, options.responses, options.history
    )
    JOBS[options.name](spark, paths, options.run_at)
    return 0


def _run_stage_command(spark: SparkSession, options: argparse.Namespace) -> int:
    stage = stages.STAGES[options.name]
    source = replace(stage.source, name=options.table or stage.source.name)
    store = Store(spark, options.store, **{source.name: options.history})
    try:
        stages.run_stage(store, stage, source, options.run_at)
    except (stages.MissingInputError, audit.AuditFailedError, KeyViolationError) as exc:
        logging.getLogger(__name__).error("stage %s failed: %s", options.name, exc)
        return 1
    return 0


def _run_deliver_command(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    webhook = WebhookTransport(options.webhook_file.read_text().strip())
    rate_limit = RateLimitPolicy(options.pause, options.retries, options.retry_pause)
    n_pending = alerts.deliver(
        store,
        webhook,
        options.connections,
        options.record_every,
        options.days,
        rate_limit,
    )
    return 1 if n_pending else 0


def _run_maintenance_command(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    if not store.tables():
        logging.getLogger(__name__).error("%s holds no table", options.store)
        return 1
    upkeep.run_store_maintenance(store, options.rows_per_file)
    return 0


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        (parsed - parsed.utcoffset()).replace(tzinfo=None) if parsed.tzinfo else parsed
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide", description="Retail price monitoring on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made queries")

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of input tables"
    )
    query.add_argument("name", choices=queries.get_query_registry(), metavar="NAME")
    query.add_argument(
        "--input", required=True, help="folder that holds the tables as <name>.parquet"
    )
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    query.set_defaults(run=_run_query_command)

    poll = subparsers.add_parser(
        "poll", help="search for every watched keyword and land the responses"
    )
    poll.add_argument("--url", required=True, help="address of the search service")
    poll.add_argument(
        "--headers-file",
        type=Path,
        help="JSON object with the request headers, such as credentials",
    )
    poll.add_argument(
        "--setting",
        choices=CATALOG_READERS,
        default="groups_json",
        help="where the keywords are",
    )
    poll.add_argument(
        "--pause",
        type=float,
        default=0.5,
        help="seconds between two calls of one connection",
    )
    poll.add_argument(
        "--tries", type=int, default=polling.MAX_TRIES, help="tries per keyword"
    )
    poll.add_argument(
        "--retry-pause",
        type=float,
        default=polling.RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )
    poll.set_defaults(run=_run_poll_command)

    job = subparsers.add_parser(
        "job", help="take landed responses through to their final tables"
    )
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--responses",
        help="Parquet responses; by default those that `poll` landed in the store",
    )
    job.add_argument(
        "--history",
        help="Parquet files with earlier rows of the job's history; first run only",
    )
    job.set_defaults(run=_run_job_command)

    stage = subparsers.add_parser(
        "stage",
        help="run one later stage on stored tables; the status is 1 if it fails",
    )
    stage_subparsers = stage.add_subparsers(dest="name", required=True)
    stage_parsers = {
        name: stage_subparsers.add_parser(name, help=spec.run.__doc__)
        for name, spec in stages.STAGES.items()
    }
    for command in stage_parsers.values():
        command.add_argument(
            "--history",
            help="Parquet files that the stage's input starts from; first run only",
        )
        command.set_defaults(run=_run_stage_command, table=None)
    stage_parsers["keyword-models"].add_argument(
        "--table", help="the table of observations, if not `observations`"
    )

    deliver = subparsers.add_parser(
        "deliver", help="send the queued alerts; the status is 1 if some remain"
    )
    deliver.add_argument(
        "--webhook-file",
        type=Path,
        required=True,
        help="file that holds the webhook's address",
    )
    deliver.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="only the runs of these UTC dates",
    )
    deliver.add_argument(
        "--pause",
        type=float,
        default=1.0,
        help="seconds between two posts of one connection",
    )
    deliver.add_argument(
        "--retries",
        type=int,
        default=RateLimitPolicy.retries,
        help="further posts of a refused message",
    )
    deliver.add_argument(
        "--retry-pause",
        type=float,
        default=RateLimitPolicy.retry_pause,
        help="seconds before the first",
    )
    deliver.add_argument(
        "--record-every",
        type=int,
        default=Journal.every,
        help="posts that a stop may repeat",
    )
    deliver.set_defaults(run=_run_deliver_command)

    maintenance = subparsers.add_parser(
        "upkeep",
        help="merge the small files of every table, and list the obsolete ones",
    )
    maintenance.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="the size of a merged file",
    )
    maintenance.set_defaults(run=_run_maintenance_command)

    for command in (poll, job, deliver, maintenance, *stage_parsers.values()):
        command.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
    for command in (poll, job):
        command.add_argument("--watch-lists", required=True, help="Parquet watch lists")
    for command in (poll, job, *stage_parsers.values()):
        command.add_argument(
            "--run-at",
            type=_parse_utc_time,
            required=True,
            help="scheduled time, ISO 8601, UTC by default",
        )
    for command in (poll, deliver):
        command.add_argument(
            "--connections", type=int, default=8, help="calls made at the same time"
        )
    return parser
