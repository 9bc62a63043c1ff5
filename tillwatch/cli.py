"""Nightly reports, live figures and analyses for an online shop."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tillwatch import catalog
from tillwatch.operators.windows import UTC
from tillwatch.plans.nightly.backfill import daily_reports_backfill
from tillwatch.session import build_session
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.feeds import START_POSITIONS, Subscription
from tillwatch.streaming.compaction import compact_closed_days
from tillwatch.streaming.dashboard import SHOP_JOBS, run_dashboard_by_wall_clock
from tillwatch.streaming.recount import recount_days
from tillwatch.streaming.runner import LiveSettings, run

Command = Callable[[SparkSession, argparse.Namespace], None]


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


OPTIONS = {
    "--source": dict(
        required=True,
        help="a folder of tables, catalog://<database>, or kafka://<brokers> if live",
    ),
    "--target": dict(required=True, help="the folder to write to"),
    "--run-date": dict(
        type=dt.date.fromisoformat, help="today's date in --zone by default"
    ),
    "--first": dict(
        type=dt.date.fromisoformat, help="the earliest day in the source by default"
    ),
    "--last": dict(
        type=dt.date.fromisoformat, help="the latest day in the source by default"
    ),
    "--zone": dict(default=UTC, help="the time zone in which days turn"),
    "--es-nodes": dict(
        help="also index the documents in Elasticsearch at these host:port pairs"
    ),
    "--es-option": dict(
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for its connector",
    ),
    "--topics": dict(
        required=True,
        nargs="+",
        help="a,b or * for one feed; feed=a,b for each of several feeds",
    ),
    "--consumer": dict(required=True, help="the name under which progress is kept"),
    "--start": dict(
        required=True, choices=START_POSITIONS, help="where a new consumer begins"
    ),
    "--warehouse": dict(
        help="the source of the price and partition lists, if not --source"
    ),
    "--drain": dict(
        action="store_true", help="stop once the messages that are there now are done"
    ),
    "--lateness": dict(
        type=float, metavar="HOURS", help="forget closed windows after this long"
    ),
    "--wall-clock": dict(
        action="store_true",
        help="go by the machine's clock, and publish idle intervals too",
    ),
    "--refresh-prices": dict(
        action="store_true", help="replace the consumer's copy of the price list"
    ),
    "--option": dict(
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's source",
    ),
    "--rows": dict(type=int, default=20, help="how many rows to print"),
}
RANGE_OPTIONS = ("--first", "--last")
INDEX_OPTIONS = ("--es-nodes", "--es-option")
STREAM_OPTIONS = (
    "--source",
    "--topics",
    "--target",
    "--warehouse",
    "--option",
    "--zone",
    *INDEX_OPTIONS,
)


def _resolve_run_date(arguments: argparse.Namespace) -> dt.date:
    return arguments.run_date or dt.datetime.now(ZoneInfo(arguments.zone)).date()


def _build_search_index(arguments: argparse.Namespace) -> SearchIndex | None:
    return (
        SearchIndex(arguments.es_nodes, dict(arguments.es_option))
        if arguments.es_nodes
        else None
    )


def _build_live_settings(arguments: argparse.Namespace) -> LiveSettings:
    per_feed = any("=" in listed for listed in arguments.topics)
    topics = (
        dict(map(_pair, arguments.topics)) if per_feed else ",".join(arguments.topics)
    )
    return LiveSettings(
        Subscription(
            arguments.source,
            topics,
            arguments.consumer,
            arguments.start,
            dict(arguments.option),
        ),
        arguments.target,
        warehouse=arguments.warehouse,
        drain=arguments.drain,
        wall_clock=arguments.wall_clock,
        lateness=(
            None
            if arguments.lateness is None
            else dt.timedelta(hours=arguments.lateness)
        ),
        zone=arguments.zone,
        index=_build_search_index(arguments),
        refresh_prices=arguments.refresh_prices,
    )


def nightly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish yesterday's reports."""
    for name in arguments.reports or catalog.NIGHTLY_JOBS:
        publish = catalog.NIGHTLY_JOBS[name]
        publish(
            spark,
            _resolve_run_date(arguments),
            arguments.source,
            arguments.target,
            _build_search_index(arguments),
        ).show()


def backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the nightly reports for a range of days, or for the whole history."""
    days = daily_reports_backfill(
        spark,
        arguments.source,
        arguments.target,
        arguments.first,
        arguments.last,
        _build_search_index(arguments),
    )
    print(f"published the reports of {days.count()} days")


def live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run live jobs, by the messages' own times unless told otherwise."""
    print(
        dict(
            run(
                spark,
                _build_live_settings(arguments),
                *(catalog.LIVE_JOBS[name] for name in arguments.jobs),
            )
        )
    )


def dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the dashboard's five live jobs from the newest offsets, by the machine's clock."""
    print(dict(run_dashboard_by_wall_clock(spark, _build_live_settings(arguments))))


def recount(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recount closed days from archived feeds, to take in the messages that came too late for the live jobs."""
    jobs = (
        [catalog.WINDOWED_JOBS[name] for name in arguments.jobs]
        if arguments.jobs
        else SHOP_JOBS
    )
    last = min(
        arguments.last or dt.date.max,
        _resolve_run_date(arguments) - dt.timedelta(days=1),
    )
    tables = recount_days(
        spark,
        _build_live_settings(arguments),
        arguments.first,
        last,
        catalog.LIVE_TABLES.values(),
        *jobs,
    )
    print(f"restated the days up to {last} in {', '.join(tables)}")


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the closed days of all live tables, and print their folders."""
    for folder in compact_closed_days(
        spark,
        _resolve_run_date(arguments),
        arguments.target,
        catalog.LIVE_TABLES.values(),
    ):
        print(folder)


def show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the current rows of a live table."""
    table = (catalog.LIVE_TABLES | catalog.SNAPSHOTS)[arguments.table]
    table.read(spark, arguments.target).show(arguments.rows, truncate=False)


def batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a load, an analysis, a model or a replay, and print or store its result."""
    job = catalog.BOUNDED_JOBS[arguments.job]
    accepted = inspect.signature(job).parameters
    given = {
        name: value
        for name in ("target", "run_date", "first", "last")
        if (value := getattr(arguments, name))
    }
    if unused := sorted(given.keys() - accepted.keys()):
        raise SystemExit(f"{arguments.job} takes no --{unused[0].replace('_', '-')}")
    # The jobs' own default dates suit trial runs. A scheduled run goes by the clock, and is one load.
    scheduled = {"run_date": _resolve_run_date(arguments), "load_starts": ()}
    result = job(
        spark,
        arguments.source,
        **{name: scheduled[name] for name in scheduled if name in accepted} | given,
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _format_job_help(jobs: dict[str, Callable]) -> str:
    summaries = {
        name: inspect.getdoc(getattr(job, "func", job)).splitlines()[0]
        for name, job in jobs.items()
    }
    return "jobs:\n" + "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--hive",
        action="store_true",
        help="use the Hive metastore for catalog:// sources",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *options: str, jobs: dict[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=jobs and _format_job_help(jobs),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in options:
            own.add_argument(option, **OPTIONS[option])
        own.set_defaults(command=command)
        return own

    own = add(
        nightly,
        "--source",
        "--target",
        "--run-date",
        "--zone",
        *INDEX_OPTIONS,
        jobs=catalog.NIGHTLY_JOBS,
    )
    own.add_argument(
        "--reports",
        nargs="+",
        choices=catalog.NIGHTLY_JOBS,
        metavar="JOB",
        help="all by default",
    )

    add(backfill, "--source", "--target", *RANGE_OPTIONS, *INDEX_OPTIONS)

    running = (*STREAM_OPTIONS, "--consumer", "--drain", "--refresh-prices")
    own = add(
        live, *running, "--start", "--lateness", "--wall-clock", jobs=catalog.LIVE_JOBS
    )
    own.add_argument("jobs", nargs="+", choices=catalog.LIVE_JOBS, metavar="JOB")

    add(dashboard, *running).set_defaults(
        start="latest", lateness=None, wall_clock=True
    )

    own = add(
        recount,
        *STREAM_OPTIONS,
        "--run-date",
        *RANGE_OPTIONS,
        jobs=catalog.WINDOWED_JOBS,
    )
    own.add_argument(
        "--jobs",
        nargs="+",
        choices=catalog.WINDOWED_JOBS,
        metavar="JOB",
        help="default: the first four",
    )
    own.set_defaults(consumer="recount", start="earliest", drain=True, lateness=None)
    own.set_defaults(wall_clock=False, refresh_prices=False)

    add(compact, "--target", "--run-date", "--zone")
    add(show, "--target", "--rows").add_argument(
        "table", choices=catalog.LIVE_TABLES | catalog.SNAPSHOTS
    )

    own = add(
        batch,
        "--source",
        "--rows",
        "--run-date",
        "--zone",
        *RANGE_OPTIONS,
        jobs=catalog.BOUNDED_JOBS,
    )
    own.add_argument("job", choices=catalog.BOUNDED_JOBS, metavar="JOB")
    own.add_argument(
        "--target",
        help="where the job keeps its tables or models; a new shared folder by default",
    )
    own.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillwatch {arguments.command.__name__}", hive=arguments.hive
    )
    arguments.command(spark, arguments)
