"""The command line: the scheduled jobs, the continuous job, and any other job by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from firstsight.clock import DAY, RunClock
from firstsight.deployment import ARCHIVE_PREFIX, CATALOGS, CatalogAccess, Deployment
from firstsight.functions.frames import union_by_name
from firstsight.functions.times import timestamp_ntz_lit, parse_timezone
from firstsight.jobs import JOBS
from firstsight.scratch import scratch_scope
from firstsight.session import build_session
from firstsight.settings import DEFAULT_ZONE, Domains
from firstsight.sinks.anomalies import REVIEW_ORDERS, get_review_sort_keys
from firstsight.sinks.tables import list_superseded_versions
from firstsight.sources.configs import MONTH, REALTIME, WRITE
from firstsight.sources.files import DEFAULT_ENCODING
from firstsight.sources.rules import DEFAULT_DELIMITER
from firstsight.streaming.job import run_streams_for


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        return options.command(spark, options) or 0


def validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check a rule file. Rejected lines are shown and quarantined, and make the exit status 1."""
    rejected = _build_deployment(spark, options).rejected_rules()
    count = rejected.count()
    rejected.orderBy("line_no").show(count, truncate=False)
    return int(count > 0)


def baseline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Condense the past month into the month tables. Schedule it once a night."""
    _build_deployment(spark, options).build_baseline(
        _build_clock(options), options.incremental, options.keys_only
    )


def detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all rules on what arrived since the last run. Schedule it every few minutes."""
    clock = replace(_build_clock(options), baseline_until=options.baseline_until)
    sink = _build_deployment(spark, options).detect(clock, options.write_to_catalogs)
    if options.show:
        raised = union_by_name(map(sink.read, (clock.day - DAY, clock.day))).where(
            col("run_time") == timestamp_ntz_lit(clock.run_time)
        )
        raised.orderBy(get_review_sort_keys(options.show)).select(
            "ts", "anomaly", "product", "key_values"
        ).show(truncate=False)


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over marks from a folder of JSON files, so that detection resumes from there. None moves backwards."""
    _build_deployment(spark, options).adopt_marks(options.mark_files)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all rules on the files that arrive in a folder of event tables, until midnight. Start it daily."""
    clock = _build_clock(options)
    jobs = _build_deployment(spark, options).streams(clock)
    if not jobs:
        raise SystemExit(
            "nothing to watch: there is no aggregate rule, and no source has a baseline"
        )
    rest_of_day = clock.midnight + DAY - _resolve_site_time(None, options.zone)
    if not options.once and rest_of_day > timedelta(0):
        run_streams_for(jobs, rest_of_day, timedelta(seconds=options.every))
    for job in jobs:
        job.catch_up()


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job by name on a folder of tables, and show or save its result."""
    job = JOBS[options.job]
    clock = RunClock(_resolve_site_time(options.run_time, options.zone))
    domains = options.domains and Domains(*map(str.lower, options.domains))
    given = {
        "clock": options.run_time and clock,
        "output": options.output,
        "day": options.day,
        "domains": domains,
    }
    arguments = {name: value for name, value in given.items() if value is not None}
    accepted = inspect.signature(job).parameters
    if unknown := sorted(arguments.keys() - accepted.keys()):
        raise SystemExit(f"{options.job} takes no {' and no '.join(unknown)}")
    arguments |= {
        name: value
        for name, value in (("clock", clock), ("zone", options.zone))
        if name in accepted
    }
    result = job(spark, options.data, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of old table versions that can be deleted. Nothing is deleted."""
    for path in list_superseded_versions(spark, options.folder, options.oldest_day):
        print(path)


def _build_deployment(spark: SparkSession, options: argparse.Namespace) -> Deployment:
    paths = {
        REALTIME: options.sources,
        MONTH: options.month_tables,
        WRITE: options.anomaly_tables,
    }
    return Deployment(
        spark,
        rule_file=options.rules,
        config_files={name: path for name, path in paths.items() if path},
        events=options.events,
        state=options.state,
        catalogs=CatalogAccess(
            options.catalog_plugin,
            dict(options.catalog_option),
            options.time_column,
            options.months_in_catalogs,
        ),
        encoding=options.encoding,
        delimiter=options.delimiter,
        zone=options.zone,
        exemptions=options.exemptions,
    )


def _build_clock(options: argparse.Namespace) -> RunClock:
    return RunClock(
        _resolve_site_time(options.run_time, options.zone),
        month_from=options.month_from,
    )


def _resolve_site_time(given: datetime | None, zone: str) -> datetime:
    """A time, by default the present, as the site's clocks show it. One without an offset already is."""
    time = given or datetime.now(UTC)
    return (
        time.astimezone(parse_timezone(zone)).replace(tzinfo=None)
        if time.tzinfo
        else time
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_time_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO 8601 site time; the default is now",
    )
    add(
        "--zone",
        default=DEFAULT_ZONE,
        help="the site's time zone, as a region or an offset",
    )
    return parser


def _build_deployment_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_time_parser()])
    add = parser.add_argument
    add("--rules", required=True, help="the rule file")
    add(
        "--delimiter",
        default=DEFAULT_DELIMITER,
        help="the character between the cells of a rule",
    )
    add(
        "--encoding",
        default=DEFAULT_ENCODING,
        help="the encoding of the rule and configuration files",
    )
    add(
        "--exemptions",
        help="a Parquet table of actors whose anomalies the detect command hides",
    )
    add("--sources", required=True, help="JSON configuration of the event sources")
    add("--month-tables", help="JSON configuration of the month tables")
    add("--anomaly-tables", help="JSON configuration of the anomaly tables")
    add(
        "--events",
        required=True,
        nargs="+",
        help=f"a folder of tables, {ARCHIVE_PREFIX}FOLDER or {CATALOGS}; further ones are standbys",
    )
    add(
        "--state",
        required=True,
        help="shared folder for month tables, marks and anomalies",
    )
    add(
        "--month-from",
        choices=["midnight", "run_time"],
        default="midnight",
        help="where the month is counted from",
    )
    add(
        "--months-in-catalogs",
        action="store_true",
        help="keep month tables in their database, not in --state",
    )
    add(
        "--catalog-plugin",
        help="connector class for each database; without it, the session's catalog is used",
    )
    add(
        "--catalog-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=TEMPLATE",
    )
    add("--time-column", default="ts", help="what catalog tables call the arrival time")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firstsight", description="Find activity that the past month never showed."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *parents: argparse.ArgumentParser):
        summary = function.__doc__
        subparser = commands.add_parser(
            function.__name__, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=function)
        return subparser.add_argument

    deployment = _build_deployment_parser()
    command(validate, deployment)

    add = command(baseline, deployment)
    add(
        "--incremental",
        action="store_true",
        help="start from the previous build and read only the events since",
    )
    add(
        "--keys-only",
        action="store_true",
        help="leave out the context columns, which detection does not need",
    )

    add = command(detect, deployment)
    add("--baseline-until", choices=["midnight", "recent_window"], default="midnight")
    add(
        "--write-to-catalogs",
        action="store_true",
        help="append anomalies to database tables, not to --state",
    )
    add(
        "--show",
        choices=REVIEW_ORDERS,
        help="print the first of the run's anomalies in this order",
    )

    add = command(adopt, deployment)
    add(
        "--mark-files",
        required=True,
        help="a folder with a subfolder DATABASE_read_TABLE for each source",
    )

    add = command(watch, deployment)
    add(
        "--every",
        type=int,
        default=300,
        metavar="SECONDS",
        help="how often to look for new files",
    )
    add("--once", action="store_true", help="process what has arrived, then stop")

    add = command(run, _build_time_parser())
    add("job", choices=sorted(JOBS), metavar="JOB", help=", ".join(sorted(JOBS)))
    add("--data", required=True, help="the folder of tables")
    add(
        "--domains",
        nargs=2,
        metavar=("MAIL", "LOGON"),
        help="for jobs that tell the site's accounts from others",
    )
    add(
        "--day",
        type=date.fromisoformat,
        help="for jobs that store by day: the one day to compute again",
    )
    add("--output", help="where a job that stores tables keeps them")
    add(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    add = command(superseded)
    add("folder", help="a state or output folder")
    add(
        "--oldest-day",
        type=date.fromisoformat,
        default=date.min,
        help="also list streams' working rows before it",
    )
    return parser
