"""CLI commands for scheduled or interactive use. Each returns a non-zero exit code on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import REPORTS, TRIALS
from quayside.operators.calendar import Calendar
from quayside.plans import catalog
from quayside.plans.dimensions import CALENDAR
from quayside.plans.load import TablesHeldBack, inventory, load_warehouse
from quayside.plans.mart import GOLD_TABLES, Mart, with_dependants
from quayside.plans.recovery import erase_persons, remove_duplicate_ingestions
from quayside.plans.warehouse import LAYERS, Warehouse
from quayside.quality.builds import build_and_test, diff_builds
from quayside.quality.repairs import replay_quarantine
from quayside.quality.status import (
    bronze_contents,
    ingested_files,
    refusals,
    schema_history,
)
from quayside.quality.suite import gold_test_report
from quayside.session import build_session, run_in_parallel, materialize
from quayside.sources.feeds import FEEDS
from quayside.sources.folders import Folder
from quayside.sources.landing import audit_field_counts
from quayside.streaming.bronze import FORMATS
from quayside.streaming.live import LIVE_TABLES, LiveTables
from quayside.streaming.silver import quarantined, rebuild_silver, rule_totals

log = logging.getLogger(__name__)

PREVIEW_ROWS = 60
PREVIEW_WIDTH = 70

STATUS_VIEWS = {
    "tables": inventory,
    "files": ingested_files,
    "refused": refusals,
    "schemas": schema_history,
    "bronze": bronze_contents,
    "rules": rule_totals,
    "quarantine": quarantined,
}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.location, options.register)


def _resolve_selection(options: Namespace) -> list[str]:
    return (
        with_dependants(options.select) if options.with_dependants else options.select
    )


def screen(spark: SparkSession, options: Namespace) -> int:
    """Validate field counts in landed CSV files and quarantine malformed records."""
    quarantine = Warehouse(spark, options.location).system("malformed_records")
    audit_df = audit_field_counts(
        Folder(spark, options.landing), options.prefixes, quarantine
    )
    malformed_files_df = audit_df.filter("first_bad_record IS NOT NULL")
    _write_or_show(malformed_files_df, options.output)
    return 0 if malformed_files_df.isEmpty() else 1


def load(spark: SparkSession, options: Namespace) -> int:
    """Load newly landed files through bronze, silver, the customer history and gold."""
    warehouse = _create_warehouse(spark, options)
    try:
        load_warehouse(
            warehouse,
            options.landing,
            options.run_time or datetime.now(timezone.utc),
            layers=options.layers,
            file_format=options.format,
            prefixes=dict(options.prefix),
            one_line_feeds=options.one_line,
            calendar=Calendar(*options.calendar),
            fail_on_violation=options.fail_on_violation,
        )
    except TablesHeldBack as error:
        log.error("%s", error)
        return 1
    _write_or_show(inventory(warehouse), None)
    return 0


def follow(spark: SparkSession, options: Namespace) -> int:
    """Refresh the live tables from silver."""
    LiveTables(_create_warehouse(spark, options)).refresh(options.tables)
    return 0


def check(spark: SparkSession, options: Namespace) -> int:
    """Run the declared data tests on gold."""
    results_df = materialize(
        gold_test_report(spark, options.location, _resolve_selection(options)),
        "test-report",
    )
    _write_or_show(
        results_df.orderBy("passed", "table_name", "test_name", "column_name"),
        options.output,
    )
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def build(spark: SparkSession, options: Namespace) -> int:
    """Rebuild and test the selected gold tables, leaving the others unchanged."""
    warehouse = _create_warehouse(spark, options)
    source = Mart(spark, warehouse.read_silver, calendar=Calendar(*options.calendar))
    results_df = materialize(
        build_and_test(source, warehouse, _resolve_selection(options)), "build-report"
    )
    _write_or_show(results_df, options.output)
    return 0 if results_df.filter("failed_tests > 0").isEmpty() else 1


def diff(spark: SparkSession, options: Namespace) -> int:
    """List the keys on which the gold tables of two warehouses differ."""
    _write_or_show(
        diff_builds(
            Mart.open(spark, options.location), Mart.open(spark, options.other)
        ),
        options.output,
    )
    return 0


def compact(spark: SparkSession, options: Namespace) -> int:
    """Compact small bronze batches into fewer files."""
    warehouse = _create_warehouse(spark, options)
    with catalog.kept_current(warehouse, "bronze"):
        run_in_parallel(spark, lambda feed: warehouse.bronze(feed).compact(), FEEDS)
    return 0


def rejudge(spark: SparkSession, options: Namespace) -> int:
    """Fully rebuild a feed's silver table and quarantine from bronze after its validation rules change."""
    rebuild_silver(_create_warehouse(spark, options), options.feed)
    return 0


def replay(spark: SparkSession, options: Namespace) -> int:
    """Repair quarantined rows and move those that pass validation to silver."""
    replay_quarantine(_create_warehouse(spark, options))
    return 0


def recover(spark: SparkSession, options: Namespace) -> int:
    """Remove duplicate file ingestions from bronze, silver and gold."""
    log.info(
        "Repaired feeds: %s",
        ", ".join(remove_duplicate_ingestions(_create_warehouse(spark, options)))
        or "none",
    )
    return 0


def erase(spark: SparkSession, options: Namespace) -> int:
    """Delete the given persons from all current tables and list the paths to expire to complete the erasure."""
    for path in erase_persons(
        _create_warehouse(spark, options), spark.read.parquet(options.persons)
    ):
        print(path)
    return 0


def status(spark: SparkSession, options: Namespace) -> int:
    """Show what previous loads have stored, ingested, rejected and quarantined."""
    _write_or_show(
        STATUS_VIEWS[options.view](Warehouse(spark, options.location)), options.output
    )
    return 0


def report(spark: SparkSession, options: Namespace) -> int:
    """Run a report, audit or model on a warehouse or on an archive of raw feeds."""
    _write_or_show(REPORTS[options.name](spark, options.location), options.output)
    return 0


def trial(spark: SparkSession, options: Namespace) -> int:
    """Dry-run one load step on an archive of raw feeds, without modifying any warehouse."""
    _write_or_show(TRIALS[options.name](spark, options.location), options.output)
    return 0


def sql(spark: SparkSession, options: Namespace) -> int:
    """Query the warehouse's tables as <layer>.<table>."""
    catalog.register(Warehouse(spark, options.location), options.register)
    _write_or_show(spark.sql(options.statement), options.output)
    return 0


def superseded(spark: SparkSession, options: Namespace) -> int:
    """List the table versions that are no longer current and may be expired."""
    for path in Warehouse(spark, options.location).superseded():
        print(path)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside", description="A layered marketplace warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    write_commands = (load, follow, build, compact, rejudge, replay, recover, erase)
    for command in (
        screen,
        *write_commands,
        check,
        diff,
        status,
        report,
        trial,
        sql,
        superseded,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].add_argument(
            "location", help="the root folder of the warehouse or archive"
        )
        commands[command].set_defaults(command=command)
    for command in (screen, build, check, diff, status, report, trial, sql):
        commands[command].add_argument(
            "--output", help="a new folder for the whole result; without it, a preview"
        )
    for command in (screen, load):
        commands[command].add_argument(
            "landing", help="the folder in which files arrive"
        )
    for command in (*write_commands, sql):
        commands[command].add_argument(
            "--register",
            default="",
            metavar="PREFIX",
            help="put before each layer's name",
        )
    for command in (build, check):
        add = commands[command].add_argument
        add(
            "--select",
            nargs="+",
            choices=GOLD_TABLES,
            default=list(GOLD_TABLES),
            help="gold tables; default: all",
        )
        add(
            "--with-dependants",
            action="store_true",
            help="also the tables that are built on the selected ones",
        )
    for command in (load, build):
        kwargs = {
            "type": date.fromisoformat,
            "default": (CALENDAR.start, CALENDAR.end),
            "metavar": ("FROM", "BEFORE"),
        }
        commands[command].add_argument(
            "--calendar", nargs=2, help="the days of dim_date", **kwargs
        )

    add = commands[load].add_argument
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time of this load in the history; default: now",
    )
    add(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="the stages to run; default: all",
    )
    add(
        "--format",
        choices=FORMATS,
        default="csv",
        help="the format and extension of the files",
    )
    add(
        "--prefix",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "PREFIX"),
        help="how a feed's files start",
    )
    add(
        "--one-line",
        nargs="+",
        choices=FEEDS,
        default=[],
        help="feeds whose CSV records hold no line breaks",
    )
    add(
        "--fail-on-violation",
        action="store_true",
        help="publish only the gold tables that pass their tests",
    )

    commands[screen].add_argument(
        "--prefixes", nargs="+", default=list(FEEDS), help="default: the feeds' names"
    )
    commands[status].add_argument(
        "view", nargs="?", choices=STATUS_VIEWS, default="tables"
    )
    commands[follow].add_argument(
        "--tables", nargs="+", choices=LIVE_TABLES, default=LIVE_TABLES
    )
    for command, jobs in ((report, REPORTS), (trial, TRIALS)):
        commands[command].add_argument(
            "name", choices=jobs, metavar="name", help="one of those listed below"
        )
        commands[command].formatter_class = RawDescriptionHelpFormatter
        commands[command].epilog = "\n".join(
            f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        )
    commands[sql].add_argument("statement")
    commands[diff].add_argument("other", help="the root folder of the newer warehouse")
    commands[rejudge].add_argument("feed", choices=FEEDS)
    commands[erase].add_argument(
        "persons", help="a Parquet table with the column customer_unique_id"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    return options.command(SparkSession.getActiveSession() or build_session(), options)
