"""Check a source, build and resume a lakehouse, run reports and start streams."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import queries as customers
from tillhouse.incremental import queries as incremental
from tillhouse.incremental.bronze import merge_delivery, initialise_bronze
from tillhouse.ingest import queries as ingest
from tillhouse.ingest.bronze import conform_lines, load_bronze, load_bronze_inferred
from tillhouse.ingest.preflight import validate_file_structure
from tillhouse.ingest.quarantine import quarantine_records
from tillhouse.models import queries as models
from tillhouse.plans import progress, runs
from tillhouse.plans.dashboards import publish_dashboards
from tillhouse.plans.rules import Rules
from tillhouse.plans.stages import build_stages
from tillhouse.products import queries as products
from tillhouse.quality import queries as quality
from tillhouse.sales import queries as sales
from tillhouse.session import start_session
from tillhouse.sources import csv_source, files, scratch
from tillhouse.sources.lakehouse import BRONZE, Lakehouse
from tillhouse.sources.tables import SchemaChangedError, Table
from tillhouse.streaming import daily_close, live_totals, loads, return_alerts
from tillhouse.streaming.runtime import Pace, await_all

QUERIES = {
    name: function
    for module in (ingest, quality, products, sales, customers, incremental, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Per stream: how to start it, and how to read the table that it keeps.
STREAMS = {
    "bronze": (loads.stream_bronze, loads.current_bronze),
    "silver_sales": (loads.stream_silver_sales, loads.current_silver_sales),
    "monthly_country_sales": (
        live_totals.stream_monthly_country_sales,
        live_totals.current_monthly_country_sales,
    ),
    "customer_metrics": (
        live_totals.stream_customer_metrics,
        live_totals.current_customer_metrics,
    ),
    "return_alerts": (
        return_alerts.stream_return_alerts,
        return_alerts.current_return_alerts,
    ),
    "daily_sales_close": (
        daily_close.stream_daily_sales_close,
        daily_close.current_daily_sales,
    ),
}

# A command takes the session and its arguments, and may return an exit status.
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.format)


def _show(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.rows, truncate=60)


def _show_or_write(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        Table(result.sparkSession, args.out, args.format).replace(result)
    else:
        _show(result, args)


def preflight(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the shape of every source file; exit with status 1 if any is invalid."""
    shapes = validate_file_structure(csv_source.read_physical_lines(spark, args.source))
    shapes = scratch.materialize(shapes, "file-shapes")
    _show(shapes.orderBy("is_valid", "file_name"), args)
    return 0 if shapes.where("NOT is_valid").isEmpty() else 1


def peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show an unfamiliar source: its header's names, guessed types and first records."""
    records = csv_source.read_inferred(spark, args.source, args.encoding)
    records.printSchema()
    _show(records, args)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the source's good and bad records apart."""
    quarantine_records(
        _open_lakehouse(spark, args), csv_source.read_physical_lines(spark, args.source)
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the source into Bronze."""
    if args.infer_types:
        load_bronze_inferred(_open_lakehouse(spark, args), args.source)
    else:
        load_bronze(_open_lakehouse(spark, args), args.source, args.date_format)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build every table and extract from the source."""
    options = args.format, args.date_format, args.rules
    _show(runs.full_run(spark, args.source, args.root, *options), args)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild only the tables and extracts that a changed source or rule has made stale."""
    options = args.format, args.date_format, args.rules
    _show(runs.update_run(spark, args.source, args.root, *options), args)


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage from the stored layer before it."""
    lake = _open_lakehouse(spark, args)
    runs.run_stage(lake, build_stages(args.rules)[args.name], progress.start_run(lake))


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the Silver and Gold tables that are missing, half-written or stale."""
    _show(runs.resume_tables(_open_lakehouse(spark, args), args.rules), args)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the CSV extracts of the stored Gold tables."""
    runs.write_extracts(_open_lakehouse(spark, args), args.rules)


def dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the data of every dashboard tile as CSV, from the stored tables."""
    publish_dashboards(_open_lakehouse(spark, args))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery's new lines to a Bronze table that --history has started."""
    bronze = _open_lakehouse(spark, args).table(BRONZE)
    delivery = Table(spark, args.delivery).read()
    if args.history:
        initialise_bronze(
            bronze, conform_lines(Table(spark, args.history, args.format).read())
        )
    merge_delivery(bronze, delivery)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or store the result of a query over a data folder."""
    _show_or_write(QUERIES[args.name](spark, args.data_dir, **dict(args.set)), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off a landing folder, or with --interval keep watching it."""
    start, _ = STREAMS[args.name]
    await_all(
        start(
            _open_lakehouse(spark, args),
            args.source,
            Pace(args.files_per_batch, args.interval),
        )
    )


def current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or store what the table of a stream holds now."""
    _, read = STREAMS[args.name]
    _show_or_write(read(_open_lakehouse(spark, args)), args)


def _keyword_argument(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON, an ISO date or else plain text."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--format", default="parquet", help="format of stored tables")
    common.add_argument("--rows", type=int, default=40, help="result rows to show")
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str, **choices: str) -> argparse.ArgumentParser:
        """A command that takes ``paths``, after one of the described ``choices`` if it has any."""
        options = commands.add_parser(
            command.__name__,
            parents=[common],
            help=command.__doc__,
            epilog="\n".join(
                f"{name}\n    {purpose}" for name, purpose in choices.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        if choices:
            options.add_argument(
                "name", choices=choices, metavar="name", help="one of those below"
            )
        for path in paths:
            options.add_argument(path)
        return options

    sources = {
        name: f"Reads {stage.source.name}." for name, stage in build_stages().items()
    }
    queries = {name: _get_doc_summary(function) for name, function in QUERIES.items()}
    streams = {name: _get_doc_summary(start) for name, (start, _) in STREAMS.items()}
    tables = {name: _get_doc_summary(read) for name, (_, read) in STREAMS.items()}

    add(preflight, "source")
    add(peek, "source").add_argument("--encoding", default=csv_source.ENCODING)
    add(quarantine, "source", "root")
    load_options = add(load, "source", "root").add_mutually_exclusive_group()
    load_options.add_argument(
        "--infer-types", action="store_true", help="guess the column types"
    )
    whole_runs = add(run, "source", "root"), add(update, "source", "root")
    for options in (load_options, *whole_runs):
        options.add_argument(
            "--date-format",
            help="a second date pattern besides ISO, such as 'M/d/yyyy H:mm'",
        )
    ruled = (
        *whole_runs,
        add(stage, "root", **sources),
        add(resume, "root"),
        add(export, "root"),
    )
    for options in ruled:
        options.add_argument(
            "--rules",
            type=Rules.from_json,
            default=Rules(),
            help=f"JSON object that sets any of {', '.join(vars(Rules()))}",
        )
    add(dashboards, "root")
    add(merge, "delivery", "root").add_argument(
        "--history", help="table of lines to start from"
    )
    query_options = add(query, "data_dir", **queries)
    query_options.add_argument("--out", help="table to write the result to")
    query_options.add_argument(
        "--set",
        type=_keyword_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    stream_options = add(stream, "source", "root", **streams)
    stream_options.add_argument(
        "--interval", help="time between batches, such as '1 minute'"
    )
    stream_options.add_argument(
        "--files-per-batch", type=int, default=Pace().files_per_batch
    )
    add(current, "root", **tables).add_argument("--out", help="table to write it to")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` or in a session of its own, and return its exit status."""
    args = _build_parser().parse_args(argv)
    if spark is not None:
        return _execute(spark, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with start_session(args.master) as own_session:
        try:
            return _execute(own_session, args)
        finally:
            scratch.cleanup(own_session)


def _execute(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        return args.command(spark, args) or 0
    except (
        files.SourceMissingError,
        files.UnsafeOverwriteError,
        SchemaChangedError,
    ) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
