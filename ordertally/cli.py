"""Run streaming jobs, inspect their input and result tables, and run the built-in reports."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordertally import plans
from ordertally.operators.flatten import flatten
from ordertally.operators.views import print_preview
from ordertally.schemas import FLAT_COLUMNS
from ordertally.session import build_session
from ordertally.sources.json_orders import read_orders, stream_orders
from ordertally.streaming import additive_jobs, feed_jobs, stateful_jobs, upsert_jobs
from ordertally.streaming.closed_days import keep_closed_days
from ordertally.streaming.corrections import keep_corrected_totals
from ordertally.streaming.runner import Job, JobConfig, Trigger
from ordertally.streaming.spells import keep_active_spells
from ordertally.streaming.sql_jobs import BatchQuery
from ordertally.tables import open_table

# Jobs grouped by input type: a directory, a stream of orders, or a stream of flattened line items.
FOLDER_JOBS = {
    "complete": feed_jobs.start_complete_totals,
    "replaced": feed_jobs.start_replaced_totals,
    "added": feed_jobs.start_added_totals,
    "repaired": feed_jobs.start_repaired_totals,
    "items": feed_jobs.start_item_log,
    "sql": feed_jobs.start_batch_query,
}
ORDER_JOBS = {
    "orders": upsert_jobs.keep_current_orders,
    "profiles": upsert_jobs.keep_customer_profiles,
    "closed-days": keep_closed_days,
    "changelog": stateful_jobs.keep_changelog,
    "daily": stateful_jobs.keep_daily_state_totals,
    "export": stateful_jobs.keep_exported_totals,
}
ITEM_JOBS = {
    "corrected": keep_corrected_totals,
    "spells": keep_active_spells,
    "audited": additive_jobs.keep_audited_totals,
    "by-order": additive_jobs.keep_order_totals,
    "by-product": additive_jobs.keep_customer_product_totals,
    "sketched": additive_jobs.keep_sketched_totals,
    "fan-out": additive_jobs.keep_fanned_out_tables,
    "leaderboard": stateful_jobs.keep_leaderboard,
    "reach": stateful_jobs.keep_product_reach,
}
JOBS = FOLDER_JOBS | ORDER_JOBS | ITEM_JOBS

_JOB_OPTIONS = ("name", "state_partitions", "strict_nulls", "query")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordertally").setLevel(logging.INFO)
    arguments.run(build_session(dict(arguments.conf)), arguments)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return public functions in `ordertally.plans` taking ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from a directory of JSON Lines order files."""
    with _start(spark, arguments) as job:
        job.query.awaitTermination()


def preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print a few documents from a directory of JSON Lines order files, without truncation."""
    print_preview(read_orders(spark, arguments.input_dir), arguments.rows)


def show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print a few rows of a result table. Safe to use while its job is running."""
    open_table(spark, arguments.table_dir).read().show(arguments.rows, truncate=False)


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a stopped job's table and print the paths it no longer references."""
    table = open_table(spark, arguments.table_dir, name=arguments.name)
    table.compact()
    print(*table.commits.unused_paths(), sep="\n")


def report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in report or job replay over a Parquet archive."""
    report_fn = discover_reports()[arguments.report]
    output_dirs = {
        name: getattr(arguments, name) for name in _get_output_dir_params(report_fn)
    }
    df = report_fn(spark, arguments.data_dir, **output_dirs)
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)


def _start(spark: SparkSession, arguments: argparse.Namespace) -> Job:
    trigger = Trigger(arguments.every, arguments.max_files, arguments.max_bytes)
    locations = (arguments.table_dir, arguments.progress_dir)
    arg_values = vars(arguments)
    options = {key: arg_values[key] for key in _JOB_OPTIONS if arg_values.get(key)}
    if arg_values.get("opening_totals"):
        options["opening_totals"] = spark.read.parquet(arguments.opening_totals)
    if arguments.job in FOLDER_JOBS:
        return JOBS[arguments.job](
            spark, arguments.input_dir, *locations, trigger, **options
        )
    stream_df = stream_orders(spark, arguments.input_dir, **trigger.source_options())
    if arguments.job in ITEM_JOBS:
        stream_df = flatten(stream_df, [*FLAT_COLUMNS, "written_at"])
    return JOBS[arguments.job](stream_df, JobConfig(*locations, trigger, **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordertally", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parsers = {}
    for command in (stream, preview, show, compact, report):
        parsers[command] = subparsers.add_parser(
            command.__name__, **_build_help_kwargs(command)
        )
        parsers[command].set_defaults(run=command)

    parsers[preview].add_argument("input_dir")
    parsers[show].add_argument("table_dir")
    parsers[compact].add_argument("table_dir")
    parsers[compact].add_argument(
        "--name", help="the table's name in SQL, if it has one"
    )
    _add_row_limit(parsers[preview])
    _add_row_limit(parsers[show])
    _add_job_subparsers(parsers[stream])
    _add_report_subparsers(parsers[report])
    return parser


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, start_job in JOBS.items():
        subparser = subparsers.add_parser(name, **_build_help_kwargs(start_job))
        subparser.add_argument("input_dir", help="the folder to watch")
        subparser.add_argument("table_dir", help="where the result is kept")
        subparser.add_argument(
            "progress_dir", help="where progress is saved; one folder per job"
        )
        subparser.add_argument(
            "--name", help="also offer the table to SQL under this name"
        )
        subparser.add_argument(
            "--every", help="run without end at this interval, such as '30 seconds'"
        )
        subparser.add_argument(
            "--state-partitions", type=int, help="fixed at the job's first start"
        )
        limits = subparser.add_mutually_exclusive_group()
        limits.add_argument("--max-files", type=int, help="files per batch")
        limits.add_argument("--max-bytes", type=int, help="bytes per batch")
        parameters = inspect.signature(start_job).parameters
        if "query" in parameters:
            subparser.add_argument(
                "query", type=_query, help="a TOML file: sql, keys, schema, rules"
            )
        if "opening_totals" in parameters:
            subparser.add_argument(
                "--opening-totals", help="a Parquet result table to carry on from"
            )
        if "strict_nulls" in parameters:
            subparser.add_argument(
                "--strict-nulls",
                action="store_true",
                help="treat nulls as SQL's MERGE does",
            )


def _add_report_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report_fn in discover_reports().items():
        subparser = subparsers.add_parser(name, **_build_help_kwargs(report_fn))
        subparser.add_argument(
            "data_dir", help="the folder of the archive's Parquet tables"
        )
        subparser.add_argument(
            "--output", help="write all rows to this new folder as Parquet"
        )
        for dir_param in _get_output_dir_params(report_fn):
            subparser.add_argument(
                f"--{dir_param.replace('_', '-')}", help="see the description above"
            )
        _add_row_limit(subparser)


def _get_output_dir_params(report_fn: Callable) -> list[str]:
    """Return the names of the directory parameters for a report's additional output tables."""
    return [
        name
        for name in list(inspect.signature(report_fn).parameters)[2:]
        if name.endswith("_dir")
    ]


def _add_row_limit(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=10, help="how many rows to print")


def _build_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _query(path: str) -> BatchQuery:
    return BatchQuery(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
