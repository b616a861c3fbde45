"""Command-line interface for running queries on an export and jobs on a data lake."""

import argparse
import datetime
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import FEEDS
from pricelake.gold.refresh import refresh_marts
from pricelake.lake import Lake
from pricelake.operators.frames import union_with_label
from pricelake.plans import imports
from pricelake.plans.runs import clean_feed, run_day
from pricelake.reports.published import REPORTS, run_report
from pricelake.schemas import CLEANED_TABLES, DIMENSIONS
from pricelake.session import build_session
from pricelake.silver.market import Misdated
from pricelake.sources.documents import day_range
from pricelake.sources.folders import path_exists
from pricelake.sources.parquet import read_table
from pricelake.streaming.silver import refresh_silver

Query = Callable[[SparkSession, str], DataFrame]
LakeJobFn = Callable[[Lake, argparse.Namespace], object]

_EXPORT_HELP = "folder with one NAME.parquet per table"
_OUTPUT_HELP = "new folder to write the result to, in place of showing it"
_TREE_HELP = "folder that holds raw/FEED/dt=DAY/..."
_QUERY_PACKAGES = (
    "ingest silver gold reports quality sources plans streaming trends models".split()
)


def find_queries() -> dict[str, Query]:
    """Return the public (spark, data_dir) functions of each `queries` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"pricelake.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and name[0] != "_"
                and "spark" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in find_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _run_query(args: argparse.Namespace) -> None:
    query = find_queries().get(args.name)
    if query is None:
        raise SystemExit(f"There is no query {args.name}; see the list command")
    _write_or_show(query(build_session(args.master), args.export), args)


def _report(lake: Lake, args: argparse.Namespace) -> None:
    _write_or_show(
        run_report(lake, args.name, args.day, args.category, args.region), args
    )


def _compact(lake: Lake, _: argparse.Namespace) -> None:
    key_stats = union_with_label(
        {feed: lake.raw.compact(feed) for feed in FEEDS}, "feed"
    )
    key_stats.groupBy("feed").sum(
        "payload_bytes", "dropped_count", "dropped_bytes"
    ).show()


def _clean(lake: Lake, args: argparse.Namespace) -> None:
    days = day_range(args.first, args.last or args.first) if args.first else None
    clean_feed(lake, args.feed, days, args.misdated)


def _run_day(lake: Lake, args: argparse.Namespace) -> None:
    responses = (
        read_table(lake.spark, args.export, "feed_responses") if args.export else None
    )
    run_day(lake.spark, lake.root, args.date, responses).show(truncate=False)


def _export_documents(lake: Lake, args: argparse.Namespace) -> None:
    skipped_count = imports.export_documents(lake, args.tree)
    if skipped_count:
        raise SystemExit(
            f"{skipped_count} documents were left out, as their keys are no safe paths"
        )


def _lake_command(
    commands, name: str, purpose: str, job: LakeJobFn, starts_lake: bool = False
) -> argparse.ArgumentParser:
    """Register a subcommand that takes a lake root as its first argument and runs `job` on it."""

    def run(args: argparse.Namespace) -> None:
        spark = build_session(args.master)
        if not (starts_lake or path_exists(spark, args.root)):
            raise SystemExit(
                f"There is no lake at {args.root}; adopt or import something first"
            )
        job(Lake(spark, args.root), args)

    parser = commands.add_parser(name, help=purpose, description=purpose)
    parser.add_argument("root", help="storage root of the lake")
    parser.set_defaults(run=run)
    return parser


def _add_query_commands(commands) -> None:
    commands.add_parser("list", help="list the queries").set_defaults(run=_list_queries)
    query_parser = commands.add_parser("query", help="run a query over an export")
    query_parser.add_argument("name")
    query_parser.add_argument("export", help=_EXPORT_HELP)
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    query_parser.set_defaults(run=_run_query)


def _add_import_commands(commands) -> None:
    add_command = partial(_lake_command, commands, starts_lake=True)
    adopt_parser = add_command(
        "adopt",
        "bring tables or raw feeds of an export into a lake",
        lambda lake, args: lake.adopt(args.export, *args.tables),
    )
    adopt_parser.add_argument("export", help=_EXPORT_HELP)
    adopt_parser.add_argument(
        "tables", nargs="*", default=[*FEEDS, *CLEANED_TABLES, *DIMENSIONS]
    )

    csv_parser = add_command(
        "import-csv",
        "replace a dimension with a CSV file",
        lambda lake, args: imports.import_csv(lake, args.dimension, args.path),
    )
    csv_parser.add_argument("dimension", choices=DIMENSIONS)
    csv_parser.add_argument("path")

    code_maps_parser = add_command(
        "import-code-maps",
        "replace the code tables with three JSON maps from code to name",
        lambda lake, args: imports.import_code_maps(lake, *args.paths),
    )
    code_maps_parser.add_argument(
        "paths", nargs=3, metavar="path", help="class, category and region map"
    )

    add_command(
        "import-product-tree",
        "replace the product tree with JSON files",
        lambda lake, args: imports.import_product_tree(lake, args.path),
    ).add_argument("path")

    add_command(
        "import-documents",
        "land a folder tree of raw documents",
        lambda lake, args: imports.import_documents(lake, args.tree),
    ).add_argument("tree", help=_TREE_HELP)


def _add_job_commands(commands) -> None:
    add_command = partial(_lake_command, commands)
    parse_date = datetime.date.fromisoformat
    run_day_parser = add_command(
        "run-day", "land, clean and rebuild the marts for one date", _run_day
    )
    run_day_parser.add_argument("date", type=parse_date)
    run_day_parser.add_argument(
        "--export", help="take the responses from this export, not from the lake"
    )

    clean_parser = add_command(
        "clean", "clean one raw day, a range or all days of a feed", _clean
    )
    clean_parser.add_argument("feed", choices=FEEDS)
    clean_parser.add_argument("first", type=parse_date, nargs="?")
    clean_parser.add_argument("last", type=parse_date, nargs="?")
    clean_parser.add_argument(
        "--misdated",
        type=Misdated,
        choices=list(Misdated),
        default=Misdated.ADD,
        help="what shelf prices dated outside their raw day do; only replace can erase history",
    )

    report_parser = add_command(
        "report", "answer a report from the stored marts", _report
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument("--day", type=parse_date)
    report_parser.add_argument("--category")
    report_parser.add_argument("--region")
    report_parser.add_argument("--output", help=_OUTPUT_HELP)

    add_command(
        "compact", "rewrite the raw store without its replaced versions", _compact
    )
    add_command(
        "refresh-silver",
        "clean whatever has landed since the last refresh",
        lambda lake, _: refresh_silver(lake),
    )
    add_command(
        "refresh-gold",
        "rebuild and test the marts",
        lambda lake, _: refresh_marts(lake).show(truncate=False),
    )
    add_command(
        "export-documents",
        "write the raw documents out as a folder tree",
        _export_documents,
    ).add_argument("tree", help=_TREE_HELP)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_query_commands(commands)
    _add_import_commands(commands)
    _add_job_commands(commands)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    args.run(args)
