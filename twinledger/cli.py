"""Command-line interface with one subcommand per job, plus data ingestion commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from twinledger.jobs import JOBS
from twinledger.plans.files.compare import REPORTS, parse_file_type
from twinledger.plans.files.records import HOT, LINE_TABLES
from twinledger.plans.files.trees import compare_screened_trees, screen_trees
from twinledger.plans.imports.catalog import (
    apply_catalog_corrections,
    get_listing_changes,
)
from twinledger.plans.imports.deliveries import (
    FILE_REPORTS,
    summarise_deliveries,
    import_deliveries,
)
from twinledger.plans.imports.files import import_trees
from twinledger.plans.imports.tables import (
    import_from_systems,
    import_table,
    import_totals,
)
from twinledger.scope import Scope, parse_day
from twinledger.session import build_session
from twinledger.sinks.stored_table import overwrite_table
from twinledger.sources.charsets import UTF8, Charset
from twinledger.sources.line_store import LineStore
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.schemas import LINES_SCHEMA, SCHEMAS
from twinledger.sources.systems import System
from twinledger.sources.text_files import read_layout_files
from twinledger.streaming.follow import Pace

DATABASE_TABLES = [
    name for name in SCHEMAS if SCHEMAS[name] != LINES_SCHEMA and name != "layout_files"
]


def _parse_time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


# Job parameters that are exposed as CLI options of the same name.
JOB_OPTIONS = {
    "as_of": {
        "type": _parse_time,
        "default": "now",
        "help": "the time on the clock of the system under test",
    },
    "hold_out_from": {
        "type": parse_day,
        "help": "the first day that the model must not learn from",
    },
    "user": {"help": "who is recorded as having made the change"},
    "baseline": {
        "help": "a table from baseline-promotion to compare with, instead of the old system's files"
    },
    "keep_all": {
        "action": "store_true",
        "help": "also compare HOT sections that a later one of their name replaces",
    },
    "compare_all": {
        "action": "store_true",
        "help": "also compare the fields that the layout leaves out",
    },
    "proposal": {"help": "the name of the proposed layout"},
    "earlier": {"help": "the table of lines of the earlier replay"},
    "later": {"help": "the table of lines of the later replay"},
    "keys": {"nargs": "+", "help": "the columns to group by"},
    "amounts": {"nargs": "+", "help": "the columns to sum"},
    "batches": {"type": int, "help": "into how many batches the backlog is divided"},
    "places": {"type": int, "help": "how many rows each ranking has"},
    "size": {"type": int, "help": "how many rows are drawn for each field"},
    "seed": {"type": int, "help": "selects the sample"},
}


def _add_root_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--outbound-root", default=DEFAULT_ROOTS.outbound, help="where new files lie"
    )
    parser.add_argument(
        "--baseline-root", default=DEFAULT_ROOTS.baseline, help="where old files lie"
    )


def _add_charset_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--charset",
        type=Charset,
        default=UTF8,
        help="such as latin-1 or cp037 (default: utf-8)",
    )


def _add_tree_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--type", required=True, type=parse_file_type, help="HOT or CSI"
    )
    parser.add_argument("--old-root", required=True)
    parser.add_argument("--new-root", required=True)
    _add_charset_option(parser)


def _add_delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--deliveries",
        required=True,
        nargs="+",
        help="folders of a day's catalog rows and files",
    )
    parser.add_argument(
        "--out", required=True, help="the folder for reports and tables"
    )
    _add_root_options(parser)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--out", required=True, help="the folder for reports, tables and models"
    )
    if "scope" in parameters:
        parser.add_argument(
            "--markets", nargs="+", help="market codes in any case (default: all)"
        )
        parser.add_argument(
            "--days", nargs="+", metavar="YYYY-MM-DD", help="single days (default: all)"
        )
        parser.add_argument("--first-day", metavar="YYYY-MM-DD")
        parser.add_argument("--last-day", metavar="YYYY-MM-DD")
    if "roots" in parameters:
        _add_root_options(parser)
    if "pace" in parameters:
        parser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running, with a batch this often",
        )
        parser.add_argument("--files-per-batch", type=int)
    for name in sorted(JOB_OPTIONS.keys() & parameters.keys()):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **{"default": parameters[name].default, **JOB_OPTIONS[name]},
        )


def _prepare_job(
    job: Callable, args: argparse.Namespace
) -> Callable[[SparkSession], None]:
    """Validate the job's arguments and return a callable that runs the job and writes its result."""
    parameters = inspect.signature(job).parameters
    builders = {
        "out_dir": lambda: args.out,
        "scope": lambda: Scope.parse(
            args.markets, args.days, args.first_day, args.last_day
        ),
        "roots": lambda: Roots(args.outbound_root, args.baseline_root),
        "pace": lambda: Pace(args.every, args.files_per_batch),
        **{name: partial(getattr, args, name) for name in JOB_OPTIONS},
    }
    job_kwargs = {
        name: build() for name, build in builders.items() if name in parameters
    }

    def run(spark: SparkSession) -> None:
        path = f"{args.out}/results/{job.__name__}"
        _print_row_count(
            overwrite_table(job(spark, args.data, **job_kwargs), path), path
        )

    return run


def _prepare_comparison(args: argparse.Namespace) -> Callable[[SparkSession], None]:
    if args.baseline and args.type != HOT:
        raise ValueError("only HOT files have a stored baseline")
    if args.keep_all and args.type != HOT:
        raise ValueError("--keep-all is for HOT files only")
    return _prepare_job(REPORTS[args.type], args)


def _print_row_count(rows: DataFrame, path: str) -> None:
    rows.show(truncate=40)
    print(f"{rows.count()} rows in {path}")


def _import_files(args: argparse.Namespace, spark: SparkSession) -> None:
    import_trees(
        spark, args.old_root, args.new_root, args.data, args.type, args.charset
    )
    if (
        undecodable_count := LineStore(spark, args.data, LINE_TABLES[args.type])
        .undecodable_lines()
        .count()
    ):
        print(
            f"{undecodable_count} stored lines were invalid in their character set, and are kept with their bytes"
        )


def _screen_trees(args: argparse.Namespace, spark: SparkSession) -> None:
    screening_df = screen_trees(
        spark, args.old_root, args.new_root, args.out, args.charset, args.regions
    )
    screening_df.groupBy("state").count().show()
    if args.compare:
        report = FILE_REPORTS[args.type.lower()]
        path = f"{args.out}/results/tree_differences"
        _print_row_count(
            overwrite_table(
                compare_screened_trees(
                    screening_df, report, report.load_layout(spark, args.data)
                ),
                path,
            ),
            path,
        )


def _correct_catalog(args: argparse.Namespace, spark: SparkSession) -> None:
    roots = Roots(args.outbound_root, args.baseline_root)
    path = f"{args.out}/results/listing_changes"
    previous_state = apply_catalog_corrections(
        spark, args.deliveries, args.data, args.out, roots
    )
    _print_row_count(
        overwrite_table(
            get_listing_changes(spark, args.out, previous_state).filter(
                "action != 'kept'"
            ),
            path,
        ),
        path,
    )


def _import_deliveries(args: argparse.Namespace, spark: SparkSession) -> None:
    roots = Roots(args.outbound_root, args.baseline_root)
    path = f"{args.out}/results/delivery_summary"
    days = import_deliveries(
        spark, args.deliveries, args.data, args.out, roots, args.charset
    )
    _print_row_count(
        overwrite_table(summarise_deliveries(spark, args.data, days, roots), path), path
    )


def _import_layouts(args: argparse.Namespace, spark: SparkSession) -> None:
    import_table(read_layout_files(spark, args.folder), args.data, "layout_files")


def _import_tables(args: argparse.Namespace, spark: SparkSession) -> None:
    systems = json.loads(Path(args.systems).read_text(encoding="utf-8"))
    import_from_systems(
        spark,
        System(**systems["old"]),
        System(**systems["new"]),
        args.data,
        args.tables,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand sets ``prepare``, which maps its args to a callable taking a SparkSession."""
    parser = argparse.ArgumentParser(
        prog="twinledger", description="Reconcile two settlement systems."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, prepare: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.set_defaults(prepare=prepare)
        return subparser

    _add_tree_options(
        add_command(
            "import-files",
            "Add text files to a lines table.",
            lambda args: partial(_import_files, args),
        )
    )

    trees_parser = add_command(
        "screen-trees",
        "Compare two folders by their bytes.",
        lambda args: partial(_screen_trees, args),
    )
    _add_tree_options(trees_parser)
    trees_parser.add_argument(
        "--out",
        required=True,
        help="the folder for the screening and the undecodable lines",
    )
    trees_parser.add_argument(
        "--regions",
        nargs="+",
        default=(),
        help="first folders that only the new tree has",
    )
    trees_parser.add_argument(
        "--compare",
        action="store_true",
        help="also report the differences of the unequal copies",
    )

    deliveries_parser = add_command(
        "import-deliveries",
        "Add and compare some days.",
        lambda args: partial(_import_deliveries, args),
    )
    _add_delivery_options(deliveries_parser)
    _add_charset_option(deliveries_parser)

    summary = "Replace days of the catalog, and update the live HOT results."
    _add_delivery_options(
        add_command(
            "correct-catalog", summary, lambda args: partial(_correct_catalog, args)
        )
    )

    layouts_parser = add_command(
        "import-layouts",
        "Replace the layouts.",
        lambda args: partial(_import_layouts, args),
    )
    layouts_parser.add_argument(
        "--folder", required=True, help="holds hot.xml, csi.xml and any proposals"
    )

    tables_parser = add_command(
        "import-tables",
        "Fetch the systems' new rows.",
        lambda args: partial(_import_tables, args),
    )
    tables_parser.add_argument(
        "--systems",
        required=True,
        help="a JSON file that describes the old and the new source",
    )
    tables_parser.add_argument(
        "--tables", nargs="+", choices=DATABASE_TABLES, default=DATABASE_TABLES
    )

    compare_parser = add_command(
        "compare-files", "Write the HOT or CSI difference reports.", _prepare_comparison
    )
    compare_parser.add_argument(
        "--type", required=True, type=parse_file_type, help="HOT or CSI, in any case"
    )
    _add_job_options(compare_parser, REPORTS[HOT])

    for name, job in {"import_totals": import_totals, **JOBS}.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_options(
            add_command(name.replace("_", "-"), summary, partial(_prepare_job, job)),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Invalid arguments are rejected before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        run = args.prepare(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("twinledger").setLevel(logging.INFO)
    run(build_session())
