"""Load, enrich, model and analyse customer reviews of bank branches."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from reviewlens.execution import materialize
from reviewlens.jobs import JOBS
from reviewlens.operators import quality
from reviewlens.plans import importing, stored
from reviewlens.plans.audits import quality_report
from reviewlens.schemas import INPUT_SCHEMAS
from reviewlens.session import build_session
from reviewlens.sources.csv_records import SCHEMA_BY_LAYOUT
from reviewlens.sources.database import Database
from reviewlens.sources.warehouse import Warehouse

EXIT_OK = 0
EXIT_FAILED_TESTS = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewlens").setLevel(logging.INFO)
    return args.command(args) or EXIT_OK


def _list(_: argparse.Namespace) -> None:
    """Name every job and say what it does."""
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Explain one job and its result."""
    print(inspect.getdoc(JOBS[args.job]))


def _run(args: argparse.Namespace) -> int:
    """Run a job, store its result where asked, and show the first rows."""
    spark, job = build_session(), JOBS[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "out_dir": args.output,
        "database": args.database,
        "connection": args.connection,
        "fit_dir": args.fit,
        "as_of": args.as_of,
    }
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }
    if args.output and "out_dir" not in job_params:
        warehouse = Warehouse(spark, args.output, args.database)
        result_df = job(spark, stored.latest(warehouse, args.input), **job_kwargs)
        result_df = warehouse.replace(args.job, result_df)
    else:
        result_df = job(spark, args.input, **job_kwargs)
        if args.connection or job is quality_report:
            result_df = materialize(result_df)
    if args.connection and "connection" not in job_params:
        args.connection.reload(args.job, result_df)
    result_df.show(args.rows, truncate=40)
    checks_failed = job is quality_report and not quality.all_passed(result_df)
    return EXIT_FAILED_TESTS if checks_failed else EXIT_OK


def _locate(args: argparse.Namespace) -> None:
    """Print the folders that hold a written table's current rows."""
    table = Warehouse(build_session(), args.output).table(args.table)
    for path in table.obsolete_files() if args.obsolete else table.folders():
        print(path)


def _import(args: argparse.Namespace) -> None:
    """Make an input table from a database table, from CSV files, or from JSON history files."""
    spark = build_session()
    if args.connection:
        importing.import_database_table(
            spark, args.input, args.table, args.connection, args.source
        )
    elif args.table == "history_files":
        importing.import_history_files(spark, args.input, args.source)
    else:
        importing.import_csv_table(spark, args.input, args.table, args.source)


def _land(args: argparse.Namespace) -> None:
    """Add unchecked directory, rating or review CSV files to the input table csv_records."""
    importing.land_csv_files(build_session(), args.input, args.layout, args.source)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for command in (_list, _describe, _run, _locate, _import, _land):
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        commands[name] = subparsers.add_parser(name, help=summary, description=summary)
        commands[name].set_defaults(command=command)

    for name in ("describe", "run"):
        commands[name].add_argument(
            "job", choices=JOBS, metavar="JOB", help="a name from 'list'"
        )

    run_parser = commands["run"]
    run_parser.add_argument(
        "--output", help="folder of written tables, which later jobs build on"
    )
    run_parser.add_argument(
        "--database", help="catalog database in which tables are published"
    )
    run_parser.add_argument(
        "--fit", help="folder of a topic fit to reuse; it is made if absent"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="last day of a recent period"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )

    locate_parser = commands["locate"]
    locate_parser.add_argument("table")
    locate_parser.add_argument(
        "--output", required=True, help="the folder that the job wrote to"
    )
    locate_parser.add_argument(
        "--obsolete", action="store_true", help="print superseded files instead"
    )

    commands["import"].add_argument("table", choices=INPUT_SCHEMAS)
    commands["import"].add_argument(
        "source", help="a path, or a table if --connection is given"
    )
    commands["land"].add_argument("layout", choices=SCHEMA_BY_LAYOUT)
    commands["land"].add_argument("source", help="a CSV file or a folder of them")
    for name in ("run", "import", "land"):
        commands[name].add_argument(
            "--input", required=True, help="folder of the input tables"
        )
    for name in ("run", "import"):
        commands[name].add_argument(
            "--connection",
            type=Database.from_file,
            help="JSON file with a JDBC url and properties",
        )
    return parser
