"""Ingest, store, audit and analyse a wiki change feed. Flags are checked before Spark starts."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from changeloom.catalogue import all_queries
from changeloom.cli.commands import ANALYSES, JOBS
from changeloom.cli.parameters import get_cli_parameters
from changeloom.lifecycle import job
from changeloom.session import get_or_create_session
from changeloom.sources.database import Database
from changeloom.sources.tables import CatalogTable


def _summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _call_with_args(function: Callable[..., Any], given: Namespace) -> Any:
    spark = get_or_create_session(f"changeloom {given.command}", given.web_ui)
    parameters = get_cli_parameters(function)
    return function(
        **{name: param.value(spark, given) for name, param in parameters.items()}
    )


def _get_target_table(database: Database, target_table: str) -> CatalogTable:
    return database.table(target_table)


@job
def run_analysis(given: Namespace) -> None:
    """Run an audit, report or model and overwrite the target table with the result."""
    tables = [
        name.lower() for flag, name in vars(given).items() if flag.endswith("_table")
    ]
    if tables.count(given.target_table.lower()) > 1:
        raise ValueError("The result would replace a table that it is built from.")
    _call_with_args(_get_target_table, given).replace(
        _call_with_args(ANALYSES[given.analysis], given)
    )


def run_query(given: Namespace) -> None:
    """Run a query against a dataset directory and write the result or show its first rows."""
    spark = get_or_create_session(f"changeloom {given.name}", given.web_ui)
    result = all_queries()[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=60)


def list_queries(_: Namespace) -> None:
    """List the queries that can run against a dataset directory."""
    for name, query in all_queries().items():
        print(f"{name:28}{_summary(query)}")


def list_superseded(database: Database, table: str) -> None:
    """List the directories that a Parquet table no longer uses."""
    for directory in database.file_table(table).superseded_folders():
        print(directory)


def _add_command(subparsers, name: str, help_source: Callable, *flag_sources: Callable):
    command_parser = subparsers.add_parser(
        name, help=_summary(help_source), description=inspect.getdoc(help_source)
    )
    flags = {
        flag: arg_spec
        for function in flag_sources
        for param in get_cli_parameters(function).values()
        for flag, arg_spec in param.flags.items()
    }
    for flag, arg_spec in flags.items():
        command_parser.add_argument(flag, **arg_spec)
    return command_parser


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``handler`` that takes the parsed arguments."""
    parser = ArgumentParser(
        prog="changeloom",
        description=__doc__,
        epilog="@FILE stands for the flags in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_fn in (JOBS | {"superseded": list_superseded}).items():
        _add_command(subparsers, name, job_fn, job_fn).set_defaults(
            handler=partial(_call_with_args, job_fn)
        )

    analyse_parser = _add_command(subparsers, "analyse", run_analysis)
    analyse_parser.set_defaults(handler=run_analysis)
    analyse_subparsers = analyse_parser.add_subparsers(
        dest="analysis", required=True, metavar="ANALYSIS"
    )
    for name, analysis in ANALYSES.items():
        _add_command(analyse_subparsers, name, analysis, analysis, _get_target_table)

    _add_command(subparsers, "queries", list_queries).set_defaults(handler=list_queries)
    query_parser = _add_command(subparsers, "query", run_query)
    query_parser.set_defaults(handler=run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="dataset folder")
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changeloom").setLevel(logging.INFO)
    args.handler(args)
