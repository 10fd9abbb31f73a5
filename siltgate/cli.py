"""The command line: run a TOML workflow, list or compact its tables, report on its runs."""

import argparse
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from siltgate.plans.monitoring import REPORTS, store_reports
from siltgate.session import build_session
from siltgate.sources.store import Store
from siltgate.streaming.audit import audit_table
from siltgate.streaming.definitions import load_workflow
from siltgate.streaming.steps import TableCheck
from siltgate.streaming.verdicts import RuleViolation
from siltgate.streaming.workflow import Workflow

EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 3 if a quality rule rejects an update, so schedulers can skip retries."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siltgate").setLevel(logging.INFO)
    try:
        options.command(
            Store(build_session(), options.storage, options.database), options
        )
    except RuleViolation as violation:
        print(f"refused: {violation}", file=sys.stderr)
        return EXIT_REFUSED
    return 0


def _run(store: Store, options: argparse.Namespace) -> None:
    _load_workflow_from_options(options).run(
        store, only=options.only, full_refresh=options.full_refresh
    )


def _list_tables(store: Store, options: argparse.Namespace) -> None:
    workflow = _load_workflow_from_options(options)
    table_names = [
        step.name for step in workflow.steps if not isinstance(step, TableCheck)
    ]
    workflow.declare(store).inventory(table_names).show(
        len(table_names), truncate=False
    )


def _compact(store: Store, options: argparse.Namespace) -> None:
    for obsolete_dir in _load_workflow_from_options(options).compact(store):
        print(obsolete_dir)


def _report(store: Store, options: argparse.Namespace) -> None:
    spark = store.spark
    report_store = (
        Store(spark, options.into) if options.into else Store.scratch(spark, "reports")
    )
    events = audit_table(store).read()
    store_reports(
        report_store, events, table=options.table, workflow_id=options.workflow
    )
    for name, report in REPORTS.items():
        print(f"{name}: {report.comment}")
        report_store.table(name).show(truncate=False)


def _load_workflow_from_options(options: argparse.Namespace) -> Workflow:
    parameters = {name: _parse_toml_value(value) for name, value in options.parameter}
    return load_workflow(options.definition.read_text(), dict(options.path), parameters)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_toml_value(value: str) -> Any:
    """Parse a TOML value such as a number, date or boolean, falling back to the raw string."""
    try:
        return tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return value


def _parser() -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--storage", required=True, help="folder of the workflow's tables"
    )
    storage_parser.add_argument(
        "--database", help="catalog database that names the tables"
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    workflow_parser = argparse.ArgumentParser(add_help=False, parents=[storage_parser])
    workflow_parser.add_argument(
        "definition", type=Path, help="TOML file that defines the workflow"
    )
    workflow_parser.add_argument(
        "--path",
        **assignment_kwargs,
        help="landing folder of some of the workflow's files",
    )
    workflow_parser.add_argument(
        "--parameter", **assignment_kwargs, help="value of a :NAME marker in the SQL"
    )
    table_kwargs = {"nargs": "+", "metavar": "TABLE"}

    parser = argparse.ArgumentParser(prog="siltgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[workflow_parser], help="take in what is new"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("--only", **table_kwargs, help="refresh just these")
    run_parser.add_argument(
        "--full-refresh",
        **table_kwargs,
        default=[],
        help="rebuild these and dependents",
    )

    tables_parser = subparsers.add_parser(
        "tables", parents=[workflow_parser], help="list the workflow's tables"
    )
    tables_parser.set_defaults(command=_list_tables)

    compact_help = (
        "fold batches into merged tables, and list the folders that are no longer read"
    )
    subparsers.add_parser(
        "compact", parents=[workflow_parser], help=compact_help
    ).set_defaults(command=_compact)

    report_parser = subparsers.add_parser(
        "report", parents=[storage_parser], help="report on the audit table"
    )
    report_parser.set_defaults(command=_report)
    scope_group = report_parser.add_mutually_exclusive_group(required=True)
    scope_group.add_argument("--workflow", help="report on this workflow")
    scope_group.add_argument(
        "--table", help="report on the workflows that produce this table"
    )
    report_parser.add_argument("--into", help="folder in which to keep the reports")
    return parser
