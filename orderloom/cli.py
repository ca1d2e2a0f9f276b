"""Command-line interface. See ``python -m orderloom --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict
from importlib import import_module
from pathlib import Path

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

import orderloom.queries
from orderloom.operators.constraints import ConstraintError
from orderloom.plans import catalog
from orderloom.plans.delivery import Delivery, load_delivery
from orderloom.plans.edits import Delete, Insert, Update
from orderloom.plans.export import export_tables, export_views
from orderloom.plans.incremental import upsert_extract
from orderloom.plans.load import load_extract, load_summary
from orderloom.plans.refresh import full_refresh
from orderloom.plans.remediation import remediate
from orderloom.reporting.document import REPORT_DATA, write_document
from orderloom.reporting.narrative import report_path, write_report
from orderloom.schema import TABLES
from orderloom.session import build_session
from orderloom.sources.dataset import Dataset
from orderloom.sources.jdbc import JdbcDatabase
from orderloom.sources.lines import FileLayout
from orderloom.sources.warehouse import Warehouse

CommandResult = DataFrame | dict[str, object] | None

_TABLES_BY_NAME = {table.name: table for table in TABLES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result.

    Returns the exit code: 1 for a failed load or rejected change, otherwise 0.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    if args.command == "query":
        result = available_queries()[args.name](spark or build_session(), args.data_dir)
    else:
        # Use the Hive metastore so that tables and views persist across commands.
        spark = spark or build_session(
            settings={"spark.sql.catalogImplementation": "hive"}
        )
        result = args.run(Warehouse(spark, args.database, args.location), args)

    if not isinstance(result, DataFrame):
        result = {"status": "ok", **(result or {})}
        print(json.dumps(result))
        return int(result["status"] != "ok")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)
    return 0


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`orderloom.queries` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        info.name
        for info in pkgutil.iter_modules(
            orderloom.queries.__path__, "orderloom.queries."
        )
    )
    functions = (
        item
        for name in modules
        for item in inspect.getmembers(import_module(name), inspect.isfunction)
    )
    return {
        name: f
        for name, f in functions
        if list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    }


def _reset(warehouse: Warehouse, _: argparse.Namespace) -> CommandResult:
    """Drop the views and leave three empty tables."""
    return catalog.reset(warehouse)


def _load_files(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Append a delivery of CSV and JSON Lines files, all of it or none."""
    layout = FileLayout(quoted_line_breaks=args.quoted_line_breaks)
    return asdict(
        load_delivery(
            warehouse, Delivery(args.customers, args.orders, args.order_items, layout)
        )
    )


def _load_extract(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Replace the tables by a cleaned raw extract and quarantine the rest."""
    load_extract(warehouse, Dataset(warehouse.spark, args.data_dir).raw, args.load_id)
    return load_summary(warehouse.tables())


def _upsert(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Merge a raw extract into the tables by key."""
    catalog.create_tables(warehouse)
    return upsert_extract(warehouse, Dataset(warehouse.spark, args.data_dir).raw)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Reset, load a raw extract, create the views and write the report data."""
    return full_refresh(warehouse, Dataset(warehouse.spark, args.data_dir).raw)


def _create_views(warehouse: Warehouse, _: argparse.Namespace) -> CommandResult:
    """Create or replace the seven views."""
    return catalog.create_views(warehouse)


def _drop_views(warehouse: Warehouse, _: argparse.Namespace) -> CommandResult:
    """Drop the seven views."""
    return catalog.drop_views(warehouse)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Write the data document and the business report from the views."""
    write_document(warehouse)
    write_report(warehouse, args.path)
    return {
        "report_path": args.path or report_path(warehouse),
        "data_folder": warehouse.folder_of(REPORT_DATA),
    }


def _export(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Append the tables to a relational database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = JdbcDatabase(args.url, properties, args.connections)
    if args.views:
        export_views(warehouse.spark, database)
    return load_summary(export_tables(warehouse.tables(), database))


def _insert(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Add the rows of a query to a table, if they keep its rules."""
    return _apply_change(
        warehouse,
        Insert(
            {_TABLES_BY_NAME[args.table]: _run_read_only_query(warehouse, args.query)}
        ),
    )


def _update(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Give new values to the rows that meet a condition, if they keep the table's rules."""
    return _apply_change(
        warehouse, Update(_TABLES_BY_NAME[args.table], dict(args.set), args.where)
    )


def _delete(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Delete the rows that meet a condition, with their orders and lines."""
    return _apply_change(warehouse, Delete(_TABLES_BY_NAME[args.table], args.where))


def _apply_change(
    warehouse: Warehouse, change: Insert | Update | Delete
) -> CommandResult:
    try:
        return change.apply(warehouse)
    except ConstraintError as error:
        return {"status": "refused", "cause": str(error)}


def _remediate(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Repair emails and statuses from a raw extract, and prices from earlier sales."""
    raw = Dataset(warehouse.spark, args.data_dir).raw
    return remediate(warehouse, raw.customers, raw.orders)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Run a Spark SQL query on the tables and views. Statements that write are refused."""
    try:
        return _run_read_only_query(warehouse, args.statement)
    except ParseException as error:
        hint = "only queries run here; the commands insert, update and delete change rows under the tables' rules"
        return {"status": "refused", "cause": f"{hint}: {error.getMessage()}"}


def _run_read_only_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run SQL wrapped in parentheses so that write statements fail to parse. SHOW and DESCRIBE run unwrapped."""
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    is_metadata_query = re.match(r"\s*(show|desc|describe)\s", statement, re.IGNORECASE)
    return warehouse.spark.sql(
        statement if is_metadata_query else f"({statement.rstrip().rstrip(';')}\n)"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=orderloom.__doc__)
    parser.add_argument(
        "--database", default="orderloom", help="catalog database of the warehouse"
    )
    parser.add_argument(
        "--location", help="folder for a database that does not exist yet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of a result to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], CommandResult]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("reset", _reset)
    load_files = add_command("load-files", _load_files)
    for flag in ("--customers", "--orders", "--order-items"):
        load_files.add_argument(flag, nargs="+", required=True, metavar="PATH")
    load_files.add_argument(
        "--quoted-line-breaks", action="store_true", help="CSV fields may span lines"
    )
    load_raw = add_command("load-extract", _load_extract)
    load_raw.add_argument("data_dir")
    load_raw.add_argument(
        "--load-id", help="give the same id again to resume a stopped load"
    )
    add_command("upsert", _upsert).add_argument("data_dir")
    add_command("refresh", _refresh).add_argument("data_dir")
    add_command("create-views", _create_views)
    add_command("drop-views", _drop_views)
    add_command("report", _report).add_argument(
        "--path", help="where to save the report"
    )
    export = add_command("export", _export)
    export.add_argument("url", help="JDBC URL")
    export.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the password",
    )
    export.add_argument("--connections", type=int, default=JdbcDatabase.connections)
    export.add_argument(
        "--views",
        action="store_true",
        help="also define the seven views; PostgreSQL only",
    )
    insert = add_command("insert", _insert)
    update = add_command("update", _update)
    delete = add_command("delete", _delete)
    for dml_parser in (insert, update, delete):
        dml_parser.add_argument("table", choices=list(_TABLES_BY_NAME))
    insert.add_argument("query", help="SQL whose columns are named like the table's")
    update.add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "EXPRESSION"),
    )
    for dml_parser in (update, delete):
        dml_parser.add_argument("--where", required=True, metavar="CONDITION")
    add_command("remediate", _remediate).add_argument("data_dir")
    add_command("sql", _sql).add_argument("statement")
    query = subparsers.add_parser(
        "query", help="Run any query of orderloom.queries on a data folder."
    )
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    return parser
