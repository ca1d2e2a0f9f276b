"""Ad hoc inserts, updates and deletes that enforce table constraints. Each change commits atomically."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from orderloom.operators import constraints
from orderloom.operators.constraints import ConstraintError, require_no_violations
from orderloom.operators.frames import as_column, create_local_dataframe, row_counts
from orderloom.operators.joins import drop_orphans, find_orphans
from orderloom.plans.incremental import validate_and_append
from orderloom.plans.maintenance import cascade_delete
from orderloom.plans.saved_metrics import commit
from orderloom.schema import COUNT, INT, ORDERS, TABLES, TEXT, Table, struct_of
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import SOURCE_FILE_COLUMN, Warehouse

APPLIED = "applied"
CHANGE_LOG = struct_of(
    change_no=INT,
    outcome=TEXT,
    customer_rows=COUNT,
    order_rows=COUNT,
    order_item_rows=COUNT,
)


@dataclass(frozen=True)
class Insert:
    """Insert rows into one or more tables. Omitted columns get their default value, or null.

    ``check_code_lengths`` can be disabled when restoring rows from an earlier copy of the tables.
    """

    rows: Mapping[Table, DataFrame]
    check_code_lengths: bool = True

    def apply(self, warehouse: Warehouse) -> None:
        writes = [
            partial(warehouse.stage, table, _fill_missing_columns(df, table))
            for table, df in self.rows.items()
        ]
        validate_and_append(
            warehouse,
            run_concurrently(warehouse.spark, writes),
            self.check_code_lengths,
        )


@dataclass(frozen=True)
class Update:
    """Update rows matching a condition, using Column or SQL expressions evaluated against the old row.

    Only assigned columns are validated. A key referenced by child rows cannot be changed.
    """

    table: Table
    assignments: Mapping[str, Column | str]
    where: Column | str = "true"

    def apply(self, warehouse: Warehouse) -> None:
        table = self.table
        _validate_column_names(self.assignments, table)
        new_values = (
            as_column(self.assignments.get(f.name, f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in table.schema
        )
        matching = warehouse.read_with_files(table).filter(self.where)
        updates = matching.select(
            struct(*table.columns, SOURCE_FILE_COLUMN).alias("old"),
            struct(*new_values).alias("new"),
        )
        updates = materialize(updates, "update")
        require_no_violations(self._checks(warehouse, updates))

        old = updates.select("old.*")
        new = updates.select("new.*")
        order_times = (
            old.drop(SOURCE_FILE_COLUMN).unionByName(new) if table is ORDERS else None
        )
        commit(
            warehouse,
            [warehouse.amend(table, warehouse.stage(table, new), removed=old)],
            order_times,
        )

    def _checks(self, warehouse: Warehouse, updates: DataFrame) -> Iterator[DataFrame]:
        table = self.table
        assigned_columns = set(self.assignments)
        old = updates.select("old.*")
        new = updates.select("new.*")
        rules = [rule for rule in table.all_rules if rule.column in assigned_columns]
        conditions = constraints.null_conditions(table) | constraints.rule_conditions(
            table, rules
        )
        yield constraints.check_rows(new, table, conditions)
        if table.parent and assigned_columns.intersection(table.parent.key):
            yield constraints.check_foreign_key(
                new, table, warehouse.read(table.parent.name)
            )
        if assigned_columns.intersection(table.key):
            yield constraints.check_primary_key(
                new, table, find_orphans(warehouse.read(table.name), old, table.key)
            )
            rekeyed_rows = updates.filter(
                " OR ".join(f"old.{name} <> new.{name}" for name in table.key)
            ).select("old.*")
            for child in (child for child in TABLES if child.parent is table):
                referencing_rows = drop_orphans(
                    warehouse.read(child.name), rekeyed_rows, table.key
                )
                yield constraints.as_violations(
                    referencing_rows, child, lit(constraints.FOREIGN_KEY)
                )


@dataclass(frozen=True)
class Delete:
    """Delete rows matching a condition, cascading to all dependent rows."""

    table: Table
    where: Column | str

    def apply(self, warehouse: Warehouse) -> None:
        cascade_delete(warehouse, self.table, self.where)


def apply_changes(
    warehouse: Warehouse, changes: Iterable[Insert | Update | Delete]
) -> DataFrame:
    """Apply changes in order and return each one's ``outcome`` with the resulting table row counts.

    The outcome is ``applied``, or the type of constraint that rejected the change: ``not_null``, ``check``,
    ``primary_key`` or ``foreign_key``. Any other error propagates, and that change is not applied.
    """
    log, counts = [], None
    for change_no, change in enumerate(changes, 1):
        try:
            change.apply(warehouse)
            outcome = APPLIED
        except ConstraintError as error:
            outcome = error.first_kind
        if outcome == APPLIED or counts is None:
            counts = dict(row_counts(warehouse.tables()._asdict()).collect())
        log.append(
            dict(
                zip(
                    CHANGE_LOG.names,
                    (change_no, outcome, *(counts[table.name] for table in TABLES)),
                )
            )
        )
    return create_local_dataframe(warehouse.spark, log, CHANGE_LOG)


def _fill_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    _validate_column_names(df.columns, table)
    df = constraints.apply_defaults(df, table)
    provided_columns = {name: col(name) for name in df.columns}
    return df.select(
        *(
            provided_columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        )
    )


def _validate_column_names(names: Iterable[str], table: Table) -> None:
    if unknown := sorted(set(names) - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown)}")
