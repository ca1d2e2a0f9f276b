"""Queries that validate the integrity constraints of a :class:`~orderloom.schema.Table`.

Every check returns ``(table_name, rule, row_key)``, with the offending row's key as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    lit,
    struct,
    to_json,
)

from orderloom.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from orderloom.operators.frames import (
    all_not_null,
    any_of,
    explode_matching_conditions,
    union_all,
)
from orderloom.operators.spread import aggregate_by_key, spread_join
from orderloom.schema import Rule, Table

# Constraint types, in the order a database checks them.
NOT_NULL, CHECK, PRIMARY_KEY, FOREIGN_KEY = KINDS = (
    "not_null",
    "check",
    "primary_key",
    "foreign_key",
)


class ConstraintError(ValueError):
    """Raised when rows violate table constraints. The message lists each rule with a count and an example key."""

    def __init__(self, message: str, rules: Iterable[str] = ()):
        super().__init__(message)
        self.rules = tuple(rules)

    @property
    def first_kind(self) -> str:
        """The first violated constraint type, in :data:`KINDS` order."""
        return min(
            (next(filter(rule.endswith, KINDS), CHECK) for rule in self.rules),
            key=KINDS.index,
        )


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default value. Nulls in existing columns are not filled."""
    return df.withColumns(
        {
            name: expr(value)
            for name, value in table.defaults.items()
            if name not in df.columns
        }
    )


def null_conditions(table: Table) -> dict[str, Column]:
    """Return a NOT NULL violation condition for each required column."""
    return {f"{name}_{NOT_NULL}": col(name).isNull() for name in table.required}


def rule_conditions(
    table: Table, rules: Iterable[Rule] | None = None
) -> dict[str, Column]:
    """Return a violation condition for each rule. Defaults to all of the table's value and code length rules."""
    return {
        rule.name: ~expr(rule.predicate)
        for rule in (table.all_rules if rules is None else rules)
    }


def check_rows(
    df: DataFrame, table: Table, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Find row-level violations. Checks NOT NULL, value and code length rules by default."""
    if conditions is None:
        conditions = null_conditions(table) | rule_conditions(table)
    return as_violations(
        explode_matching_conditions(df, conditions, "rule"), table, col("rule")
    )


def check_primary_key(
    df: DataFrame, table: Table, existing: DataFrame | None = None
) -> DataFrame:
    """Find duplicate primary keys in the union of ``df`` and ``existing``."""
    keys = union_all(
        frame.select(*table.key) for frame in (df, existing) if frame is not None
    )
    counts = aggregate_by_key(
        keys.filter(all_not_null(table.key)), table.key, F.count("*").alias("count")
    )
    return as_violations(counts.filter(col("count") > 1), table, lit(PRIMARY_KEY))


def check_foreign_key(df: DataFrame, table: Table, parents: DataFrame) -> DataFrame:
    """Find rows whose foreign key has no match in ``parents``. Null foreign keys are ignored."""
    foreign_key = table.parent.key
    orphaned = spread_join(
        df.filter(all_not_null(foreign_key)),
        parents.select(*foreign_key),
        foreign_key,
        "left_anti",
    )
    return as_violations(orphaned, table, lit(FOREIGN_KEY))


def find_violations(
    df: DataFrame,
    table: Table,
    parents: DataFrame | None = None,
    existing: DataFrame | None = None,
    rules: Iterable[Rule] | None = None,
) -> DataFrame:
    """Find all constraint violations in ``df``, given the parent table's rows and the rows already loaded."""
    conditions = null_conditions(table) | rule_conditions(table, rules)
    checks = [check_rows(df, table, conditions), check_primary_key(df, table, existing)]
    if table.parent is not None:
        checks.append(check_foreign_key(df, table, parents))
    return union_all(checks)


def require_no_violations(checks: Iterable[DataFrame]) -> None:
    """Run the checks as one job and raise :class:`ConstraintError` if there are any violations."""
    summary = (
        union_all(checks)
        .groupBy("table_name", "rule")
        .agg(F.count("*"), F.min("row_key"))
        .collect()
    )
    if summary:
        messages = (
            f"{table}: {rule} ({count}, such as {key})"
            for table, rule, count, key in sorted(summary)
        )
        raise ConstraintError("; ".join(messages), (row.rule for row in summary))


def validate_constraints(
    df: DataFrame, table: Table, parents: DataFrame | None = None
) -> None:
    """Run a cheap aggregate pre-check and, if it fails, raise with the results of :func:`find_violations`.

    Keys are packed into 64-bit bitmap words before the shuffle; fewer set bits than rows indicates duplicates.
    An order's lines are therefore shuffled as a single row, which is also used for the foreign key lookup.
    """
    *key_prefix, last_key = table.key
    is_invalid = any_of((null_conditions(table) | rule_conditions(table)).values())
    has_violations = (F.count("*") > bit_count(bit_or(bitmap_bit_mask(last_key)))) | (
        count_if(is_invalid) > 0
    )
    summary = df.groupBy(*key_prefix, bitmap_word_index(last_key)).agg(
        has_violations.alias("faulty")
    )
    if table.parent is not None:
        foreign_key = list(table.parent.key)
        parent_keys = parents.select(*foreign_key, lit(True).alias("present"))
        if foreign_key == key_prefix:
            summary = summary.join(parent_keys, foreign_key, "left").withColumn(
                "faulty", expr("faulty OR present IS NULL")
            )
        else:
            orphaned_keys = (
                df.select(*foreign_key)
                .distinct()
                .join(parent_keys, foreign_key, "left_anti")
            )
            summary = summary.select("faulty").union(orphaned_keys.select(lit(True)))
    if summary.filter("faulty").count():
        require_no_violations([find_violations(df, table, parents)])


def as_violations(df: DataFrame, table: Table, rule: Column) -> DataFrame:
    """Format each row of ``df`` as a violation record for ``rule``."""
    row_key = to_json(struct(*table.key), {"ignoreNullFields": "false"})
    return df.select(
        lit(table.name).alias("table_name"),
        rule.alias("rule"),
        row_key.alias("row_key"),
    )
