"""Validate raw feeds against table constraints before cleaning or loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from orderloom.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from orderloom.operators.constraints import rule_conditions
from orderloom.operators.frames import (
    all_not_null,
    explode_matching_conditions,
    union_all,
)
from orderloom.operators.joins import lookup
from orderloom.operators.spread import aggregate_by_key
from orderloom.plans.cleaning import nullify_missing_markers
from orderloom.schema import ID, POSITION, TABLES, Frames, Table
from orderloom.sources.scratch import materialize_summary


def normalise_missing_values(raw: Frames) -> Frames:
    """Replace missing-value markers with null in the two CSV feeds. The JSON feed does not use such markers."""
    return Frames(
        nullify_missing_markers(raw.customers),
        raw.orders,
        nullify_missing_markers(raw.order_items),
    )


def missing_required_values(raw: Frames) -> DataFrame:
    """Return one row for each null value in a required column."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        violations = explode_matching_conditions(
            df, {name: col(name).isNull() for name in table.required}, "column_name"
        )
        return violations.select(
            _table_name_column(table),
            "column_name",
            _column_or_null(df, POSITION),
            *_key_columns(df, table),
        )

    return union_all(map(check_table, TABLES, normalise_missing_values(raw)))


def value_rule_violations(raw: Frames) -> DataFrame:
    """Return one row per record and violated value or code length rule, with the raw value."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        raw_values = [
            when(col("rule") == rule.name, col(rule.column)) for rule in table.all_rules
        ]
        violations = explode_matching_conditions(df, rule_conditions(table), "rule")
        return violations.select(
            _table_name_column(table),
            "rule",
            POSITION,
            coalesce(*raw_values).alias("raw_value"),
        )

    return union_all(
        check_table(table, df)
        for table, df in zip(TABLES, normalise_missing_values(raw))
        if table.all_rules
    )


def repeated_keys(raw: Frames, stored: Frames) -> DataFrame:
    """Find duplicate keys across each feed and its stored table, with incoming and stored row counts."""

    def check_table(
        table: Table, incoming: DataFrame, existing: DataFrame
    ) -> DataFrame:
        counts = _count_rows_per_key(
            table.key, incoming_rows=incoming, stored_rows=existing
        )
        duplicates = counts.filter(col("incoming_rows") + col("stored_rows") > 1)
        return duplicates.select(
            _table_name_column(table),
            *_key_columns(counts, table),
            "incoming_rows",
            "stored_rows",
        )

    return union_all(map(check_table, TABLES, raw, stored))


def missing_parents(raw: Frames, stored: Frames) -> DataFrame:
    """Find referenced customer and order ids that exist in neither the feeds nor the stored tables."""

    def check_table(table: Table) -> DataFrame:
        child_idx, parent_idx, (foreign_key,) = (
            TABLES.index(table),
            TABLES.index(table.parent),
            table.parent.key,
        )
        parent_keys = (
            raw[parent_idx]
            .select(foreign_key)
            .unionByName(stored[parent_idx].select(foreign_key))
        )
        counts = _count_rows_per_key(
            [foreign_key],
            incoming_rows=raw[child_idx],
            stored_rows=stored[child_idx],
            parent_rows=parent_keys,
        )
        missing = counts.filter(col("parent_rows") == 0)
        return missing.select(
            _table_name_column(table),
            col(foreign_key).alias("missing_id"),
            "incoming_rows",
            "stored_rows",
        )

    return union_all(check_table(table) for table in TABLES if table.parent)


def find_missing_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Find order ids referenced by ``order_items`` but missing from ``orders``, with their ``item_rows`` counts.

    Ids from both feeds are packed into 64-bit bitmap words before the shuffle. Ids are nearly sequential,
    so this uses a few bits per order, like a Bloom filter but with exact results. Lines are then
    counted only for words that contain a missing id.
    """
    word_index = bitmap_word_index("order_id")
    bit_mask = bitmap_bit_mask("order_id")
    referenced_ids = order_items.filter(col("order_id").isNotNull()).select(
        "order_id", word_index
    )
    id_bits = referenced_ids.select(
        "word", bit_mask.alias("named"), lit(0).alias("sent")
    ).union(orders.select(word_index, lit(0), bit_mask))
    bitmap = id_bits.groupBy("word").agg(
        bit_or("named").bitwiseAND(bitwise_not(bit_or("sent"))).alias("missing")
    )
    missing_bitmap = materialize_summary(
        bitmap.filter(col("missing") != 0), "missing-orders"
    )
    unmatched = lookup(referenced_ids, missing_bitmap, "word").filter(
        col("missing").bitwiseAND(bit_mask) != 0
    )
    return unmatched.groupBy("order_id").agg(count("*").alias("item_rows"))


def _count_rows_per_key(key: Sequence[str], **frames: DataFrame) -> DataFrame:
    """Count rows per non-null key in each named DataFrame, using a single aggregation with bounded task size."""
    tagged = union_all(
        df.select(*key, lit(source_idx).alias("side"))
        for source_idx, df in enumerate(frames.values())
    )
    counts = (
        count_if(col("side") == source_idx).alias(name)
        for source_idx, name in enumerate(frames)
    )
    return aggregate_by_key(tagged.filter(all_not_null(key)), key, *counts)


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _key_columns(df: DataFrame, table: Table) -> list[Column]:
    return [col(table.key[0]).alias("key_id"), _column_or_null(df, "line_no")]


def _column_or_null(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else lit(None).cast(ID).alias(name)
