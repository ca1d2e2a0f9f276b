"""Normalise, validate and deduplicate raw feed records for loading into the warehouse.

Records pass through three stages. *Raw* records are as read from the source. *Normalised* records
follow the table's types and conventions, with none dropped. *Clean* records have unique keys and no
orphans. The ``clean_*_with_rejects`` functions also return the rejected raw records with their reasons.

Step order affects the result. Malformed emails become null before deduplication, so all customers
without a valid email are treated as duplicates of each other. Orders of a dropped duplicate are
discarded, not reassigned to the retained customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, struct, when

from orderloom.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from orderloom.functions.money import parse_money, repair_sign
from orderloom.functions.text import (
    clean_email,
    coerce_enum,
    pad_code_or_null,
    missing_to_null,
    pad_code,
)
from orderloom.functions.times import parse_utc, parse_utc_date
from orderloom.operators.constraints import apply_defaults
from orderloom.operators.dedup import keep_first, keep_last, deduplicate_non_conflicting
from orderloom.operators.frames import (
    all_not_null,
    with_pushdown_barrier,
    first_matching_label,
    union_all,
)
from orderloom.operators.joins import drop_orphans, flag_present, lookup, find_orphans
from orderloom.operators.spread import SaltingPlan
from orderloom.schema import (
    CUSTOMERS,
    DAY,
    INSTANT,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    POSITION,
    TEXT,
    Table,
)
from orderloom.sources.scratch import materialize, materialize_summary

_PARSERS = {DAY: parse_utc_date, INSTANT: parse_utc, MONEY: parse_money}
_INCOMPLETE_LINE_REASON = "incomplete line"


class CleaningResult(NamedTuple):
    """A feed's clean rows and its rejected raw records, each with a ``reason``. Copies of a clean order item are not rejects."""

    clean: DataFrame
    rejected: DataFrame


def nullify_missing_markers(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in the string columns of a CSV feed."""
    return raw.withColumns(
        {
            f.name: missing_to_null(f"`{f.name}`")
            for f in raw.schema
            if f.dataType == TEXT
        }
    )


def conform_to_schema(records: DataFrame, table: Table) -> DataFrame:
    """Apply the table's types, defaults and code padding to feed records. Unparseable values become null."""
    parsed = {
        f.name: _PARSERS[f.dataType](col(f.name))
        for f in table.schema
        if f.dataType in _PARSERS
    }
    padded = {
        name: pad_code(col(name), width) for name, width in table.code_widths.items()
    }
    typed = apply_defaults(records, table).withColumns(parsed | padded)
    filter_columns = [name for name in parsed if name in table.required]
    return with_pushdown_barrier(typed, *filter_columns) if filter_columns else typed


def normalise_customers(records: DataFrame) -> DataFrame:
    """Conform customers to the schema, lowercase valid emails and set invalid ones to null."""
    return conform_to_schema(records, CUSTOMERS).withColumn(
        "email", clean_email(col("email"))
    )


def normalise_orders(records: DataFrame) -> DataFrame:
    """Conform orders to the schema and map unrecognised statuses to ``unknown``."""
    return conform_to_schema(records, ORDERS).withColumn(
        "status", coerce_enum(col("status"))
    )


def normalise_order_items(records: DataFrame) -> DataFrame:
    """Conform order items to the schema and take the absolute value of prices. Quantities keep their sign."""
    return conform_to_schema(records, ORDER_ITEMS).withColumn(
        "unit_price", repair_sign(col("unit_price"))
    )


def nullify_overlong_codes(df: DataFrame, table: Table) -> DataFrame:
    """Set codes that exceed their column width to null instead of rejecting the row."""
    return df.withColumns(
        {
            name: pad_code_or_null(col(name), width)
            for name, width in table.code_widths.items()
        }
    )


def deduplicate_by_email(
    raw_customers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``src_pos``, ``email`` and ``columns`` of the first record per normalised email, regardless of ID."""
    normalised = normalise_customers(nullify_missing_markers(raw_customers))
    return keep_first(
        normalised.select(*dict.fromkeys([POSITION, *columns, "email"])), ["email"]
    )


def clean_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Return the IDs that :func:`clean_customers` would keep, without the cost of shuffling the other columns."""
    deduplicated = deduplicate_by_email(raw_customers, CUSTOMERS.key).filter(
        all_not_null(CUSTOMERS.key)
    )
    return deduplicated.select(*CUSTOMERS.key).distinct()


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the first record per email and then the last per ID. Preserves ``src_pos``."""
    deduplicated = deduplicate_by_email(raw, CUSTOMERS.columns).filter(
        all_not_null(CUSTOMERS.key)
    )
    return nullify_overlong_codes(keep_last(deduplicated, CUSTOMERS.key), CUSTOMERS)


def usable_orders(raw: DataFrame) -> DataFrame:
    """Return normalised orders that have an order ID, customer ID, timestamp and amount. Supports streaming input."""
    return nullify_overlong_codes(normalise_orders(raw), ORDERS).filter(
        all_not_null(ORDERS.required)
    )


def validate_orders(raw: DataFrame) -> DataFrame:
    """Normalise all orders, adding the raw record in ``as_sent`` and the first rejection ``reason``, if any."""
    reason = first_matching_label(
        {
            **_order_rejection_conditions(),
            "missing customer_id": col("customer_id").isNull(),
        }
    )
    return nullify_overlong_codes(
        normalise_orders(raw.select("*", _raw_record_struct(raw))), ORDERS
    ).withColumn("reason", reason)


def unusable_orders(raw: DataFrame) -> DataFrame:
    """Return the raw records that :func:`usable_orders` filters out, with the first applicable ``reason``."""
    return _select_rejects(
        validate_orders(raw).filter(col("reason").isNotNull()), col("reason")
    )


def _order_rejection_conditions() -> dict[str, Column]:
    return {
        "missing order_id": col("order_id").isNull(),
        "bad order_ts": col("order_ts").isNull(),
        "bad total_amount": col("total_amount").isNull(),
    }


def clean_order_ids(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the IDs that :func:`clean_orders` would keep, without the cost of shuffling the other columns."""
    return (
        drop_orphans(usable_orders(raw_orders), customers, "customer_id")
        .select(*ORDERS.key)
        .distinct()
    )


def clean_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop invalid and orphaned orders, then keep the last record per order. Preserves ``src_pos``."""
    return keep_last(
        drop_orphans(usable_orders(raw), customers, "customer_id"), ORDERS.key
    )


def usable_order_items(raw: DataFrame) -> DataFrame:
    """Return normalised order items that have all required values. Supports streaming input."""
    return normalise_order_items(nullify_missing_markers(raw)).filter(
        all_not_null(ORDER_ITEMS.required)
    )


def validate_order_items(raw: DataFrame) -> DataFrame:
    """Normalise all order items, adding the raw record in ``as_sent`` and a rejection ``reason``, if any."""
    items = normalise_order_items(
        nullify_missing_markers(raw.select("*", _raw_record_struct(raw)))
    )
    return items.withColumn(
        "reason", when(~all_not_null(ORDER_ITEMS.required), _INCOMPLETE_LINE_REASON)
    )


def unusable_order_items(raw: DataFrame) -> DataFrame:
    """Return the raw records that :func:`usable_order_items` filters out, with a ``reason``."""
    return _incomplete_line_rejects(validate_order_items(raw))


def clean_order_items(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the valid, deduplicated items of the given orders.

    The feed has no arrival order to use as a tiebreaker, so conflicting records with the same key
    are all dropped.

    Only the item keys are joined to the orders. Full rows are therefore shuffled once, by their
    key, and are already partitioned for a later join on it.
    """
    item_keys = raw.select(*ORDER_ITEMS.key).filter(all_not_null(ORDER_ITEMS.key))
    deduplicated = SaltingPlan.of(item_keys).run(
        lambda df: deduplicate_non_conflicting(df, ORDER_ITEMS.key),
        usable_order_items(raw),
    )
    return find_orphans(
        deduplicated, find_orphans(item_keys, orders, "order_id"), ORDER_ITEMS.key
    )


def clean_customers_with_rejects(raw: DataFrame) -> CleaningResult:
    """Return the result of :func:`clean_customers` together with the rejected records."""
    first_per_email = materialize(
        deduplicate_by_email(raw, CUSTOMERS.columns), "customers"
    )
    valid = first_per_email.filter(all_not_null(CUSTOMERS.key))
    latest_positions = valid.groupBy(*CUSTOMERS.key).agg(
        F.max(POSITION).alias(POSITION)
    )
    reason = first_matching_label(
        {
            "duplicate email": ~col("first_of_email"),
            "missing customer_id": col("customer_id").isNull(),
            "superseded": lit(True),
        }
    )
    rejected = find_orphans(raw, latest_positions, POSITION)
    rejected = flag_present(
        rejected, first_per_email, POSITION, "first_of_email"
    ).select("*", _raw_record_struct(raw))
    return CleaningResult(
        nullify_overlong_codes(keep_last(valid, CUSTOMERS.key), CUSTOMERS),
        _select_rejects(rejected, reason),
    )


def clean_orders_with_rejects(
    raw: DataFrame, raw_customers: DataFrame, customers: DataFrame
) -> CleaningResult:
    """Return the result of :func:`clean_orders` and the rejects with their first applicable reason. Parses the feed once."""
    raw_customer_ids = raw_customers.select("customer_id", lit(False).alias("kept"))
    customer_flags = raw_customer_ids.unionByName(
        customers.select("customer_id", lit(True).alias("kept"))
    )
    customer_flags = materialize_summary(
        customer_flags.groupBy("customer_id").agg(F.max("kept").alias("kept")),
        "customers",
    )
    reject_rules = {
        **_order_rejection_conditions(),
        "unknown customer": col("kept").isNull(),
        "duplicate customer": ~col("kept"),
    }
    records = normalise_orders(
        lookup(raw, customer_flags, "customer_id", "left").select(
            "*", _raw_record_struct(raw)
        )
    )
    records = materialize(
        nullify_overlong_codes(records, ORDERS).withColumn(
            "reason", first_matching_label(reject_rules)
        ),
        "orders",
    )

    valid = records.filter(col("reason").isNull())
    versions = valid.groupBy(*ORDERS.key).agg(
        F.max(POSITION).alias("latest"), count("*").alias("versions")
    )
    duplicate_keys = materialize_summary(
        versions.filter(col("versions") > 1).drop("versions"), "resent"
    )
    versioned = lookup(valid, duplicate_keys, ORDERS.key, "left")
    is_superseded = col(POSITION) < col("latest")
    rejected = [
        _select_rejects(records.filter(col("reason").isNotNull()), col("reason")),
        _select_rejects(versioned.filter(is_superseded), lit("superseded")),
    ]
    return CleaningResult(
        versioned.filter(~is_superseded.eqNullSafe(True)).select(*raw.columns),
        union_all(rejected),
    )


def clean_order_items_with_rejects(raw: DataFrame, orders: DataFrame) -> CleaningResult:
    """Return the result of :func:`clean_order_items` and the rejects. ``orders`` must have unique IDs.

    The feed is parsed once. A bitmap of each order's line numbers, which need no parsing, identifies
    orders that are unknown or have duplicate line numbers. Only the potential duplicates are checked
    for conflicts; all other items are routed directly to the clean or rejected output.
    """
    grouped = raw.filter(all_not_null(ORDER_ITEMS.key)).groupBy(
        "order_id", bitmap_word_index("line_no")
    )
    bitmap_words = grouped.agg(
        (count("*") > bit_count(bit_or(bitmap_bit_mask("line_no")))).alias("repeats")
    )
    bitmap_words = bitmap_words.join(
        orders.select("order_id", lit(True).alias("known")), "order_id", "left"
    )
    issue = first_matching_label(
        {"unknown order": col("known").isNull(), "conflicting line": col("repeats")}
    )
    flagged_words = materialize_summary(
        bitmap_words.select("order_id", "word", issue.alias("doubt")).dropna(), "doubts"
    )

    items = lookup(
        raw.select("*", bitmap_word_index("line_no")),
        flagged_words,
        ["order_id", "word"],
        "left",
    ).drop("word")
    items = materialize(
        normalise_order_items(
            nullify_missing_markers(items.select("*", _raw_record_struct(raw)))
        ),
        "lines",
    )
    complete = items.filter(all_not_null(ORDER_ITEMS.required))
    issue = col("doubt")
    potential_duplicates = complete.filter(issue == "conflicting line")
    deduplicated = deduplicate_non_conflicting(
        potential_duplicates.select(*ORDER_ITEMS.columns), ORDER_ITEMS.key
    )
    rejected = [
        _incomplete_line_rejects(items),
        _select_rejects(complete.filter(issue == "unknown order"), issue),
        _select_rejects(
            find_orphans(potential_duplicates, deduplicated, ORDER_ITEMS.key), issue
        ),
    ]
    unflagged = complete.filter(issue.isNull()).select(*ORDER_ITEMS.columns)
    return CleaningResult(unflagged.unionByName(deduplicated), union_all(rejected))


def _raw_record_struct(raw: DataFrame) -> Column:
    return struct(*raw.columns).alias("as_sent")


def _select_rejects(records: DataFrame, reason: Column) -> DataFrame:
    return records.select("as_sent.*", reason.alias("reason"))


def _incomplete_line_rejects(items: DataFrame) -> DataFrame:
    return _select_rejects(
        items.filter(~all_not_null(ORDER_ITEMS.required)), lit(_INCOMPLETE_LINE_REASON)
    )
