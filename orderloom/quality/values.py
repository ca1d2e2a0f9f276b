"""Value-level data quality checks for raw feeds, including the effects of cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    lower,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from orderloom.functions.money import money_parse_status, parse_money
from orderloom.functions.text import (
    clean_email,
    coerce_enum,
    exceeds_width,
    pad_code_or_null,
    missing_to_null,
)
from orderloom.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    parse_utc,
    utc_day,
    micros_to_seconds,
)
from orderloom.operators.frames import with_pushdown_barrier, union_all
from orderloom.operators.running import last_before, max_before, with_running_aggregates
from orderloom.plans.cleaning import usable_orders
from orderloom.quality.feeds import normalise_missing_values
from orderloom.schema import (
    CUSTOMERS,
    ID,
    KNOWN_STATUSES,
    ORDER_ITEMS,
    ORDERS,
    POSITION,
    TABLES,
    TEXT,
    UNKNOWN_STATUS,
    Frames,
    Table,
)
from orderloom.sources.scratch import materialize


def audit_times(records: DataFrame, column: str) -> DataFrame:
    """Return each record's parsed timestamp, UTC date and parse outcome (ok, missing or unreadable)."""
    parsed = records.withColumn("instant", parse_utc(col(column)))
    outcome = (
        when(col(column).isNull(), "missing")
        .when(col("instant").isNull(), "unreadable")
        .otherwise("ok")
    )
    return parsed.select(
        lit(column).alias("column_name"),
        POSITION,
        "instant",
        utc_day("instant").alias("utc_day"),
        outcome.alias("outcome"),
    )


def audit_money(
    records: DataFrame, column: str, missing_markers: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed amount, parse outcome and row count for each distinct raw value of a money column."""
    text = missing_to_null("raw_value", missing_markers)
    value_counts = records.groupBy(col(column).alias("raw_value")).agg(
        count("*").alias("row_count")
    )
    return value_counts.withColumn("amount", parse_money(text)).select(
        lit(column).alias("column_name"),
        "raw_value",
        "amount",
        money_parse_status(text, col("amount")).alias("outcome"),
        "row_count",
    )


def cleaning_repairs(raw: Frames) -> DataFrame:
    """Count the records each cleaning rule would silently change, before filtering. Includes zero counts."""
    email = col("email")
    price = parse_money(col("unit_price"))
    repairs_by_table = {
        CUSTOMERS: {
            ("email", "lower-cased"): clean_email(email) != email,
            ("email", "set to null"): email.isNotNull() & clean_email(email).isNull(),
            ("signup_date", "set to null"): col("signup_date").isNotNull()
            & parse_utc(col("signup_date")).isNull(),
        },
        ORDERS: {
            ("status", "set to unknown"): ~coerce_enum(col("status")).eqNullSafe(
                col("status")
            )
        },
        ORDER_ITEMS: {("unit_price", "sign dropped"): price < 0},
    }

    def count_repairs(table: Table, records: DataFrame) -> DataFrame:
        repairs = dict(repairs_by_table[table])
        for name, width in table.code_widths.items():
            repairs[name, "padded or trimmed"] = pad_code_or_null(
                col(name), width
            ) != col(name)
            repairs[name, "set to null"] = exceeds_width(col(name), width)
        counts = [
            struct(*map(lit, (table.name, *labels)), count_if(cond))
            for labels, cond in repairs.items()
        ]
        return records.agg(inline(array(*counts))).toDF(
            "table_name", "column_name", "repair", "row_count"
        )

    return union_all(map(count_repairs, TABLES, normalise_missing_values(raw)))


def order_corrections(raw_orders: DataFrame) -> DataFrame:
    """Return usable records that differ from the previous version of their order, with the changed columns."""
    value_cols = [name for name in ORDERS.columns if name not in ORDERS.key]
    versions = materialize(usable_orders(raw_orders), "versions")
    lagged = with_running_aggregates(
        versions,
        ORDERS.key,
        [POSITION],
        previous=last_before(struct(POSITION, *value_cols)),
    )
    previous = col("previous")
    changed = array_compact(
        array(
            *(when(~col(name).eqNullSafe(previous[name]), name) for name in value_cols)
        )
    )
    return lagged.filter(previous.isNotNull() & (size(changed) > 0)).select(
        POSITION,
        "order_id",
        previous[POSITION].alias("previous_src_pos"),
        array_join(changed, ",").alias("changed_columns"),
        (col("total_amount") - previous["total_amount"]).alias("amount_change"),
    )


def unknown_status_values(raw_orders: DataFrame) -> DataFrame:
    """Summarise raw statuses coerced to ``unknown``, with counts, source positions and the likely intended status."""
    unknown_status_orders = raw_orders.filter(
        coerce_enum(col("status")) == UNKNOWN_STATUS
    )
    normalised_status = lower(trim("raw_status"))
    return (
        unknown_status_orders.groupBy(col("status").alias("raw_status"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            F.min(POSITION).alias("first_src_pos"),
            F.max(POSITION).alias("last_src_pos"),
        )
        .withColumn(
            "likely_status",
            when(normalised_status.isin(*KNOWN_STATUSES), normalised_status),
        )
    )


def late_order_arrivals(
    raw_orders: DataFrame, allowed_lateness_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Return records that lag the maximum event time seen so far by more than the allowed lateness (default: 1 day)."""
    parsed = raw_orders.select(
        POSITION, "order_id", parse_utc(col("order_ts")).alias("order_ts")
    )
    arrivals = materialize(
        with_pushdown_barrier(parsed, "order_ts").filter(col("order_ts").isNotNull()),
        "arrivals",
    )
    with_latest_seen = with_running_aggregates(
        arrivals, [], [POSITION], latest_seen=max_before(col("order_ts"))
    )
    delay = micros_between("order_ts", "latest_seen")
    return with_latest_seen.filter(delay > allowed_lateness_micros).withColumn(
        "seconds_late", micros_to_seconds(delay)
    )


def profile_columns(raw: Frames) -> DataFrame:
    """Profile each feed column: row count, missing count, exact distinct count and min/max string length."""
    return union_all(map(_profile, TABLES, normalise_missing_values(raw)))


def _profile(table: Table, records: DataFrame) -> DataFrame:
    def to_struct(field: StructField, value: Column) -> Column:
        text, number = (
            (value, lit(None)) if field.dataType == TEXT else (lit(None), value)
        )
        return struct(
            lit(field.name).alias("column_name"),
            text.cast(TEXT).alias("text"),
            number.cast(ID).alias("number"),
        )

    unpivoted = records.select(
        inline(
            array(*(to_struct(field, col(field.name)) for field in table.feed_schema))
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("rows"))
    # Add a zero-count placeholder per column so that an empty feed still appears in the profile.
    placeholders = records.sparkSession.tvf.inline(
        array(*(to_struct(field, lit(None)) for field in table.feed_schema))
    )
    has_value = col("text").isNotNull() | col("number").isNotNull()
    profile = (
        value_counts.unionByName(placeholders.withColumn("rows", lit(0)))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("rows"))).alias("missing_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
        )
    )
    return profile.select(lit(table.name).alias("table_name"), "*")
