"""Exact parsing of monetary amounts. Amounts are decimals throughout and never pass through a float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    try_divide,
    when,
)

from orderloom.functions.text import is_full_match
from orderloom.schema import MONEY

# Amount format: ASCII digits with an optional sign, decimal point and exponent.
MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT = r"[eE][+-]?\d++"


def parse_money(text: Column) -> Column:
    """Parse an amount and round it to cents, half away from zero. Return null if it is invalid or overflows."""
    text = trim(text)
    amount = text.try_cast(MONEY)
    # The cast fails or is slow on extreme exponents, even when the value clearly rounds to zero.
    rounds_to_zero = (_significant_digits(text) == "") | (
        _exponent(text) < -length(text)
    )
    return when(is_full_match(text, MANTISSA), amount).when(
        is_full_match(text, MANTISSA + EXPONENT),
        when(rounds_to_zero, lit(0).cast(MONEY)).otherwise(amount),
    )


def money_parse_status(text: Column, amount: Column) -> Column:
    """Classify the result of parsing ``text`` into ``amount``: missing, unreadable, overflow, rounded or exact."""
    text = trim(text)
    return (
        when(text.isNull(), "missing")
        .when(~is_full_match(text, f"{MANTISSA}(?:{EXPONENT})?"), "unreadable")
        .when(amount.isNull(), "overflow")
        .when(_has_fractional_cents(text), "rounded")
        .otherwise("exact")
    )


def _significant_digits(number: Column) -> Column:
    """Extract the mantissa's digits, without trailing zeros."""
    return rtrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))


def _exponent(number: Column) -> Column:
    return coalesce(regexp_extract(number, r"[eE](.*)", 1).try_cast("double"), lit(0.0))


def _has_fractional_cents(number: Column) -> Column:
    num_digits = length(_significant_digits(number))
    decimal_position = length(regexp_extract(number, r"\A[+-]?(\d*)", 1)) + _exponent(
        number
    )
    return (num_digits > 0) & (num_digits - decimal_position > MONEY.scale)


def repair_sign(price: Column) -> Column:
    """Return the absolute price. A negative unit price is a sign error, not a discount."""
    return F.abs(price)


def line_amount() -> Column:
    """Return the revenue of an order line: ``unit_price`` times ``quantity``."""
    return col("unit_price") * col("quantity")


def average_sql(total: str, count: str) -> str:
    """Build Spark SQL for an average rounded to cents. ``avg`` would round twice, first to six decimal places."""
    return f"CAST(round({total} / {count}, 2) AS {MONEY.simpleString()})"


def null_to_zero(column: Column | str) -> Column:
    """Replace null with zero, e.g. for a sum over no rows."""
    return coalesce(column, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
