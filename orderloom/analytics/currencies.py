"""Revenue converted to a base currency. The views sum amounts across currencies without conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from orderloom.functions.money import null_to_zero
from orderloom.functions.times import utc_day
from orderloom.operators.asof import asof_match
from orderloom.operators.joins import lookup
from orderloom.schema import LINE_SUM
from orderloom.sources.scratch import materialize, materialize_summary

BASE_CURRENCY = "USD"


def revenue_in_base_currency(
    orders: DataFrame, quotes: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return ``orders_count``, ``unconverted_orders`` and the ``base_revenue`` of converted orders per UTC day.

    Each order is converted at the rate effective on its date and rounded to cents. Orders in the base
    currency keep their amount regardless of the quotes; orders without a rate remain unconverted.
    """
    dated_orders = orders.select(
        utc_day("order_ts").alias("date"), "currency", "total_amount"
    )
    rates = materialize_summary(
        get_effective_rates(dated_orders.select("currency", "date"), quotes), "rates"
    )
    rate = when(col("currency") == base_currency, 1).otherwise(col("rate"))
    orders_with_rates = lookup(
        dated_orders, rates, ["currency", "date"], "left"
    ).withColumn("rate", rate)
    return orders_with_rates.groupBy("date").agg(
        count("*").alias("orders_count"),
        count_if(col("rate").isNull()).alias("unconverted_orders"),
        null_to_zero(F.sum(F.round(col("total_amount") * col("rate"), 2)))
        .cast(LINE_SUM)
        .alias("base_revenue"),
    )


def get_effective_rates(currency_dates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest positive ``rate`` as of each distinct ``currency`` and ``date``, with no lookback limit.

    If a day has multiple quotes, the last to arrive (highest ``rate_id``) is used.
    """
    daily_quotes = (
        quotes.filter(col("rate") > 0)
        .groupBy("currency", col("rate_date").alias("date"))
        .agg(max_by("rate", "rate_id").alias("rate"))
    )
    timeline = materialize(
        daily_quotes.unionByName(currency_dates.distinct(), allowMissingColumns=True),
        "quotes",
    )
    matched = asof_match(
        timeline,
        col("rate").isNotNull(),
        ["currency"],
        "date",
        tie_breakers=[],
        take=["rate"],
    )
    return matched.select("currency", "date", "source.rate")
