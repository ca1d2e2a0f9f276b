"""Streaming data quality monitoring for the order feed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.functions.times import utc_day
from orderloom.operators.frames import any_of, sum_by
from orderloom.operators.joins import drop_orphans, flag_present
from orderloom.plans import cleaning
from orderloom.schema import COUNT, DAY, FLAG, UNKNOWN_STATUS, struct_of
from orderloom.streaming.job import StreamJob
from orderloom.streaming.tables import StreamTable

DAILY_QUALITY = struct_of(
    date=DAY,
    row_count=COUNT,
    unknown_status=COUNT,
    bad_amount=COUNT,
    unknown_customer=COUNT,
    faulty_rows=COUNT,
    alert=FLAG,
)


class QualityAlerts(StreamJob):
    """Count quality violations in raw orders per UTC day, and flag days that exceed ``max_error_rate``.

    Records without a parseable timestamp are counted under a null date. ``customers`` contains the
    ``customer_id`` of every known customer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        max_error_rate: Fraction = Fraction(1, 5),
    ):
        super().__init__(spark, folder)
        self.customers = customers
        self.tolerated = max_error_rate
        self.daily = StreamTable(spark, f"{folder}/daily_quality", DAILY_QUALITY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_customers = drop_orphans(
            self.customers, batch_df.select("customer_id").distinct(), "customer_id"
        )
        orders = flag_present(
            cleaning.normalise_orders(batch_df), batch_customers, "customer_id", "known"
        )
        violations = {
            "unknown_status": col("status") == UNKNOWN_STATUS,
            "bad_amount": col("total_amount").isNull(),
            "unknown_customer": ~col("known"),
        }
        flags = {
            "row_count": lit(True),
            **violations,
            "faulty_rows": any_of(violations.values()),
        }
        batch_counts = orders.select(
            utc_day("order_ts").alias("date"),
            *(flag.cast(COUNT).alias(name) for name, flag in flags.items()),
        )
        daily_counts = sum_by(
            batch_counts.unionByName(self.daily.read(before=batch_id).drop("alert")),
            ["date"],
        )
        exceeds_threshold = (
            col("faulty_rows") * self.tolerated.denominator
            > col("row_count") * self.tolerated.numerator
        )
        self.daily.replace(
            batch_id, daily_counts.withColumn("alert", exceeds_threshold)
        )

    def result(self) -> DataFrame:
        return self.daily.read()
