"""Schemas and integrity constraints for the three tables and their source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
NUMBER = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(12, 2)
ORDER_SUM = DecimalType(22, 2)
LINE_SUM = DecimalType(33, 2)

# Column holding a record's position in its feed. Values are unique and follow arrival order.
POSITION = "src_pos"

# Statuses of active and reversed orders, plus the fallback for any unrecognised status.
ACTIVE_STATUSES = ("placed", "processing", "shipped")
REVERSED_STATUSES = ("cancelled", "refunded")
KNOWN_STATUSES = ACTIVE_STATUSES + REVERSED_STATUSES
UNKNOWN_STATUS = "unknown"


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class Rule(NamedTuple):
    """A Spark SQL predicate on one column. As in a SQL ``CHECK``, a null result passes."""

    name: str
    column: str
    predicate: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and integrity constraints.

    Parquet tables do not enforce constraints, so :mod:`orderloom.operators.constraints` validates rows
    against this definition before they are published.

    Attributes:
        key: Primary key columns.
        required: Columns that must not be null.
        parent: The referenced table. The foreign key columns have the same names as its primary key.
        rules: Check constraints on individual columns.
        code_widths: Fixed lengths of code columns.
        defaults: Default values, as SQL literals, for columns that a feed may omit entirely.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parent: Table | None = None
    rules: tuple[Rule, ...] = ()
    code_widths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def all_rules(self) -> list[Rule]:
        """The declared rules plus a maximum-length rule for each code column."""
        length_rules = [
            Rule(f"{c}_length", c, f"length(rtrim({c})) <= {width}")
            for c, width in self.code_widths.items()
        ]
        return [*self.rules, *length_rules]

    @property
    def feed_schema(self) -> StructType:
        """The raw feed schema, with date, timestamp and money columns as unparsed strings."""
        return struct_of(
            **{
                f.name: TEXT if f.dataType in (DAY, INSTANT, MONEY) else f.dataType
                for f in self.schema
            }
        )


CUSTOMERS = Table(
    name="customers",
    schema=struct_of(
        customer_id=ID,
        email=TEXT,
        full_name=TEXT,
        signup_date=DAY,
        country_code=TEXT,
        is_active=FLAG,
    ),
    key=("customer_id",),
    required=("customer_id",),
    rules=(Rule("email_lowercase", "email", "email = lower(email)"),),
    code_widths={"country_code": 2},
    defaults={"is_active": "true"},
)

ORDERS = Table(
    name="orders",
    schema=struct_of(
        order_id=ID,
        customer_id=ID,
        order_ts=INSTANT,
        status=TEXT,
        total_amount=MONEY,
        currency=TEXT,
    ),
    key=("order_id",),
    required=("order_id", "customer_id", "order_ts", "status", "total_amount"),
    parent=CUSTOMERS,
    rules=(
        Rule(
            "status_allowed", "status", f"status IN {(*KNOWN_STATUSES, UNKNOWN_STATUS)}"
        ),
    ),
    code_widths={"currency": 3},
)

ORDER_ITEMS = Table(
    name="order_items",
    schema=struct_of(
        order_id=ID,
        line_no=ID,
        sku=TEXT,
        quantity=INT,
        unit_price=MONEY,
        category=TEXT,
    ),
    key=("order_id", "line_no"),
    required=("order_id", "line_no", "sku", "quantity", "unit_price"),
    parent=ORDERS,
)

# Load order: parent tables come before their children.
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)


class Frames(NamedTuple):
    """One DataFrame per table, raw or loaded, in the order of :data:`TABLES`."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
