"""Load, check, analyse and report on retail customers, orders and order lines with Spark."""

__version__ = "0.1.0"
