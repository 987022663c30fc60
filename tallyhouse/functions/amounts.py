"""Monetary expressions for a sale. Price, cost and discount are per unit; arithmetic is decimal.

The business uses three definitions of "net sales" that give different totals, so each report
specifies which one it uses.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhouse.schema import MONEY, MONEY_TOTAL


def money_literal(amount: float) -> Column:
    return lit(Decimal(str(amount))).cast(MONEY)


def sum_money_columns(*columns: str) -> dict[str, Column]:
    """Return a sum aggregate for each money column, keyed by column name."""
    return {name: F.sum(name).cast(MONEY_TOTAL) for name in columns}


def gross() -> Column:
    return expr("unit_price * quantity")


def net(discount_per_unit: bool = False) -> Column:
    """Return sales net of the discount, applied per sale or per unit; null if any input is null."""
    if discount_per_unit:
        return expr("(unit_price - unit_discount) * quantity")
    return expr("unit_price * quantity - unit_discount")


def billed_sales() -> Column:
    """Return sales net of the per-unit discount, treating null inputs as zero."""
    return expr(
        "(coalesce(unit_price, 0) - coalesce(unit_discount, 0)) * coalesce(quantity, 0)"
    )


def cogs() -> Column:
    """Return the cost of goods sold."""
    return expr("unit_cost * quantity")


def profit() -> Column:
    return expr("(unit_price - unit_discount - unit_cost) * quantity")
