"""Date dimension joins. Date ids are surrogate keys, so all date arithmetic needs the calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    min_by,
    struct,
    when,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.schema import MONTH_COLUMNS


def with_dates(sales: DataFrame, calendar: DataFrame, *roles: str) -> DataFrame:
    """Add ``<role>_date`` for each ``<role>_date_id``; null if the key is not in the calendar."""
    date_lookup = broadcast_if_small(calendar.select("date_id", "calendar_date"))
    for role in roles:
        sales = sales.join(
            date_lookup.toDF(f"{role}_date_id", f"{role}_date"),
            f"{role}_date_id",
            "left",
        )
    return sales


def with_months(df: DataFrame, calendar: DataFrame, date_key: str) -> DataFrame:
    """Add the ``cal_year`` and ``cal_month`` of a date key; null if it is not in the calendar."""
    date_lookup = broadcast_if_small(
        calendar.select(col("date_id").alias(date_key), *MONTH_COLUMNS)
    )
    return df.join(date_lookup, date_key, "left").select(*df.columns, *MONTH_COLUMNS)


def with_lead_days(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``lead_days`` from order to delivery; null unless the calendar has both dates."""
    sales_with_dates = with_dates(sales, calendar, "order", "delivery")
    return sales_with_dates.withColumn(
        "lead_days", datediff("delivery_date", "order_date")
    )


def with_date_key(df: DataFrame, calendar: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_id``, the date key for a date or a string in exact yyyy-MM-dd format."""
    date_lookup = calendar.select(
        col("calendar_date").cast(df.schema[column].dataType).alias(column),
        col("date_id").alias(f"{column}_id"),
    )
    return df.join(broadcast_if_small(date_lookup), column, "left")


def with_date_keys(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the date keys for an order's sale, order and delivery dates.

    An unmatched sale date gets a null key. Unmatched order and delivery dates fall back to the
    sale date key, except that a null delivery date keeps a null key, meaning undelivered.
    """
    for column in ("sale_date", "order_date", "delivery_date"):
        orders = with_date_key(orders, calendar, column)
    delivery_date_key = coalesce("delivery_date_id", "sale_date_id")
    return orders.withColumns(
        {
            "order_date_id": coalesce("order_date_id", "sale_date_id"),
            "delivery_date_id": when(
                col("delivery_date").isNotNull(), delivery_date_key
            ),
        }
    )


def add_one_year(date_col: str) -> Column:
    """Return the same date one year later; 29 February becomes the 28th."""
    return add_months(date_col, 12)


def expand_by_month(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repeat each row for every calendar month, with the ``date_id`` of its earliest day.

    There are only twelve months a year, so they are collected into one array by a scalar subquery
    and exploded without shuffling the rows.
    """
    months = calendar.groupBy(*MONTH_COLUMNS).agg(
        min_by("date_id", "calendar_date").alias("date_id")
    )
    months_array = months.agg(collect_list(struct(*months.columns))).scalar()
    return df.withColumn("_months", months_array).select(*df.columns, inline("_months"))
