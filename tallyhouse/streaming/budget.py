"""Streaming job that tracks monthly sales against budget from the order feed and its corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import target_status, percent
from tallyhouse.operators.frames import alias_columns, union_by_name, sum_columns
from tallyhouse.operators.joins import broadcast_if_small, with_accurate_size_stats
from tallyhouse.operators.messages import RECENCY_COLUMNS, get_latest_per_order
from tallyhouse.schema import MONTH_COLUMNS, ORDER_FEED
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import open_warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_file_stream,
    run_stream,
)
from tallyhouse.streaming.tables import MergeOnReadTable

FEED_COLUMNS = (
    "order_number",
    *RECENCY_COLUMNS,
    "sale_date",
    "quantity",
    "unit_price",
    "unit_discount",
)
ORDER_VALUES_TABLE = "state/monthly_sales_orders"
ORDER_VALUES_SCHEMA = (
    "order_number string, changed_at timestamp_ntz, message_id bigint, cal_year int,"
    " cal_month int, net_sales decimal(30,4)"
)
MONTHLY_SALES_SCHEMA = (
    "cal_year int, cal_month int, order_count bigint, valued_orders bigint,"
    " net_sales decimal(38,4), attainment_pct double, status string"
)


def stream_sales_vs_budget(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``monthly_sales`` with budget attainment, using the latest message for each order.

    Each batch retracts its orders' previous contributions and adds their current ones, so a
    correction can move an order to another month without recomputing the monthly totals.
    """
    store = open_store(spark, target)
    budget = amounts.money_literal(settings.targets.monthly_budget)
    monthly_sales = MergeOnReadTable(
        store,
        "monthly_sales",
        MONTHLY_SALES_SCHEMA,
        partial(_merge_monthly_deltas, budget),
    )
    order_values = MergeOnReadTable(
        store,
        ORDER_VALUES_TABLE,
        ORDER_VALUES_SCHEMA,
        _get_latest_order_values,
        pace.fold_every,
        "order_number",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        calendar_df = open_warehouse(spark, source)["dim_date"]
        dates_df = calendar_df.select(
            col("calendar_date").cast("string").alias("sale_date"), *MONTH_COLUMNS
        )
        sales_df = batch_df.withColumn(
            "net_sales", amounts.net(settings.discount_per_unit)
        )
        updates_df = stage(
            _get_latest_order_values(
                sales_df.join(broadcast_if_small(dates_df), "sale_date", "left")
            )
        )
        existing_df = with_accurate_size_stats(
            order_values.parts_near(updates_df).join(
                updates_df, "order_number", "left_semi"
            )
        )
        before_df = _get_latest_order_values(existing_df)
        after_df = _get_latest_order_values(union_by_name([updates_df, existing_df]))
        monthly_sales.add(
            union_by_name(
                [
                    _build_monthly_deltas(after_df, 1),
                    _build_monthly_deltas(before_df, -1),
                ]
            ),
            label,
        )
        order_values.add(updates_df, label)

    feed_df = read_file_stream(spark, source, ORDER_FEED, pace).select(*FEED_COLUMNS)
    run_stream(
        feed_df.where(isnotnull("order_number")),
        store,
        monthly_sales.name,
        process_batch,
        pace,
    )
    return monthly_sales.read().drop("valued_orders")


def _get_latest_order_values(rows: DataFrame) -> DataFrame:
    return get_latest_per_order(rows, [*MONTH_COLUMNS, "net_sales"])


def _build_monthly_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    """Return each dated order's contribution to its month; a negative ``sign`` retracts it."""
    return orders_df.where(isnotnull("cal_year")).select(
        *MONTH_COLUMNS,
        lit(sign).alias("order_count"),
        when(isnotnull("net_sales"), sign).otherwise(0).alias("valued_orders"),
        (col("net_sales") * sign).alias("net_sales"),
    )


def _merge_monthly_deltas(budget: Column, entries: DataFrame) -> DataFrame:
    """Sum the deltas by month and compare the totals with the budget.

    ``valued_orders`` distinguishes a month that nets to zero from one with no non-null amounts left.
    """
    totals = sum_columns(["order_count", "valued_orders"])
    totals["net_sales"] = when(totals["valued_orders"] > 0, F.sum("net_sales"))
    monthly_df = (
        entries.groupBy(*MONTH_COLUMNS)
        .agg(*alias_columns(totals))
        .where(col("order_count") > 0)
    )
    attainment_pct = percent("net_sales", budget).value.alias("attainment_pct")
    return monthly_df.select(
        "*", attainment_pct, target_status(col("net_sales") >= budget)
    )
