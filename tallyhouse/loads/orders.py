"""Load the sales fact from the order feed: full load, incremental append and status merge."""

import logging
import re
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    struct,
    trunc,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import or_zero
from tallyhouse.loads.layout import cluster_by_month, get_sales_cluster_keys
from tallyhouse.loads.screening import (
    get_quarantine_table_name,
    require_dimensions,
    quarantine_rejected_rows,
)
from tallyhouse.operators.constraints import ValidationResult, validate_rows
from tallyhouse.operators.dates import with_date_key, with_date_keys
from tallyhouse.operators.frames import (
    is_in_combinations,
    create_local_dataframe,
    outer_join_all,
)
from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup,
    with_accurate_size_stats,
)
from tallyhouse.operators.membership import find_existing_keys
from tallyhouse.operators.messages import get_latest_per_order
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.schema import FACT_SALES, MONEY, MONTH_COLUMNS, ORDER_FEED
from tallyhouse.sources.namespace import build_ddl_with_audit_columns
from tallyhouse.sources.scratch import compacted, stage, staging_scope
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

log = logging.getLogger(__name__)

SALES_LOAD_REPORT = "reports/sales_load"
# A month is low-churn if a merge changes at most this fraction of its sales.
MAX_BROADCAST_CHANGE_RATIO = 0.01
MOST_CHANGES_BROADCAST = 250_000

# The sales fields that a feed message supplies: all except the surrogate key.
_SALE_FIELDS = FACT_SALES.fields[1:]
_SALE_COLUMNS = FACT_SALES.columns[1:]
_RETAINED_FEED_COLUMNS = [name for name in ORDER_FEED.columns if name != "remarks"]
# Batch metadata is encoded in the write label so that it commits atomically with the rows.
_BATCH_LABEL_PATTERN = re.compile(r"arrived_([\d-]+)_ids_(-?\d+)_(-?\d+)")


def _validate_as_sales(messages: DataFrame, dimensions: Warehouse) -> ValidationResult:
    """Round amounts to cents, look up date keys and validate against the sales fact's constraints."""
    money_casts = {
        f.name: col(f.name).cast(MONEY) for f in _SALE_FIELDS if f.type == MONEY
    }
    sales = with_date_keys(messages.withColumns(money_casts), dimensions["dim_date"])
    # The date keys were just looked up in dim_date, so they only need a null check.
    fields = [
        replace(f, dimension=None) if f.dimension == "dim_date" else f
        for f in _SALE_FIELDS
    ]
    return validate_rows(stage(sales), fields, dimensions, ["message_id"])


def load_sales_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the sales fact with the latest state of every order in the feed.

    An order whose latest message fails validation is rejected, with no fallback to an earlier
    message. Sales get consecutive surrogate keys in message order. The total billed is logged and
    written to ``reports/sales_load``.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    require_dimensions(warehouse, FACT_SALES.foreign_keys.values())
    orders = get_latest_per_order(
        warehouse.conformed("order_feed"), _RETAINED_FEED_COLUMNS
    )
    with staging_scope():
        valid_df = quarantine_rejected_rows(
            store, "order_feed", _validate_as_sales(orders, warehouse)
        )
        valid_df = stage(valid_df.select("message_id", *_SALE_COLUMNS))
        numbered_df = with_row_numbers(valid_df, "message_id", "sale_id")
        stored_df = store.replace("fact_sales", numbered_df.select(FACT_SALES.columns))

    totals = stored_df.agg(
        F.count("*").alias("orders"),
        or_zero(F.sum(amounts.billed_sales())).alias("total_billed"),
    )
    log.info(
        "Loaded %s orders, billed at %s",
        *store.replace(SALES_LOAD_REPORT, totals).first(),
    )
    return stored_df


def initialize_sales_if_absent(store: TableStore, warehouse: Warehouse) -> None:
    """Seed the target's sales fact from the source, partitioned by month, if it does not exist."""
    if not store.exists("fact_sales"):
        sales = _apply_sales_layout(warehouse.conformed("fact_sales"), store, warehouse)
        store.replace("fact_sales", sales, partition_by=MONTH_COLUMNS)
    else:
        # The previous run may have been interrupted between a write and the catalog update.
        store.show_in_catalog("fact_sales")


def _apply_sales_layout(
    sales: DataFrame,
    store: TableStore,
    warehouse: Warehouse,
    preclustered_df: DataFrame | None = None,
) -> DataFrame:
    return cluster_by_month(
        sales,
        FACT_SALES,
        get_sales_cluster_keys(store),
        warehouse["dim_date"],
        preclustered_df,
    )


def _read_stored_sales(store: TableStore) -> DataFrame:
    ddl = (
        build_ddl_with_audit_columns("fact_sales")
        if store.namespace()
        else FACT_SALES.ddl
    )
    return store.read("fact_sales", f"{ddl}, cal_year int, cal_month int")


def append_new_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's new orders to the sales fact, committing one batch per arrival month.

    Each order is inserted from its first valid message, and surrogate keys continue from the stored
    maximum. All pending batches are computed in one pass over the feed and the fact, then committed
    oldest first, so a rerun resumes where an interrupted run stopped. Each batch is partitioned by
    sale month and clustered by key. A missing target fact is seeded from the source. Returns a
    summary of each monthly batch.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    initialize_sales_if_absent(store, warehouse)
    stored_df = _read_stored_sales(store)

    arrival_month = trunc(col("received_at").cast("date"), "month")
    feed = warehouse.conformed("order_feed").select(
        *_RETAINED_FEED_COLUMNS, arrival_month.alias("batch_month")
    )
    with staging_scope():
        valid_df, rejected_df = _validate_as_sales(feed.distinct(), warehouse)
        _append_to_quarantine(store, rejected_df.drop("batch_month"))
        total_rows, last_sale_id = stored_df.agg(
            F.count("*"), or_zero(F.max("sale_id"))
        ).first()
        total_rows += _commit_batches(
            store, warehouse, stage(_get_new_orders(valid_df, stored_df)), last_sale_id
        )
    return _build_batch_report(store, feed, total_rows)


def _get_new_orders(messages: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the first message, by batch month and then ID, of each order not yet stored."""
    return (
        messages.groupBy("order_number")
        .agg(
            F.min(struct("batch_month", "message_id", *_SALE_COLUMNS[1:])).alias(
                "first"
            )
        )
        .select("order_number", "first.*")
        .join(
            find_existing_keys(stored_df, messages, "order_number"),
            "order_number",
            "left_anti",
        )
    )


def _append_to_quarantine(store: TableStore, rejected_df: DataFrame) -> None:
    table_name = get_quarantine_table_name("order_feed")
    if store.exists(table_name):
        rejected_df = rejected_df.join(
            store.read(table_name, "message_id bigint"), "message_id", "left_anti"
        )
    if not rejected_df.isEmpty():
        store.append(table_name, compacted(rejected_df))


def _commit_batches(
    store: TableStore, warehouse: Warehouse, orders: DataFrame, last_id: int
) -> int:
    """Append each month's orders in a single write, and return the total number of rows appended."""
    numbered_df = with_row_numbers(
        orders, "message_id", "place", group_by=["batch_month"]
    )
    numbered_df = stage(numbered_df, partition_by=["batch_month"])
    batch_sizes = dict(orders.groupBy("batch_month").count().collect())
    for month, size in sorted(batch_sizes.items()):
        batch = numbered_df.where(col("batch_month") == month)
        batch = _apply_sales_layout(
            batch.withColumn("sale_id", col("place") + last_id), store, warehouse
        )
        label = f"arrived_{month}_ids_{last_id + 1}_{last_id + size}"
        store.append("fact_sales", batch, label=label, partition_by=MONTH_COLUMNS)
        last_id += size
    return sum(batch_sizes.values())


def _build_batch_report(
    store: TableStore, feed: DataFrame, total_rows: int
) -> DataFrame:
    label_matches = (
        _BATCH_LABEL_PATTERN.fullmatch(label or "")
        for label in store.labels("fact_sales")
    )
    committed_batches = [
        (date.fromisoformat(m[1]), int(m[2]), int(m[3])) for m in label_matches if m
    ]
    batches = (
        create_local_dataframe(
            store.spark,
            committed_batches,
            "batch_month date, first bigint, last bigint",
        )
        .groupBy("batch_month")
        .agg(
            expr("sum(last - first + 1)").alias("appended"),
            F.min("first").alias("first_sale_id"),
            F.max("last").alias("last_sale_id"),
        )
    )
    message_counts = feed.groupBy("batch_month").agg(
        count_distinct("message_id").alias("messages")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    later_months_window = Window.orderBy("batch_month").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        outer_join_all([message_counts, batches], ["batch_month"])
        .fillna({"appended": 0})
        .withColumn(
            "stored_rows",
            total_rows - or_zero(F.sum("appended").over(later_months_window)),
        )
        .where(col("messages").isNotNull())
    )


def merge_order_updates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the status and delivery date of stored orders from the feed.

    The latest message with a known status is applied to every sales row of its order; other columns
    are unchanged. Changes are first detected on a narrow projection, and if the fact is partitioned
    by month, only the affected partitions are rewritten. A missing target fact is seeded from the
    source. Returns the changed sales.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    is_partitioned = store.is_partitioned("fact_sales")
    sales = (
        _read_stored_sales(store)
        if store.exists("fact_sales")
        else warehouse.conformed("fact_sales")
    )
    changes = stage(compacted(_detect_status_changes(sales, warehouse)))

    if not is_partitioned:
        merged_df = _apply_sales_layout(
            _apply_status_changes(sales.drop(*MONTH_COLUMNS), changes), store, warehouse
        )
        sales = store.replace("fact_sales", merged_df, partition_by=MONTH_COLUMNS)
    elif changes_by_month := _count_rows_by_month(changes):
        low_churn_months = _find_low_churn_months(store, sales, changes_by_month)
        is_low_churn = is_in_combinations(MONTH_COLUMNS, low_churn_months)
        is_high_churn = is_in_combinations(
            MONTH_COLUMNS, changes_by_month.keys() - low_churn_months
        )
        merged_df = _apply_status_changes(sales.where(is_high_churn), changes)
        low_churn_df = _apply_status_changes(
            sales.where(is_low_churn), broadcast(changes.where(is_low_churn))
        )
        merged_df = _apply_sales_layout(
            merged_df, store, warehouse, low_churn_df if low_churn_months else None
        )
        store.replace_partitions("fact_sales", merged_df, MONTH_COLUMNS)
        sales = _read_stored_sales(store).where(
            is_in_combinations(MONTH_COLUMNS, changes_by_month)
        )

    old_values = changes.select("sale_id", "old_status_id", "old_delivery_date_id")
    return sales.join(old_values, "sale_id").select(
        "sale_id",
        "order_number",
        "old_status_id",
        col("status_id").alias("new_status_id"),
        "old_delivery_date_id",
        col("delivery_date_id").alias("new_delivery_date_id"),
    )


def _count_rows_by_month(df: DataFrame) -> dict[tuple, int]:
    return {row[:-1]: row[-1] for row in df.groupBy(*MONTH_COLUMNS).count().collect()}


def _find_low_churn_months(
    store: TableStore, sales: DataFrame, changes_by_month: dict[tuple, int]
) -> set[tuple]:
    """Return the months with few enough changes to broadcast, so their sales need no shuffle.

    Late-arriving updates to a few old orders can touch many months. Those months keep their layout,
    unless it uses a Hilbert curve, whose ranks are re-estimated, or is clustered by the status
    column being updated.
    """
    keys = get_sales_cluster_keys(store)
    if len(keys) > 1 or "status_id" in keys:
        return set()
    row_counts = _count_rows_by_month(
        sales.where(is_in_combinations(MONTH_COLUMNS, changes_by_month))
    )
    candidates = sorted(
        (
            m
            for m in changes_by_month
            if changes_by_month[m] <= MAX_BROADCAST_CHANGE_RATIO * row_counts[m]
        ),
        key=changes_by_month.get,
    )
    running_totals = accumulate(map(changes_by_month.get, candidates))
    return {
        m
        for m, count in zip(candidates, running_totals, strict=True)
        if count <= MOST_CHANGES_BROADCAST
    }


def _apply_status_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    updates = changes.select("sale_id", "new_status_id", "new_delivery_date_id")
    is_changed = col("new_status_id").isNotNull()
    return sales.join(updates, "sale_id", "left").withColumns(
        {
            name: when(is_changed, col(f"new_{name}")).otherwise(col(name))
            for name in ("status_id", "delivery_date_id")
        }
    )


def _detect_status_changes(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the old and new status and delivery date key of each sale where either changes."""
    statuses = broadcast_if_small(warehouse["dim_status"].select("status_id"))
    messages = (
        warehouse["order_feed"]
        .dropna(subset="order_number")
        .join(statuses, "status_id")
    )
    latest_messages = get_latest_per_order(messages, ["status_id", "delivery_date"])
    updates = with_date_key(
        latest_messages, warehouse["dim_date"], "delivery_date"
    ).select(
        "order_number",
        col("status_id").alias("new_status_id"),
        col("delivery_date").isNotNull().alias("is_delivered"),
        col("delivery_date_id").alias("delivered_on"),
    )
    delivery_date_key = when(
        col("is_delivered"), coalesce("delivered_on", "sale_date_id")
    )
    return (
        lookup(
            sales,
            with_accurate_size_stats(updates),
            ["order_number"],
            spread_by=["sale_id"],
            how="inner",
        )
        .select(
            "sale_id",
            col("status_id").alias("old_status_id"),
            "new_status_id",
            col("delivery_date_id").alias("old_delivery_date_id"),
            delivery_date_key.alias("new_delivery_date_id"),
            *(name for name in MONTH_COLUMNS if name in sales.columns),
        )
        .where(
            "old_status_id IS DISTINCT FROM new_status_id"
            " OR old_delivery_date_id IS DISTINCT FROM new_delivery_date_id"
        )
    )
