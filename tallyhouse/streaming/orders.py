"""Streaming job that maintains the current state of each order from the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tallyhouse.loads.screening import get_quarantine_table_name
from tallyhouse.operators.constraints import REASONS
from tallyhouse.operators.messages import get_latest_per_order
from tallyhouse.schema import ORDER_FEED
from tallyhouse.sources.scratch import compacted
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_file_stream,
    run_stream,
)
from tallyhouse.streaming.tables import MergeOnReadTable, SeenMessageIds

ORDER_STATE_COLUMNS = ("status_id", "delivery_date", "quantity", "unit_price")
CURRENT_ORDERS_SCHEMA = (
    "order_number string, message_id bigint, changed_at timestamp_ntz, status_id bigint,"
    " delivery_date string, quantity int, unit_price decimal(18,4), messages bigint,"
    " first_changed_at timestamp_ntz"
)


def open_current_orders(
    store: TableStore, pace: Pace = AVAILABLE_NOW
) -> MergeOnReadTable:
    """Open the table maintained by ``stream_order_upsert``; ``read()`` returns one row per order."""

    def merge_orders(df: DataFrame) -> DataFrame:
        history_aggs = {
            "messages": F.sum("messages"),
            "first_changed_at": F.min("first_changed_at"),
        }
        latest_df = get_latest_per_order(df, ORDER_STATE_COLUMNS, **history_aggs)
        return latest_df.select(
            "order_number",
            "message_id",
            "changed_at",
            *ORDER_STATE_COLUMNS,
            *history_aggs
        )

    return MergeOnReadTable(
        store, "current_orders", CURRENT_ORDERS_SCHEMA, merge_orders, pace.fold_every
    )


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each order's latest state, as sent, and its message count into ``current_orders``.

    Each batch inserts new orders and updates existing ones; an older message never overwrites a
    newer one. Messages without an order number are written to ``quarantine/current_orders``.
    """
    store = open_store(spark, target)
    orders = open_current_orders(store, pace)
    seen_ids = SeenMessageIds(store, orders.name, pace.fold_every)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_missing_key = isnull("order_number")
        messages_df, metrics = seen_ids.mark_new(
            batch_df, nameless=count_if(is_missing_key)
        )
        new_df = messages_df.where("is_new").drop("is_new", "copies")
        if metrics["nameless"]:
            rejected_df = new_df.where(is_missing_key).withColumn(
                REASONS, lit(["required:order_number"])
            )
            store.append(
                get_quarantine_table_name(orders.name),
                compacted(rejected_df),
                label=label,
            )
        history_columns = {"messages": lit(1), "first_changed_at": col("changed_at")}
        orders.add(
            new_df.dropna(subset="order_number").withColumns(history_columns), label
        )
        seen_ids.remember(messages_df, label)

    feed_df = read_file_stream(spark, source, ORDER_FEED, pace).drop("remarks")
    run_stream(feed_df, store, orders.name, process_batch, pace)
    return orders.read()
