"""Incremental update that applies the order feed between full refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.analytics.branches import BRANCH_MONTH, MART, build_branch_month_mart
from tallyhouse.loads.orders import (
    append_new_orders,
    merge_order_updates,
    initialize_sales_if_absent,
)
from tallyhouse.operators.frames import is_in_combinations
from tallyhouse.schema import MONTH_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

RESTATED_COLUMNS = ("net_sales", "order_count", "buyers", "deliveries", "on_time")


def warehouse_update_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the source's order feed to the warehouse in ``target`` and refresh the dashboard mart.

    Appends new orders, merges order updates, and recomputes ``branch_month_mart`` for the affected
    months. The mart records the fact table version it reflects, so the next run completes an
    interrupted one wherever it stopped. Tables missing from the target are read from the source.
    Returns the old and new metrics for every branch and month that changed.
    """
    source_warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    initialize_sales_if_absent(store, _open_current_warehouse(store, source_warehouse))
    if not store.is_partitioned(MART):
        mart = build_branch_month_mart(
            _open_current_warehouse(store, source_warehouse), settings
        )
        store.replace(
            MART, mart, label=_get_sales_version(store), partition_by=MONTH_COLUMNS
        )

    with staging_scope():
        append_new_orders(
            spark, _open_current_warehouse(store, source_warehouse), store.folder
        )
        merge_order_updates(
            spark, _open_current_warehouse(store, source_warehouse), store.folder
        )

    stale_months = _find_stale_months(store)
    is_stale = is_in_combinations(MONTH_COLUMNS, stale_months)
    updates_df = build_branch_month_mart(
        _open_current_warehouse(store, source_warehouse), settings, is_stale
    )
    previous_df = store.read(MART, updates_df.schema)
    if stale_months:
        store.replace_partitions(
            MART, updates_df, MONTH_COLUMNS, label=_get_sales_version(store)
        )

    old_df, new_df = (
        mart.where(is_stale).select(
            *BRANCH_MONTH, struct(*RESTATED_COLUMNS).alias(side)
        )
        for side, mart in (
            ("old", previous_df),
            ("new", store.read(MART, updates_df.schema)),
        )
    )
    metric_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in RESTATED_COLUMNS
        for side in ("old", "new")
    ]
    changed_df = old_df.join(new_df, BRANCH_MONTH, "full").where(
        "old IS DISTINCT FROM new"
    )
    return changed_df.selectExpr(*BRANCH_MONTH, *metric_exprs)


def _open_current_warehouse(store: TableStore, fallback: Warehouse) -> Warehouse:
    return open_warehouse(store.spark, store.folder).otherwise(fallback)


def _get_sales_version(store: TableStore) -> str:
    return str(store.current_writes("fact_sales")[-1].version)


def _find_stale_months(store: TableStore) -> list[tuple[int, ...]]:
    """Return the months with sales written since the last mart refresh, based on partition paths."""
    processed_version = int(store.last_label(MART) or 0)
    writes = store.current_writes("fact_sales")
    pending_writes = [write for write in writes if write.version > processed_version]
    if pending_writes == writes:
        # The fact table was fully overwritten, so a month in the mart may no longer have any sales.
        pending_writes += store.current_writes(MART)
    partition_paths = {
        path for write in pending_writes for path in store.partitions(write)
    }
    months = (
        [segment.partition("=")[2] for segment in path.split("/")]
        for path in partition_paths
    )
    return sorted(tuple(map(int, month)) for month in months if month[0].isdigit())
