"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from tallyhouse.streaming import budget, orders, responses
from tallyhouse.streaming.batches import Pace
from tallyhouse.streaming.tables import MergeOnReadTable
from tests.rows import make_fact_row, message
from tests.support import plan_of, values

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, fold_every=2)


def test_correction_changes_order_month_and_stale_message_is_ignored(
    spark, landing, store
):
    def ingest_and_get_totals(file_name: str, *messages: dict) -> list:
        landing.put_file("order_feed", file_name, messages)
        monthly_df = budget.stream_sales_vs_budget(spark, landing.path, store.folder)
        return values(monthly_df, "cal_month", "order_count", "net_sales")

    assert ingest_and_get_totals(
        "first", message(1, "A"), message(2, "B", quantity=None)
    ) == [(1, 2, 100)]
    correction = message(4, "A", "2025-03-01", sale_date="2025-02-01", quantity=2)
    assert ingest_and_get_totals("second", correction) == [(1, 1, None), (2, 1, 200)]
    null_date_message = message(5, "B", sale_date=None)
    assert ingest_and_get_totals(
        "third", message(3, "A", "2025-02-01"), null_date_message
    ) == [(2, 1, 200)]


def test_small_batch_reads_only_matching_state_key_ranges(spark, store):
    def make_orders_df(*bounds: int):
        return spark.range(*bounds).selectExpr(
            "format_string('O%05d', id) order_number"
        )

    state = MergeOnReadTable(
        store, "state", "order_number string", lambda df: df, 9, "order_number"
    )
    state.add(make_orders_df(20_000).repartition(3), "all")
    pruned_df = state.parts_near(make_orders_df(5, 20_000, 9_000))

    assert values(pruned_df, "order_number") == ["O00005", "O09005", "O18005"]
    assert "PushedFilters: [Or(" in plan_of(pruned_df)
    stored_keys = pq.read_table(store.current_writes("state")[0].path)[
        "order_number"
    ].to_pylist()
    assert stored_keys == sorted(stored_keys)


def test_stream_expires_old_versions_and_preserves_unaffected_quarters(
    spark, landing, store
):
    responses.stream_branch_nps(
        spark, landing.put(fact_survey=[make_fact_row("2023-05-05")]), store.folder
    )
    for i in range(8):
        landing.put_file("fact_survey", f"later-{i}", [make_fact_row()])
    nps_df = responses.stream_branch_nps(
        spark, landing.path, store.folder, pace=ONE_FILE_PER_BATCH
    )

    assert values(nps_df, "cal_year", "surveys") == [(2023, 1), (2024, 8)]
    version_folders = sorted(os.listdir(f"{store.folder}/branch_nps"))
    assert [int(name[:8]) for name in version_folders] == [1, 6, 7, 8, 9]


def test_message_with_null_order_number_is_quarantined_once(spark, landing, store):
    landing.put(order_feed=[message(1, None), message(1, None), message(2, "A")])
    landing.put_file("order_feed", "second", [message(1, None), message(3, None)])
    orders_df = orders.stream_order_upsert(
        spark, landing.path, store.folder, pace=ONE_FILE_PER_BATCH
    )

    assert values(orders_df, "order_number") == ["A"]
    assert values(store.read("quarantine/current_orders"), "message_id") == [1, 3]


def test_file_with_old_modification_time_is_processed(spark, landing, store):
    orders.stream_order_upsert(
        spark, landing.put(order_feed=[message(2, "A")]), store.folder
    )
    landing.put_file("order_feed", "found", [message(1, "A")])
    os.utime(f"{landing.path}/order_feed.parquet/found.parquet", (1, 1))

    orders_df = orders.stream_order_upsert(spark, landing.path, store.folder)
    assert values(orders_df, "message_id", "messages") == [(2, 2)]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_feed"):
        orders.stream_order_upsert(spark, str(tmp_path))
