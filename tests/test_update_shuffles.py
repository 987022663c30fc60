"""Tests that updates minimize shuffling of stored sales while producing exact results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse import TableStore, open_warehouse
from tallyhouse.analytics.branches import build_branch_month_mart
from tallyhouse.catalog import load_sql_definition
from tallyhouse.loads import orders
from tallyhouse.operators import distinct
from tallyhouse.settings import DEFAULTS
from tests.awkward import write_edge_case_tables
from tests.rows import message, make_sale_row
from tests.support import assert_matches_sql, collect_plan_metrics, plan_of, values


@pytest.mark.parametrize(("most_changes", "shuffled"), [(10, 2), (1, 202), (0, 402)])
def test_merge_does_not_shuffle_months_with_few_changes(
    spark, landing, store, monkeypatch, most_changes, shuffled
):
    existing_sales = [
        make_sale_row(sale_date, product_id=n % 3)
        for sale_date in ("2024-01-10", "2024-02-10")
        for n in range(200)
    ]
    changed_ids = [1, 201, 202, 401]
    updates = [message(n, f"O{n}", status_id=2) for n in changed_ids]
    source = landing.put(
        fact_sales=existing_sales + [make_sale_row("2025-01-10")] * 2,
        order_feed=updates,
    )
    orders.initialize_sales_if_absent(store, open_warehouse(spark, source))
    original_replace_partitions = TableStore.replace_partitions
    shuffle_record_counts = []

    def replace_with_shuffle_metrics(self, table, df, partition_by):
        shuffle_record_counts.extend(collect_plan_metrics(df, "shuffleRecordsWritten"))
        original_replace_partitions(self, table, df, partition_by)

    monkeypatch.setattr(orders, "MOST_CHANGES_BROADCAST", most_changes)
    monkeypatch.setattr(TableStore, "replace_partitions", replace_with_shuffle_metrics)
    assert (
        values(orders.merge_order_updates(spark, source, store.folder), "sale_id")
        == changed_ids
    )

    assert sum(shuffle_record_counts) == shuffled
    stored_df = store.read("fact_sales")
    expected_statuses = [(n, 2 if n in changed_ids else 1) for n in range(1, 403)]
    assert values(stored_df, "sale_id", "status_id") == expected_statuses
    row_positions = values(
        stored_df, "_metadata.file_path", "_metadata.row_index", "product_id"
    )
    file_product_pairs = [
        (file_path, product_id) for file_path, _, product_id in row_positions
    ]
    assert file_product_pairs == sorted(file_product_pairs)


def test_branch_month_mart_shuffles_sales_once(spark, landing, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_PIECE", 20)
    source = write_edge_case_tables(landing)
    mart_df = build_branch_month_mart(open_warehouse(spark, source), DEFAULTS)

    scans = re.findall(r"FileScan parquet \[(.*?)]", plan_of(mart_df))
    [sales_scan] = [scan for scan in scans if "unit_price" in scan]
    assert "order_number" in sales_scan and "customer_id" in sales_scan
    assert not re.search(
        r"hashpartitioning\([^)]*(order_number|customer_id)", plan_of(mart_df)
    )
    assert_matches_sql(mart_df, load_sql_definition("branch_month_mart"), source)


def test_large_group_distinct_counts_are_exact_with_bounded_buckets(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_PIECE", 100)
    df = spark.range(6_000).selectExpr(
        "CASE WHEN id < 2000 THEN NULL WHEN id < 5000 THEN -1 ELSE id % 50 END AS shop",
        "nullif(string(id div 2), '7') AS receipt",
        "nullif(id % 700, 0) AS buyer",
        "id",
    )
    agg_args = (
        ["shop"],
        {"total": col("id")},
        {"receipts": "receipt", "buyers": "buyer"},
    )
    actual_df = distinct.aggregate_with_distinct_counts(df, *agg_args)
    expected_df = df.groupBy("shop").agg(
        F.sum("id"), *map(count_distinct, ["receipt", "buyer"])
    )

    assert values(actual_df, *actual_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert (
        max(map(max, values(distinct.aggregate_by_bucket(df, *agg_args), *agg_args[2])))
        <= 100
    )
