"""Tests for joins that avoid shuffling the fact table when both sides are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, length

from tallyhouse.catalog import JOBS, load_sql_definition
from tallyhouse.loads import buckets as bucketing
from tallyhouse.loads.buckets import BucketedWarehouse, bucket_sales_fact
from tallyhouse.loads.orders import append_new_orders
from tallyhouse.operators import membership
from tallyhouse.operators.star import Star
from tallyhouse.sources.scratch import stage
from tests.awkward import write_edge_case_tables
from tests.rows import LandingZone, message, make_sale_row
from tests.support import (
    assert_matches_sql,
    executed_plans,
    collect_plan_metrics,
    plan_of,
    values,
)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    folder = write_edge_case_tables(LandingZone(tmp_path_factory.mktemp("landing")))
    bucket_sales_fact(spark, folder, namespace="paired", buckets=16)
    return folder


def test_bucketed_customer_join_avoids_shuffle(spark, source, large_dimensions):
    bucketed_warehouse = BucketedWarehouse(spark, "paired", source)
    sql_df = spark.sql("SELECT sale_id, segment FROM paired.bucketed_sales")
    star_df = Star(spark, bucketed_warehouse, "fact_sales", keep_unmatched=True).rows(
        ["segment"]
    )
    unbucketed_df = Star(spark, source, "fact_sales", keep_unmatched=True).rows(
        ["segment"]
    )

    for joined_df in (sql_df, star_df):
        assert "SortMergeJoin" in plan_of(joined_df) and "Exchange" not in plan_of(
            joined_df
        )
        assert values(joined_df, "sale_id", "segment") == values(
            unbucketed_df, "sale_id", "segment"
        )
    assert sorted(star_df.columns) == sorted(unbucketed_df.columns)


def test_skewed_customer_key_is_spread_across_buckets(spark, source):
    sales_df = BucketedWarehouse(spark, "paired", source)["fact_sales"]
    is_walk_in = col("customer_id") == 1
    bucket_counts_df = sales_df.groupBy(input_file_name()).agg(
        count("*"), count_if(is_walk_in)
    )
    _, row_counts, walk_in_counts = zip(*bucket_counts_df.collect(), strict=True)

    assert len(row_counts) == 16 and sum(walk_in_counts) > 0.3 * sum(row_counts)
    assert max(row_counts) < 2.5 * sum(row_counts) / 16


@pytest.mark.parametrize(
    "name",
    [
        "kpi_customer_ltv",
        "measure_ltv",
        "report_top_customers",
        "measures_under_filters",
    ],
)
def test_jobs_match_reference_sql_on_bucketed_tables(
    spark, source, large_dimensions, name
):
    result_df = JOBS[name](spark, BucketedWarehouse(spark, "paired", source))
    assert_matches_sql(result_df, load_sql_definition(name), source)


@pytest.mark.parametrize(
    ("table", "text", "row"),
    [
        ("fact_sales", "order_number", make_sale_row()),
        ("dim_customer", "customer_name", {}),
    ],
)
def test_buckets_fit_in_memory_for_highly_compressed_files(
    spark, landing, monkeypatch, table, text, row
):
    monkeypatch.setattr(bucketing, "BUCKET_BYTES", 100_000)
    num_rows = 300 * spark.sparkContext.defaultParallelism
    rows = [row | {"customer_id": n, text: "x" * 1_000} for n in range(num_rows)]
    bucket_sales_fact(spark, landing.put(**{table: rows}), namespace=f"wide_{table}")

    stored_df = BucketedWarehouse(spark, f"wide_{table}", landing.path)[table]
    bytes_per_file_df = stored_df.groupBy(input_file_name()).agg(
        F.sum(length(text)).alias("bytes")
    )
    sizes = values(bytes_per_file_df, "bytes")
    assert sum(sizes) == 1_000 * num_rows and max(sizes) < 2 * bucketing.BUCKET_BYTES


def test_rebuckets_only_when_source_files_change_and_other_sessions_see_update(
    spark, landing, tmp_path
):
    reader_session = spark.newSession()
    target = tmp_path / "in buckets"

    def run_bucketing() -> tuple[int, list]:
        options = {"namespace": "again", "bucket_key": "product_id"}
        bucket_sales_fact(spark, landing.path, str(target), **options)
        return len(list(target.iterdir())), values(
            reader_session.table("again.bucketed_sales"), "sku"
        )

    landing.put(fact_sales=[make_sale_row(product_id=None)])
    assert run_bucketing() == run_bucketing() == (1, [None])
    landing.put(fact_sales=[make_sale_row(product_id=2), make_sale_row(product_id=2)])
    assert run_bucketing() == (2, ["P2", "P2"])


@pytest.mark.parametrize(
    ("scans", "bits", "most_shuffled"),
    [
        (1, membership.MOST_BITS, 4_000),
        (2, membership.MOST_BITS, 4_000),
        (1, 64, 10**6),
    ],
)
def test_bloom_filter_reduces_shuffle_without_false_negatives(
    spark, large_dimensions, monkeypatch, scans, bits, most_shuffled
):
    def stage_orders(*range_args: int):
        return stage(
            spark.range(*range_args).selectExpr(
                "nullif(concat('O', id), 'O0') order_number"
            )
        )

    shuffle_counts = []

    def record_shuffle_counts(df):
        shuffle_counts.extend(collect_plan_metrics(df, "shuffleRecordsWritten"))
        assert re.search(r"might_contain\(.*order_number", plan_of(df))
        return df

    monkeypatch.setattr(membership, "MOST_BITS", bits)
    monkeypatch.setattr(membership, "compacted", record_shuffle_counts)
    stored_df = (
        stage_orders(0, 100_000)
        if scans == 1
        else stage_orders(0, 100_000).union(stage_orders(0, 200))
    )
    existing_keys_df = membership.find_existing_keys(
        stored_df, stage_orders(0, 120_000, 200), "order_number"
    )

    assert values(existing_keys_df, "order_number") == sorted(
        f"O{n}" for n in range(200, 100_000, 200)
    )
    assert 1_000 < sum(shuffle_counts) < most_shuffled


def test_append_builds_bloom_filter_from_incoming_batch(
    spark, landing, large_dimensions
):
    source = landing.put(
        fact_sales=[make_sale_row()] * 3,
        order_feed=[message(1, "O2"), message(2, "NEW")],
    )
    with executed_plans(spark) as plans:
        assert values(append_new_orders(spark, source), "appended") == [1]

    # The Bloom filter is built from the staged batch, whose scan follows it in the plan.
    [plan] = [plan for plan in plans if "might_contain" in plan]
    build_side_scan = re.search(
        r"bloom_filter_agg.*?(FileScan[^\n]*)", plan, re.DOTALL
    )[1]
    assert "/staged-" in build_side_scan and "fact_sales" not in build_side_scan
