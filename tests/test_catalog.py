"""Test querying a published catalog namespace from other Spark sessions."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyhouse import Settings, Targets, open_warehouse
from tallyhouse.kpis import kpi_sales_vs_budget
from tallyhouse.loads.catalog import publish_sql_measures, publish_warehouse_catalog
from tallyhouse.loads.compaction import compact_sales_fact
from tallyhouse.loads.layout import cluster_fact_tables
from tallyhouse.loads.orders import append_new_orders, merge_order_updates
from tallyhouse.loads.refresh import warehouse_full_refresh
from tallyhouse.measures.sales import measure_sales_margin
from tallyhouse.measures.scorecard import kpi_scorecard
from tallyhouse.sources.namespace import Namespace
from tests.awkward import write_edge_case_tables
from tests.rows import UNKNOWN_KEY, make_fact_row, message, make_sale_row
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    plan_of,
    collect_scan_metrics,
    values,
)

JANUARY_FILTER = "cal_year = 2025 AND cal_month = 1"
NET_SALES_EXPR = "sum(measured.net_sales(unit_price, unit_discount, quantity))"
COGS_EXPR = "sum(measured.cogs(unit_cost, quantity))"


def test_open_session_sees_subsequent_loads_and_prunes_partitions(
    spark, landing, store
):
    source = landing.put(
        fact_sales=[
            make_sale_row("2025-01-05"),
            make_sale_row("2024-06-06"),
            make_sale_row(sale_date_id=UNKNOWN_KEY),
        ],
        order_feed=[message(1, "NEW"), message(2, "O2", status_id=3)],
    )
    publish_warehouse_catalog(spark, source, store.folder, namespace="watched")
    reader_session = spark.newSession()

    def read_state() -> tuple[list, list, int]:
        january_df = reader_session.sql(
            f"SELECT * FROM watched.fact_sales WHERE {JANUARY_FILTER}"
        )
        status_ids = values(reader_session.table("watched.fact_sales"), "status_id")
        return (
            status_ids,
            values(reader_session.table("watched.dim_branch"), "branch_id"),
            collect_scan_metrics(january_df).files,
        )

    assert read_state() == ([1, 1, 1], [1, 2, 3], 1)
    append_new_orders(spark, source, store.folder)
    assert read_state() == ([1, 1, 1, 1], [1, 2, 3], 2)
    merge_order_updates(spark, source, store.folder)
    assert read_state() == ([1, 1, 1, 3], [1, 2, 3], 2)
    compact_sales_fact(spark, store.folder)
    assert read_state() == ([1, 1, 1, 3], [1, 2, 3], 1)
    cluster_fact_tables(spark, store.folder, store.folder, sales_key="branch_id")
    assert read_state()[0] == [1, 1, 1, 3]
    warehouse_full_refresh(spark, landing.put(dim_branch=[{}]), store.folder)
    assert read_state() == ([1, 1], [1], 1)

    assert values(
        reader_session.table("watched.view_sales_by_category"), "sale_count"
    ) == [2]
    assert reader_session.sql("SHOW PARTITIONS watched.fact_sales").count() == 2
    report_df = kpi_sales_vs_budget(spark, "catalog:watched")
    assert "PartitionFilters: [((cal_year" in plan_of(report_df)
    assert values(report_df, "cal_month", "net_sales") == [(6, 100)]


def test_table_swap_is_atomic_on_crash(spark, landing, store):
    source = landing.put(
        fact_sales=[make_sale_row("2024-01-05", 1), make_sale_row("2024-02-05", 2)]
    )
    publish_warehouse_catalog(spark, source, store.folder, namespace="switched")
    reader_session = spark.newSession()
    original_relocate = Namespace._relocate
    updated_warehouse = open_warehouse(
        spark,
        landing.put(
            fact_sales=[make_sale_row("2024-02-05", 4), make_sale_row(price=8)]
        ),
    )

    def crash_before_swap(*_: object) -> None:
        raise SimulatedCrash

    def crash_after_swap(*args: object) -> None:
        crash_before_swap(original_relocate(*args))

    for crash, expected_prices in (
        (crash_before_swap, [1, 2]),
        (crash_after_swap, [4, 8]),
    ):
        with patch.object(Namespace, "_relocate", crash), pytest.raises(SimulatedCrash):
            store.replace("fact_sales", updated_warehouse["fact_sales"], label="later")
        assert (
            values(reader_session.table("switched.fact_sales"), "unit_price")
            == expected_prices
        )
    store.replace("fact_sales", updated_warehouse["fact_sales"].limit(0))
    assert reader_session.table("switched.fact_sales").isEmpty()


def test_sql_measures_support_grouping_and_reflect_new_loads_and_settings(
    spark, landing, store
):
    source = write_edge_case_tables(landing)
    reader_session = spark.newSession()
    publish_sql_measures(spark, source, store.folder, namespace="measured")
    by_segment_df = reader_session.sql(
        f"""SELECT segment, {NET_SALES_EXPR} net_sales, {COGS_EXPR} cogs,
                   measured.sales_attainment({NET_SALES_EXPR}) sales_attainment,
                   measured.gross_profit({NET_SALES_EXPR}, {COGS_EXPR}) gross_profit,
                   measured.margin({NET_SALES_EXPR}, {COGS_EXPR}) margin,
                   measured.margin_met({NET_SALES_EXPR}, {COGS_EXPR}) margin_met
            FROM measured.fact_sales LEFT JOIN measured.dim_customer USING (customer_id)
            WHERE cal_year = 2024 GROUP BY segment"""
    )
    measure_options = {"grains": {"segment": ["segment"]}, "where": {"cal_year": 2024}}
    expected_df = measure_sales_margin(spark, source, **measure_options)
    assert_same_rows(
        by_segment_df.collect(), expected_df.select(by_segment_df.columns).collect()
    )
    reader_session.sql("USE measured")
    assert reader_session.sql("SELECT * FROM scorecard()").count() == 17

    settings = Settings(
        date(2024, 1, 31), targets=Targets(delivery_days=2, branch_area_m2=50)
    )
    landing.put(fact_web=[make_fact_row(), make_fact_row("2023-12-01")])
    publish_sql_measures(spark, source, store.folder, settings, namespace="measured")
    scorecard_rows = reader_session.sql("SELECT * FROM scorecard()").collect()
    assert_same_rows(scorecard_rows, kpi_scorecard(spark, source, settings).collect())

    on_target_source = landing.put(
        fact_sales=[make_sale_row(price=0.04, unit_cost=0.03, quantity=7)]
    )
    store.replace("fact_sales", open_warehouse(spark, on_target_source)["fact_sales"])
    assert (
        dict(reader_session.sql("SELECT * FROM row_counts()").collect())["fact_sales"]
        == 1
    )
    totals_df = reader_session.sql(
        f"SELECT {NET_SALES_EXPR}, margin_met({NET_SALES_EXPR}, {COGS_EXPR}) FROM fact_sales"
    )
    assert totals_df.collect() == [(Decimal("0.28"), 1)]
    no_sales_margin_df = reader_session.sql(
        f"SELECT margin({NET_SALES_EXPR}, {COGS_EXPR}) FROM fact_sales WHERE false"
    )
    assert no_sales_margin_df.collect() == [(0,)]
