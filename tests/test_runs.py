"""Tests for release workflows: incremental updates, acceptance checks, diffs and publishing."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse import open_warehouse
from tallyhouse.analytics.branches import MART, branch_month_mart
from tallyhouse.catalog import load_sql_definition
from tallyhouse.loads.catalog import LOAD_TIME, publish_warehouse_catalog
from tallyhouse.loads.dimensions import load_customer_dimension
from tallyhouse.loads.layout import cluster_fact_tables
from tallyhouse.loads.orders import append_new_orders, merge_order_updates
from tallyhouse.plans import release
from tallyhouse.plans.acceptance import REPORT_CHECKS, ReportCheck, acceptance_suite_run
from tallyhouse.plans.update import warehouse_update_run
from tallyhouse.reports.sales import report_monthly_sales
from tallyhouse.reports.views import PERSISTENT_VIEWS
from tests.awkward import write_edge_case_tables
from tests.rows import LandingZone, make_fact_row, day, message, make_sale_row
from tests.support import assert_matches_sql, assert_same_rows, stopping_at, values


def test_update_resumes_after_crash_and_restates_only_affected_months(
    spark, landing, store
):
    source = landing.put(
        fact_sales=[
            make_sale_row("2024-05-05"),
            make_sale_row("2025-01-10", delivery_date_id=None),
        ],
        order_feed=[
            message(1, "NEW", quantity=2),
            message(2, "NEW", "2025-02-01", delivery_date="2025-01-16"),
            message(3, "O2", delivery_date="2025-01-15"),
            message(4, "UNPRICED", unit_price=None),
        ],
    )
    with stopping_at(MART, after=1):
        warehouse_update_run(spark, source, store.folder)
    restated_df = warehouse_update_run(spark, source, store.folder)

    assert restated_df.collect() == [(1, 2025, 1, 100, 300, 1, 2, 1, 1, 0, 2, 0, 1)]
    assert values(store.read("quarantine/order_feed"), "message_id") == [4]
    writes = store.current_writes("fact_sales"), store.current_writes(MART)
    assert store.partitions(writes[1][-1]) == {"cal_year=2025/cal_month=1"}
    updated_warehouse = open_warehouse(spark, store.folder).otherwise(
        open_warehouse(spark, source)
    )
    recomputed_df = branch_month_mart(spark, updated_warehouse)
    assert_same_rows(
        store.read(MART).select(recomputed_df.columns).collect(),
        recomputed_df.collect(),
    )

    assert warehouse_update_run(spark, source, store.folder).isEmpty()
    assert (store.current_writes("fact_sales"), store.current_writes(MART)) == writes


def test_acceptance_suite_flags_slow_and_failing_checks_and_keeps_old_reports(
    spark, landing, tmp_path
):
    source = landing.put(fact_sales=[make_sale_row()], fact_survey=[make_fact_row()])
    report_dir = tmp_path / "reports"
    checks = [
        ReportCheck(
            "broken", lambda _, tables: tables["fact_sales"].select("no_such_column")
        ),
        ReportCheck("slow", report_monthly_sales, limit_ms=0),
        REPORT_CHECKS[2],
    ]
    assert (
        acceptance_suite_run(spark, source, str(report_dir), reports=[]).first().verdict
        == "READY"
    )
    result_df = acceptance_suite_run(spark, source, str(report_dir), reports=checks)
    *_, broken, slow, _ = result_df.collect()

    assert (broken.actual, broken.report_line, broken.verdict) == (
        None,
        "[FAIL] broken",
        "BLOCKED",
    )
    assert (slow.actual, slow.data_status, slow.report_line) == (
        1,
        "PASS",
        "[WARNING] slow",
    )
    _, latest_report = (
        file.read_text() for file in sorted(report_dir.glob("acceptance-*.txt"))
    )
    assert (
        "14 passed, 1 warned, 1 failed\nFailed: broken\nWarned: slow\n" in latest_report
    )
    assert "    channel_name | sale_count\n    Tienda | 1\n" in latest_report


def test_release_diff_reports_row_and_schema_changes(spark, landing, store, tmp_path):
    old = landing.put(
        fact_finance=[make_fact_row(), make_fact_row(), make_fact_row(branch_id=2)]
    )
    customers = [
        {},
        {"customer_name": "cliente 2", "segment": None},
        {"customer_id": 4},
    ]
    new = LandingZone(tmp_path / "next").put(
        dim_customer=customers, fact_finance=[make_fact_row()]
    )
    new = open_warehouse(spark, new)
    schema_changes = {"status_id": col("status_id").cast("int"), "note": lit("added")}
    new = new.replacing(
        dim_status=new["dim_status"].drop("is_final").withColumns(schema_changes)
    )

    assert sorted(
        release.warehouse_release_diff(spark, old, new, store.folder).collect()
    ) == [
        ("dim_customer", "2", "CHANGED", "customer_name,segment"),
        ("dim_customer", "3", "REMOVED", None),
        ("dim_customer", "4", "ADDED", None),
        ("fact_finance", f"{day('2024-01-01')}|2", "REMOVED", None),
    ]
    diff_counts = {
        row[0]: row[1:] for row in store.read(release.DIFF_SUMMARY_REPORT).collect()
    }
    assert (len(diff_counts), diff_counts["dim_customer"], diff_counts["dim_date"]) == (
        11,
        (1, 1, 1),
        (0, 0, 0),
    )
    assert sorted(store.read(release.COLUMN_CHANGES_REPORT).collect()) == [
        ("dim_status", "is_final", "boolean", None),
        ("dim_status", "note", None, "string"),
        ("dim_status", "status_id", "bigint", "int"),
    ]


def test_views_are_readable_from_new_session_and_publishing_is_idempotent(
    spark, landing
):
    source = write_edge_case_tables(landing)
    spark.sql("CREATE NAMESPACE viewed")
    spark.sql(
        f"CREATE TABLE viewed.fact_sales USING parquet LOCATION '{source}/events.parquet'"
    )
    for _ in range(2):
        publish_warehouse_catalog(spark, source, namespace="viewed")
    for view in PERSISTENT_VIEWS:
        view_df = spark.newSession().sql(f"SELECT * FROM viewed.{view}")
        assert_matches_sql(view_df, load_sql_definition(view), source)


def test_published_tables_reflect_later_loads_with_audit_timestamps(
    spark, landing, tmp_path
):
    feed = [message(1, "NEW"), message(2, "O1", status_id=3)]
    source = landing.put(
        fact_sales=[make_sale_row(), make_sale_row("2024-06-06")], order_feed=feed
    )
    target = str(tmp_path / "published tables")
    initial_load_time = datetime(2020, 1, 1)
    publish_warehouse_catalog(
        spark, source, target, namespace="live", loaded_at=initial_load_time
    )
    cluster_fact_tables(spark, target, target)
    append_new_orders(spark, source, target)
    merge_order_updates(spark, source, target)
    load_customer_dimension(spark, landing.put(dim_customer=[{}]), target)

    reader_session = spark.newSession()
    sales_df = reader_session.sql(
        "SELECT sale_id, status_id, year(created_at) > 2020 FROM live.fact_sales"
    )
    assert sorted(sales_df.collect()) == [(1, 3, False), (2, 1, False), (3, 1, True)]
    assert values(
        reader_session.table("live.view_sales_by_category"), "sale_count"
    ) == [3]
    assert values(reader_session.table("live.dim_customer"), "modified_at") == [
        LOAD_TIME
    ]
    with pytest.raises(ValueError, match="published as live"):
        publish_warehouse_catalog(spark, source, target, namespace="other")
