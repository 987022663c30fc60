"""Tests for the full refresh, monthly partitioning and the deployment that runs both."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, input_file_name

from tallyhouse import Settings, open_warehouse
from tallyhouse.kpis import kpi_sales_vs_budget
from tallyhouse.loads.layout import cluster_fact_tables
from tallyhouse.loads.orders import append_new_orders, merge_order_updates
from tallyhouse.loads.refresh import warehouse_full_refresh
from tallyhouse.loads.screening import EmptyDimensionError
from tallyhouse.measures.grains import TOTAL
from tallyhouse.measures.sales import measure_channel_growth
from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import validate_table
from tallyhouse.plans.deploy import warehouse_deploy_run
from tallyhouse.schema import FACT_SALES, FACT_SURVEY, WAREHOUSE_TABLES
from tallyhouse.validation import violations
from tests.awkward import write_edge_case_tables
from tests.rows import make_calendar_rows, make_fact_row, day, message, make_sale_row
from tests.support import assert_same_rows, executed_plans, plan_of, stopping_at, values


def test_full_refresh_enforces_constraints_without_losing_rows(spark, landing, store):
    raw_tables = open_warehouse(spark, write_edge_case_tables(landing))
    counts_df = warehouse_full_refresh(spark, raw_tables, store.folder)

    assert counts_df.where(
        "rows_loaded = 0 OR rows_read != rows_loaded + rows_refused"
    ).isEmpty()
    assert violations.row_rule_violations(spark, store.folder).isEmpty()
    assert violations.unique_key_violations(spark, store.folder).isEmpty()
    assert violations.foreign_key_violations(spark, store.folder).isEmpty()
    for table in WAREHOUSE_TABLES:
        quarantined_rows = (
            store.read(f"quarantine/{table.name}")
            .select("copies", *table.columns)
            .collect()
        )
        rejected_rows = [row[1:] for row in quarantined_rows for _ in range(row.copies)]
        loaded_rows = store.read(table.name).collect()
        assert_same_rows(loaded_rows + rejected_rows, raw_tables[table.name].collect())


def test_rejections_cascade_and_deduplication_considers_only_valid_rows(
    spark, landing, store
):
    source = landing.put(
        dim_branch=[{}, {"branch_code": "B1"}],
        dim_employee=[{}, {"home_branch_id": 2}],
        fact_sales=[
            make_sale_row(order_number="X", employee_id=2, quantity=0),
            make_sale_row(order_number="X", employee_id=None),
            make_sale_row(order_number="X"),
        ],
        fact_finance=[
            make_fact_row(),
            make_fact_row(),
            make_fact_row(),
            make_fact_row(expenses=99),
        ],
    )
    warehouse_full_refresh(spark, source, store.folder)

    assert values(store.read("fact_sales"), "sale_id") == [2]
    assert values(store.read("quarantine/fact_sales"), "sale_id", "reasons") == [
        (1, ["unknown:employee_id", "range:quantity"]),
        (3, ["duplicate:order_number"]),
    ]
    assert values(store.read("fact_finance"), "expenses") == [15]
    assert values(store.read("quarantine/fact_finance"), "expenses", "copies") == [
        (15, 2),
        (99, 1),
    ]


def test_missing_columns_use_defaults_and_empty_dimension_aborts_refresh(
    spark, landing, store
):
    landing.put(dim_customer=[{"customer_active": None}])
    landing.put_file("dim_product", "first", [{}], omit=["product_active", "brand"])
    landing.put_file("fact_sales", "first", [make_sale_row()], omit=["unit_discount"])
    warehouse_full_refresh(spark, landing.path, store.folder)

    with pytest.raises(EmptyDimensionError, match="dim_product"):
        warehouse_full_refresh(
            spark, landing.put(dim_product=[{"sku": "x" * 51}]), store.folder
        )

    assert values(store.read("dim_product"), "product_active", "brand") == [
        (True, None)
    ]
    assert values(store.read("dim_customer"), "customer_active") == [None]
    assert values(store.read("fact_sales"), "unit_discount") == [0]


def test_clustering_partitions_by_month_and_sorts_within_partitions(
    spark, landing, store
):
    raw_tables = open_warehouse(spark, write_edge_case_tables(landing))
    partitions_df = cluster_fact_tables(
        spark, raw_tables, store.folder, sales_key="customer_id"
    )
    stored_df = store.read("fact_sales")

    file_counts = values(partitions_df.where("table_name = 'fact_sales'"), "file_count")
    assert min(file_counts) >= 1 and sum(file_counts) == len(stored_df.inputFiles())
    assert_same_rows(
        stored_df.drop("cal_year", "cal_month").collect(),
        raw_tables["fact_sales"].collect(),
    )
    march_df = stored_df.where("cal_year = 2024 AND cal_month = 3").select(
        input_file_name(), "_metadata.row_index", "customer_id", "sale_date_id"
    )
    rows_in_file_order = sorted(march_df.collect())
    assert len(rows_in_file_order) > 5
    assert all("/cal_year=2024/cal_month=3/" in row[0] for row in rows_in_file_order)
    date_by_id = {row["date_id"]: row["calendar_date"] for row in make_calendar_rows()}
    keys = [
        (row.customer_id, date_by_id[row.sale_date_id]) for row in rows_in_file_order
    ]
    assert keys == sorted(keys)


def test_clustering_resumes_after_crash_and_rewrites_only_changed_tables(
    spark, landing, store
):
    source = landing.put(
        fact_sales=[make_sale_row()],
        fact_survey=[make_fact_row()],
        fact_finance=[make_fact_row()],
    )

    def get_table_versions() -> list[int]:
        fact_tables = ("fact_sales", "fact_survey", "fact_finance")
        return [store.current_writes(name)[-1].number for name in fact_tables]

    with stopping_at("fact_survey"):
        cluster_fact_tables(spark, source, store.folder)
    resumed_result = cluster_fact_tables(spark, source, store.folder).collect()
    assert_same_rows(
        cluster_fact_tables(spark, source, store.folder).collect(), resumed_result
    )
    assert get_table_versions() == [1, 1, 1]

    landing.put(fact_survey=[make_fact_row(), make_fact_row()])
    cluster_fact_tables(spark, source, store.folder, sales_key="branch_id")
    assert get_table_versions() == [2, 2, 1]


def test_in_place_clustering_rewrites_only_after_new_rows_or_new_calendar(
    spark, landing, store
):
    raw_tables = open_warehouse(
        spark, landing.put(fact_sales=[make_sale_row()], fact_survey=[make_fact_row()])
    )
    fact_tables = ("fact_sales", "fact_survey", "fact_finance")
    for name in ("dim_date", *fact_tables):
        store.replace(name, raw_tables[name])

    def cluster_and_get_versions() -> list[int]:
        assert cluster_fact_tables(spark, store.folder, store.folder).count() == 2
        return [store.current_writes(name)[-1].number for name in fact_tables]

    assert cluster_and_get_versions() == cluster_and_get_versions() == [2, 2, 2]
    store.append("fact_sales", raw_tables["fact_sales"])
    assert cluster_and_get_versions() == [4, 2, 2]
    store.replace("dim_date", raw_tables["dim_date"])
    assert cluster_and_get_versions() == [5, 3, 3]


def test_reports_prune_partitions_without_losing_rows(spark, landing, store):
    sales = [
        make_sale_row("2023-01-10", 1),
        make_sale_row("2024-01-10", 2),
        make_sale_row("2024-12-10", 4),
    ]
    full_calendar_tables = open_warehouse(spark, landing.path)
    for name in ("dim_date", "dim_channel"):
        store.replace(name, full_calendar_tables[name])
    short_calendar_source = landing.put(
        fact_sales=sales, dim_date=make_calendar_rows(last=date(2024, 6, 30))
    )
    cluster_fact_tables(spark, short_calendar_source, store.folder)
    next_batch = open_warehouse(
        spark, landing.put(fact_sales=[make_sale_row("2024-01-11", 8)])
    )
    store.append("fact_sales", next_batch["fact_sales"])

    report_df = kpi_sales_vs_budget(spark, store.folder)
    growth_df = measure_channel_growth(
        spark, store.folder, grains=TOTAL, where={"cal_year": 2024}
    )

    assert "PartitionFilters: [((cal_year" in plan_of(report_df)
    assert values(report_df, "cal_month", "net_sales") == [(1, 10), (12, 4)]
    assert values(growth_df, "net_sales", "prior_sales") == [(14, 1)]


def test_clustered_fact_table_stays_partitioned_after_append_and_merge(
    spark, landing, store
):
    source = landing.put(fact_sales=[make_sale_row()], order_feed=[message(1, "NEW")])
    store.replace("dim_date", open_warehouse(spark, source)["dim_date"])
    cluster_fact_tables(spark, source, store.folder)
    append_new_orders(spark, source, store.folder)
    landing.put(
        order_feed=[message(2, "NEW", status_id=2), message(3, "O1", status_id=3)]
    )

    assert values(
        merge_order_updates(spark, source, store.folder), "new_status_id"
    ) == [2, 3]
    assert any(
        "/cal_year=2024/" in file for file in store.read("fact_sales").inputFiles()
    )
    for year in (2024, 2025):
        report_df = kpi_sales_vs_budget(spark, store.folder, Settings(year=year))
        assert values(report_df, "net_sales") == [100]


def test_append_and_merge_preserve_partition_pruning_and_sort_order(
    spark, landing, store
):
    keys = [3, 1, 2, 3, 1]
    source = landing.put(
        fact_sales=[
            make_sale_row(d, branch_id=key)
            for d in ("2025-01-10", "2024-05-05")
            for key in keys
        ],
        order_feed=[
            *[
                message(n, f"N{n}", sale_date="2025-02-01", branch_id=k)
                for n, k in enumerate(keys)
            ],
            message(8, "LATE", "2025-03-01", branch_id=2),
            message(9, "O1", status_id=2),
        ],
    )
    cluster_fact_tables(spark, source, store.folder, sales_key="branch_id")
    append_new_orders(spark, source, store.folder)
    merge_order_updates(spark, source, store.folder)

    assert store.read("fact_sales").columns == [
        *FACT_SALES.columns,
        "cal_year",
        "cal_month",
    ]
    warehouse = open_warehouse(spark, store.folder)
    for month, write_suffix, row_count in (
        (5, "-full", 5),
        (2, "-add", 5),
        (1, "-swap", 6),
    ):
        month_df = warehouse.in_months("fact_sales", col("cal_month") == month)
        rows = month_df.select(input_file_name(), "branch_id").collect()
        files, branch_ids = zip(*sorted(rows, key=lambda row: row[0]), strict=True)
        assert "DataFilters: []" in plan_of(month_df) and "Filter (" not in plan_of(
            month_df
        )
        assert all(
            write_suffix in file and f"/cal_month={month}/" in file for file in files
        )
        assert len(branch_ids) == row_count and list(branch_ids) == sorted(branch_ids)


def test_refresh_with_large_dimensions_limits_sales_scans_and_shuffles_full_rows_once(
    spark, landing, large_dimensions
):
    with executed_plans(spark) as plans:
        warehouse_full_refresh(spark, write_edge_case_tables(landing))
    scans = re.findall(r"FileScan parquet .*fact_sales\.parquet.*", "\n".join(plans))
    full_scans = [
        scan for scan in scans if all(f"{name}#" in scan for name in FACT_SALES.columns)
    ]
    shuffle_plans = [
        plan
        for plan in plans
        if "SortMergeJoin" in plan and any(s in plan for s in full_scans)
    ]

    assert len(scans) == 5
    assert len(shuffle_plans) == 1 and shuffle_plans[0].count("SortMergeJoin") == 1


def test_rejects_same_rows_when_unmatched_keys_exceed_broadcast_limit(
    spark, landing, large_dimensions, monkeypatch
):
    raw_tables = open_warehouse(spark, write_edge_case_tables(landing))
    expected = validate_table(
        raw_tables["fact_survey"], FACT_SURVEY, raw_tables
    ).refused.collect()
    monkeypatch.setattr(constraints, "is_small", lambda _: False)
    actual = validate_table(
        raw_tables["fact_survey"], FACT_SURVEY, raw_tables
    ).refused.collect()
    assert any("unknown:customer_id" in row.reasons for row in actual)
    assert_same_rows(actual, expected)


def test_deployment_resumes_after_crash_unless_source_changed(spark, landing, store):
    invalid_sale = make_sale_row(price=7, delivery_date_id=day("2030-01-01") + 10**6)
    landing.put(fact_sales=[make_sale_row(price=1)], fact_survey=[make_fact_row()])
    with stopping_at("reports/warehouse_summary"):
        warehouse_deploy_run(spark, landing.path, store.folder)

    landing.put(fact_sales=[make_sale_row(), invalid_sale])
    with stopping_at("reports/quality_gate"):
        warehouse_deploy_run(spark, landing.path, store.folder)
    writes_before_resume = store.current_writes("fact_sales")

    report_df = warehouse_deploy_run(spark, landing.path, store.folder)
    assert report_df.collect() == [(1, 100, "NOT_MET", "READY")]
    assert store.current_writes("fact_sales") == writes_before_resume


def test_validation_with_many_violations_does_not_shuffle_or_materialize_valid_rows(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(constraints, "fits_in_broadcast", lambda df: df.count() < 10)
    duplicates = [
        make_sale_row(order_number="X", quantity=0),
        make_sale_row(order_number="X"),
        make_sale_row(order_number="X"),
    ]
    raw_tables = open_warehouse(
        spark, landing.put(fact_sales=duplicates + [make_sale_row(product_id=77)] * 20)
    )
    valid_df, rejected_df = validate_table(
        raw_tables["fact_sales"], FACT_SALES, raw_tables
    )

    assert values(valid_df, "sale_id") == [2]
    assert values(rejected_df, "sale_id", "reasons", "copies") == [
        (1, ["range:quantity"], 1),
        (3, ["duplicate:order_number"], 1),
        *[(n, ["unknown:product_id"], 1) for n in range(4, 24)],
    ]
    assert set(raw_tables["fact_sales"].inputFiles()) <= set(valid_df.inputFiles())
    assert "hashpartitioning" not in plan_of(valid_df)
