"""Tests for the data quality gate, audits and report runs."""

import pytest

from tallyhouse import Warehouse, open_warehouse
from tallyhouse.kpis import KPI_REPORTS
from tallyhouse.plans.reporting import (
    QUALITY_REPORT,
    VALIDATION_REPORTS,
    kpi_report_run,
    quality_gate,
    get_report_table_name,
    validation_report_run,
)
from tallyhouse.reports.views import view_branch_metrics
from tallyhouse.validation import audits, profiles, violations
from tallyhouse.validation.checks import GATE_CHECKS, Check, run_checks
from tests.rows import UNKNOWN_KEY, make_fact_row, day, make_sale_row
from tests.support import values


@pytest.fixture
def healthy(landing):
    """Return a landing zone whose data passes every check, several exactly at the threshold."""
    landing.put(
        dim_customer=[{}] * 4 + [{"customer_active": False}],
        fact_sales=[make_sale_row(unit_cost=100, unit_discount=50)],
        fact_survey=[make_fact_row(overall_score=9)],
    )
    return landing


def get_non_passing_checks(results) -> dict[str, str]:
    return {
        result.check_name: result.status
        for result in results
        if result.status != "PASS"
    }


@pytest.mark.parametrize(
    "check, status, fault",
    [
        (
            "sales_product",
            "FAIL",
            {"fact_sales": [make_sale_row(product_id=UNKNOWN_KEY)]},
        ),
        (
            "sales_customer",
            "FAIL",
            {"fact_sales": [make_sale_row(customer_id=UNKNOWN_KEY)]},
        ),
        (
            "sales_branch",
            "FAIL",
            {"fact_sales": [make_sale_row(branch_id=UNKNOWN_KEY)]},
        ),
        ("sales_employee", "FAIL", {"fact_sales": [make_sale_row(employee_id=None)]}),
        (
            "sales_date",
            "FAIL",
            {"fact_sales": [make_sale_row(sale_date_id=UNKNOWN_KEY)]},
        ),
        (
            "employee_branch",
            "FAIL",
            {"dim_employee": [{"home_branch_id": UNKNOWN_KEY}]},
        ),
        ("required_fields", "WARNING", {"fact_sales": [make_sale_row(quantity=None)]}),
        (
            "price_covers_cost",
            "WARNING",
            {"fact_sales": [make_sale_row(unit_cost=100.01)]},
        ),
        (
            "discount_cap",
            "WARNING",
            {"fact_sales": [make_sale_row(unit_discount=50.01)]},
        ),
        (
            "date_order",
            "WARNING",
            {"fact_sales": [make_sale_row(order_date_id=day("2024-01-11"))]},
        ),
        (
            "inactive_customers",
            "WARNING",
            {"dim_customer": [{"customer_active": False}]},
        ),
        ("inactive_products", "WARNING", {"dim_product": [{"product_active": False}]}),
        (
            "mean_satisfaction",
            "WARNING",
            {"fact_survey": [make_fact_row(overall_score=5)]},
        ),
        ("mean_satisfaction", "FAIL", {"fact_survey": []}),
    ],
)
def test_injected_fault_triggers_only_the_matching_check(
    spark, healthy, check, status, fault
):
    assert get_non_passing_checks(
        run_checks(open_warehouse(spark, healthy.put(**fault)))
    ) == {check: status}


def test_check_execution_error_does_not_fail_other_checks(spark, healthy):
    warehouse = open_warehouse(spark, healthy.path)
    without_products = Warehouse(
        spark, lambda name: warehouse[name.replace("dim_product", "gone")]
    )
    invalid_check = Check(
        "broken", "fact_sales", "count(no_such_column)", "a mistaken check"
    )
    assert get_non_passing_checks(
        run_checks(without_products, [*GATE_CHECKS, invalid_check])
    ) == dict.fromkeys(["sales_product", "inactive_products", "broken"], "FAIL")


def test_quality_gate_returns_verdict_and_persists_run_history(spark, healthy, store):
    verdicts = []
    for fault in ({}, {"quantity": None}, {"quantity": None, "branch_id": UNKNOWN_KEY}):
        results_df = quality_gate(
            spark, healthy.put(fact_sales=[make_sale_row(**fault)]), store.folder
        )
        verdicts += set(values(results_df, "verdict"))

    history_df = store.read(QUALITY_REPORT).where("elapsed_ms >= 0 AND message != ''")
    runs_df = history_df.groupBy("run_at", "passes", "warnings", "failures").count()
    assert verdicts == ["READY", "REVIEW", "BLOCKED"]
    assert [run[1:] for run in sorted(runs_df.collect())] == [
        (13, 0, 0, 13),
        (12, 1, 0, 13),
        (11, 1, 1, 13),
    ]


def test_null_employee_id_is_orphan_but_not_foreign_key_violation(spark, landing):
    source = landing.put(fact_sales=[make_sale_row(employee_id=None)])
    orphans_df = audits.audit_orphan_keys(spark, source).where("orphans > 0")
    assert orphans_df.collect() == [("employee", 1)]
    assert violations.foreign_key_violations(spark, source).isEmpty()


def test_each_row_rule_violation_is_reported_once(spark, landing):
    source = landing.put(
        dim_branch=[{"branch_code": "𝒜" * 10}, {"branch_code": "B2" + " " * 9}],
        fact_sales=[
            make_sale_row(price=-1, unit_discount=-0.5),
            make_sale_row(price=None, unit_discount=5),
            make_sale_row(),
        ],
    )
    assert sorted(violations.row_rule_violations(spark, source).collect()) == [
        ("dim_branch", 2, "branch_code", "length"),
        ("fact_sales", 1, "unit_discount", "range"),
        ("fact_sales", 1, "unit_price", "range"),
        ("fact_sales", 2, "unit_price", "required"),
    ]


def test_integer_means_are_truncated_toward_zero(spark, landing):
    source = landing.put(
        fact_sales=[
            make_sale_row(quantity=1, delivery_date_id=day("2024-01-09")),
            make_sale_row(quantity=2, delivery_date_id=day("2024-01-08")),
        ]
    )
    assert audits.audit_sales_values(spark, source).first().mean_quantity == 1
    assert audits.audit_delivery_dates(spark, source).first().mean_lead_days == -1


def test_stored_percentages_round_half_away_from_zero_or_become_null(spark, landing):
    traffic = enumerate([(1, 800), (1, -800), (201, 20_000), (1, 0), (10, 1)], start=1)
    source = landing.put(
        fact_web=[
            make_fact_row(f"2024-0{m}-01", conversions=c, sessions=s)
            for m, (c, s) in traffic
        ]
    )
    monthly_rows = sorted(profiles.profile_web_by_month(spark, source).collect())
    rates = [str(row.conversion_pct) for row in monthly_rows]
    assert rates == ["0.13", "-0.13", "1.01", "None", "None"]


def test_view_is_queryable_by_name_and_includes_branches_without_sales(spark, healthy):
    view_branch_metrics(spark, healthy.path)
    no_sales_df = spark.sql(
        "SELECT * FROM view_branch_metrics WHERE branch_name = 'Punto 2'"
    )
    assert no_sales_df.collect() == [
        ("Punto 2", "Miralago", 0, None, None, None, None, 0)
    ]


def test_report_runs_persist_all_reports_and_overwrite_on_rerun(spark, healthy, store):
    validation_report_run(spark, healthy.path, store.folder)
    kpi_report_run(spark, healthy.path, store.folder)
    kpi_report_run(
        spark, healthy.put(fact_sales=[make_sale_row("2024-05-01")]), store.folder
    )

    assert all(
        store.exists(get_report_table_name(report))
        for report in VALIDATION_REPORTS + KPI_REPORTS
    )
    assert values(store.read("reports/kpi_sales_vs_budget"), "cal_month") == [5]
