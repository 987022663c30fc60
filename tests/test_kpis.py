"""KPI tests with hand-computed expected values, mostly at the target boundary."""

from datetime import date

import pytest

from tallyhouse import Settings, Targets, kpis
from tests.rows import UNKNOWN_KEY, make_fact_row, day, make_sale_row
from tests.support import values


def test_sales_vs_budget_applies_discount_once_by_default(spark, landing):
    source = landing.put(
        fact_sales=[
            make_sale_row(quantity=3, unit_discount=10),
            make_sale_row("2023-01-10"),
        ]
    )
    targets = Targets(monthly_budget=290)

    default_df = kpis.kpi_sales_vs_budget(spark, source, Settings(targets=targets))
    per_unit_settings = Settings(targets=targets, discount_per_unit=True)

    assert default_df.collect() == [(2024, 1, 290, 290, 100.0, "MET")]
    assert values(
        kpis.kpi_sales_vs_budget(spark, source, per_unit_settings),
        "net_sales",
        "status",
    ) == [(270, "NOT_MET")]


def test_report_year_is_derived_from_as_of_date_by_default(spark, landing):
    source = landing.put(
        fact_sales=[
            make_sale_row("2023-03-01"),
            make_sale_row("2023-01-01"),
            make_sale_row("2025-02-01"),
        ]
    )

    def get_report_months(settings: Settings) -> list:
        return [
            row[:2]
            for row in kpis.kpi_sales_vs_budget(spark, source, settings).collect()
        ]

    assert get_report_months(Settings(as_of=date(2024, 6, 1))) == [(2023, 1), (2023, 3)]
    assert get_report_months(Settings(year=2025)) == [(2025, 2)]


def test_gross_margin_target_is_inclusive(spark, landing):
    source = landing.put(
        fact_sales=[
            make_sale_row("2024-01-10", 0.28, unit_cost=0.21),
            make_sale_row("2024-02-10", 10**15, unit_cost="750000000000000.01"),
            make_sale_row("2024-03-10", 0),
        ]
    )
    report_df = kpis.kpi_gross_margin(spark, source)
    assert [row.status for row in sorted(report_df.collect())] == [
        "MET",
        "NOT_MET",
        "NOT_MET",
    ]


def test_average_ticket_counts_distinct_orders_and_requires_prior_year_month(
    spark, landing
):
    same_order_rows = [
        make_sale_row("2024-01-10", 55, order_number="X"),
        make_sale_row("2024-01-11", 55, order_number="X"),
    ]
    source = landing.put(
        fact_sales=[
            *same_order_rows,
            make_sale_row("2023-01-10"),
            make_sale_row("2024-02-10"),
            make_sale_row("2023-03-10"),
        ]
    )
    assert sorted(kpis.kpi_average_ticket(spark, source).collect()) == [
        (1, 110.0, 100.0, 10.0, "MET"),
        (2, 100.0, None, None, "NOT_MET"),
    ]


def test_growth_target_depends_on_channel_type(spark, landing):
    dated_prices = [("2024-01-10", 100), ("2024-10-10", 110)]
    source = landing.put(
        fact_sales=[
            make_sale_row(*s, channel_id=c) for c in (1, 2, 3) for s in dated_prices
        ]
    )
    report_df = kpis.kpi_channel_growth(spark, source).where("cal_quarter = 4")
    assert values(report_df, "channel_name", "growth_pct", "status") == [
        ("Aplicación", 10.0, "NOT_MET"),
        ("Portal WEB", 10.0, "NOT_MET"),
        ("Tienda", 10.0, "MET"),
    ]


@pytest.mark.parametrize(
    "totals, expected",
    [
        ([50, 20, 20, 10], (4, 1, 25.0, "NOT_MET")),
        ([80, 10, 5, 5, None], (5, 1, 20.0, "MET")),
        ([10, -10], (2, 0, 0.0, "MET")),
        ([-10, -30, -60], (3, 2, pytest.approx(200 / 3), "NOT_MET")),
    ],
)
def test_pareto_groups_ties_and_excludes_products_crossing_threshold(
    spark, landing, totals, expected
):
    source = landing.put(
        dim_product=[{}] * len(totals),
        fact_sales=[
            make_sale_row(price=total, product_id=n)
            for n, total in enumerate(totals, start=1)
        ],
    )
    assert tuple(kpis.kpi_product_pareto(spark, source).first()) == expected


def test_on_time_rate_counts_only_delivered_orders(spark, landing):
    delivery_date_ids = [day("2024-01-15"), day("2024-01-16"), None, UNKNOWN_KEY]
    source = landing.put(
        fact_sales=[make_sale_row(delivery_date_id=key) for key in delivery_date_ids]
    )
    assert kpis.kpi_on_time_delivery(spark, source).collect() == [
        (2024, 1, 2, 1, 50.0, "NOT_MET")
    ]


def test_finance_targets_are_exclusive(spark, landing):
    source = landing.put(
        fact_finance=[make_fact_row(total_sales=7.4, net_profit=1.11, expenses=1.48)]
    )
    roi_boundary_settings = Settings(targets=Targets(branch_investment=4.44))

    assert values(kpis.kpi_branch_ebitda(spark, source), "status") == ["NOT_MET"]
    assert values(kpis.kpi_expense_ratio(spark, source), "status") == ["NOT_MET"]
    assert values(
        kpis.kpi_branch_roi(spark, source, roi_boundary_settings), "status"
    ) == ["NOT_MET"]


def test_liquidity_status_matches_sign_of_net_profit(spark, landing):
    profits = {
        "2024-01-01": 0.01,
        "2024-02-01": 0.1,
        "2024-02-15": -0.1,
        "2024-03-01": -0.01,
    }
    source = landing.put(
        fact_finance=[
            make_fact_row(iso_date, net_profit=p) for iso_date, p in profits.items()
        ]
    )
    report_df = kpis.kpi_liquidity(spark, source)
    assert [row.status for row in sorted(report_df.collect())] == [
        "POSITIVE",
        "NEUTRAL",
        "NEGATIVE",
    ]


def test_nps_of_fifty_does_not_meet_target(spark, landing):
    source = landing.put(
        fact_survey=[make_fact_row(overall_score=score) for score in (10, 9, 9, 6)]
    )
    assert kpis.kpi_nps(spark, source).collect() == [
        (2024, 1, 4, 3, 0, 1, 50.0, "NOT_MET")
    ]


def test_retention_requires_purchases_in_consecutive_years(spark, landing):
    purchases = [(1, 2023), (2, 2023), (3, 2023), (1, 2024), (2, 2025)]
    source = landing.put(
        fact_sales=[make_sale_row(f"{y}-05-05", customer_id=c) for c, y in purchases]
    )
    report_df = kpis.kpi_customer_retention(spark, source)
    assert values(report_df, "cal_year", "customers", "retained") == [
        (2023, 3, 1),
        (2024, 1, 0),
    ]


def test_satisfaction_requires_ten_responses_and_score_above_eight(spark, landing):
    source = landing.put(
        fact_survey=[make_fact_row(product_id=1)] * 9
        + [make_fact_row(product_id=2)] * 10
    )
    assert kpis.kpi_product_satisfaction(spark, source).collect() == [
        ("Producto 2", "Carnes", 10, 8.0, "NOT_MET")
    ]


def test_conversion_rate_bounds_are_inclusive(spark, landing):
    monthly_conversions = enumerate([399, 400, 600, 601], start=1)
    source = landing.put(
        fact_web=[
            make_fact_row(f"2024-0{m}-01", sessions=10_000, conversions=n)
            for m, n in monthly_conversions
        ]
    )
    statuses = [
        row.status for row in sorted(kpis.kpi_conversion_rate(spark, source).collect())
    ]
    assert statuses == ["OUT_OF_RANGE", "IN_RANGE", "IN_RANGE", "OUT_OF_RANGE"]


def test_traffic_growth_compares_with_previous_available_month(spark, landing):
    source = landing.put(
        fact_web=[
            make_fact_row("2024-01-01"),
            make_fact_row("2024-03-01", sessions=115),
        ]
    )
    report_df = kpis.kpi_traffic_growth(spark, source)
    assert values(report_df, "cal_month", "growth_pct", "status") == [
        (1, None, "NOT_MET"),
        (3, 15.0, "MET"),
    ]


def test_productivity_counts_active_employees_by_sale_branch(spark, landing):
    source = landing.put(
        dim_employee=[{}, {}, {"employee_active": False}],
        fact_sales=[
            make_sale_row(price=1000, branch_id=2, employee_id=e)
            for e in (1, 1, 2, 3, None)
        ],
    )
    assert kpis.kpi_employee_productivity(spark, source).collect() == [
        ("Punto 2", 2024, 1, 2, 3000, 1500.0, "NOT_MET")
    ]


def test_turnover_is_annual_cost_over_inventory_and_must_exceed_forty(spark, landing):
    source = landing.put(
        dim_product=[{}, {"category": "Lácteos"}],
        fact_sales=[
            make_sale_row("2024-01-10", unit_cost=20_000_000, quantity=2),
            make_sale_row("2024-12-31", unit_cost=8_000_000),
            make_sale_row("2025-01-01", unit_cost=600_000),
            make_sale_row("2024-03-03", unit_cost=48_600_000, product_id=2),
            make_sale_row("2024-03-03", unit_cost=1, product_id=None),
        ],
    )
    report_df = kpis.kpi_inventory_turnover(spark, source)
    assert values(report_df, "category", "cal_year", "turnover", "status") == [
        ("Carnes", 2024, 40.0, "NOT_MET"),
        ("Carnes", 2025, 0.5, "NOT_MET"),
        ("Lácteos", 2024, 40.5, "MET"),
    ]
