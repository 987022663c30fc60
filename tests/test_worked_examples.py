"""Tests for analytics, profiles and reports on small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tests.rows import (
    UNKNOWN_KEY,
    LandingZone,
    make_calendar_rows,
    make_fact_row,
    make_sale_row,
)
from tests.support import assert_same_rows, values

# With the discount applied once per sale, the three net sales amounts are 195, 50 and NULL.
SAMPLE_TABLES = {
    "dim_date": make_calendar_rows(date(2023, 12, 30), date(2024, 2, 2)),
    "dim_product": [
        {},
        {"category": "Frutas", "sku": "P1", "product_active": False},
        {"product_active": None},
    ],
    "dim_customer": [{}, {"customer_code": "c1", "segment": None}],
    "dim_branch": [{}, {}],
    "dim_employee": [{}, {"home_branch_id": UNKNOWN_KEY}],
    "fact_sales": [
        make_sale_row("2024-01-10", 100, quantity=2, unit_discount=5),
        make_sale_row(
            "2024-01-20", 50, order_number="O1", channel_id=2, delivery_date_id=None
        ),
        make_sale_row(
            "2024-02-01", 30, product_id=2, status_id=2, quantity=4, unit_discount=None
        ),
    ],
    "fact_finance": [
        make_fact_row("2023-12-31", gross_margin_pct=10),
        make_fact_row("2024-01-01", total_sales=200, gross_margin_pct=40),
        make_fact_row("2024-01-15", net_profit=-20),
    ],
    "fact_survey": [
        make_fact_row(overall_score=9, would_recommend=True),
        make_fact_row(overall_score=9, would_recommend=True),
        make_fact_row(overall_score=6, service_score=2),
    ],
    "fact_web": [
        make_fact_row(),
        make_fact_row(sessions=10, conversions=2),
        make_fact_row(sessions=0),
    ],
}
NO_ACTIVITY_METRICS = (0, 0, 0, 0, 0, 0, 0, 0, None)
EXPECTED_SAMPLE_RESULTS = {
    "profile_calendar": [
        ("year", 2023, date(2023, 12, 30), date(2023, 12, 31), 1, 2, 1, 1),
        ("year", 2024, date(2024, 1, 1), date(2024, 2, 2), 32, 33, 1, 2),
        ("total", None, date(2023, 12, 30), date(2024, 2, 2), 34, 35, 2, 3),
    ],
    "profile_dimension_mix": [
        ("dim_product", "Carnes", "Diario", None, 2, 1, 0),
        ("dim_product", "Frutas", "Diario", None, 1, 0, 1),
        ("dim_customer", "A", None, "Hogar", 1, 1, 0),
        ("dim_customer", None, None, "Hogar", 1, 1, 0),
        ("dim_branch", "Miralago", "Local", None, 2, 2, 0),
        ("dim_employee", "Punto 1", None, "Asesor", 1, 1, 0),
    ],
    "profile_sales_by_month": [
        (2024, 1, None, 2, 3, 245, 250, 75.0),
        (2024, 2, None, 1, 4, None, 120, 30.0),
    ],
    "profile_sales_by_category": [
        ("Carnes", 2, 3, 245, 180, 65),
        ("Frutas", 1, 4, None, 240, None),
    ],
    "profile_sales_by_channel": [
        ("Tienda", "Presencial", 2, 6, 195),
        ("Portal WEB", "Digital", 1, 1, 50),
    ],
    "profile_sales_by_status": [("E1", 2, 3, 245), ("E2", 1, 4, None)],
    "profile_finance_by_month": [
        (2023, 12, 1, 100, 60, 40, 10.0),
        (2024, 1, 2, 300, 120, 80, 40.0),
    ],
    "profile_finance_by_branch": [("Punto 1", "Miralago", 3, 400 / 3, 10.0, 25.0)],
    "profile_survey_scores": [
        (8, 8, 9, 2, Decimal("66.67")),
        (2, 8, 6, 1, Decimal("33.33")),
    ],
    "profile_survey_by_branch": [("Punto 1", 3, 6.0, 8.0, 8.0, Decimal("66.67"))],
    "profile_conversion_spread": [("Portal WEB", 12.5, 5.0, 20.0)],
    "audit_duplicate_codes": [
        ("dim_product", 3, 2),
        ("dim_customer", 2, 2),
        ("dim_branch", 2, 2),
        ("dim_employee", 2, 2),
    ],
    "report_category_mix": [("Carnes", 2, 75.0), ("Frutas", 1, 30.0)],
    "report_channel_mix": [("Tienda", 2), ("Portal WEB", 1)],
    "report_branch_activity": [
        ("Punto 1", "Miralago", 3, 7, 60.0),
        ("Punto 2", "Miralago", 0, None, None),
    ],
    "report_top_products": [("Producto 1", 2, 3), ("Producto 2", 1, 4)],
    "view_sales_by_category": [
        ("Carnes", 2, 3, 240, 75.0),
        ("Frutas", 1, 4, None, 30.0),
    ],
    "finance_sales_reconciliation": [
        (1, 2023, 12, 100, None, 100, None, "LEDGER_ONLY"),
        (1, 2024, 1, 300, 240, 60, 25.0, "BOTH"),
        (1, 2024, 2, None, 120, -120, -100.0, "SALES_ONLY"),
    ],
    "branch_month_mart": [
        (1, 2023, 12, 0, 0, 0, 0, 0, 0, 25, 0, None),
        (1, 2024, 1, 240, 180, 1, 1, 1, 1, 5, 3, 100 / 3),
        (1, 2024, 2, 120, 240, 1, 1, 1, 1, 0, 0, None),
        *[
            (2, *month, *NO_ACTIVITY_METRICS)
            for month in [(2023, 12), (2024, 1), (2024, 2)]
        ],
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    return LandingZone(tmp_path_factory.mktemp("shop")).put(**SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_RESULTS)
def test_job_returns_expected_rows_for_sample_data(spark, small_shop, name):
    assert_same_rows(
        JOBS[name](spark, small_shop).collect(), EXPECTED_SAMPLE_RESULTS[name]
    )


def test_ltv_growth_of_exactly_15_percent_meets_target_across_year_gap(spark, landing):
    sales = [
        make_sale_row("2022-12-25", 150),
        make_sale_row("2022-12-25", 50, customer_id=2),
    ]
    sales += [
        make_sale_row("2024-01-01", 100),
        make_sale_row("2024-09-09", 15),
        make_sale_row(price=None, customer_id=2),
    ]
    source = landing.put(fact_sales=[*sales, make_sale_row("2025-01-01", 132.24)])
    assert_same_rows(
        JOBS["kpi_customer_ltv"](spark, source).collect(),
        [
            ("A", 2022, 2, 100.0, None, None, "NOT_MET"),
            ("A", 2024, 2, 115.0, 100.0, 15.0, "MET"),
            ("A", 2025, 1, 132.24, 115.0, 1724 / 115, "NOT_MET"),
        ],
    )


def test_marketing_roi_and_sales_per_area_must_strictly_exceed_targets(spark, landing):
    web_rows = [
        make_fact_row(revenue=200_000),
        make_fact_row("2024-04-01", revenue=200_001),
        make_fact_row("2024-07-01"),
    ]
    sales = [make_sale_row(price=1_000_000), make_sale_row("2024-02-02", 1_000_002)]
    source = landing.put(fact_web=web_rows, fact_sales=sales)
    assert values(
        JOBS["kpi_marketing_roi"](spark, source), "cal_quarter", "roi_pct", "status"
    ) == [
        (1, 300.0, "NOT_MET"),
        (2, 300.002, "MET"),
        (3, None, "NOT_MET"),
    ]
    sales_per_area = values(
        JOBS["kpi_sales_per_area"](spark, source), "sales_per_m2", "status"
    )
    assert sales_per_area == [(5000.0, "NOT_MET"), (5000.01, "MET")]


def test_calibration_interpolates_percentiles(spark, landing):
    sales_in_millions = {
        "2024-01-01": 1,
        "2024-02-01": 1,
        "2024-03-01": 11,
        "2024-04-01": 27,
    }
    source = landing.put(
        fact_sales=[
            make_sale_row(sale_date, amount * 10**6)
            for sale_date, amount in sales_in_millions.items()
        ]
    )
    stats_by_kpi = {
        row[0]: row[1:] for row in JOBS["calibrate_targets"](spark, source).collect()
    }

    stddev = (452 / 3) ** 0.5
    expected_stats = [amount * 1e6 for amount in (1, 27, 10, stddev, 6, 9, 24.6)]
    assert stats_by_kpi["kpi_sales_vs_budget"] == pytest.approx(
        (4, *expected_stats, 1.0, 0.25)
    )
    assert stats_by_kpi["kpi_traffic_growth"] == (0, *[None] * 9)


def test_tied_customers_share_rank_and_value_segment(spark, landing):
    spend_by_customer = {1: 90, 2: 90, 3: 50, 4: 10, 6: -5}
    sales = [
        make_sale_row(price=amount, customer_id=customer_id)
        for customer_id, amount in spend_by_customer.items()
    ]
    source = landing.put(dim_customer=[{}] * 6, fact_sales=sales)
    segments_df = JOBS["customer_value_segments"](spark, source)
    assert values(segments_df, "customer_id", "sales_rank", "value_segment") == list(
        zip(range(1, 7), [1, 1, 3, 4, 5, 6], "AABCCC", strict=True)
    )


def test_cohort_retention_includes_quarters_without_sales(spark, landing):
    sales = [
        make_sale_row("2023-11-01"),
        make_sale_row("2023-12-01", 50, customer_id=2),
        make_sale_row("2024-04-01", 30),
    ]
    source = landing.put(
        fact_sales=[*sales, make_sale_row("2024-03-31", 7, customer_id=3)]
    )
    assert sorted(JOBS["customer_cohort_retention"](spark, source).collect()) == [
        (2023, 4, 0, 2, 2, 100.0, 150, 75.0),
        (2023, 4, 1, 2, 0, 0.0, 0, 75.0),
        (2023, 4, 2, 2, 1, 50.0, 30, 90.0),
        (2024, 1, 0, 1, 1, 100.0, 7, 7.0),
        (2024, 1, 1, 1, 0, 0.0, 0, 7.0),
    ]


def test_identity_resolution_links_accounts_transitively_by_code_and_attributes(
    spark, landing
):
    shared_attrs = {
        "customer_name": "Ana Ruiz",
        "customer_city": "Sur",
        "registered_on": date(2020, 1, 1),
    }
    accounts = [
        {"customer_code": "X"},
        shared_attrs | {"customer_code": " x"},
        shared_attrs | {"customer_code": "Y", "customer_name": "ANA  ruiz "},
        {"customer_code": "y"},
        shared_attrs | {"customer_name": "Aña Ruiz"},
        *[shared_attrs | {"customer_code": "", "customer_city": None}] * 2,
    ]
    source = landing.put(
        dim_customer=accounts,
        fact_sales=[make_sale_row(), make_sale_row(price=5, customer_id=4)],
    )
    assert sorted(JOBS["customer_identity_groups"](spark, source).collect()) == [
        *[(customer_id, 1, 4, 105) for customer_id in (1, 2, 3, 4)],
        *[(customer_id, customer_id, 1, 0) for customer_id in (5, 6, 7)],
    ]


def test_segment_with_high_retention_and_low_nps_is_flagged_captive(spark, landing):
    customers = [{}] * 5 + [{"segment": "B"}]
    sales = [make_sale_row("2024-01-01", customer_id=n) for n in range(1, 7)]
    sales += [make_sale_row("2025-01-01", customer_id=n) for n in range(2, 7)]
    surveys = [make_fact_row(overall_score=9), make_fact_row(overall_score=7)]
    source = landing.put(dim_customer=customers, fact_sales=sales, fact_survey=surveys)
    assert sorted(JOBS["nps_retention_by_segment"](spark, source).collect()) == [
        ("A", 2024, 5, 80.0, 2, 50.0, True),
        ("B", 2024, 1, 100.0, 0, None, False),
    ]


def test_tied_products_have_distinct_ranks_and_equal_cumulative_share(spark, landing):
    sales = [
        make_sale_row(price=price, product_id=n)
        for n, price in enumerate([10, 80, 10, None], 1)
    ]
    surveys = [make_fact_row(product_id=2)] * 10 + [make_fact_row()] * 9
    source = landing.put(dim_product=[{}] * 5, fact_sales=sales, fact_survey=surveys)
    assert sorted(JOBS["product_pareto_ranking"](spark, source).collect()) == [
        (1, 10, 1, 2, 1.0, False, None),
        (2, 80, 1, 1, 0.8, True, 8.0),
        (3, 10, 1, 3, 1.0, False, None),
        (4, None, 1, 4, None, False, None),
    ]
