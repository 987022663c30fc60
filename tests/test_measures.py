"""Tests for measures with caller-specified grains and filters."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import Settings
from tallyhouse.measures import (
    branches,
    experience,
    products,
    sales,
    scorecard,
    targets,
)
from tallyhouse.measures.grains import TOTAL
from tallyhouse.operators.frames import create_local_dataframe
from tests.rows import UNKNOWN_KEY, make_fact_row, day, make_sale_row
from tests.support import values


@pytest.mark.parametrize(
    "where, expected",
    [
        ({}, 15),
        ({"segment": "A"}, 1),
        ({"segment": ["A", "B"]}, 3),
        ({"segment": None}, 4),
        ({"segment": ["B", None]}, 6),
        ({"customer_name": lambda name: name.endswith("2")}, 2),
        ({"unit_price": lambda price: price > 2}, 12),
        ({"overall_score": 1}, 15),
    ],
)
def test_filters_accept_values_lists_and_predicates(spark, landing, where, expected):
    source = landing.put(
        dim_customer=[{"segment": "A"}, {"segment": "B"}, {"segment": None}],
        fact_sales=[
            make_sale_row(price=2**n, customer_id=c)
            for n, c in enumerate([1, 2, 3, UNKNOWN_KEY])
        ],
    )
    result_df = sales.measure_sales_margin(spark, source, grains=TOTAL, where=where)
    assert values(result_df, "net_sales") == [expected]


def test_rejects_unknown_filter_columns_and_unrelated_grouping_columns(spark, landing):
    with pytest.raises(ValueError, match="segmnet"):
        sales.measure_sales_margin(spark, landing.path, where={"segmnet": "A"})
    with pytest.raises(ValueError, match="category"):
        branches.measure_branch_finance(
            spark, landing.path, grains={"by": ["category"]}
        )


def test_prior_year_sales_use_same_dates_under_date_filter(spark, landing):
    price_by_date = {"2024-02-28": 1, "2024-02-29": 2, "2024-11-20": 4, "2024-11-21": 8}
    price_by_date |= {"2025-02-28": 6, "2025-11-01": 5, "2025-03-01": 7}
    source = landing.put(
        fact_sales=[
            make_sale_row(sale_date, price)
            for sale_date, price in price_by_date.items()
        ]
    )
    result_df = sales.measure_channel_growth(
        spark, source, grains={"month": ["cal_month"]}, where={"cal_year": 2025}
    )
    assert values(result_df, "cal_month", "net_sales", "prior_sales", "growth") == [
        (2, 6, 3, 1.0),
        (3, 7, 0, 0.0),
        (11, 5, 4, 0.25),
    ]


def test_order_spanning_groups_counts_in_each_group_and_once_in_total(spark, landing):
    late_delivery = {"delivery_date_id": day("2024-01-16")}
    source = landing.put(
        fact_sales=[
            make_sale_row(order_number="X", branch_id=1, **late_delivery),
            make_sale_row(order_number="X", branch_id=2),
            make_sale_row(order_number="X", branch_id=2),
            make_sale_row(branch_id=1, delivery_date_id=None),
            make_sale_row(branch_id=UNKNOWN_KEY, **late_delivery),
        ]
    )
    grains = {**TOTAL, "branch": ["branch_id"]}
    result_df = sales.measure_on_time_delivery(spark, source, grains=grains)
    assert values(result_df, "grain", "branch_id", "order_count", "on_time_orders") == [
        ("branch", 1, 2, 0),
        ("branch", 2, 1, 1),
        ("branch", None, 1, 0),
        ("total", None, 3, 1),
    ]


def test_retention_overrides_date_filter_and_can_exceed_one(spark, landing):
    purchases = [(1, 2023), (2, 2023), (3, 2023), (1, 2024), (UNKNOWN_KEY, 2024)]
    source = landing.put(
        fact_sales=[make_sale_row(f"{y}-05-05", customer_id=c) for c, y in purchases]
    )
    result_df = sales.measure_retention(
        spark,
        source,
        Settings(as_of=date(2024, 7, 1)),
        grains=TOTAL,
        where={"cal_year": 2024},
    )
    assert result_df.collect() == [("total", 2, 3, 1.5)]


def test_unmatched_buyers_group_under_null_but_count_as_distinct(
    spark, landing, large_dimensions
):
    source = landing.put(
        fact_sales=[
            make_sale_row(customer_id=c) for c in (1, 1, UNKNOWN_KEY, UNKNOWN_KEY + 1)
        ]
    )
    result_df = sales.measure_ltv(spark, source, grains={"customer": ["customer_id"]})
    assert values(result_df, "customer_id", "buyers", "ltv") == [
        (1, 1, 200.0),
        (None, 2, 100.0),
    ]


def test_top_share_keeps_ties_and_ranks_unsold_products_in_every_period(spark, landing):
    prices = {
        "2023-01-10": [40, 40, 10, 5, 5],
        "2024-01-10": [30, 10],
        "2025-01-10": [-10],
    }
    source = landing.put(
        dim_product=[{}] * 5,
        fact_sales=[
            make_sale_row(d, p, product_id=n + 1)
            for d in prices
            for n, p in enumerate(prices[d])
        ],
    )
    result_df = products.measure_top_product_share(
        spark, source, grains={"year": ["cal_year"]}
    )
    assert values(
        result_df, "cal_year", "product_count", "top_products", "top_share"
    ) == [
        (2023, 5, 2, 0.8),
        (2024, 5, 1, 0.75),
        (2025, 5, 4, 0.0),
    ]


def test_finance_averages_row_margins_and_uses_supplied_investments(spark, landing):
    source = landing.put(
        fact_finance=[
            make_fact_row(branch_id=1, net_profit=10, total_sales=100),
            make_fact_row(branch_id=2, net_profit=90, total_sales=300),
        ]
    )
    investments_df = create_local_dataframe(
        spark, [(1, 30), (1, 10)], "branch_id bigint, investment int"
    )
    result_df = branches.measure_branch_finance(
        spark,
        source,
        grains={**TOTAL, "branch": ["branch_id"]},
        investments=investments_df,
    )
    assert values(result_df, "branch_id", "ebitda", "roi") == [
        (1, 0.1, 0.25),
        (2, 0.3, 90 / 500_000),
        (None, 0.2, 100 / 1_000_040),
    ]


def test_productivity_uses_supplied_areas_and_only_filtered_branches(spark, landing):
    source = landing.put(
        dim_branch=[{}, {}, {"branch_region": "Sierra"}],
        dim_employee=[{"home_branch_id": b} for b in (1, 2, 3, UNKNOWN_KEY)],
        fact_sales=[make_sale_row(price=500), make_sale_row(branch_id=3)],
    )
    areas_df = create_local_dataframe(spark, [(1, 50)], "branch_id bigint, area_m2 int")
    result_df = branches.measure_branch_productivity(
        spark,
        source,
        grains=TOTAL,
        where={"branch_region": "Costa"},
        floor_areas=areas_df,
    )
    assert values(result_df, "area_m2", "headcount", "sales_per_m2") == [(250, 2, 2.0)]


def test_traffic_growth_sums_across_years_ignores_month_filter_and_is_zero_in_january(
    spark, landing
):
    sessions = {"2023-10-01": 60, "2024-10-01": 40, "2024-11-01": 150, "2024-12-01": 7}
    source = landing.put(
        fact_web=[
            make_fact_row(session_date, sessions=n)
            for session_date, n in sessions.items()
        ]
    )

    def get_traffic_metrics(as_of: date) -> list:
        result_df = experience.measure_web_performance(
            spark, source, Settings(as_of), grains=TOTAL, where={"cal_month": 12}
        )
        return values(result_df, "sessions", "traffic_growth")

    assert get_traffic_metrics(date(2025, 11, 20)) == [(7, 0.5)]
    assert get_traffic_metrics(date(2025, 1, 20)) == [(7, 0.0)]


def test_filtered_scorecard_matches_underlying_measures(spark, data_dir):
    source = str(data_dir / "sf0.001")
    where = {"cal_year": 2025, "cal_half": 1, "segment": "A"}
    kpi_values = dict(
        values(scorecard.kpi_scorecard(spark, source, where=where), "kpi", "kpi_value")
    )
    measures_by_kpi = {
        "sales": (sales.measure_sales_margin, "sales_attainment"),
        "ticket": (sales.measure_average_ticket, "growth"),
        "ltv": (sales.measure_ltv, "growth"),
        "on_time": (sales.measure_on_time_delivery, "on_time_share"),
        "retention": (sales.measure_retention, "retention"),
        "roi": (branches.measure_branch_finance, "roi_attainment"),
        "nps": (experience.measure_customer_experience, "nps_attainment"),
    }
    for kpi, (measure, column) in measures_by_kpi.items():
        measure_values = values(
            measure(spark, source, grains=TOTAL, where=where), column
        )
        assert measure_values == [pytest.approx(kpi_values[kpi])], kpi


def test_slice_filters_only_facts_related_to_its_dimension(spark, landing):
    source = landing.put(
        dim_customer=[{"segment": None}],
        fact_sales=[make_sale_row(), make_sale_row(customer_id=UNKNOWN_KEY)],
        fact_finance=[make_fact_row()],
        fact_survey=[make_fact_row()],
        fact_web=[make_fact_row()],
    )
    slices = {
        "no segment": {"segment": None},
        "nowhere": {"branch_city": "Ninguna", "cal_year": 1},
    }
    result_df = scorecard.measures_under_filters(spark, source, slices=slices)
    assert sorted(result_df.collect()) == [
        ("no segment", 100, 1, 25, 1, 100, 3),
        ("nowhere", 0, 0, 0, 0, 0, 0),
    ]


def test_missing_or_conflicting_targets_yield_null_status(spark, landing):
    source = landing.put(fact_sales=[make_sale_row(price=0.3, unit_cost=0.27)])
    target_rows = [
        ("sales", 1),
        ("sales", 2),
        ("margin", "0.1"),
        ("margin", "0.1"),
        ("ticket", "0.31"),
    ]
    targets_df = create_local_dataframe(
        spark, [(n, Decimal(v), "") for n, v in target_rows], targets.TARGET_SCHEMA
    )
    result_df = targets.evaluate_targets(spark, source, targets=targets_df)
    assert values(result_df, "kpi", "target_value", "status") == [
        ("margin", 0.1, "MET"),
        ("productivity", None, None),
        ("sales", None, None),
        ("ticket", 0.31, "NOT_MET"),
    ]


def test_web_store_growth_overrides_only_channel_name_filter(spark, landing):
    last_year = [
        make_sale_row("2024-02-29", 100, channel_id=2),
        make_sale_row("2024-03-01", 7, channel_id=2),
    ]
    this_year = [
        make_sale_row("2025-02-01", price, channel_id=n)
        for n, price in enumerate([40, 150, 9], 1)
    ]
    february_filter = {"cal_year": 2025, "cal_month": 2}
    slices = {
        "app": february_filter | {"channel_name": "Aplicación"},
        "digital": february_filter | {"channel_type": "Digital"},
        "march": february_filter | {"cal_month": 3},
        "idle": {"cal_year": 2023},
    }
    result_df = sales.measure_web_store_growth(
        spark,
        landing.put(fact_sales=last_year + this_year),
        by=["cal_year"],
        slices=slices,
        web_channel="Portal WEB",
        store_channel="Tienda",
    )
    assert sorted(result_df.collect()) == [
        ("app", 2025, 9, 150, 0.5, 40, 0.0),
        ("digital", 2025, 159, 150, 0.5, 0, 0.0),
        ("idle", 2023, 0, 0, 0.0, 0, 0.0),
        ("march", 2025, 0, 0, -1.0, 0, 0.0),
    ]
