"""Tests for single-table loads and for loading the sales fact from the order feed."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import open_warehouse
from tallyhouse.kpis import kpi_conversion_rate
from tallyhouse.loads.dimensions import extend_calendar, load_customer_dimension
from tallyhouse.loads.facts import load_finance_fact, load_survey_fact, load_web_fact
from tallyhouse.loads.orders import (
    append_new_orders,
    load_sales_fact,
    merge_order_updates,
)
from tallyhouse.loads.screening import EmptyDimensionError
from tallyhouse.schema import FACT_WEB
from tests.rows import (
    UNKNOWN_KEY,
    make_calendar_rows,
    make_fact_row,
    day,
    message,
    make_sale_row,
)
from tests.support import session_setting, stopping_at, values


def test_customer_deduplication_keeps_oldest_valid_account_per_code(
    spark, landing, store
):
    shared_code = {"customer_code": "C"}
    accounts = [
        shared_code | {"customer_name": "x" * 201},
        shared_code,
        shared_code,
        {"customer_code": "c"},
    ]
    landing.put_file("dim_customer", "first", accounts, omit=["customer_active"])
    loaded_df = load_customer_dimension(spark, landing.path, store.folder)

    expected_defaults = (True, datetime(2025, 11, 20))
    assert values(loaded_df, "customer_id", "customer_active", "created_at") == [
        (2, *expected_defaults),
        (4, *expected_defaults),
    ]
    assert values(store.read("quarantine/dim_customer"), "customer_id", "reasons") == [
        (1, ["length:customer_name"]),
        (3, ["duplicate:customer_code"]),
    ]


def test_calendar_extends_from_leap_day_and_max_date_id(spark, landing, store):
    existing_days = make_calendar_rows(date(2024, 2, 1), date(2024, 2, 29))
    source = landing.put(dim_date=existing_days)
    new_days = sorted(extend_calendar(spark, source, store.folder).collect())

    assert new_days[0].date_id == 1 + max(row["date_id"] for row in existing_days)
    assert new_days[-1].calendar_date == date(2027, 2, 28)
    assert store.read("dim_date").count() == len(existing_days) + len(new_days)
    year_end = next(row for row in new_days if row.calendar_date == date(2024, 12, 30))
    assert year_end[2:] == (
        2024,
        2,
        4,
        12,
        "Diciembre",
        30,
        2,
        "Lunes",
        1,
        False,
        False,
        "Q4-2024",
    )


def test_survey_responses_are_clamped_scored_and_assigned_surrogate_keys(
    spark, landing, store
):
    source = landing.put(
        fact_survey=[
            make_fact_row(survey_id=90, service_score=15, product_score=4),
            make_fact_row(survey_id=50, branch_id=UNKNOWN_KEY),
            make_fact_row(
                survey_id=10, service_score=7, product_score=6, product_id=None
            ),
        ]
    )
    loaded_df = load_survey_fact(spark, source, store.folder)
    assert values(
        loaded_df, "survey_id", "source_survey_id", "overall_score", "would_recommend"
    ) == [
        (1, 10, 6, False),
        (2, 90, 7, True),
    ]
    assert values(store.read("quarantine/fact_survey"), "reasons") == [
        ["unknown:branch_id"]
    ]


def test_finance_fact_keys_each_month_by_earliest_date_even_without_sales(
    spark, landing
):
    source = landing.put(
        dim_date=make_calendar_rows(date(2024, 1, 5), date(2024, 2, 5)),
        dim_branch=[{}],
        fact_sales=[
            make_sale_row(price=0.3, unit_cost=0.1, unit_discount=None),
            make_sale_row(price=None),
        ],
    )
    amounts = map(Decimal, ["0.30", "0.10", "0.05", "0.20", "0.15", "66.67"])
    assert set(load_finance_fact(spark, source).collect()) == {
        (day("2024-01-05"), 1, *amounts),
        (day("2024-02-01"), 1, 0, 0, 0, 0, 0, None),
    }


def test_sessionization_uses_wall_clock_time_in_any_time_zone(spark, landing):
    def make_event(timestamp: str, **overrides: object) -> dict:
        return {"event_id": 1, "ts": datetime.fromisoformat(timestamp), **overrides}

    purchase = make_event("2024-03-01 00:20", event_type="purchase", value=5.0)
    midnight_events = [
        make_event("2024-02-29 23:50"),
        purchase,
        purchase,
        purchase | {"value": 2.0},
    ]
    dst_events = [make_event("2024-03-10 01:50"), make_event("2024-03-10 03:00")]
    event_after_timeout = make_event("2024-03-10 03:30:00.000001")
    source = landing.put(events=[*midnight_events, *dst_events, event_after_timeout])

    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        daily_df = load_web_fact(spark, source).where("grain = 'day'")
    assert values(daily_df, "period_start", "sessions", "conversions", "revenue") == [
        (date(2024, 2, 29), 1, 1, 7.0),
        (date(2024, 3, 10), 3, 0, 0.0),
    ]


def test_web_fact_requires_known_channel_and_stores_monthly_rows_for_reports(
    spark, landing, store
):
    visits = [
        {"user_id": user_id, "ts": datetime(2024, 3, user_id)} for user_id in (1, 2, 3)
    ]
    visits[0] |= {"event_type": "purchase", "value": 1.239}
    source = landing.put(events=[*visits, {"ts": datetime(2030, 1, 1)}])
    with pytest.raises(ValueError, match="no channel"):
        load_web_fact(spark, source, store.folder, channel_id=UNKNOWN_KEY)
    assert not store.exists("fact_web")

    load_web_fact(spark, source, store.folder, channel_id=3)
    stored_df = store.read("fact_web")
    assert stored_df.dtypes == [(field.name, field.type) for field in FACT_WEB.fields]
    assert stored_df.collect() == [
        (day("2024-03-01"), 3, 3, 3, 1, Decimal("33.33"), Decimal("1.24"))
    ]
    warehouse = open_warehouse(spark, store.folder).otherwise(
        open_warehouse(spark, source)
    )
    assert values(kpi_conversion_rate(spark, warehouse), "channel_name") == [
        "Aplicación"
    ]


def test_sales_load_uses_only_latest_message_per_order(spark, landing, store):
    source = landing.put(
        order_feed=[
            message(9, "A", "2025-01-10", quantity=7),
            message(5, "A", "2025-01-11", unit_price=1.005, delivery_date="2025-1-12"),
            message(1, "B"),
            message(2, "B", sale_date=" 2025-01-10"),
            message(3, "C", unit_discount=-0.004),
            message(4, None),
            message(4, None),
        ]
    )
    loaded_df = load_sales_fact(spark, source, store.folder)

    assert values(
        loaded_df, "sale_id", "order_number", "unit_price", "delivery_date_id"
    ) == [
        (1, "C", 100, None),
        (2, "A", Decimal("1.01"), day("2025-01-10")),
    ]
    assert values(store.read("quarantine/order_feed"), "message_id") == [2, 4]
    assert store.read("reports/sales_load").collect() == [(2, Decimal("101.01"))]

    with pytest.raises(EmptyDimensionError, match="dim_status"):
        load_sales_fact(spark, landing.put(dim_status=[]), store.folder)
    assert store.read("fact_sales").count() == 2


def test_append_resumes_after_failure_and_is_idempotent(spark, landing, store):
    source = landing.put(
        fact_sales=[make_sale_row(sale_id=40, order_number="OLD")],
        order_feed=[
            message(8, "B", "2025-01-20"),
            message(7, "A", "2025-01-21"),
            message(6, "C", "2025-01-22", quantity=0),
            message(1, "A", "2025-02-01", quantity=9),
            message(2, "OLD", "2025-02-02"),
            message(4, "C", "2025-03-01", quantity=4),
            message(3, "C", "2025-03-02", quantity=3),
        ],
    )
    with stopping_at("fact_sales", after=2):
        append_new_orders(spark, source, store.folder)
    assert store.read("fact_sales").count() == 3

    for _ in range(2):
        assert sorted(append_new_orders(spark, source, store.folder).collect()) == [
            (date(2025, 1, 1), 3, 2, 41, 42, 3),
            (date(2025, 2, 1), 2, 0, None, None, 3),
            (date(2025, 3, 1), 2, 1, 43, 43, 4),
        ]
    assert len(store.current_writes("fact_sales")) == 3
    assert values(store.read("quarantine/order_feed"), "message_id") == [6]
    assert values(store.read("fact_sales"), "sale_id", "order_number", "quantity") == [
        (40, "OLD", 1),
        (41, "A", 1),
        (42, "B", 1),
        (43, "C", 3),
    ]


def test_merge_updates_only_status_and_delivery_date_and_is_idempotent(
    spark, landing, store
):
    sales = [
        make_sale_row(order_number="A"),
        make_sale_row("2024-02-02", order_number="A"),
        make_sale_row(),
    ]
    merge_order_updates(spark, landing.put(fact_sales=sales), store.folder)
    rows_before = sorted(store.read("fact_sales").collect())
    source = landing.put(
        order_feed=[
            message(1, "A", status_id=2, delivery_date="soon", quantity=5),
            message(2, "A", "2025-02-01", status_id=UNKNOWN_KEY),
            message(3, "a", status_id=3),
        ]
    )
    with stopping_at("fact_sales"):
        merge_order_updates(spark, source, store.folder)
    assert sorted(store.read("fact_sales").collect()) == rows_before

    assert values(merge_order_updates(spark, source, store.folder), "sale_id") == [1, 2]
    writes_after_merge = store.current_writes("fact_sales")
    assert merge_order_updates(spark, source, store.folder).isEmpty()
    assert store.current_writes("fact_sales") == writes_after_merge
    merged_df = store.read("fact_sales")
    assert values(
        merged_df, "sale_id", "status_id", "delivery_date_id", "quantity"
    ) == [
        (1, 2, day("2024-01-10"), 1),
        (2, 2, day("2024-02-02"), 1),
        (3, 1, day("2024-01-10"), 1),
    ]
