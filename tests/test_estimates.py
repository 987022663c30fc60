"""Tests that approximate aggregates stay within their stated error bounds."""

from collections import defaultdict

import pytest

from tallyhouse.analytics.estimates import (
    approx_distinct_buyers,
    approx_ticket_percentiles,
    estimate_from_sketches,
)
from tests.awkward import write_edge_case_tables
from tests.rows import make_sale_row
from tests.support import query_duckdb, values


@pytest.fixture(params=["realistic", "awkward"])
def source(request, data_dir, landing) -> str:
    return (
        write_edge_case_tables(landing)
        if request.param == "awkward"
        else str(data_dir / "sf0.1")
    )


def test_distinct_counts_are_within_five_percent_at_every_grain(spark, source):
    exact = query_duckdb(
        """
        SELECT branch_region, cal_year, cal_month,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_number)
        FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_branch USING (branch_id)
        GROUP BY ROLLUP (cal_year, cal_month, branch_region)
        """,
        source,
    )
    expected = {
        row[:3]: (row[3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[4:]))
        for row in exact.rows
    }
    estimated = approx_distinct_buyers(spark, source).collect()
    assert {row[1:4]: row[4:] for row in estimated} == expected


def test_stored_sketches_roll_up_to_new_grain(spark, landing, store):
    source = landing.put(
        fact_sales=[
            make_sale_row("2023-01-01"),
            make_sale_row(),
            make_sale_row(customer_id=2),
        ]
    )
    approx_distinct_buyers(spark, source, store.folder)
    by_region_df = estimate_from_sketches(
        store.read("buyer_sketches"), {"region": ["branch_region"]}
    )
    assert values(by_region_df, "branch_region", "buyers_estimate") == [("Costa", 2)]


def test_percentiles_are_observed_values_within_rank_error(spark, source):
    tickets_by_group = defaultdict(list)
    exact = query_duckdb(
        """
        SELECT channel_name, cal_year, unit_price * quantity::BIGINT - unit_discount AS ticket
        FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_channel USING (channel_id)
        WHERE ticket IS NOT NULL
        """,
        source,
    )
    for channel, year, ticket in exact.rows:
        tickets_by_group[channel, year].append(ticket)

    estimated = approx_ticket_percentiles(spark, source).collect()
    assert {row[:2]: row[2:5] for row in estimated} == {
        group: (len(tickets), min(tickets), max(tickets))
        for group, tickets in tickets_by_group.items()
    }
    for row in estimated:
        tickets = tickets_by_group[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.6, row.p60), (0.95, row.p95)):
            assert value in tickets
            assert (
                sum(ticket < value for ticket in tickets) / len(tickets)
                <= quantile + 0.005
            )
            assert (
                sum(ticket <= value for ticket in tickets) / len(tickets)
                >= quantile - 0.005
            )
