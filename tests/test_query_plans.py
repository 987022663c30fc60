"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from tallyhouse.catalog import JOBS, JOB_SECTIONS
from tests.support import plan_of

READ_ONLY_JOBS = [
    job.__name__
    for section in ("Validation", "KPI reports", "Measures", "Reports and views")
    for job in JOB_SECTIONS[section]
]


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, source, large_dimensions, name):
    plan = plan_of(JOBS[name](spark, source))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, source):
    plan = plan_of(JOBS["kpi_sales_vs_budget"](spark, source))
    scans = re.findall(r"FileScan parquet \[(.*?)]", re.sub(r"#\w+", "", plan))

    assert scans == [
        "sale_date_id,quantity,unit_price,unit_discount",
        "date_id,cal_year,cal_month",
    ]
    assert "EqualTo(cal_year,2024)" in plan


def test_large_dimension_is_joined_after_aggregation_without_broadcast(
    spark, source, large_dimensions
):
    plan = plan_of(JOBS["report_top_customers"](spark, source))

    assert "Broadcast" not in plan
    assert re.search(
        r"Join \[customer_id.*HashAggregate\(keys=\[customer_id", plan, re.DOTALL
    )


def test_sliced_measures_aggregate_before_each_sort_merge_join(
    spark, source, large_dimensions
):
    def find_unaggregated_scans(node) -> list[str]:
        """Return unaggregated scans under `node`, asserting no raw sales feed a sort-merge join."""
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        scans = [scan for child in children for scan in find_unaggregated_scans(child)]
        if node.nodeName() == "SortMergeJoin":
            assert not any("sale_date_id" in scan for scan in scans)
        return (
            []
            if "Aggregate" in node.nodeName()
            else scans if children else [node.toString()]
        )

    result_df = JOBS["measures_under_filters"](spark, source)
    find_unaggregated_scans(result_df._jdf.queryExecution().sparkPlan())
    assert "SortMergeJoin" in plan_of(result_df)
