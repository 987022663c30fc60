"""Measures that relate facts to branch resources: investment, floor area and headcount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, target_attainment, or_zero, sign_label
from tallyhouse.measures.grains import (
    TOTAL,
    Grains,
    get_grain_attributes,
    restrict_grains,
    roll_up,
    aggregate_by_grain,
    join_metrics_by_grain,
)
from tallyhouse.operators.frames import alias_columns, sum_columns
from tallyhouse.operators.star import Filters, Star, found_in
from tallyhouse.schema import DIM_BRANCH, MONTH_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.warehouse import Source, Warehouse

FINANCE_GRAINS = {
    **TOTAL,
    "year": ("cal_year",),
    "branch_year": ("cal_year", "branch_id"),
}
PRODUCTIVITY_GRAINS = {
    **TOTAL,
    "year": ("cal_year",),
    "branch_month": ("branch_id", *MONTH_COLUMNS),
}


def ledger_aggregates() -> dict[str, Column]:
    """Return the aggregates required by ``finance_measures``, except ``investment``."""
    net_margin = Ratio("net_profit", "total_sales").value
    return {
        **amounts.sum_money_columns("total_sales", "expenses", "net_profit"),
        "margin_sum": F.sum(net_margin),
        "margin_count": count(net_margin),
    }


def finance_measures(targets: Targets) -> dict[str, Column]:
    ebitda = Ratio("margin_sum", "margin_count").value
    expense_ratio = Ratio("expenses", "total_sales").value
    roi = Ratio("net_profit", "investment").value
    return {
        "ebitda": ebitda,
        "expense_ratio": expense_ratio,
        "net_profit": col("net_profit"),
        "liquidity": sign_label("net_profit"),
        "roi": roi,
        "ebitda_attainment": target_attainment(ebitda, targets.ebitda_pct / 100),
        "expense_attainment": target_attainment(
            targets.expense_pct / 100, expense_ratio
        ),
        "roi_attainment": target_attainment(roi, targets.roi_pct / 100),
    }


def productivity_measures(targets: Targets) -> dict[str, Column]:
    """Build the productivity measures from ``net_sales``, ``area_m2`` and ``headcount``."""
    sales_per_m2 = Ratio("net_sales", "area_m2").value
    sales_per_employee = Ratio("net_sales", "headcount").value_or_zero
    return {
        "sales_per_m2": sales_per_m2,
        "area_attainment": target_attainment(sales_per_m2, targets.sales_per_m2),
        "sales_per_employee": sales_per_employee,
        "productivity_attainment": target_attainment(
            sales_per_employee, targets.sales_per_employee
        ),
    }


def measure_branch_finance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = FINANCE_GRAINS,
    where: Filters | None = None,
    investments: DataFrame | None = None,
) -> DataFrame:
    """Compute net margin, expense ratio, liquidity and return on investment from the ledger.

    ``ebitda`` is the unweighted mean of per-posting net margins. Expense attainment rises as
    expenses fall. ``investments`` (``branch_id``, ``investment``) overrides the default investment
    for the branches it lists.
    """
    ledger = Star(spark, source, "fact_finance", where, keep_unmatched=True)
    groups = aggregate_by_grain(ledger, grains, **ledger_aggregates())
    default_investment = amounts.money_literal(settings.targets.branch_investment)
    branches = _build_branch_star(
        ledger.warehouse, where, "investment", default_investment, investments
    )
    return _with_branch_total(groups, branches, grains, "investment").select(
        "grain",
        *get_grain_attributes(grains),
        *alias_columns(finance_measures(settings.targets)),
    )


def measure_branch_productivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = PRODUCTIVITY_GRAINS,
    where: Filters | None = None,
    floor_areas: DataFrame | None = None,
) -> DataFrame:
    """Compute net sales per square metre and per active branch employee, with or without sales.

    ``floor_areas`` (``branch_id``, ``area_m2``) overrides the default area for the listed branches.
    """
    sales = Star(spark, source, "fact_sales", where, keep_unmatched=True)
    groups = aggregate_by_grain(sales, grains, net_sales=F.sum(amounts.billed_sales()))
    default_area = lit(settings.targets.branch_area_m2)
    branches = _build_branch_star(
        sales.warehouse, where, "area_m2", default_area, floor_areas
    )
    groups = _with_branch_total(groups, branches, grains, "area_m2")
    staff = Star(
        spark, sales.warehouse, "dim_employee", active_staff(where), keep_unmatched=True
    )
    return _with_headcount(groups, staff, grains).withColumns(
        productivity_measures(settings.targets)
    )


def active_staff(where: Filters | None) -> Filters:
    return {**(where or {}), "employee_active": True}


def _build_branch_star(
    warehouse: Warehouse,
    where: Filters | None,
    metric: str,
    default: Column,
    overrides: DataFrame | None,
) -> Star:
    """Build a branch Star where ``metric`` is the sum of each branch's overrides, or ``default``."""

    def add_metric(branches: DataFrame) -> DataFrame:
        if overrides is None:
            return branches.withColumn(metric, default)
        branch_totals = overrides.groupBy("branch_id").agg(F.sum(metric).alias(metric))
        joined_df = branches.join(branch_totals, "branch_id", "left")
        return joined_df.withColumn(metric, coalesce(metric, default))

    return Star(warehouse.spark, warehouse, "dim_branch", where).transform(add_metric)


def _with_branch_total(
    groups: DataFrame, branches: Star, grains: Grains, metric: str
) -> DataFrame:
    branch_grains = restrict_grains(grains, branches.reaches)
    totals = aggregate_by_grain(branches, branch_grains, **sum_columns([metric]))
    return join_metrics_by_grain(groups, totals, branch_grains).withColumn(
        metric, or_zero(metric)
    )


def _with_headcount(groups: DataFrame, staff: Star, grains: Grains) -> DataFrame:
    """Add headcount; staff with an unknown branch count company-wide but not in branch grains."""
    staff_grains = restrict_grains(grains, staff.reaches)
    has_branch = found_in("dim_branch")
    staff_counts = staff.totals(
        [*get_grain_attributes(staff_grains), has_branch], staff=count("*")
    )
    assigned_count = F.sum(when(col(has_branch), col("staff")))
    totals = roll_up(
        staff_counts, staff_grains, staff=F.sum("staff"), placed=assigned_count
    )
    branch_grain_names = [
        name
        for name, attributes in grains.items()
        if set(attributes) & set(DIM_BRANCH.columns)
    ]
    headcount = when(col("grain").isin(branch_grain_names), col("placed")).otherwise(
        col("staff")
    )
    joined_df = join_metrics_by_grain(groups, totals, staff_grains)
    return joined_df.select(*groups.columns, or_zero(headcount).alias("headcount"))
