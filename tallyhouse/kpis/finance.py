"""Finance KPIs from the ledger: net margin, expense ratio, return on investment and liquidity."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.amounts import money_literal, sum_money_columns
from tallyhouse.functions.ratios import target_status, percent, sign_label
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS, QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Source


def kpi_branch_ebitda(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute net profit as a percentage of sales for each ledger posting in the report year.

    The ledger has no interest, tax or depreciation, so the business treats this as its EBITDA.
    The output has one row per posting, so unlike the other reports it is not sorted.
    """
    dimension_columns = ["branch_name", "branch_city", *QUARTER_COLUMNS]
    postings_df = Star(
        spark, source, "fact_finance", {"cal_year": settings.report_year}
    ).rows(dimension_columns)
    ebitda_margin = percent("net_profit", "total_sales")
    return postings_df.select(
        *dimension_columns,
        "total_sales",
        "net_profit",
        ebitda_margin.value.alias("ebitda_pct"),
        target_status(ebitda_margin > settings.targets.ebitda_pct),
    )


def kpi_expense_ratio(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quarterly operating expenses as a percentage of sales; the target is an upper bound."""
    ledger = Star(spark, source, "fact_finance")
    quarterly_df = ledger.totals(
        QUARTER_COLUMNS, **sum_money_columns("total_sales", "expenses")
    )
    expense_ratio = percent("expenses", "total_sales")
    return quarterly_df.select(
        "*",
        expense_ratio.value.alias("expense_pct"),
        target_status(expense_ratio < settings.targets.expense_pct),
    )


def kpi_branch_roi(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's yearly net profit as a percentage of the standard investment."""
    ledger = Star(spark, source, "fact_finance")
    yearly_df = ledger.totals(
        ["branch_name", "cal_year"], **sum_money_columns("net_profit")
    )
    investment = money_literal(settings.targets.branch_investment)
    roi = percent("net_profit", investment)
    return yearly_df.select(
        "*",
        investment.alias("investment"),
        roi.value.alias("roi_pct"),
        target_status(roi > settings.targets.roi_pct),
    )


def kpi_liquidity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute company-wide monthly net profit and expenses, with the profit's sign as the status.

    This KPI has no configurable target; ``settings`` is accepted so all KPIs share one signature.
    """
    ledger = Star(spark, source, "fact_finance")
    monthly_df = ledger.totals(
        MONTH_COLUMNS, **sum_money_columns("net_profit", "expenses")
    )
    return monthly_df.withColumn("status", sign_label("net_profit"))
