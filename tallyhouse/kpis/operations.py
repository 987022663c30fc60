"""Operations KPIs: sales per floor area, inventory turnover and sales per seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, target_status
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Source


def kpi_sales_per_area(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's monthly net sales per square metre of the standard floor area."""
    monthly_df = Star(spark, source, "fact_sales").totals(
        ["branch_name", "branch_city", *MONTH_COLUMNS],
        net_sales=F.sum(amounts.net(settings.discount_per_unit)),
    )
    sales_per_m2 = Ratio("net_sales", settings.targets.branch_area_m2)
    return monthly_df.select(
        "*",
        lit(settings.targets.branch_area_m2).alias("area_m2"),
        sales_per_m2.value.alias("sales_per_m2"),
        target_status(sales_per_m2 > settings.targets.sales_per_m2),
    )


def kpi_inventory_turnover(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's yearly cost of goods sold divided by the average inventory."""
    sales = Star(spark, source, "fact_sales")
    yearly_df = sales.totals(["category", "cal_year"], cogs=F.sum(amounts.cogs()))
    inventory = amounts.money_literal(settings.targets.inventory)
    turnover = Ratio("cogs", inventory)
    return yearly_df.select(
        "*",
        inventory.alias("inventory"),
        turnover.value.alias("turnover"),
        target_status(turnover > settings.targets.turnover),
    )


def kpi_employee_productivity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's monthly net sales per active employee with a sale at that branch.

    Employees count towards the branch of the sale, regardless of their assigned branch.
    """
    monthly_df = Star(spark, source, "fact_sales", {"employee_active": True}).totals(
        ["branch_name", *MONTH_COLUMNS],
        distinct={"sellers": "employee_id"},
        net_sales=F.sum(amounts.net(settings.discount_per_unit)),
    )
    sales_per_seller = Ratio("net_sales", "sellers")
    return monthly_df.select(
        "branch_name",
        *MONTH_COLUMNS,
        "sellers",
        "net_sales",
        sales_per_seller.value.alias("sales_per_seller"),
        target_status(sales_per_seller > settings.targets.sales_per_employee),
    )
