"""Sales summaries by month, category, channel and branch, plus top customers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last

from tallyhouse.functions import amounts
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS
from tallyhouse.sources.warehouse import Source

BRANCH_COLUMNS = ["branch_name", "branch_city"]


def report_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count and gross sales (before discounts) per month."""
    sales = Star(spark, source, "fact_sales")
    return sales.totals(
        MONTH_COLUMNS, sale_count=count("*"), gross_sales=F.sum(amounts.gross())
    )


def report_category_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count and unweighted mean price per product category."""
    return Star(spark, source, "fact_sales").totals(
        ["category"], sale_count=count("*"), means={"mean_price": "unit_price"}
    )


def report_channel_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count per channel."""
    return Star(spark, source, "fact_sales").totals(
        ["channel_name"], sale_count=count("*")
    )


def report_top_customers(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top customer names by gross sales (before discounts), breaking ties by name."""
    totals_df = Star(spark, source, "fact_sales").totals(
        ["customer_name"], purchases=count("*"), gross_sales=F.sum(amounts.gross())
    )
    return totals_df.orderBy(desc_nulls_last("gross_sales"), "customer_name").limit(top)


def report_top_products(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top product names by sale count (not units sold), breaking ties by name."""
    totals_df = Star(spark, source, "fact_sales").totals(
        ["product_name"], sale_count=count("*"), units=F.sum("quantity")
    )
    return totals_df.orderBy(desc("sale_count"), "product_name").limit(top)


def fill_missing_branches(totals_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Add a row with null metrics for each branch name and city missing from ``totals_df``."""
    return (
        branches_df.select(BRANCH_COLUMNS)
        .distinct()
        .join(totals_df, BRANCH_COLUMNS, "left")
    )


def report_branch_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count, units and mean price per branch, including branches with no sales."""
    sales = Star(spark, source, "fact_sales")
    totals_df = sales.totals(
        BRANCH_COLUMNS,
        sale_count=count("*"),
        units=F.sum("quantity"),
        means={"mean_price": "unit_price"},
    )
    return fill_missing_branches(totals_df, sales.warehouse["dim_branch"]).fillna(
        {"sale_count": 0}
    )
