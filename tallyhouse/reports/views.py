"""Named views for SQL users. Each function registers a temporary view and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions import amounts
from tallyhouse.operators.star import Star
from tallyhouse.reports.sales import BRANCH_COLUMNS, fill_missing_branches
from tallyhouse.sources.warehouse import Source

# Spark SQL definitions of the same two views over a namespace's tables, to persist in the catalog.
# Sales are pre-aggregated before the dimension join to avoid skew from a hot product or branch.
PERSISTENT_VIEWS = {
    "view_sales_by_category": """
        SELECT category, sum(sales) sale_count, sum(units) units, sum(net) net_sales,
               try_divide(double(sum(prices)), sum(priced)) mean_price
        FROM (
            SELECT product_id, count(*) sales, sum(quantity) units,
                   sum((unit_price - unit_discount) * quantity) net,
                   sum(unit_price) prices, count(unit_price) priced
            FROM {0}.fact_sales
            GROUP BY product_id
        ) JOIN {0}.dim_product USING (product_id)
        GROUP BY category""",
    "view_branch_metrics": """
        SELECT branch_name, branch_city, coalesce(sum(sales), 0) sale_count, sum(units) units,
               sum(net) net_sales, try_divide(double(sum(prices)), sum(priced)) mean_price,
               try_divide(double(sum(profit)), sum(costed)) mean_profit,
               count(DISTINCT customer_id) customers
        FROM {0}.dim_branch LEFT JOIN (
            SELECT branch_id, customer_id, count(*) sales, sum(quantity) units,
                   sum((unit_price - unit_discount) * quantity) net,
                   sum(unit_price) prices, count(unit_price) priced,
                   sum((unit_price - unit_discount - unit_cost) * quantity) profit,
                   count(unit_price, unit_discount, unit_cost, quantity) costed
            FROM {0}.fact_sales
            GROUP BY branch_id, customer_id
        ) USING (branch_id)
        GROUP BY branch_name, branch_city""",
}


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def view_sales_by_category(
    spark: SparkSession, source: Source, *, name: str = "view_sales_by_category"
) -> DataFrame:
    """Register a view of the sale count, units, net sales and mean price per category."""
    totals_df = Star(spark, source, "fact_sales").totals(
        ["category"],
        sale_count=count("*"),
        units=F.sum("quantity"),
        net_sales=F.sum(amounts.net(discount_per_unit=True)),
        means={"mean_price": "unit_price"},
    )
    return _register_view(totals_df, name)


def view_branch_metrics(
    spark: SparkSession, source: Source, *, name: str = "view_branch_metrics"
) -> DataFrame:
    """Register a view of sales, mean profit per sale and distinct customers per branch.

    Branches with no sales are included.
    """
    sales = Star(spark, source, "fact_sales")
    totals_df = sales.totals(
        BRANCH_COLUMNS,
        sale_count=count("*"),
        units=F.sum("quantity"),
        net_sales=F.sum(amounts.net(discount_per_unit=True)),
        means={"mean_price": "unit_price", "mean_profit": amounts.profit()},
        distinct={"customers": "customer_id"},
    )
    metrics_df = fill_missing_branches(totals_df, sales.warehouse["dim_branch"])
    return _register_view(metrics_df.fillna({"sale_count": 0, "customers": 0}), name)
