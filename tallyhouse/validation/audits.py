"""Data quality audits for invalid dates, orphan keys, duplicate codes and out-of-range amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, or_zero
from tallyhouse.operators.constraints import find_unmatched_keys
from tallyhouse.operators.dates import with_lead_days
from tallyhouse.operators.frames import alias_columns, union_by_name
from tallyhouse.schema import FACTS, MONEY_TOTAL, TABLES
from tallyhouse.sources.warehouse import Source, open_warehouse

SALES_DIMENSIONS = ("product", "customer", "branch", "employee", "channel", "status")

# Maps each of the four main dimensions to its active flag column and summary metric name.
ACTIVE_MEMBERS = {
    "dim_customer": ("customer_active", "active_customers"),
    "dim_product": ("product_active", "active_products"),
    "dim_employee": ("employee_active", "active_employees"),
    "dim_branch": ("branch_active", "active_branches"),
}


def _truncated_mean(column: str) -> Column:
    """Return the mean of an integer column, truncated toward zero."""
    return expr(f"sum({column}) div nullif(count({column}), 0)").cast("int")


def audit_delivery_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize lead times and missing or invalid delivery dates for sales with an order date."""
    warehouse = open_warehouse(spark, source)
    sales_df = with_lead_days(warehouse["fact_sales"], warehouse["dim_date"])
    return sales_df.where(col("order_date").isNotNull()).agg(
        count("*").alias("sale_count"),
        count_if(isnull("lead_days")).alias("undelivered"),
        count_if(col("lead_days") < 0).alias("delivered_before_order"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        _truncated_mean("lead_days").alias("mean_lead_days"),
    )


def orphans_under(column: str) -> Column:
    """Sum the orphan row counts for one foreign key in the output of ``find_unmatched_keys``."""
    return or_zero(F.sum(when(col("column_name") == column, col("row_count"))))


def audit_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales with a null or unmatched key per dimension; reports by that dimension omit them."""
    foreign_keys = {name: f"{name}_id" for name in SALES_DIMENSIONS}
    unmatched_df = find_unmatched_keys(
        open_warehouse(spark, source), "fact_sales", foreign_keys.values()
    )
    counts_df = unmatched_df.agg(
        *[orphans_under(key).alias(name) for name, key in foreign_keys.items()]
    )
    return counts_df.unpivot([], list(foreign_keys), "dimension_name", "orphans")


def audit_duplicate_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and distinct business keys in the four main dimensions; the counts should match."""
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        warehouse[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(TABLES[name].business_key).alias("distinct_codes"),
        )
        for name in ACTIVE_MEMBERS
    )


def audit_sales_values(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize price, cost and quantity, and count negative values and excessive discounts."""

    def build_stats(name: str, column: str, mean: Column) -> dict[str, Column]:
        return {
            f"min_{name}": F.min(column),
            f"max_{name}": F.max(column),
            f"mean_{name}": mean,
        }

    def mean(column: str) -> Column:
        return Ratio(F.sum(column), count(column)).value

    aggregates = {
        "sale_count": count("*"),
        **build_stats("price", "unit_price", mean("unit_price")),
        **build_stats("cost", "unit_cost", mean("unit_cost")),
        **build_stats("quantity", "quantity", _truncated_mean("quantity")),
        "negative_prices": count_if(col("unit_price") < 0),
        "negative_costs": count_if(col("unit_cost") < 0),
        "negative_quantities": count_if(col("quantity") < 0),
        "negative_discounts": count_if(col("unit_discount") < 0),
        "excessive_discounts": count_if(col("unit_discount") > col("unit_price")),
    }
    return open_warehouse(spark, source)["fact_sales"].agg(*alias_columns(aggregates))


def warehouse_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return seven summary metrics covering data volume, total net sales and active members.

    The channel and status lookup tables are excluded from the counts.
    """
    warehouse = open_warehouse(spark, source)
    table_aggs = {name: {} for name in ("dim_date", *(table.name for table in FACTS))}
    table_aggs["fact_sales"] = {"total_sales": F.sum(amounts.net())}
    table_aggs |= {
        name: {metric: count_if(flag)}
        for name, (flag, metric) in ACTIVE_MEMBERS.items()
    }
    table_stats_df = union_by_name(
        warehouse[name].agg(count("*").alias("row_count"), *alias_columns(aggregates))
        for name, aggregates in table_aggs.items()
    )
    metrics = {
        "total_rows": F.sum("row_count"),
        "tables_with_data": count_if(col("row_count") > 0),
        **{
            name: F.max(name)
            for aggregates in table_aggs.values()
            for name in aggregates
        },
    }
    summary_df = table_stats_df.agg(
        *[value.cast(MONEY_TOTAL).alias(name) for name, value in metrics.items()]
    )
    return summary_df.unpivot([], list(metrics), "metric", "metric_value")
