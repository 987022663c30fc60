"""Data profiles: volumes and distributions for manual review after a load. They enforce no rules."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    named_struct,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import or_zero, percent
from tallyhouse.operators.frames import union_by_name, sum_columns
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS, WAREHOUSE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Source, open_warehouse

# Maps each dimension to its active flag column and the attributes to group by.
DIMENSION_MIX = {
    "dim_product": ("product_active", ["category", "subcategory"]),
    "dim_customer": (
        "customer_active",
        ["segment", "customer_region", "customer_type"],
    ),
    "dim_branch": ("branch_active", ["branch_city", "branch_type"]),
    "dim_employee": ("employee_active", ["branch_name", "department", "job_role"]),
}
SCORE_COLUMNS = ("service_score", "product_score", "overall_score")
ALL_TABLES = tuple(table.name for table in WAREHOUSE_TABLES)


def profile_row_counts(
    spark: SparkSession, source: Source, *, tables: Iterable[str] = ALL_TABLES
) -> DataFrame:
    """Return the row count of each warehouse table, read from its file footers.

    Each count is a scalar subquery because Spark plans and runs those concurrently.
    """
    get_table_parts = open_warehouse(spark, source).for_counting()

    def build_count_struct(name: str) -> Column:
        counts = (
            part.selectExpr("count(*)").scalar() for part in get_table_parts(name)
        )
        return named_struct(
            lit("table_name"), lit(name), lit("row_count"), sum(map(or_zero, counts))
        )

    row_counts = array(
        run_concurrently(spark, build_count_struct, dict.fromkeys(tables))
    ).alias("lines")
    return spark.range(1, numPartitions=1).select(row_counts).select(inline("lines"))


def profile_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return calendar range and coverage, overall and per year; a low day count indicates gaps."""
    calendar_df = open_warehouse(spark, source)["dim_date"]
    first_date = F.min("calendar_date")
    last_date = F.max("calendar_date")
    coverage_aggs = [
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        datediff(last_date, first_date).alias("span_days"),
        count("*").alias("day_count"),
        count_distinct("cal_year").alias("year_count"),
        count_distinct("cal_month").alias("month_count"),
    ]
    yearly_df = calendar_df.groupBy(lit("year").alias("grain"), "cal_year").agg(
        *coverage_aggs
    )
    total_df = calendar_df.agg(lit("total").alias("grain"), *coverage_aggs)
    return union_by_name([yearly_df, total_df])


def profile_dimension_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and inactive members of the four main dimensions by their main attributes.

    A null flag counts as neither active nor inactive. Employees are grouped by home branch.
    """
    warehouse = open_warehouse(spark, source)

    def profile_dimension(
        table: str, flag_column: str, attributes: list[str]
    ) -> DataFrame:
        counts_df = Star(spark, warehouse, table).totals(
            attributes,
            members=count("*"),
            active=count_if(flag_column),
            inactive=count_if(~col(flag_column)),
        )
        padded_columns = [*map(col, attributes), lit(None).cast("string")]
        return counts_df.select(
            lit(table).alias("table_name"),
            *[padded_columns[i].alias(f"attribute_{i + 1}") for i in range(3)],
            "members",
            "active",
            "inactive",
        )

    return union_by_name(
        profile_dimension(table, *spec) for table, spec in DIMENSION_MIX.items()
    )


def _sales_volume_aggregates() -> dict[str, Column]:
    return {
        "sale_count": count("*"),
        "units": F.sum("quantity"),
        "net_sales": F.sum(amounts.net()),
    }


def profile_sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales volume, net and gross sales, and unweighted mean price."""
    return Star(spark, source, "fact_sales").totals(
        [*MONTH_COLUMNS, "month_name"],
        **_sales_volume_aggregates(),
        gross_sales=F.sum(amounts.gross()),
        means={"mean_price": "unit_price"},
    )


def profile_sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales volume, cost and gross profit by product category."""
    sales = Star(spark, source, "fact_sales")
    return sales.totals(
        ["category"], **_sales_volume_aggregates(), cogs=F.sum(amounts.cogs())
    ).withColumn("gross_profit", col("net_sales") - col("cogs"))


def profile_sales_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction count, units and net sales by channel."""
    sales = Star(spark, source, "fact_sales")
    return sales.totals(["channel_name", "channel_type"], **_sales_volume_aggregates())


def profile_sales_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction count, units and net sales by order status."""
    sales = Star(spark, source, "fact_sales")
    return sales.totals(["status_description"], **_sales_volume_aggregates())


def profile_finance_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly ledger totals and the unweighted mean of the posted margins."""
    return Star(spark, source, "fact_finance").totals(
        MONTH_COLUMNS,
        postings=count("*"),
        **amounts.sum_money_columns("total_sales", "total_cost", "gross_profit"),
        means={"mean_margin_pct": "gross_margin_pct"},
    )


def profile_finance_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's mean sales, net profit and margin per ledger posting."""
    return Star(spark, source, "fact_finance").totals(
        ["branch_name", "branch_city"],
        postings=count("*"),
        means={
            "mean_sales": "total_sales",
            "mean_net_profit": "net_profit",
            "mean_margin_pct": "gross_margin_pct",
        },
    )


def profile_survey_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of survey responses across combinations of the three scores."""
    responses_df = open_warehouse(spark, source)["fact_survey"]
    return (
        responses_df.groupBy(*SCORE_COLUMNS)
        .agg(count("*").alias("surveys"))
        .withColumn("everyone", responses_df.agg(count("*")).scalar())
        .select(
            *SCORE_COLUMNS,
            "surveys",
            percent("surveys", "everyone").rounded.alias("share_pct"),
        )
    )


def profile_survey_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's mean survey scores and recommendation rate over all its responses."""
    branch_stats_df = Star(spark, source, "fact_survey").totals(
        ["branch_name"],
        surveys=count("*"),
        recommending=count_if("would_recommend"),
        means=dict(
            zip(
                ("mean_service", "mean_product", "mean_overall"),
                SCORE_COLUMNS,
                strict=True,
            )
        ),
    )
    return branch_stats_df.withColumn(
        "recommend_pct", percent("recommending", "surveys").rounded
    ).drop("recommending")


def profile_web_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly traffic, conversions and campaign revenue by channel."""
    group_columns = ["channel_name", *MONTH_COLUMNS]
    traffic_columns = ["sessions", "unique_users", "conversions"]
    monthly_df = Star(spark, source, "fact_web").totals(
        group_columns,
        row_count=count("*"),
        **sum_columns(traffic_columns),
        **amounts.sum_money_columns("revenue"),
    )
    conversion_rate = percent("conversions", "sessions").rounded.alias("conversion_pct")
    return monthly_df.select(
        *group_columns, "row_count", *traffic_columns, conversion_rate, "revenue"
    )


def profile_conversion_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, minimum and maximum monthly conversion rate by channel."""
    conversion_rate = percent("conversions", "sessions").value
    return (
        Star(spark, source, "fact_web")
        .rows(["channel_name"])
        .groupBy("channel_name")
        .agg(
            avg(conversion_rate).alias("mean_pct"),
            F.min(conversion_rate).alias("min_pct"),
            F.max(conversion_rate).alias("max_pct"),
        )
    )
