"""Customer KPIs: net promoter score, retention, product satisfaction and yearly customer value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, target_status, percent
from tallyhouse.functions.scores import net_promoter_score, promoter_counts
from tallyhouse.operators.star import Star
from tallyhouse.schema import QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Source


def kpi_nps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the quarterly net promoter score: percent promoters minus percent detractors."""
    quarterly_df = Star(spark, source, "fact_survey").totals(
        QUARTER_COLUMNS, **promoter_counts()
    )
    nps = net_promoter_score()
    return quarterly_df.select(
        *QUARTER_COLUMNS,
        "surveys",
        "promoters",
        expr("surveys - promoters - detractors").alias("passives"),
        "detractors",
        nps.value.alias("nps"),
        target_status(nps > settings.targets.nps),
    )


def has_next_year_purchase() -> Column:
    """Return whether the customer also made a purchase in the next calendar year.

    Expects one row per customer and purchase year.
    """
    next_purchase_year = lead("cal_year").over(
        Window.partitionBy("customer_id").orderBy("cal_year")
    )
    return next_purchase_year.eqNullSafe(col("cal_year") + 1)


def compute_yearly_retention(
    spark: SparkSession, source: Source, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count active ``customers`` with a purchase per completed year, and those ``retained``.

    A customer is retained if they buy again in the next calendar year. ``by`` adds customer
    attributes to the grouping keys.
    """
    sales = Star(spark, source, "fact_sales")
    active_customers_df = (
        sales.warehouse["dim_customer"]
        .where("customer_active")
        .select("customer_id", *by)
    )
    return (
        sales.rows(["cal_year"])
        .select("customer_id", "cal_year")
        .distinct()
        .withColumn("returns", has_next_year_purchase())
        .where(col("cal_year") <= settings.last_year)
        .join(active_customers_df, "customer_id")
        .groupBy(*by, "cal_year")
        .agg(count("*").alias("customers"), count_if("returns").alias("retained"))
    )


def kpi_customer_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of each completed year's active buyers who buy again the next year."""
    retention_rate = percent("retained", "customers")
    return compute_yearly_retention(spark, source, settings).select(
        "*",
        retention_rate.value.alias("retention_pct"),
        target_status(retention_rate >= settings.targets.retention_pct),
    )


def kpi_product_satisfaction(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean score of each product with at least ``min_surveys`` responses."""
    product_scores_df = Star(spark, source, "fact_survey").totals(
        ["product_name", "category"], surveys=count("*"), points=F.sum("product_score")
    )
    mean_score = Ratio("points", "surveys")
    return (
        product_scores_df.where(col("surveys") >= settings.targets.min_surveys)
        .withColumn("mean_score", mean_score.value)
        .withColumn(
            "status", target_status(mean_score > settings.targets.product_score)
        )
        .drop("points")
    )


def aggregate_segment_spending(
    sales: Star, period_columns: Sequence[str], amount: Column
) -> DataFrame:
    """Aggregate customer spending by segment and period.

    Returns the number of ``customers``, their total ``value``, and the number with a non-null
    value (``valued``). Sales are pre-aggregated to one row per customer and period before the join
    to the customer dimension.
    """
    return (
        sales.rows(period_columns)
        .groupBy("customer_id", *period_columns)
        .agg(F.sum(amount).alias("value"))
        .join(sales.warehouse["dim_customer"], "customer_id")
        .groupBy("segment", *period_columns)
        .agg(
            count("*").alias("customers"),
            count("value").alias("valued"),
            F.sum("value").alias("value"),
        )
    )


def kpi_customer_ltv(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each segment's yearly net sales per buyer with its previous year that had sales."""
    sales = Star(spark, source, "fact_sales")
    segments_df = aggregate_segment_spending(
        sales, ["cal_year"], amounts.net(settings.discount_per_unit)
    )
    segment_window = Window.partitionBy("segment").orderBy("cal_year")
    mean_ltv = Ratio("value", "valued")
    prior_ltv = Ratio("prior_value", "prior_valued")
    growth = mean_ltv.growth_over(prior_ltv, scale=100)
    return segments_df.withColumns(
        {
            f"prior_{name}": lag(name).over(segment_window)
            for name in ("value", "valued")
        }
    ).select(
        "segment",
        "cal_year",
        "customers",
        mean_ltv.value.alias("mean_ltv"),
        prior_ltv.value.alias("prior_ltv"),
        growth.value.alias("growth_pct"),
        target_status(growth >= settings.targets.ltv_growth_pct),
    )
