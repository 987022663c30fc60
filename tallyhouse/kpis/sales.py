"""Sales KPIs: budget, margin, average ticket, channel growth, product concentration and delivery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import (
    Ratio,
    growth_rate,
    target_status,
    or_zero,
    percent,
)
from tallyhouse.operators.dates import with_lead_days
from tallyhouse.operators.frames import value_where
from tallyhouse.operators.ranking import rank_value_counts, count_by_value
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS, QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source


def kpi_sales_vs_budget(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly net sales for the report year; the target is met at or above the budget."""
    sales = Star(spark, source, "fact_sales", {"cal_year": settings.report_year})
    monthly_df = sales.totals(
        MONTH_COLUMNS, net_sales=F.sum(amounts.net(settings.discount_per_unit))
    )
    budget = amounts.money_literal(settings.targets.monthly_budget)
    return monthly_df.select(
        "*",
        budget.alias("budget"),
        percent("net_sales", budget).value.alias("attainment_pct"),
        target_status(col("net_sales") >= budget),
    )


def kpi_gross_margin(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly gross profit as a percentage of net sales; the target is a lower bound.

    Each sum skips rows where one of its own operands is null, so on dirty data the profit may not
    equal sales minus cost.
    """
    monthly_df = Star(spark, source, "fact_sales").totals(
        ["cal_year", "cal_quarter", "cal_month"],
        net_sales=F.sum(amounts.net(discount_per_unit=True)),
        cogs=F.sum(amounts.cogs()),
        gross_profit=F.sum(amounts.profit()),
    )
    margin = percent("gross_profit", "net_sales")
    return monthly_df.select(
        "*",
        margin.value.alias("margin_pct"),
        target_status(margin >= settings.targets.margin_pct),
    )


def kpi_average_ticket(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly net sales per order for the report year, with year-over-year growth."""
    report_year = settings.report_year
    monthly_df = Star(
        spark, source, "fact_sales", {"cal_year": [report_year - 1, report_year]}
    ).totals(
        MONTH_COLUMNS,
        distinct={"order_count": "order_number"},
        net_sales=F.sum(amounts.net(settings.discount_per_unit)),
    )

    def average_ticket(cal_year: int) -> Ratio:
        is_in_year = col("cal_year") == cal_year
        return Ratio(
            value_where("net_sales", is_in_year), value_where("order_count", is_in_year)
        )

    ticket = average_ticket(report_year)
    prior_ticket = average_ticket(report_year - 1)
    growth = ticket.growth_over(prior_ticket, scale=100)
    return (
        monthly_df.groupBy("cal_month")
        .agg(
            F.max("cal_year").alias("cal_year"),
            ticket.value.alias("ticket"),
            prior_ticket.value.alias("prior_ticket"),
            growth.value.alias("growth_pct"),
            target_status(growth >= settings.targets.ticket_growth_pct),
        )
        .where(col("cal_year") == report_year)
        .drop("cal_year")
    )


def kpi_channel_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each channel's quarterly net sales with its previous quarter that had sales.

    Web and store channels are matched by a keyword in their name and have separate targets. Other
    channels never meet the target.
    """
    quarterly_df = Star(spark, source, "fact_sales").totals(
        ["channel_name", *QUARTER_COLUMNS],
        distinct={"order_count": "order_number"},
        net_sales=F.sum(amounts.net(settings.discount_per_unit)),
    )
    channel_window = Window.partitionBy("channel_name").orderBy(*QUARTER_COLUMNS)
    growth = growth_rate("net_sales", "prior_sales", scale=100)
    is_target_met = lit(False)
    for keyword, target in settings.targets.channel_growth_pct:
        is_target_met |= col("channel_name").rlike(rf"(?i)\Q{keyword}\E") & (
            growth >= target
        )
    return quarterly_df.withColumn(
        "prior_sales", lag("net_sales").over(channel_window)
    ).select("*", growth.value.alias("growth_pct"), target_status(is_target_met))


def aggregate_active_product_sales(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Return ``net_sales`` and ``units`` for each active product with at least one sale."""
    return Star(spark, source, "fact_sales", {"product_active": True}).totals(
        ["product_id"],
        net_sales=F.sum(amounts.net(settings.discount_per_unit)),
        units=F.sum("quantity"),
    )


def is_top_seller(settings: Settings) -> Column:
    """Return whether a product's cumulative sales share, including ties, is within the cutoff."""
    is_within_cutoff = (
        percent("cumulative", "cumulative_total") <= settings.targets.top_sales_pct
    )
    return coalesce(col("net_sales").isNotNull() & is_within_cutoff, lit(False))


def kpi_product_pareto(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the active products that make up 80% of sales; the target is at most 20% of products.

    The product that crosses the 80% cutoff is excluded. Tied products are included or excluded
    together.
    """
    value_counts_df = stage(
        count_by_value(
            aggregate_active_product_sales(spark, source, settings), "net_sales"
        )
    )
    product_counts_df = rank_value_counts(value_counts_df, "net_sales").agg(
        or_zero(F.sum("members")).alias("product_count"),
        or_zero(F.sum(when(is_top_seller(settings), col("members")))).alias(
            "top_products"
        ),
    )
    top_share = percent("top_products", "product_count")
    return product_counts_df.select(
        "*",
        top_share.value.alias("top_pct"),
        target_status(top_share <= settings.targets.top_products_pct),
    )


def kpi_on_time_delivery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of deliveries within the promised lead time, by month of sale."""
    sales = Star(spark, source, "fact_sales")
    monthly_df = sales.transform(with_lead_days, sales.warehouse["dim_date"]).totals(
        MONTH_COLUMNS,
        deliveries=count("lead_days"),
        on_time=count_if(col("lead_days") <= settings.targets.delivery_days),
    )
    on_time_rate = percent("on_time", "deliveries")
    return monthly_df.where(col("deliveries") > 0).select(
        "*",
        on_time_rate.value.alias("on_time_pct"),
        target_status(on_time_rate >= settings.targets.on_time_pct),
    )
