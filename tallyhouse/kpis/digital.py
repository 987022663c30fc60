"""Digital KPIs from web analytics: conversion rate, traffic growth and marketing ROI."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tallyhouse.functions.amounts import money_literal, sum_money_columns
from tallyhouse.functions.ratios import growth_rate, target_status, percent
from tallyhouse.operators.frames import sum_columns
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONTH_COLUMNS, QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Source

DIGITAL_CHANNEL_FILTER = {"channel_type": "Digital"}
CHANNEL_MONTH = ("channel_name", *MONTH_COLUMNS)


def kpi_conversion_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each digital channel's monthly conversion rate and check it against the target range."""
    web = Star(spark, source, "fact_web", DIGITAL_CHANNEL_FILTER)
    monthly_df = web.totals(CHANNEL_MONTH, **sum_columns(["sessions", "conversions"]))
    conversion_rate = percent("conversions", "sessions")
    is_in_range = conversion_rate.between(*settings.targets.conversion_band_pct)
    return monthly_df.select(
        "*",
        conversion_rate.value.alias("conversion_pct"),
        when(is_in_range, "IN_RANGE").otherwise("OUT_OF_RANGE").alias("status"),
    )


def kpi_traffic_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each digital channel's monthly sessions with its previous month that had data."""
    web = Star(spark, source, "fact_web", DIGITAL_CHANNEL_FILTER)
    monthly_df = web.totals(CHANNEL_MONTH, sessions=F.sum("sessions"))
    channel_window = Window.partitionBy("channel_name").orderBy(*MONTH_COLUMNS)
    prior_sessions = col("prior_sessions")
    growth = growth_rate(
        "sessions", when(prior_sessions > 0, prior_sessions), scale=100
    )
    return monthly_df.withColumn(
        "prior_sessions", lag("sessions").over(channel_window)
    ).select(
        "*",
        growth.value.alias("growth_pct"),
        target_status(growth >= settings.targets.traffic_growth_pct),
    )


def kpi_marketing_roi(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quarterly campaign revenue net of marketing spend, as a percentage of that spend."""
    quarterly_df = Star(spark, source, "fact_web").totals(
        QUARTER_COLUMNS, **sum_money_columns("revenue")
    )
    spend = money_literal(settings.targets.marketing_spend)
    net_return = col("revenue") - spend
    roi = percent(net_return, spend)
    return quarterly_df.select(
        "*",
        spend.alias("spend"),
        net_return.alias("net_return"),
        roi.value.alias("roi_pct"),
        target_status(roi > settings.targets.marketing_roi_pct),
    )
