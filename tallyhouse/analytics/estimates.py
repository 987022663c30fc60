"""Sketch-based approximations of aggregates that would otherwise shuffle the whole fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions import amounts
from tallyhouse.measures.grains import TOTAL, Grains, roll_up
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONEY_TOTAL, MONTH_COLUMNS
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source

REGION_MONTH = ("branch_region", *MONTH_COLUMNS)
SKETCH_GRAINS = {
    "region_month": REGION_MONTH,
    "month": MONTH_COLUMNS,
    "year": ("cal_year",),
    **TOTAL,
}

# 2**14 registers take 16 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
TICKET_PERCENTILES = (50, 60, 95)


def estimate_from_sketches(
    sketches_df: DataFrame, grains: Grains = SKETCH_GRAINS
) -> DataFrame:
    """Roll up ``buyer_sketches`` to any region/month grain without scanning the fact table."""
    return roll_up(
        sketches_df,
        grains,
        sale_count=F.sum("sale_count"),
        buyers_estimate=hll_sketch_estimate(hll_union_agg("buyers")),
        orders_estimate=hll_sketch_estimate(hll_union_agg("orders")),
    )


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and orders by region and month, by month, by year and in total.

    HyperLogLog sketches per region and month are stored as ``buyer_sketches``. They are mergeable,
    so a buyer active in several months or regions is counted once at a coarser grain.
    """
    sketches_df = (
        Star(spark, source, "fact_sales")
        .rows(REGION_MONTH)
        .groupBy(*REGION_MONTH)
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
            hll_sketch_agg(xxhash64("order_number"), SKETCH_PRECISION).alias("orders"),
        )
    )
    return estimate_from_sketches(
        open_store(spark, target).replace("buyer_sketches", sketches_df)
    )


def approx_ticket_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 60th and 95th percentiles of net sale value per channel and year.

    Each is an observed value with a rank error of at most 0.1%. They inform the ticket targets.
    """
    group_keys = ["channel_name", "cal_year"]
    quantiles = [percentile / 100 for percentile in TICKET_PERCENTILES]
    stats_df = (
        Star(spark, source, "fact_sales")
        .rows(group_keys)
        .dropna(subset=["unit_price", "quantity", "unit_discount"])
        .withColumn("value", amounts.net().cast(MONEY_TOTAL))
        .groupBy(group_keys)
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias("found"),
        )
    )
    percentile_columns = {
        f"p{p}": col("found")[index] for index, p in enumerate(TICKET_PERCENTILES)
    }
    return stats_df.withColumns(percentile_columns).drop("found")
