"""Pareto ranking of products, supporting the sales concentration KPI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, when

from tallyhouse.functions.ratios import Ratio
from tallyhouse.kpis.sales import aggregate_active_product_sales, is_top_seller
from tallyhouse.operators.ranking import with_row_numbers, with_rank_stats
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, open_warehouse


def product_pareto_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the active products by net sales, with their cumulative share and survey score.

    The score helps identify best sellers with low satisfaction, and is null below the minimum
    survey count. Ties are broken by product id, but tied products have the same cumulative share.
    """
    warehouse = open_warehouse(spark, source)
    products_df = stage(aggregate_active_product_sales(spark, warehouse, settings))
    rank_stats_df = stage(with_rank_stats(products_df, "net_sales", "product_id"))
    ranked_df = with_row_numbers(
        rank_stats_df, "product_id", "place_in_tie", group_by=["ahead"]
    )
    scores_df = (
        warehouse["fact_survey"]
        .groupBy("product_id")
        .agg(avg("product_score").alias("mean_score"), count("*").alias("surveys"))
        .where(col("surveys") >= settings.targets.min_surveys)
    )
    cumulative_share = when(
        isnotnull("net_sales"), Ratio("cumulative", "cumulative_total").value
    )
    return ranked_df.join(scores_df, "product_id", "left").select(
        *products_df.columns,
        (col("ahead") + col("place_in_tie")).alias("sales_rank"),
        cumulative_share.alias("cumulative_share"),
        is_top_seller(settings).alias("is_top"),
        "mean_score",
    )
