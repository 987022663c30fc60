"""Sales concentration among the top-selling products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, or_zero, percent
from tallyhouse.measures.grains import (
    TOTAL,
    Grains,
    get_grain_attributes,
    restrict_grains,
    aggregate_by_grain,
    extend_grains,
    join_metrics_by_grain,
)
from tallyhouse.operators.frames import create_local_dataframe, union_by_name
from tallyhouse.operators.ranking import rank_value_counts, count_by_value
from tallyhouse.operators.star import Filters, Star, found_in
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, open_warehouse

TOP_PRODUCT_GRAINS = {**TOTAL, "category": ("category",)}


def measure_top_product_share(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = TOP_PRODUCT_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute the share of net sales from the top 20% of the catalogue, including unsold products.

    The cutoff rank is rounded down, and all products tied at the cutoff are included.
    """
    warehouse = open_warehouse(spark, source)
    group_cols = ["grain", *get_grain_attributes(grains)]

    sales_filters = {found_in("dim_product"): True, **(where or {})}
    sales = Star(spark, warehouse, "fact_sales", sales_filters, keep_unmatched=True)
    product_sales_df = aggregate_by_grain(
        sales.transform(lambda df: df.withColumn("product", col("product_id"))),
        extend_grains(grains, "product"),
        net_sales=F.sum(amounts.billed_sales()),
    )
    sold_df = stage(count_by_value(product_sales_df, "net_sales", group_cols))
    unsold_df = _count_unsold_products(
        Star(spark, warehouse, "dim_product", where), sold_df, grains
    )
    product_count = F.sum("members").alias("members")
    value_counts_df = (
        union_by_name([sold_df, unsold_df])
        .groupBy(*group_cols, "net_sales")
        .agg(product_count)
    )

    is_top = (
        percent(col("ahead") + 1, "population") <= settings.targets.top_products_pct
    )
    weighted_sales = col("net_sales") * col("members")
    return (
        rank_value_counts(stage(value_counts_df), "net_sales", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("members").alias("product_count"),
            or_zero(F.sum(when(is_top, col("members")))).alias("top_products"),
            or_zero(F.sum(when(is_top, weighted_sales))).alias("top_sales"),
            F.sum(weighted_sales).alias("net_sales"),
        )
        .withColumn("top_share", Ratio("top_sales", "net_sales").value_or_zero)
    )


def _count_unsold_products(
    catalogue: Star, sold_df: DataFrame, grains: Grains
) -> DataFrame:
    """Return one zero-sales row per group with its count of unsold products.

    Using a count avoids generating a row per product for every period or branch where it did
    not sell.
    """
    group_cols = ["grain", *get_grain_attributes(grains)]
    product_grains = restrict_grains(grains, catalogue.reaches)
    catalogue_counts_df = aggregate_by_grain(
        catalogue, product_grains, listed=count("*")
    )
    # Groups defined only by product attributes must appear even if they have no sales.
    product_only_grains = [
        name for name, by in grains.items() if len(by) == len(product_grains[name])
    ]
    grand_totals = [[name] for name, by in grains.items() if not by]
    grand_totals = create_local_dataframe(
        sold_df.sparkSession, grand_totals, "grain string"
    )
    groups_df = union_by_name(
        [
            sold_df,
            catalogue_counts_df.where(col("grain").isin(product_only_grains)),
            grand_totals,
        ]
    )
    sold_counts_df = groups_df.groupBy(*group_cols).agg(
        or_zero(F.sum("members")).alias("sold")
    )
    unsold_count = or_zero("listed") - col("sold")
    return join_metrics_by_grain(
        sold_counts_df, catalogue_counts_df, product_grains
    ).select(
        *group_cols,
        amounts.money_literal(0).alias("net_sales"),
        unsold_count.alias("members"),
    )
