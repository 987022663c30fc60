"""Customer analyses: value segments, cohorts, captive segments and duplicate accounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    isnotnull,
    lead,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    struct,
    trim,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, or_zero, percent
from tallyhouse.functions.scores import net_promoter_score, promoter_counts
from tallyhouse.kpis.customers import compute_yearly_retention
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import outer_join_all
from tallyhouse.operators.joins import lookup, with_accurate_size_stats
from tallyhouse.operators.ranking import with_rank_stats
from tallyhouse.operators.repeats import with_duplicate_stats
from tallyhouse.operators.star import Star
from tallyhouse.schema import QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, open_warehouse


def customer_value_segments(
    spark: SparkSession, source: Source, *, a_pct: float = 20, b_pct: float = 30
) -> DataFrame:
    """Segment customers by net sales: by default the top 20% are A, the next 30% B, the rest C.

    Customers with equal net sales get the same rank and therefore the same segment.
    """
    warehouse = open_warehouse(spark, source)
    sales_by_customer = warehouse["fact_sales"].groupBy("customer_id")
    customers_df = (
        warehouse["dim_customer"]
        .join(
            sales_by_customer.agg(F.sum(amounts.billed_sales()).alias("net_sales")),
            "customer_id",
            "left",
        )
        .select("customer_id", "segment", or_zero("net_sales").alias("net_sales"))
    )
    rank = col("ahead") + 1
    rank_pct = percent(rank, "population")
    segment = (
        when(rank_pct <= a_pct, "A").when(rank_pct <= a_pct + b_pct, "B").otherwise("C")
    )
    return with_rank_stats(stage(customers_df), "net_sales", "customer_id").select(
        *customers_df.columns, rank.alias("sales_rank"), segment.alias("value_segment")
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarterly retention and net sales for cohorts defined by first purchase quarter.

    ``cumulative_ltv`` is the cohort's cumulative net sales divided by its size.
    """
    sales_star = Star(spark, source, "fact_sales")
    quarter_index = col("cal_year") * 4 + col("cal_quarter") - 1
    activity_df = (
        sales_star.rows(QUARTER_COLUMNS)
        .groupBy("customer_id", quarter_index.alias("quarter"))
        .agg(F.sum(amounts.billed_sales()).alias("net_sales"))
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_id")))
        .join(sales_star.warehouse["dim_customer"], "customer_id", "left_semi")
        .groupBy("cohort", "quarter")
        .agg(count("*").alias("buyers"), F.sum("net_sales").alias("net_sales"))
    )

    # The grain is now (cohort, quarter). Explode each row to fill the inactive quarters after it.
    cohort_window = Window.partitionBy("cohort").orderBy("quarter")
    fill_end_quarter = coalesce(lead("quarter").over(cohort_window) - 1, "last_quarter")
    gap_filled_df = (
        activity_df.withColumn(
            "last_quarter", F.max("quarter").over(Window.partitionBy())
        )
        .withColumns(
            {
                "cohort_size": first("buyers").over(cohort_window),
                "bought_so_far": F.sum("net_sales").over(cohort_window),
                "until": fill_end_quarter,
            }
        )
        .withColumn("shown", explode(sequence("quarter", "until")))
    )

    def zero_if_inactive(column: str) -> Column:
        return when(col("shown") == col("quarter"), col(column)).otherwise(0)

    return gap_filled_df.select(
        floor(col("cohort") / 4).cast("int").alias("cohort_year"),
        (pmod("cohort", lit(4)) + 1).alias("cohort_quarter"),
        (col("shown") - col("cohort")).alias("quarters_since"),
        "cohort_size",
        zero_if_inactive("buyers").alias("buyers"),
        percent(zero_if_inactive("buyers"), "cohort_size").value.alias("retention_pct"),
        zero_if_inactive("net_sales").alias("net_sales"),
        Ratio("bought_so_far", "cohort_size").value.alias("cumulative_ltv"),
    )


def nps_retention_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare yearly retention with the net promoter score per segment, for active customers.

    A segment is ``captive`` when it meets the retention target but not the NPS target: its
    customers stay despite being dissatisfied, and may churn once they have an alternative.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ["segment", "cal_year"]
    survey_star = Star(spark, warehouse, "fact_survey", {"customer_active": True})
    metric_dfs = [
        compute_yearly_retention(spark, warehouse, settings, ["segment"]),
        survey_star.totals(group_keys, **promoter_counts()),
    ]
    retention = percent("retained", "customers")
    nps = net_promoter_score()
    is_captive = (retention >= settings.targets.retention_pct) & (
        nps <= settings.targets.nps
    )
    return (
        outer_join_all(metric_dfs, group_keys)
        .where(col("customers").isNotNull())
        .select(
            *group_keys,
            "customers",
            retention.value.alias("retention_pct"),
            or_zero("surveys").alias("surveys"),
            nps.value.alias("nps"),
            coalesce(is_captive, lit(False)).alias("captive"),
        )
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve duplicate accounts into identity groups and sum each group's gross sales.

    Accounts match on customer code, or on name, city and registration date, after normalizing case
    and spacing; a name alone is not enough. Matches are transitive, and each group is identified by
    its smallest customer id.
    """
    warehouse = open_warehouse(spark, source)
    customers_df = warehouse["dim_customer"]
    components_df = connected_components(_build_account_edges(customers_df)).toDF(
        "customer_id", "component"
    )
    sales_by_customer = warehouse["fact_sales"].groupBy("customer_id")
    accounts_df = stage(
        customers_df.select("customer_id")
        .join(components_df, "customer_id", "left")
        .join(
            sales_by_customer.agg(F.sum(amounts.gross()).alias("gross_sales")),
            "customer_id",
            "left",
        )
    )
    group_totals_df = (
        accounts_df.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("gross_sales").alias("group_sales"),
        )
    )
    joined_df = lookup(
        accounts_df,
        with_accurate_size_stats(group_totals_df),
        ["component"],
        spread_by=["customer_id"],
    )
    return joined_df.select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        or_zero(coalesce("group_sales", "gross_sales")).alias("group_gross_sales"),
    )


def _build_account_edges(customers_df: DataFrame) -> DataFrame:
    """Link each account to the smallest id with the same match key, avoiding all-pairs edges."""

    def normalize(column: str) -> Column:
        return nullif(lower(trim(regexp_replace(column, " {2,}", " "))), lit(""))

    def build_match_key(
        text_column: str, city: Column, registered_on: Column
    ) -> Column:
        return struct(
            col(text_column).alias("text"),
            city.alias("city"),
            registered_on.alias("day"),
        )

    accounts_df = customers_df.select(
        "customer_id",
        normalize("customer_code").alias("code"),
        normalize("customer_name").alias("name"),
        normalize("customer_city").alias("city"),
        "registered_on",
    )
    code_key = build_match_key("code", lit(None), lit(None))
    person_key = build_match_key("name", col("city"), col("registered_on"))
    has_person_fields = (
        isnotnull("name") & isnotnull("city") & isnotnull("registered_on")
    )
    match_keys = array(
        when(isnotnull("code"), code_key), when(has_person_fields, person_key)
    )
    match_keys_df = accounts_df.select(
        "customer_id", explode(match_keys).alias("identity")
    ).dropna()
    min_customer_id = F.min("customer_id")
    edges_df = with_duplicate_stats(
        match_keys_df, ["identity"], spread_by=["customer_id"], left=min_customer_id
    )
    return edges_df.where(isnotnull("left")).select(
        "left", col("customer_id").alias("right")
    )
