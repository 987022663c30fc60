"""Late delivery prediction for sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dayofweek,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    map_from_entries,
    month,
    struct,
    try_element_at,
)

from tallyhouse.functions.odds import sigmoid, smoothed_log_odds
from tallyhouse.functions.ratios import or_zero
from tallyhouse.operators.dates import with_lead_days
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.star import Filters, Star
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, open_warehouse

# Smoothing strength: a feature value's late rate outweighs the prior after this many deliveries.
PRIOR_DELIVERIES = 30
UNKNOWN_CHANNEL = -1


def _build_features(promised_days: int) -> dict[str, Column]:
    """Build the features known at sale time. All except the branch have low cardinality."""
    days_since_order = datediff("calendar_date", "order_date")
    return {
        "channel": coalesce("channel_id", lit(UNKNOWN_CHANNEL)),
        "month": month("calendar_date"),
        "weekday": dayofweek("calendar_date"),
        "days_used": least(greatest(days_since_order, lit(0)), lit(promised_days + 1)),
        "size": floor(log2(greatest("quantity", lit(1)))),
        "branch_id": col("branch_id"),
    }


def predict_late_delivery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability of late delivery for each delivered sale in the as-of year.

    Uses a weight-of-evidence scorecard trained on deliveries completed before that year. Each
    feature value adds its weight to the baseline log-odds, and unseen values have zero weight.
    Training is a single aggregation of integer counts, so the scores are deterministic.
    """
    warehouse = open_warehouse(spark, source)
    promised_days = settings.targets.delivery_days
    calendar = warehouse["dim_date"]
    features = _build_features(promised_days)
    year = settings.as_of.year

    def load_deliveries(filters: Filters) -> DataFrame:
        sales = Star(spark, warehouse, "fact_sales", filters, keep_unmatched=True)
        return (
            with_lead_days(sales.rows(["calendar_date", "channel_id"]), calendar)
            .where(isnotnull("lead_days"))
            .withColumns({"is_late": col("lead_days") > promised_days, **features})
        )

    feature_counts = stage(
        load_deliveries({"cal_year": lambda sale_year: sale_year < year})
        .where(F.year("delivery_date") < year)
        .unpivot("is_late", list(features), "signal", "value")
        .groupBy("signal", "value")
        .agg(count_if("is_late").alias("late"), count("*").alias("deliveries"))
    )

    def get_counts(feature: str) -> DataFrame:
        return feature_counts.where(col("signal") == feature)

    overall_log_odds = smoothed_log_odds(
        or_zero(F.sum("late")), or_zero(F.sum("deliveries"))
    )
    baseline = lit(get_counts("month").agg(overall_log_odds).first()[0])
    value_log_odds = smoothed_log_odds(
        col("late"), col("deliveries"), sigmoid(baseline), PRIOR_DELIVERIES
    )

    def get_weights(feature: str) -> DataFrame:
        return get_counts(feature).select(
            col("value").alias(feature), (value_log_odds - baseline).alias("weight")
        )

    def lookup_weight(feature: str) -> Column:
        weight_map = map_from_entries(collect_list(struct(feature, "weight")))
        return or_zero(
            try_element_at(get_weights(feature).agg(weight_map).scalar(), col(feature))
        )

    scored = lookup(
        load_deliveries({"cal_year": year}),
        get_weights("branch_id"),
        ["branch_id"],
        spread_by=["sale_id"],
        counted_in=warehouse["fact_sales"],
    )
    log_odds = (
        baseline
        + or_zero("weight")
        + sum(lookup_weight(name) for name in features if name != "branch_id")
    )
    return scored.select(
        "sale_id", "is_late", sigmoid(log_odds).alias("late_probability")
    )
