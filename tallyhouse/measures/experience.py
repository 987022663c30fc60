"""Customer survey and web performance measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.ratios import Ratio, target_attainment, growth_rate, or_zero
from tallyhouse.functions.scores import net_promoter_score, promoter_counts
from tallyhouse.measures.grains import (
    TOTAL,
    Grains,
    get_grain_attributes,
    restrict_grains,
    roll_up,
    aggregate_by_grain,
    join_metrics_by_grain,
)
from tallyhouse.operators.star import Filters, Star
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.warehouse import Source, Warehouse

EXPERIENCE_GRAINS = {
    **TOTAL,
    "year": ("cal_year",),
    "branch": ("branch_id",),
    "category": ("category",),
}
WEB_GRAINS = {
    **TOTAL,
    "year": ("cal_year",),
    "channel_year": ("cal_year", "channel_name"),
}


def response_aggregates() -> dict[str, Column]:
    """Return the aggregates required by ``experience_measures``."""
    return {**promoter_counts(), "product_points": F.sum("product_score")}


def experience_measures(targets: Targets) -> dict[str, Column]:
    product_score = Ratio("product_points", "surveys").value
    return {
        "nps": net_promoter_score(scale=1).value_or_zero,
        "nps_attainment": target_attainment(net_promoter_score().value, targets.nps),
        "mean_product_score": product_score,
        "satisfaction_attainment": target_attainment(
            product_score, targets.product_score
        ),
    }


def measure_customer_experience(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = EXPERIENCE_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute net promoter score (as a fraction), mean product score and their target attainment."""
    responses = Star(spark, source, "fact_survey", where, keep_unmatched=True)
    groups = aggregate_by_grain(responses, grains, **response_aggregates())
    return groups.withColumns(experience_measures(settings.targets)).drop(
        "product_points"
    )


def web_aggregates() -> dict[str, Column]:
    """Return the aggregates ``web_measures`` needs in addition to ``aggregate_recent_sessions``."""
    return {
        name: or_zero(F.sum(name)) for name in ("sessions", "conversions", "revenue")
    }


def aggregate_recent_sessions(
    warehouse: Warehouse, settings: Settings, grains: Grains, where: Filters | None
) -> DataFrame:
    """Sum sessions for the as-of month and the previous month number, across all years in scope.

    These two months override any ``cal_month`` filter. January does not wrap around to December,
    so it has no previous month.
    """
    months = {
        "this_month": settings.as_of.month,
        "last_month": settings.as_of.month - 1,
    }
    where = {**(where or {}), "cal_month": list(months.values())}
    session_sums = {
        name: F.sum(when(col("cal_month") == month, col("sessions")))
        for name, month in months.items()
    }
    web = Star(warehouse.spark, warehouse, "fact_web", where, keep_unmatched=True)
    return roll_up(
        web.rows([*get_grain_attributes(grains), "cal_month"]), grains, **session_sums
    )


def web_measures(targets: Targets) -> dict[str, Column]:
    conversion_rate = Ratio("conversions", "sessions").value_or_zero
    marketing_roi = growth_rate("revenue", targets.marketing_spend).value_or_zero
    return {
        "conversion_rate": conversion_rate,
        "conversion_attainment": target_attainment(
            conversion_rate, targets.conversion_pct / 100
        ),
        "traffic_growth": growth_rate(
            or_zero("this_month"), "last_month"
        ).value_or_zero,
        "marketing_roi": marketing_roi,
        "marketing_attainment": target_attainment(
            marketing_roi, targets.marketing_roi_pct / 100
        ),
    }


def measure_web_performance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = WEB_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute conversion rate, traffic growth for the as-of month and marketing ROI."""
    web = Star(spark, source, "fact_web", where, keep_unmatched=True)
    grains_without_month = restrict_grains(
        grains, lambda attribute: attribute != "cal_month"
    )
    recent_sessions = aggregate_recent_sessions(
        web.warehouse, settings, grains_without_month, where
    )
    return (
        join_metrics_by_grain(
            aggregate_by_grain(web, grains, **web_aggregates()),
            recent_sessions,
            grains_without_month,
        )
        .withColumns(web_measures(settings.targets))
        .drop("this_month", "last_month")
    )
