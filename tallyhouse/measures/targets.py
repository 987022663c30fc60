"""Evaluation of metrics against a target table, and calibration of the targets."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from tallyhouse import kpis
from tallyhouse.functions.ratios import Ratio, growth_rate, target_status, percent
from tallyhouse.measures.sales import margin_aggregates
from tallyhouse.operators.frames import (
    create_local_dataframe,
    outer_join_all,
    union_by_name,
)
from tallyhouse.operators.ranking import exact_percentiles
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONEY_TOTAL, MONTH_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, open_warehouse

TARGET_SCHEMA = "name string, value decimal(19,4), description string"


def build_target_table(spark: SparkSession, targets: Targets) -> DataFrame:
    """Build a DataFrame of monthly targets with the schema that ``evaluate_targets`` expects."""
    rows = [
        ("sales", Decimal(str(targets.monthly_budget)), "Net sales in a month"),
        (
            "margin",
            Decimal(str(targets.margin_pct)) / 100,
            "Gross profit over net sales",
        ),
        (
            "productivity",
            Decimal(str(targets.sales_per_employee)),
            "Net sales per employee",
        ),
    ]
    return create_local_dataframe(spark, rows, TARGET_SCHEMA)


def evaluate_metrics(metrics_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each row's value from ``numerator`` and ``denominator``, and add a target and status.

    A target is met when the value is greater than or equal to it. Rows whose ``kpi`` has no target
    or conflicting targets are kept with a null target and status.
    """
    unique_target = when(F.min("value") == F.max("value"), F.max("value"))
    kpi_targets_df = targets.groupBy(col("name").alias("kpi")).agg(
        unique_target.alias("target")
    )
    is_defined = col("denominator") != 0
    metric = Ratio(
        when(is_defined, col("numerator")).otherwise(0),
        when(is_defined, col("denominator")).otherwise(1),
    )
    target = col("target")
    status = target_status(metric >= target.cast("decimal(21,6)"))
    return metrics_df.join(kpi_targets_df, "kpi", "left").select(
        *metrics_df.drop("numerator", "denominator").columns,
        metric.value.alias("metric_value"),
        target.cast("double").alias("target_value"),
        when(target.isNotNull(), status).alias("status"),
    )


def evaluate_targets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Evaluate monthly sales, margin, productivity and average ticket against a target table.

    ``targets`` has ``name``, ``value`` and ``description`` columns, so planners can update targets
    without changing the metric definitions.
    """
    sales = Star(spark, source, "fact_sales")
    headcount = (
        sales.warehouse["dim_employee"].agg(count_if("employee_active")).scalar()
    )
    monthly_df = sales.totals(
        MONTH_COLUMNS, distinct={"order_count": "order_number"}, **margin_aggregates()
    )
    ratios = {
        "sales": Ratio("net_sales", 1),
        "margin": Ratio(col("net_sales") - col("cogs"), "net_sales"),
        "productivity": Ratio("net_sales", "headcount"),
        "ticket": Ratio("net_sales", "order_count"),
    }
    metric_structs = [
        struct(
            lit(kpi).alias("kpi"),
            ratio.numerator.cast(MONEY_TOTAL).alias("numerator"),
            ratio.denominator.cast(MONEY_TOTAL).alias("denominator"),
        )
        for kpi, ratio in ratios.items()
    ]
    metrics_df = monthly_df.withColumn("headcount", headcount).select(
        inline(array(*metric_structs)), *MONTH_COLUMNS
    )
    if targets is None:
        targets = build_target_table(spark, settings.targets)
    return evaluate_metrics(metrics_df, targets)


class FormerTarget(NamedTuple):
    """A KPI report, its metric column, and the condition for meeting its former target."""

    report: Callable[..., DataFrame]
    metric: str
    was_met: Column


def get_former_targets() -> list[FormerTarget]:
    """Return the six targets replaced by the last calibration."""
    margin = percent("gross_profit", "net_sales")
    traffic_growth = growth_rate("sessions", "prior_sessions", scale=100)
    sales_per_seller = Ratio("net_sales", "sellers")
    return [
        FormerTarget(
            kpis.kpi_sales_vs_budget, "net_sales", col("net_sales") >= 1_000_000
        ),
        FormerTarget(kpis.kpi_gross_margin, "margin_pct", margin.between(25, 30)),
        FormerTarget(kpis.kpi_traffic_growth, "growth_pct", traffic_growth >= 20),
        FormerTarget(kpis.kpi_marketing_roi, "revenue", col("revenue") > 40_000),
        FormerTarget(kpis.kpi_inventory_turnover, "cogs", col("cogs") > 800_000),
        FormerTarget(
            kpis.kpi_employee_productivity,
            "sales_per_seller",
            sales_per_seller > 50_000,
        ),
    ]


def calibrate_targets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    former: Sequence[FormerTarget] | None = None,
) -> DataFrame:
    """Summarize each KPI's distribution and the shares meeting its former and current targets.

    A target that is always or never met is uninformative; use the percentiles to choose a better
    threshold.
    """
    warehouse = open_warehouse(spark, source)
    former = former or get_former_targets()
    reports_df = union_by_name(
        report(spark, warehouse, settings).select(
            lit(report.__name__).alias("report_name"),
            col(metric).cast("double").alias("value"),
            was_met.cast("int").alias("was_met"),
            (col("status") == "MET").cast("int").alias("is_met"),
        )
        for report, metric, was_met in former
    )
    values_df = stage(reports_df.where(col("value").isNotNull()))

    report_names_df = create_local_dataframe(
        spark, [[t.report.__name__] for t in former], "report_name string"
    )
    stats_df = values_df.groupBy("report_name").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("sd_value"),
    )
    percentiles_df = exact_percentiles(
        values_df, "value", (50, 60, 95), ["report_name"]
    )
    met_shares_df = values_df.groupBy("report_name").agg(
        avg("was_met").alias("old_met_share"), avg("is_met").alias("new_met_share")
    )
    summary_df = outer_join_all(
        [report_names_df, stats_df, percentiles_df, met_shares_df], ["report_name"]
    )
    return summary_df.fillna({"value_count": 0})
