"""Dashboard summaries that combine all four fact tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, or_zero
from tallyhouse.measures.branches import (
    active_staff,
    finance_measures,
    ledger_aggregates,
    productivity_measures,
)
from tallyhouse.measures.experience import (
    experience_measures,
    aggregate_recent_sessions,
    response_aggregates,
    web_measures,
    web_aggregates,
)
from tallyhouse.measures.grains import TOTAL
from tallyhouse.measures.sales import (
    with_last_year_filter,
    is_not_a_date,
    margin_measures,
)
from tallyhouse.operators.dates import add_one_year, with_lead_days
from tallyhouse.operators.frames import (
    alias_columns,
    outer_join_all,
    union_by_name,
    sum_columns,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.star import (
    DIMENSION_BY_ATTRIBUTE,
    Filters,
    Star,
    found_in,
    passes,
    validate_filters,
)
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

_LATEST_QUARTER = {"cal_year": 2025, "cal_quarter": 3}
DASHBOARD_SLICES: Mapping[str, Filters] = {
    "unfiltered": {},
    "q3_2025": _LATEST_QUARTER,
    "digital": {"channel_type": "Digital"},
    "segment_a": {"segment": "A"},
    "open_branches": {"branch_active": True},
    "combined": {
        **_LATEST_QUARTER,
        "channel_type": "Digital",
        "segment": "A",
        "branch_active": True,
    },
}


def get_scorecard_definitions(targets: Targets) -> list[tuple[str, str, float, str]]:
    """Return the KPI name, measure, target percentage and source tables of each scorecard row."""
    return [
        ("sales", "sales_attainment", 100, "fact_sales"),
        ("margin", "margin_met", 100, "fact_sales"),
        ("ticket", "ticket_growth", targets.ticket_growth_pct, "fact_sales, dim_date"),
        ("on_time", "on_time_share", targets.on_time_pct, "fact_sales, dim_date"),
        ("ebitda", "ebitda_attainment", 100, "fact_finance"),
        ("expenses", "expense_attainment", 100, "fact_finance"),
        ("roi", "roi_attainment", 100, "fact_finance, dim_branch"),
        ("nps", "nps_attainment", 100, "fact_survey"),
        ("retention", "retention", targets.retention_pct, "fact_sales, dim_date"),
        ("satisfaction", "satisfaction_attainment", 100, "fact_survey"),
        ("ltv", "ltv_growth", targets.ltv_growth_pct, "fact_sales, dim_date"),
        ("conversion", "conversion_attainment", 100, "fact_web"),
        ("traffic", "traffic_growth", targets.traffic_growth_pct, "fact_web, dim_date"),
        ("marketing", "marketing_attainment", 100, "fact_web"),
        ("area", "area_attainment", 100, "fact_sales, dim_branch"),
        ("turnover", "turnover_attainment", 100, "fact_sales"),
        ("productivity", "productivity_attainment", 100, "fact_sales, dim_employee"),
    ]


def kpi_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    where: Filters | None = None,
) -> DataFrame:
    """Build the dashboard scorecard of 17 headline measures and their targets.

    Growth rates and shares are reported against their own targets; the other measures are reported
    as attainment against a target of 1. Each fact table is aggregated to a single row before
    joining to avoid fan-out.
    """
    warehouse = open_warehouse(spark, source)
    targets = settings.targets

    def aggregate_table(
        table: str, where: Filters | None, **aggregates: Column
    ) -> DataFrame:
        return Star(spark, warehouse, table, where).totals([], **aggregates)

    metrics_df = outer_join_all(
        [
            *_compute_sales_metrics(warehouse, settings, where),
            aggregate_table("fact_finance", where, **ledger_aggregates()),
            aggregate_table("fact_survey", where, **response_aggregates()),
            aggregate_table("fact_web", where, **web_aggregates()),
            aggregate_recent_sessions(warehouse, settings, TOTAL, where),
            aggregate_table("dim_employee", active_staff(where), headcount=count("*")),
            aggregate_table(
                "dim_branch",
                where,
                investment=count("*")
                * amounts.money_literal(targets.branch_investment),
                area_m2=count("*") * targets.branch_area_m2,
            ),
        ]
    )

    def average_sales_growth(count_col: str) -> Column:
        current = Ratio("net_sales", count_col)
        prior = Ratio("prior_sales", f"prior_{count_col}")
        return current.growth_over(prior).value_or_zero

    measures = {
        **margin_measures(targets),
        **finance_measures(targets),
        **experience_measures(targets),
        **web_measures(targets),
        **productivity_measures(targets),
        "ticket_growth": average_sales_growth("orders"),
        "ltv_growth": average_sales_growth("buyers"),
        "on_time_share": Ratio("on_time_orders", "orders").value_or_zero,
        "retention": Ratio("last_year_buyers", "buyers").value_or_zero,
    }
    kpi_structs = [
        struct(
            lit(kpi).alias("kpi"),
            measures[measure].cast("double").alias("kpi_value"),
            lit(target_pct / 100).alias("kpi_target"),
            lit(tables).alias("kpi_source"),
        )
        for kpi, measure, target_pct, tables in get_scorecard_definitions(targets)
    ]
    return metrics_df.select(inline(array(*kpi_structs)))


def _compute_sales_metrics(
    warehouse: Warehouse, settings: Settings, where: Filters | None
) -> list[DataFrame]:
    """Return single-row sales aggregates for the selected dates, a year earlier, and last year."""
    non_date_filters = {
        name: condition
        for name, condition in (where or {}).items()
        if is_not_a_date(name)
    }
    date_filters = {
        name: condition
        for name, condition in (where or {}).items()
        if name not in non_date_filters
    }
    calendar_df = warehouse["dim_date"]
    date_flags_df = calendar_df.select(
        col("date_id").alias("sale_date_id"),
        passes(date_filters).alias("selected"),
        (col("cal_year") == settings.last_year).alias("last_year"),
        add_one_year("calendar_date").alias("anniversary"),
    )
    selected_dates_df = calendar_df.where(passes(date_filters)).selectExpr(
        "calendar_date anniversary", "true prior"
    )
    sales_df = (
        with_lead_days(
            Star(warehouse.spark, warehouse, "fact_sales", non_date_filters).rows(),
            calendar_df,
        )
        .join(broadcast_if_small(date_flags_df), "sale_date_id", "left")
        .join(broadcast_if_small(selected_dates_df), "anniversary", "left")
    )
    is_current = col("selected") if date_filters else lit(True)
    is_prior = col("prior")
    is_last_year = col("last_year")

    def count_distinct_if(
        key_col: str, sums: Mapping[str, Column], **conditions: Column
    ) -> DataFrame:
        """Compute conditional distinct counts of a column, and any sums, in one scan and shuffle."""
        flags = {name: bool_or(condition) for name, condition in conditions.items()}
        per_key_df = sales_df.groupBy(key_col).agg(*alias_columns({**flags, **sums}))
        return per_key_df.agg(
            *alias_columns({name: count_if(name) for name in flags} | sum_columns(sums))
        )

    is_on_time = is_current & (col("lead_days") <= settings.targets.delivery_days)
    amount_sums = {
        "net_sales": F.sum(when(is_current, amounts.billed_sales())),
        "prior_sales": F.sum(when(is_prior, amounts.billed_sales())),
        "cogs": F.sum(when(is_current, amounts.cogs())),
    }
    buyer_conditions = {
        "buyers": is_current,
        "prior_buyers": is_prior,
        "last_year_buyers": is_last_year,
    }
    zero_filled_cols = {name: or_zero(name) for name in ("net_sales", "cogs")}
    return [
        count_distinct_if(
            "order_number",
            {},
            orders=is_current,
            prior_orders=is_prior,
            on_time_orders=is_on_time,
        ),
        count_distinct_if("customer_id", amount_sums, **buyer_conditions).withColumns(
            zero_filled_cols
        ),
    ]


def measures_under_filters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    slices: Mapping[str, Filters] = DASHBOARD_SLICES,
) -> DataFrame:
    """Compute the headline metrics of every fact table for each named set of dashboard filters.

    A filter applies only to tables linked to its dimension; for example, a channel filter does not
    affect the ledger. Each metric scans its table once, regardless of the number of slices, and is
    pre-aggregated by join key before joining to a large dimension.
    """
    warehouse = open_warehouse(spark, source)
    flag_cols = [f"_in_slice_{index}" for index in range(len(slices))]

    def aggregate_with_slice_flags(
        table: str,
        adjust_filters: Callable[[Filters], Filters] = dict,
        member_col: str | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Return subtotals or members with a flag per slice, based on the adjusted filters."""
        star = Star(spark, warehouse, table, adjust_filters({}), keep_unmatched=True)
        slice_filters = [
            _get_applicable_filters(adjust_filters(where), star)
            for where in slices.values()
        ]
        filter_cols = list(
            dict.fromkeys(attribute for where in slice_filters for attribute in where)
        )
        extra_keys = {"member": col(member_col)} if member_col else {}
        # Prefix the aggregate names to avoid collisions with filter columns.
        partial_sums = {f"_{name}": aggregate for name, aggregate in aggregates.items()}
        star = star.transform(lambda df: df.withColumns(extra_keys))
        flag_exprs = alias_columns(
            dict(zip(flag_cols, map(passes, slice_filters), strict=True))
        )
        subtotals_df = star.totals([*filter_cols, *extra_keys], **partial_sums)
        return subtotals_df.select(*flag_exprs, *extra_keys, *partial_sums).toDF(
            *flag_cols, *extra_keys, *aggregates
        )

    last_year_df = aggregate_with_slice_flags(
        "fact_sales",
        lambda where: with_last_year_filter(where, settings),
        "customer_id",
    )
    buyers_df = last_year_df.groupBy("member").agg(
        *[bool_or(flag).alias(flag) for flag in flag_cols]
    )
    subtotals_df = union_by_name(
        [
            aggregate_with_slice_flags(
                "fact_sales", net_sales=F.sum(amounts.billed_sales())
            ),
            buyers_df.groupBy(flag_cols).agg(count("*").alias("last_year_buyers")),
            aggregate_with_slice_flags("fact_finance", net_profit=F.sum("net_profit")),
            aggregate_with_slice_flags("fact_survey", surveys=count("*")),
            aggregate_with_slice_flags("fact_web", sessions=F.sum("sessions")),
            aggregate_with_slice_flags(
                "dim_employee", active_staff, headcount=count("*")
            ),
            # Add a placeholder row to every slice so that empty slices still appear in the output.
            spark.range(1).select([lit(True).alias(flag) for flag in flag_cols]),
        ]
    )
    slice_membership = map_from_arrays(lit(list(slices)), array(flag_cols))
    return (
        subtotals_df.select(
            "*", explode(slice_membership).alias("slice_name", "is_member")
        )
        .where("is_member")
        .groupBy("slice_name")
        .agg(
            *[
                or_zero(F.sum(name)).alias(name)
                for name in subtotals_df.columns
                if name not in flag_cols
            ]
        )
    )


def _get_applicable_filters(where: Filters, star: Star) -> Filters:
    """Return the filters that apply to a table, each also requiring a matching dimension row."""
    validate_filters(where)
    applicable = {
        attribute: where[attribute] for attribute in where if star.reaches(attribute)
    }
    match_flags = [
        found_in(DIMENSION_BY_ATTRIBUTE[name].name)
        for name in applicable
        if name in DIMENSION_BY_ATTRIBUTE
    ]
    return applicable | dict.fromkeys(filter(star.reaches, match_flags), True)
