"""Measures computed from the sales fact table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import (
    Ratio,
    target_attainment,
    growth_rate,
    or_zero,
    percent,
)
from tallyhouse.measures.grains import (
    TOTAL,
    Grains,
    get_grain_attributes,
    restrict_grains,
    roll_up,
    aggregate_by_grain,
    extend_grains,
    join_metrics_by_grain,
)
from tallyhouse.operators.dates import add_one_year, with_dates, with_lead_days
from tallyhouse.operators.frames import value_where, union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.repeats import with_duplicate_stats
from tallyhouse.operators.star import (
    DIMENSION_BY_ATTRIBUTE,
    Filters,
    Star,
    found_in,
    passes,
    validate_filters,
)
from tallyhouse.schema import DIM_DATE, MONTH_COLUMNS, QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

YEAR: Grains = {"year": ("cal_year",)}
MARGIN_GRAINS = {
    **TOTAL,
    **YEAR,
    "month": MONTH_COLUMNS,
    "category_year": ("category", "cal_year"),
}
TICKET_GRAINS = {
    **YEAR,
    "month": MONTH_COLUMNS,
    "region_month": (*MONTH_COLUMNS, "branch_region"),
}
CHANNEL_GRAINS = {
    "year": ("channel_name", "cal_year"),
    "quarter": ("channel_name", *QUARTER_COLUMNS),
}
LTV_GRAINS = {
    **YEAR,
    "segment_year": ("segment", "cal_year"),
    "segment_quarter": ("segment", *QUARTER_COLUMNS),
}
DELIVERY_GRAINS = {**TOTAL, "month": MONTH_COLUMNS, "branch": ("branch_id",)}
RETENTION_GRAINS = {**TOTAL, **YEAR, "branch_year": ("cal_year", "branch_id")}

_APP_CHANNEL_FILTER = {"channel_name": "App de Bolsillo"}
CHANNEL_SLICES: Mapping[str, Filters] = {
    "unfiltered": {},
    "app": _APP_CHANNEL_FILTER,
    "digital": {"channel_type": "Digital"},
    "app_segment_a": {**_APP_CHANNEL_FILTER, "segment": "A"},
}


def margin_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions required by ``margin_measures``."""
    return {
        "net_sales": or_zero(F.sum(amounts.billed_sales())),
        "cogs": or_zero(F.sum(amounts.cogs())),
    }


def margin_measures(targets: Targets) -> dict[str, Column]:
    gross_profit = col("net_sales") - col("cogs")
    meets_margin = percent(gross_profit, "net_sales") >= targets.margin_pct
    turnover = Ratio("cogs", targets.inventory).value_or_zero
    return {
        "sales_attainment": target_attainment("net_sales", targets.monthly_budget),
        "gross_profit": gross_profit,
        "margin": Ratio(gross_profit, "net_sales").value_or_zero,
        "margin_met": when(meets_margin, 1).otherwise(0),
        "turnover": turnover,
        "turnover_attainment": target_attainment(turnover, targets.turnover),
    }


def measure_sales_margin(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = MARGIN_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute net sales, gross margin and inventory turnover, with target attainment for each.

    The monthly budget and the average inventory are the same at every grain.
    """
    sales = Star(spark, source, "fact_sales", where, keep_unmatched=True)
    totals_df = aggregate_by_grain(sales, grains, **margin_aggregates())
    return totals_df.withColumns(margin_measures(settings.targets))


def _with_order_member(sales: DataFrame) -> DataFrame:
    """Add a ``member`` column: the order number for multi-row orders, and null otherwise.

    A single-row order counts exactly once in any group that contains it, so it can be
    pre-aggregated. Only the few multi-row orders need a distinct count at each grain.
    """
    duplicate_stats_df = with_duplicate_stats(
        sales, ["order_number"], spread_by=["sale_id"]
    )
    return duplicate_stats_df.withColumn(
        "member", when(isnotnull("holders"), col("order_number"))
    )


def _with_customer_member(sales: DataFrame) -> DataFrame:
    return sales.withColumn("member", col("customer_id"))


def _aggregate_current_and_prior_year(
    warehouse: Warehouse,
    where: Filters | None,
    by: Sequence[str],
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Pre-aggregate sales for the selected dates and, flagged ``is_prior``, for a year earlier.

    Each sale is read once and grouped by a pair of periods: the one containing its date and the
    one containing that date a year later. Only the aggregated rows are then exploded into one row
    per period.
    """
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
    non_date_cols = list(filter(is_not_a_date, by))
    period_cols = ["is_prior", *(name for name in by if name not in non_date_cols)]
    calendar_df = warehouse["dim_date"]

    def with_periods(sales: DataFrame) -> DataFrame:
        sales = with_dates(sales, calendar_df, "sale")
        for prefix, join_date in (
            ("own", col("sale_date")),
            ("later", add_one_year("sale_date")),
        ):
            dates_df = calendar_df.where(passes(date_filters)).withColumn(
                "is_prior", lit(prefix == "later")
            )
            dates_df = dates_df.selectExpr(
                "calendar_date _day", *[f"{c} _{prefix}_{c}" for c in period_cols]
            )
            sales = sales.join(
                broadcast_if_small(dates_df), col("_day") == join_date, "left"
            ).drop("_day")
        return sales.where("coalesce(_own_is_prior, _later_is_prior) IS NOT NULL")

    sales = Star(
        warehouse.spark, warehouse, "fact_sales", non_date_filters, keep_unmatched=True
    )
    sales = (sales.transform(preprocess) if preprocess else sales).transform(
        with_periods
    )
    alias_maps = [
        {name: f"_{prefix}_{name}" for name in period_cols}
        for prefix in ("own", "later")
    ]
    prefixed_cols = [column for aliases in alias_maps for column in aliases.values()]
    period_structs = array(
        [
            struct([col(aliases[c]).alias(c) for c in period_cols])
            for aliases in alias_maps
        ]
    )
    subtotals_df = sales.totals(
        [*prefixed_cols, *non_date_cols], few_valued=prefixed_cols, **aggregates
    )
    return subtotals_df.select(
        inline(period_structs), *non_date_cols, *aggregates
    ).dropna(subset="is_prior")


def _compute_sales_per_member(
    warehouse: Warehouse,
    where: Filters | None,
    with_member: Callable[[DataFrame], DataFrame],
    grains: Grains,
    count_col: str,
    value_col: str,
) -> DataFrame:
    """Compute net sales per distinct ``member`` for the current and prior year.

    Each row with a null ``member`` counts as a separate member.
    """
    attributes = get_grain_attributes(grains)
    subtotals_df = _aggregate_current_and_prior_year(
        warehouse,
        where,
        [*attributes, "member"],
        with_member,
        net_sales=F.sum(amounts.billed_sales()),
        singles=count_if(isnull("member")),
    )
    period_totals_df = roll_up(
        subtotals_df,
        extend_grains(grains, "is_prior"),
        net_sales=F.sum("net_sales"),
        members=F.sum("singles") + count_distinct("member"),
    )

    def sales_per_member(in_period: Column) -> Ratio:
        return Ratio(
            value_where("net_sales", in_period), value_where("members", in_period)
        )

    current = sales_per_member(~col("is_prior"))
    prior = sales_per_member(col("is_prior"))
    return (
        period_totals_df.groupBy("grain", *attributes)
        .agg(
            current.denominator.alias(count_col),
            current.value.alias(value_col),
            prior.value_or_zero.alias(f"prior_{value_col}"),
            current.growth_over(prior).value_or_zero.alias("growth"),
        )
        .where(col(count_col).isNotNull())
    )


def measure_average_ticket(
    spark: SparkSession,
    source: Source,
    *,
    grains: Grains = TICKET_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute net sales per order and its growth over the same dates last year."""
    warehouse = open_warehouse(spark, source)
    return _compute_sales_per_member(
        warehouse, where, _with_order_member, grains, "order_count", "ticket"
    )


def measure_ltv(
    spark: SparkSession,
    source: Source,
    *,
    grains: Grains = LTV_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute net sales per buyer and its growth over the same dates last year."""
    warehouse = open_warehouse(spark, source)
    return _compute_sales_per_member(
        warehouse, where, _with_customer_member, grains, "buyers", "ltv"
    )


def measure_channel_growth(
    spark: SparkSession,
    source: Source,
    *,
    grains: Grains = CHANNEL_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute net sales and year-over-year growth for the channels in ``dim_channel``.

    Growth is measured against the same dates last year, so a partial period is compared only with
    the matching days. To measure a single channel at any grain, filter on its ``channel_name``.
    """
    sales_filters = {found_in("dim_channel"): True, **(where or {})}
    subtotals_df = _aggregate_current_and_prior_year(
        open_warehouse(spark, source),
        sales_filters,
        get_grain_attributes(grains),
        sales=F.sum(amounts.billed_sales()),
    )
    totals_df = roll_up(
        subtotals_df,
        grains,
        net_sales=F.sum(when(~col("is_prior"), col("sales"))),
        prior_sales=or_zero(F.sum(when(col("is_prior"), col("sales")))),
    )
    with_sales_df = totals_df.where(col("net_sales").isNotNull())
    return with_sales_df.withColumn(
        "growth", growth_rate("net_sales", "prior_sales").value_or_zero
    )


def measure_web_store_growth(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = QUARTER_COLUMNS,
    slices: Mapping[str, Filters] = CHANNEL_SLICES,
    web_channel: str = "Portal Web",
    store_channel: str = "Tienda de Barrio",
) -> DataFrame:
    """Compute net sales per filter slice, along with web and store sales and their growth.

    The web and store metrics override any ``channel_name`` filter and keep all other filters, so
    a dashboard filtered to one channel can still compare them. Growth is measured against the same
    dates last year. Grouping only by date attributes also returns periods with no sales. Slices
    with identical date filters share one scan.
    """
    warehouse = open_warehouse(spark, source)
    scans = []
    for name, where in slices.items():
        validate_filters(where)
        date_filters = {
            key: condition for key, condition in where.items() if not is_not_a_date(key)
        }
        non_date_filters = {
            key: condition
            for key, condition in where.items()
            if key not in date_filters
        }
        dimensions = [
            DIMENSION_BY_ATTRIBUTE[key].name
            for key in non_date_filters
            if key in DIMENSION_BY_ATTRIBUTE
        ]
        if date_filters not in [scan_filters for scan_filters, _ in scans]:
            scans.append((date_filters, {}))
        matching_slices = next(
            scan_slices
            for scan_filters, scan_slices in scans
            if scan_filters == date_filters
        )
        matching_slices[name] = non_date_filters | dict.fromkeys(
            map(found_in, dimensions), True
        )

    slice_dfs = [
        _aggregate_sales_by_slice(warehouse, by, date_filters, scan_slices)
        for date_filters, scan_slices in scans
    ]
    if not any(map(is_not_a_date, by)):
        for date_filters, scan_slices in scans:
            slice_names = explode(lit(list(scan_slices))).alias("slice_name")
            slice_dfs.append(
                warehouse["dim_date"]
                .where(passes(date_filters))
                .select(slice_names, *by)
            )

    def sum_sales_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("sales"))))

    is_prior = col("is_prior")
    metrics = [sum_sales_if(col("in_slice") & ~is_prior).alias("net_sales")]
    for prefix, channel in (("web", web_channel), ("store", store_channel)):
        in_channel = col("in_slice_but_for_name") & (col("channel_name") == channel)
        current = sum_sales_if(in_channel & ~is_prior)
        prior = sum_sales_if(in_channel & is_prior)
        growth = growth_rate(current, prior).value_or_zero
        metrics += [current.alias(f"{prefix}_sales"), growth.alias(f"{prefix}_growth")]
    return union_by_name(slice_dfs).groupBy("slice_name", *by).agg(*metrics)


def _aggregate_sales_by_slice(
    warehouse: Warehouse,
    by: Sequence[str],
    date_filters: Filters,
    slices: Mapping[str, Filters],
) -> DataFrame:
    """Return current and prior-year subtotals, exploded per slice with filter match flags."""
    filter_cols = [name for where in slices.values() for name in where]
    attributes = list(dict.fromkeys([*by, "channel_name", *filter_cols]))
    slice_flags = [
        struct(
            lit(name).alias("slice_name"),
            passes(where).alias("in_slice"),
            passes({**where, "channel_name": lambda _: lit(True)}).alias(
                "in_slice_but_for_name"
            ),
        )
        for name, where in slices.items()
    ]
    subtotals_df = _aggregate_current_and_prior_year(
        warehouse, date_filters, attributes, sales=F.sum(amounts.billed_sales())
    )
    return subtotals_df.select("*", inline(array(slice_flags)))


def measure_on_time_delivery(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = DELIVERY_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute the share of orders with at least one delivery within the target lead time.

    The denominator includes undelivered orders.
    """
    sales = Star(spark, source, "fact_sales", where, keep_unmatched=True)
    calendar_df = sales.warehouse["dim_date"]
    orders_df = aggregate_by_grain(
        sales.transform(_with_order_member).transform(with_lead_days, calendar_df),
        extend_grains(grains, "member"),
        order_count=count("*"),
        on_time_orders=count_if(col("lead_days") <= settings.targets.delivery_days),
    )

    def count_distinct_orders(count_col: str) -> Column:
        order_count = when(isnull("member"), col(count_col)).otherwise(
            least(count_col, lit(1))
        )
        return F.sum(order_count).alias(count_col)

    return (
        orders_df.groupBy("grain", *get_grain_attributes(grains))
        .agg(
            count_distinct_orders("order_count"),
            count_distinct_orders("on_time_orders"),
        )
        .withColumn("on_time_share", Ratio("on_time_orders", "order_count").value)
    )


def is_not_a_date(attribute: str) -> bool:
    return DIMENSION_BY_ATTRIBUTE.get(attribute) is not DIM_DATE


def with_last_year_filter(where: Filters | None, settings: Settings) -> Filters:
    """Replace any date filters with a filter on the year before the as-of date."""
    non_date_filters = {
        name: condition
        for name, condition in (where or {}).items()
        if is_not_a_date(name)
    }
    return {"cal_year": settings.last_year, **non_date_filters}


def measure_retention(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    grains: Grains = RETENTION_GRAINS,
    where: Filters | None = None,
) -> DataFrame:
    """Compute the ratio of last year's buyers to the buyers in scope.

    This is a ratio of two counts rather than a set intersection, so it can exceed 1. Use
    ``kpi_customer_retention`` for the intersection.
    """
    warehouse = open_warehouse(spark, source)

    def count_buyers(
        output_col: str, grains: Grains, where: Filters | None
    ) -> DataFrame:
        sales = Star(spark, warehouse, "fact_sales", where, keep_unmatched=True)
        buyers_df = sales.transform(_with_customer_member).totals(
            [*get_grain_attributes(grains), "member"]
        )
        return roll_up(buyers_df, grains, **{output_col: count_distinct("member")})

    non_date_grains = restrict_grains(grains, is_not_a_date)
    last_year_df = count_buyers(
        "last_year_buyers", non_date_grains, with_last_year_filter(where, settings)
    )
    return (
        join_metrics_by_grain(
            count_buyers("buyers", grains, where), last_year_df, non_date_grains
        )
        .fillna({"last_year_buyers": 0})
        .withColumn("retention", Ratio("last_year_buyers", "buyers").value_or_zero)
    )
