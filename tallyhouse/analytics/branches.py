"""Branch-month tables built from several fact tables, each aggregated before the join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import or_zero, percent
from tallyhouse.functions.scores import net_promoter_score, promoter_counts
from tallyhouse.operators.dates import expand_by_month, with_lead_days
from tallyhouse.operators.distinct import aggregate_with_distinct_counts
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.star import Star
from tallyhouse.schema import MONEY_TOTAL, MONTH_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

BRANCH_MONTH = ["branch_id", *MONTH_COLUMNS]
MART = "branch_month_mart"


def _read_fact_with_dates(
    warehouse: Warehouse, fact_table: str, month_filter: Column | None = None
) -> DataFrame:
    if month_filter is None:
        return Star(warehouse.spark, warehouse, fact_table).rows(MONTH_COLUMNS)
    pruned_warehouse = warehouse.replacing(
        **{fact_table: warehouse.in_months(fact_table, month_filter)}
    )
    return _read_fact_with_dates(pruned_warehouse, fact_table).where(month_filter)


def _aggregate_by_branch_month(df: DataFrame, **aggregates: Column) -> DataFrame:
    return df.groupBy(BRANCH_MONTH).agg(*alias_columns(aggregates))


def finance_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each branch's monthly ledger sales against its booked sales transactions.

    ``found_in`` flags months missing from either side. Unknown branches are included.
    """
    warehouse = open_warehouse(spark, source)
    ledger_total = F.sum("total_sales").cast(MONEY_TOTAL)
    ledger_df = _aggregate_by_branch_month(
        _read_fact_with_dates(warehouse, "fact_finance"), ledger_sales=ledger_total
    )
    booked_df = _aggregate_by_branch_month(
        _read_fact_with_dates(warehouse, "fact_sales"),
        booked_sales=F.sum(amounts.billed_sales()),
    )
    sales_gap = or_zero("ledger_sales") - or_zero("booked_sales")
    found_in = (
        when(isnull("booked_sales"), "LEDGER_ONLY")
        .when(isnull("ledger_sales"), "SALES_ONLY")
        .otherwise("BOTH")
    )
    return ledger_df.join(booked_df, BRANCH_MONTH, "full").withColumns(
        {
            "sales_gap": sales_gap,
            "gap_pct": percent(sales_gap, "booked_sales").value,
            "found_in": found_in,
        }
    )


def branch_month_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the dashboard mart of sales, delivery, ledger and survey metrics.

    Every branch has a row for every calendar month, zero-filled where there was no activity.
    """
    mart_df = build_branch_month_mart(open_warehouse(spark, source), settings)
    return open_store(spark, target).replace(MART, mart_df)


def build_branch_month_mart(
    warehouse: Warehouse, settings: Settings, month_filter: Column | None = None
) -> DataFrame:
    """Build the dashboard mart, optionally limited to the months matching ``month_filter``."""
    sales_df = with_lead_days(
        _read_fact_with_dates(warehouse, "fact_sales", month_filter),
        warehouse["dim_date"],
    )
    sums = {
        "net_sales": amounts.billed_sales(),
        "cogs": amounts.cogs(),
        "deliveries": isnotnull("lead_days").cast("int"),
        "on_time": (col("lead_days") <= settings.targets.delivery_days).cast("int"),
    }
    distinct_counts = {"order_count": "order_number", "buyers": "customer_id"}
    # Each aggregate is already partitioned by branch and month, so the joins add no extra shuffle.
    aggregate_dfs = [
        aggregate_with_distinct_counts(sales_df, BRANCH_MONTH, sums, distinct_counts),
        _aggregate_by_branch_month(
            _read_fact_with_dates(warehouse, "fact_finance", month_filter),
            **amounts.sum_money_columns("net_profit"),
        ),
        _aggregate_by_branch_month(
            _read_fact_with_dates(warehouse, "fact_survey", month_filter),
            **promoter_counts(),
        ),
    ]
    calendar_df = (
        warehouse["dim_date"]
        if month_filter is None
        else warehouse["dim_date"].where(month_filter)
    )
    mart_df = expand_by_month(warehouse["dim_branch"].select("branch_id"), calendar_df)
    for aggregate_df in aggregate_dfs:
        mart_df = mart_df.join(aggregate_df, BRANCH_MONTH, "left")

    sales_metrics = [
        "net_sales",
        "cogs",
        "order_count",
        "buyers",
        "deliveries",
        "on_time",
    ]
    return mart_df.select(
        *BRANCH_MONTH,
        *[
            or_zero(name).alias(name)
            for name in (*sales_metrics, "net_profit", "surveys")
        ],
        net_promoter_score().value.alias("nps"),
    )
