"""Load jobs for the survey, finance and web fact tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    trunc,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import or_zero, percent
from tallyhouse.functions.scores import survey_answer_columns
from tallyhouse.loads.screening import quarantine_rejected_rows
from tallyhouse.operators.constraints import validate_table
from tallyhouse.operators.dates import expand_by_month
from tallyhouse.operators.frames import alias_columns, union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.operators.sessions import sessionize
from tallyhouse.operators.star import Star
from tallyhouse.schema import FACT_SURVEY, FACT_WEB, MONEY, MONTH_COLUMNS
from tallyhouse.sources.scratch import stage, staging_scope
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, conform_to_schema, open_warehouse

EXPENSE_RATE = Decimal("0.15")
SESSION_GAP_MINUTES = 30
WEB_CHANNEL_ID = 2


def load_survey_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the survey fact with the responses whose foreign keys all resolve.

    Scores are normalized to the survey scale and used to derive the overall score and the
    recommendation. Responses get consecutive surrogate keys, ordered by ``source_survey_id``.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    responses = warehouse.conformed("fact_survey").withColumns(
        survey_answer_columns(col("service_score"), col("product_score"))
    )
    with staging_scope():
        validation = validate_table(responses, FACT_SURVEY, warehouse)
        valid_df = quarantine_rejected_rows(store, "fact_survey", validation)
        valid_df = stage(valid_df.withColumnRenamed("survey_id", "source_survey_id"))
        numbered_df = with_row_numbers(valid_df, "source_survey_id", "survey_id")
        return store.replace(
            "fact_survey", numbered_df.select("survey_id", *valid_df.columns)
        )


def build_posting_columns(
    sales: Column, cost: Column, expense_rate: Decimal = EXPENSE_RATE
) -> dict[str, Column]:
    """Build the ledger posting columns from monthly sales and cost, both rounded to cents."""
    sales, cost = sales.cast(MONEY), cost.cast(MONEY)
    expenses = (sales * lit(expense_rate)).cast(MONEY)
    return {
        "total_sales": sales,
        "total_cost": cost,
        "expenses": expenses,
        "gross_profit": (sales - cost).cast(MONEY),
        "net_profit": (sales - cost - expenses).cast(MONEY),
        "gross_margin_pct": percent(sales - cost, sales).rounded,
    }


def load_finance_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    expense_rate: Decimal = EXPENSE_RATE,
) -> DataFrame:
    """Aggregate sales into one posting per branch and month, and overwrite the finance fact.

    Months without sales are zero-filled. Sales with a null price or quantity are excluded from both
    sales and cost. Expenses are a fixed share of sales.
    """
    sales = Star(spark, source, "fact_sales")
    monthly_totals = (
        sales.rows(MONTH_COLUMNS)
        .dropna(subset=["unit_price", "quantity"])
        .groupBy("branch_id", *MONTH_COLUMNS)
        .agg(
            F.sum(amounts.billed_sales()).alias("sales"),
            F.sum(amounts.cogs()).alias("cost"),
        )
    )
    branches = sales.warehouse["dim_branch"].select("branch_id")
    posting_columns = build_posting_columns(
        or_zero("sales"), or_zero("cost"), expense_rate
    )
    ledger = (
        expand_by_month(branches, sales.warehouse["dim_date"])
        .join(monthly_totals, ["branch_id", *MONTH_COLUMNS], "left")
        .select("date_id", "branch_id", *alias_columns(posting_columns))
    )
    return open_store(spark, target).replace("fact_finance", ledger)


def load_web_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    channel_id: int = WEB_CHANNEL_ID,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Aggregate raw web events into daily and monthly sessions, users, conversions and revenue.

    A session is attributed to its start date and counts as a conversion if it contains a purchase.
    Events have no channel, so the caller supplies ``channel_id``. Monthly rows with a match in
    ``dim_date`` overwrite ``fact_web``. Both grains are written, unrounded, to
    ``fact_web_sessions`` and returned.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    if warehouse["dim_channel"].where(col("channel_id") == channel_id).isEmpty():
        raise ValueError(f"There is no channel {channel_id} in dim_channel.")
    events = warehouse["events"].dropna(subset=["ts", "user_id"])
    is_purchase = col("event_type").eqNullSafe("purchase")
    # Deduplicate only purchases, since duplicates of other events do not affect the metrics.
    purchases = events.where(is_purchase).distinct()
    purchase_amount = when(is_purchase & (F.abs("value") < float("inf")), col("value"))
    sessions = sessionize(
        union_by_name([purchases, events.where(~is_purchase).select("user_id", "ts")]),
        "user_id",
        "ts",
        gap_minutes,
        purchases=count_if(is_purchase),
        revenue=F.sum(purchase_amount),
    )

    start_date = col("started_at").cast("date")
    periods = create_map(
        lit("day"), start_date, lit("month"), trunc(start_date, "month")
    )
    conversions = count_if(col("purchases") > 0)
    traffic = (
        sessions.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("unique_users"),
            conversions.alias("conversions"),
            percent(conversions, count("*")).value.alias("conversion_pct"),
            or_zero(F.sum("revenue")).alias("revenue"),
        )
    )
    date_lookup = warehouse["dim_date"].select(
        col("calendar_date").alias("period_start"), "date_id"
    )
    key_columns = "date_id", lit(channel_id).cast("bigint").alias("channel_id")
    keyed_df = traffic.join(broadcast_if_small(date_lookup), "period_start", "left")
    keyed_df = keyed_df.select(*traffic.columns[:2], *key_columns, *traffic.columns[2:])
    stored_df = store.replace("fact_web_sessions", keyed_df)

    monthly_df = stored_df.where("grain = 'month' AND date_id IS NOT NULL")
    monthly_df = monthly_df.withColumn(
        "conversion_pct", percent("conversions", "sessions").rounded
    )
    store.replace("fact_web", conform_to_schema(monthly_df, FACT_WEB))
    return stored_df
