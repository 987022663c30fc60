"""Streaming job that computes daily data quality metrics for the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from tallyhouse.operators.constraints import REASONS, find_violations
from tallyhouse.operators.frames import alias_columns, sum_columns
from tallyhouse.operators.joins import with_accurate_size_stats
from tallyhouse.operators.messages import RECENCY_COLUMNS
from tallyhouse.schema import FACT_SALES, ORDER_FEED
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import open_warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_file_stream,
    run_stream,
)
from tallyhouse.streaming.tables import MergeOnReadTable, SeenMessageIds
from tallyhouse.validation.checks import FAIL, PASS, WARNING

LATE_AFTER_HOURS = 24
CHECKED_KEYS = ("product_id", "customer_id", "branch_id")
CHECKED_VALUES = ("quantity", "unit_price", "unit_cost", "unit_discount")

WARNING_COUNTS = ("missing_required", "below_cost", "deep_discounts")
DAILY_COUNTS = ("messages", "repeats", "late", "orphans", *WARNING_COUNTS)
FEED_QUALITY_SCHEMA = ", ".join(
    ["received_day date", *(f"{name} bigint" for name in DAILY_COUNTS), "status string"]
)


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``feed_quality``, which rates each day's messages like the sales quality gate.

    A day fails if any message received on it has an unknown product, customer or branch. Missing
    values, prices below cost and discounts over 50% only cause a warning. Duplicate and late
    messages are counted, but these counts do not affect the status.
    """
    store = open_store(spark, target)
    daily_quality = MergeOnReadTable(
        store, "feed_quality", FEED_QUALITY_SCHEMA, _aggregate_daily_quality
    )
    seen_ids = SeenMessageIds(store, daily_quality.name, pace.fold_every)
    foreign_key_fields = [
        field for field in FACT_SALES.fields if field.name in CHECKED_KEYS
    ]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        messages_df, _ = seen_ids.mark_new(batch_df)
        orphans_df = find_violations(
            messages_df,
            foreign_key_fields,
            open_warehouse(spark, source),
            ["message_id"],
        )
        daily_quality.add(
            _flag_quality_issues(
                messages_df.join(
                    with_accurate_size_stats(orphans_df), "message_id", "left"
                )
            ),
            label,
        )
        seen_ids.remember(messages_df, label)

    feed_df = read_file_stream(spark, source, ORDER_FEED, pace)
    feed_df = feed_df.select(
        *RECENCY_COLUMNS, "received_at", *CHECKED_KEYS, *CHECKED_VALUES
    )
    run_stream(feed_df, store, daily_quality.name, process_batch, pace)
    return daily_quality.read()


def _flag_quality_issues(messages_df: DataFrame) -> DataFrame:
    """Return each message's daily count increments; one already seen only adds to ``repeats``."""
    is_new = col("is_new")
    deadline = col("changed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    issue_conditions = {
        "late": col("received_at") > deadline,
        "orphans": isnotnull(REASONS),
        "missing_required": isnull("unit_price")
        | isnull("quantity")
        | isnull("product_id"),
        "below_cost": col("unit_price") < col("unit_cost"),
        "deep_discounts": col("unit_discount") * 2 > col("unit_price"),
    }
    return messages_df.select(
        col("received_at").cast("date").alias("received_day"),
        is_new.cast("int").alias("messages"),
        (col("copies") - is_new.cast("int")).alias("repeats"),
        *[
            when(is_new & condition, 1).otherwise(0).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )


def _aggregate_daily_quality(findings: DataFrame) -> DataFrame:
    status = when(col("orphans") > 0, FAIL).when(greatest(*WARNING_COUNTS) > 0, WARNING)
    totals_df = findings.groupBy("received_day").agg(
        *alias_columns(sum_columns(DAILY_COUNTS))
    )
    return totals_df.withColumn("status", status.otherwise(PASS))
