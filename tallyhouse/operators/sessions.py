"""Sessionization of web events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
)

from tallyhouse.operators.frames import alias_columns, sum_columns


def sessionize(
    events_df: DataFrame, user_col: str, time_col: str, gap_minutes: int, **sums: Column
) -> DataFrame:
    """Return one row per user session, with ``started_at`` and the given sums.

    A session ends after more than ``gap_minutes`` of inactivity. Events are pre-aggregated into
    time buckets of that length, so no session boundary can fall inside a bucket. The per-user
    window then sees at most one row per bucket (48 a day for a 30-minute gap), even for a crawler
    that sends a third of all events.
    """
    time_bucket = floor((hour(time_col) * 60 + minute(time_col)) / gap_minutes)
    buckets_df = events_df.groupBy(
        user_col, col(time_col).cast("date"), time_bucket
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *alias_columns(sums)
    )
    user_window = Window.partitionBy(user_col).orderBy("started_at")
    timeout = lag("ended_at").over(user_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        buckets_df.withColumn("after_gap", col("started_at") > timeout)
        .withColumn("session", count_if("after_gap").over(user_window))
        .groupBy(user_col, "session")
        .agg(F.min("started_at").alias("started_at"), *alias_columns(sum_columns(sums)))
    )
