"""Exact running totals, row numbers, ranks and percentiles without a single-partition sort.

The ordering column is split into range buckets of about equal size. Each bucket is sorted by its
own task and starts from an offset, the total of the preceding buckets. The bucket boundaries only
affect how the work is distributed, never the result.

These functions scan their input more than once, so pass a DataFrame that is stored or staged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    floor,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.frames import alias_columns, union_by_name, sum_columns
from tallyhouse.operators.joins import lookup, get_bucket_count

# Enough samples for good bucket boundaries; more would make the quantile sketch too large to merge.
VALUES_FOR_CUTS = 10_000_000
LEAST_ROWS_PER_RANGE = 100


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``_range``, a bucket number that increases with the column and is null for nulls."""
    row_count = df.count()
    num_buckets = min(get_bucket_count(df), 1 + row_count // LEAST_ROWS_PER_RANGE)
    sample_df = (
        df.sample(VALUES_FOR_CUTS / row_count, seed=0)
        if row_count > VALUES_FOR_CUTS
        else df
    )
    quantiles = sample_df.approxQuantile(
        column, [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)


def with_running_totals(
    df: DataFrame,
    order_by: str,
    measures: Mapping[str, Column],
    *,
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be a numeric column that is unique within a group. Nulls sort last.
    """
    sort_order = desc_nulls_last if descending else asc_nulls_last
    bucketed_df = _with_range_bucket(df, order_by).withColumns(dict(measures))

    # This window sees one row per bucket, so at most MAX_BUCKETS rows regardless of input size.
    bucket_window = Window.partitionBy(*group_by).orderBy(sort_order("_range"))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_by, "_range")
        .agg(*alias_columns(sum_columns(measures)))
        .select(
            *group_by,
            "_range",
            lit(True).alias("_opening"),
            *[F.sum(name).over(preceding_window).alias(name) for name in measures],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(asc_nulls_last("_opening"), sort_order(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {name: F.sum(name).over(running_window) for name in measures}
    group_totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in measures
    }
    return (
        union_by_name([bucketed_df, offsets_df])
        .withColumns(running_totals | group_totals)
        .where(isnull("_opening"))
        .drop("_opening", "_range")
    )


def with_row_numbers(
    df: DataFrame, order_by: str, output_col: str, *, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric column."""
    numbered_df = with_running_totals(
        df, order_by, {output_col: lit(1)}, group_by=group_by
    )
    return numbered_df.drop(f"{output_col}_total")


def count_by_value(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per distinct value as ``members``, collapsing any number of ties to one row."""
    return df.groupBy(*group_by, value_col).agg(count("*").alias("members"))


def rank_value_counts(
    counts_df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the output of ``count_by_value`` within each group, in descending order of value.

    Adds ``ahead``, the number of rows with a strictly greater value; ``population``, the group's
    row count; ``cumulative``, the sum of all greater or equal values; and ``cumulative_total``.
    """
    measures = {
        "reached": col("members"),
        "cumulative": col(value_col) * col("members"),
    }
    return (
        with_running_totals(
            counts_df, value_col, measures, group_by=group_by, descending=True
        )
        .withColumn("ahead", col("reached") - col("members"))
        .withColumnRenamed("reached_total", "population")
        .drop("reached")
    )


def with_rank_stats(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Add the ``rank_value_counts`` columns to every row. Tied rows get the same values."""
    # Wrapping the value in a struct makes the join null-safe.
    join_key = struct(value_col)
    ranks_df = (
        rank_value_counts(count_by_value(df, value_col), value_col)
        .withColumn("_level", join_key)
        .drop(value_col)
    )
    joined_df = lookup(
        df.withColumn("_level", join_key), ranks_df, ["_level"], spread_by=[id_col]
    )
    return joined_df.drop("_level")


def exact_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int], group_by: Sequence[str]
) -> DataFrame:
    """Compute ``p<percent>`` of the non-null values per group, using linear interpolation.

    Avoids Spark's built-in ``percentile``, which collects all of a group's values in one task.
    """
    counts_df = count_by_value(
        df.where(col(value_col).isNotNull()), value_col, group_by
    )
    cumulative_df = with_running_totals(
        counts_df, value_col, {"reached": col("members")}, group_by=group_by
    )

    def interpolate_percentile(percent: int) -> Column:
        position = (col("reached_total") - 1) * percent / 100
        lower = F.min(when(col("reached") > floor(position), col(value_col)))
        upper = F.min(when(col("reached") > ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*group_by).agg(
        *[interpolate_percentile(p).alias(f"p{p}") for p in percents]
    )
