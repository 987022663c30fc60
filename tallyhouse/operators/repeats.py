"""Duplicate detection for keys that are expected to be mostly unique."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup, with_accurate_size_stats


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each duplicated key with its row count (``holders``) and the given aggregates."""
    counts_df = df.groupBy(*key).agg(
        count("*").alias("holders"), *alias_columns(aggregates)
    )
    return counts_df.where(col("holders") > 1)


def with_duplicate_stats(
    df: DataFrame, key: Sequence[str], *, spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the per-key row count (``holders``) and the given aggregates, null for unique keys.

    Avoids a window partitioned by key, which would sort every row and put a hot key in one task.
    """
    duplicates_df = with_accurate_size_stats(find_duplicate_keys(df, key, **aggregates))
    return lookup(
        df,
        duplicates_df,
        key,
        spread_by=spread_by,
        counted_in=duplicates_df,
        weight="holders",
    )
