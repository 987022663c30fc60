"""Sums and multiple exact distinct counts over high-cardinality groups, in one full shuffle.

Spark's built-in distinct count shuffles the rows twice per counted column, and partial aggregation
saves nothing when groups are small. This module repartitions the rows by group once and counts
with ``collect_set``. Large groups are first split into buckets by hashing the counted values. Each
value falls in exactly one bucket, so the bucket counts are additive and set sizes stay bounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    pmod,
    size,
    when,
    zeroifnull,
)

from tallyhouse.operators.frames import alias_columns, sum_columns

ROWS_PER_PIECE = 100_000


def aggregate_with_distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute the ``sums`` and ``distinct`` counts for each group, ignoring null values."""
    partial_aggs = aggregate_by_bucket(df, by, sums, distinct)
    return partial_aggs.groupBy(*by).agg(
        *alias_columns(sum_columns([*sums, *distinct]))
    )


def aggregate_by_bucket(
    df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute partial sums and distinct counts for each bucket (``_piece``) of a group.

    The number of buckets is based on the row count of the first grouping key alone. That is
    cheaper than counting each group, and never underestimates.
    """
    bucket_count = ceil(count("*") / ROWS_PER_PIECE).cast("int").alias("_pieces")
    hot_keys = (
        df.groupBy(col(by[0]).alias("_key")).agg(bucket_count).where("_pieces > 1")
    )
    bucket_ids = {
        name: zeroifnull(pmod(F.hash(distinct[name]), "_pieces")) for name in distinct
    }
    target_buckets = when(isnull("_pieces"), lit([0]))
    target_buckets = target_buckets.otherwise(
        array_distinct(array(*bucket_ids.values()))
    )
    in_bucket = {
        name: bucket_id == col("_piece") for name, bucket_id in bucket_ids.items()
    }
    bucketed_df = (
        df.join(broadcast(hot_keys), col(by[0]).eqNullSafe(col("_key")), "left")
        .withColumn("_piece", explode(target_buckets))
        # A row replicated to several buckets is summed in only one, to avoid double counting.
        .withColumn("_adds", next(iter(in_bucket.values())))
        .withColumns(
            {name: when(in_bucket[name], col(distinct[name])) for name in distinct}
        )
        .repartition(*by, "_piece")
    )

    agg_exprs = {name: F.sum(when(col("_adds"), value)) for name, value in sums.items()}
    agg_exprs |= {name: size(collect_set(name)) for name in distinct}
    # The sets are built by sort-based aggregation, which is fastest with a high-cardinality first key.
    grouped = bucketed_df.groupBy(F.hash(*by, "_piece").alias("_hash"), *by, "_piece")
    return grouped.agg(*alias_columns(agg_exprs)).drop("_hash")
