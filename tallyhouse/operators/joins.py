"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.operators.frames import all_of
from tallyhouse.sources.scratch import compacted, stage

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BUCKETS = 100_000
SALT = "_salt"


def get_bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets: several per shuffle partition, to even out hash collisions."""
    return min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )


def estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_in_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the session's auto-broadcast join threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def is_small(table: DataFrame) -> bool:
    """Return whether a table that is expected to stay small is within ``MAX_BROADCAST_BYTES``."""
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a table that is expected to stay small, such as the calendar, after a size check."""
    return broadcast(table) if is_small(table) else table


def with_accurate_size_stats(table: DataFrame) -> DataFrame:
    """Stage a derived table if needed, so that the join planner sees its actual size.

    Spark estimates a few violations filtered from a large fact table to be as large as that table,
    and would shuffle the fact table to join them. Once staged, the estimate uses the file sizes.
    """
    return table if fits_in_broadcast(table) else stage(compacted(table))


def stable_row_discriminator(rows: DataFrame) -> Column:
    """Return a number that distinguishes identical rows and is stable across task retries.

    It is the row's index in its file, or its partition id if the source is not file-based.
    """
    try:
        return rows.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return spark_partition_id()


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, weight: str | None = None
) -> DataFrame:
    """Return the keys whose rows exceed one bucket, with the number of ``_salts`` each needs.

    At any data size, there are fewer hot keys than buckets, and under twice as many salts in total.
    """
    row_count = F.sum(weight) if weight else count("*")
    num_salts = (
        ceil(col("_rows") / rows.agg(row_count).scalar() * num_buckets)
        .cast("int")
        .alias("_salts")
    )
    return (
        rows.groupBy(*keys)
        .agg(row_count.alias("_rows"))
        .select(*keys, num_salts)
        .where("_salts > 1")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table with one row per key, handling skew in ``rows``.

    A small table is broadcast. Otherwise each hot key is salted in proportion to its row count by
    a hash of ``spread_by``, and only the hot keys' lookup rows are replicated. Null keys are salted
    too. The salt depends only on column values, so partitioning is deterministic on task retries.

    Hot keys are detected in ``rows``, or in ``counted_in``, a cheaper DataFrame whose optional
    ``weight`` column gives the number of rows that each of its rows represents.
    """
    keys = list(keys)
    if fits_in_broadcast(table):
        return rows.join(table, keys, how)

    num_buckets = get_bucket_count(rows)
    hot_keys = find_hot_keys(
        rows if counted_in is None else counted_in, keys, num_buckets, weight
    )
    salted_df, replicated_df = salt_join_inputs(
        rows, table, keys, spread_by, hot_keys, num_buckets
    )
    return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)


def salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame,
    num_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a salt column, and ``table`` replicated once per salt of each key."""
    hot_keys = broadcast(hot_keys)
    num_salts = coalesce("_salts", lit(1))
    has_key = all_of(map(isnotnull, keys))
    salt = pmod(F.hash(*spread_by), when(has_key, num_salts).otherwise(num_buckets))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        rows.join(hot_keys, keys, "left").withColumn(SALT, salt).drop("_salts"),
        table.join(hot_keys, keys, "left")
        .withColumn(SALT, exploded_salts)
        .drop("_salts"),
    )


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two aggregates on their grouping columns, treating null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, "left").drop(
        *right_keys.values()
    )
