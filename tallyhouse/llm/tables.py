"""Helpers for reading corpus tables, identifying individual rows, and sizing shuffles."""

import math
import re
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import pack_input_columns
from tallyhouse.operators.joins import is_small, lookup
from tallyhouse.session import session_options
from tallyhouse.sources.scratch import compacted, discard_staged, stage

LOCATOR_TYPE = "struct<file: string, position: bigint>"

# A locator takes a few bytes on disk but a few hundred in memory, so row count is capped as well.
MAX_BROADCAST_ROWS = 250_000

_ROW_PRESERVING_OPERATORS = {"Project", "Filter", "SubqueryAlias"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def partition_count(df: DataFrame, total_size: int, max_per_partition: int) -> int:
    """Return the session's shuffle partition count, raised to respect ``max_per_partition``."""
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, math.ceil(total_size / max_per_partition))


def stage_with_shuffle_cleanup(df: DataFrame, *, result: bool = False) -> DataFrame:
    """Stage a DataFrame and delete its shuffle files without waiting for garbage collection."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, result=result)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit batches of wide rows to a few megabytes, as executors hold several copies of each."""
    return session_options(spark, _SMALL_BATCH_CONF)


def stage_compressed(df: DataFrame) -> DataFrame:
    """Stage packed token ids with zstd; Parquet's default codec would take twice the space."""
    codec_conf = {"spark.sql.parquet.compression.codec": "zstd"}
    with session_options(df.sparkSession, codec_conf), use_small_batches(
        df.sparkSession
    ):
        return stage(df)


def row_locator(df: DataFrame) -> Column:
    """Return each row's Parquet file path and row index, which are unique even for duplicates."""
    metadata = df.metadataColumn("_metadata")
    fields = metadata["file_path"].alias("file"), metadata["row_index"].alias(
        "position"
    )
    return struct(*fields).alias("locator")


def ensure_locatable(df: DataFrame) -> DataFrame:
    """Return ``df`` if each row maps to a single row of a Parquet file, otherwise a staged copy."""
    plan_node = df._jdf.queryExecution().analyzed()
    while (
        plan_node.nodeName() in _ROW_PRESERVING_OPERATORS and plan_node.deterministic()
    ):
        plan_node = plan_node.child()
    try:
        df.select(row_locator(df))
    except AnalysisException:
        return stage(df)
    return df if plan_node.nodeName() == "LogicalRelation" else stage(df)


def broadcast_if_few(staged_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if file size and row count are both small, else a sort-merge join."""
    can_broadcast = is_small(staged_df) and staged_df.count() <= MAX_BROADCAST_ROWS
    return staged_df.hint("broadcast" if can_broadcast else "merge")


def drop_by_locator(df: DataFrame, locators_df: DataFrame) -> DataFrame:
    """Drop the rows of a locatable DataFrame whose ``locator`` is in the staged ``locators_df``."""
    located_df = df.select(pack_input_columns(df), row_locator(df))
    return located_df.join(
        broadcast_if_few(locators_df), "locator", "left_anti"
    ).select("row.*")


def with_random_draws(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a pseudorandom 64-bit ``draw`` to rows packed in a ``row`` struct, and stage the result.

    The draw is a hash of the seed and the row's values, so it is independent of partitioning. Only
    duplicate rows are disambiguated by their input order.
    """
    fields = df.schema["row"].dataType.fields
    hashable_fields = [
        field for field in fields if not re.search("map<|variant", field.simpleString())
    ]
    draw = xxhash64(lit(seed), *(col("row")[field.name] for field in hashable_fields))
    staged_df = stage(
        df.withColumns({"draw": draw, "arrival": monotonically_increasing_id()})
    )
    duplicates_df = (
        staged_df.groupBy("draw").agg(count("*").alias("copies")).where("copies > 1")
    )
    duplicates_df = stage(compacted(duplicates_df))
    if duplicates_df.isEmpty():
        return staged_df.drop("arrival")
    unique_draw = when(isnull("copies"), col("draw")).otherwise(
        xxhash64("draw", "arrival")
    )
    joined_df = lookup(staged_df, duplicates_df, ["draw"], spread_by=["arrival"])
    result_df = stage(
        joined_df.withColumn("draw", unique_draw).drop("arrival", "copies")
    )
    discard_staged(staged_df)
    return result_df
