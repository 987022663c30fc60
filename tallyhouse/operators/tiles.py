"""Multi-column clustering of rows into equal-sized blocks with a narrow range in each key.

This is sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997). Rows are split into
slabs by rank in the first key, each slab by rank in the second, and so on. With k keys and B
blocks, a value is within the range of one block in B^(1/k) unless it is on a split point, however
skewed or correlated the keys are. A space-filling curve only matches this on independent keys.

Ranks are by row, with ties broken by ID, so a hot key spans as many blocks as it fills.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.draws import uniform
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import compacted, stage

BLOCK_NO = "block_no"

# Rows sampled per child tile, which makes its size accurate to about three percent.
SAMPLES_PER_SPLIT = 1000
# Maximum child tiles per split. Beyond this, the keys are cycled through for additional levels.
MAX_FANOUT = 100

# Spark options for block assignment. The JVM does not JIT-compile methods over 8,000 bytes, which a
# stage with many binary searches can exceed; Spark then falls back to per-operator codegen.
CODEGEN_OPTIONS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def with_block_numbers(
    df: DataFrame, keys: Sequence[str], id_col: str, num_blocks: int, row_count: int
) -> DataFrame:
    """Assign each row a zero-based ``block_no`` without a shuffle. ``id_col`` must be unique.

    Split points are computed on a sample, in which no task ranks more than about 100,000 rows.
    """

    def is_sampled(num_tiles: float) -> Column:
        return uniform(id_col) < num_tiles * SAMPLES_PER_SPLIT / max(row_count, 1)

    split_keys = list(keys) * max(
        1, math.ceil(math.log(num_blocks, MAX_FANOUT) / len(keys))
    )
    # A tile is identified by its first block number and the number of blocks it spans.
    root_tile = {BLOCK_NO: lit(0), "_blocks": lit(num_blocks).cast("long")}
    sample_df = stage(
        df.where(is_sampled(num_blocks)).select(*dict.fromkeys([*keys, id_col]))
    )
    sample_df, df = sample_df.withColumns(root_tile), df.withColumns(root_tile)
    for level, key in enumerate(split_keys):
        sort_key = struct(col(key).alias("value"), col(id_col).alias("id"))
        level_sample_df = sample_df.where(
            is_sampled(num_blocks ** ((level + 1) / len(split_keys)))
        )
        splits_df = stage(
            compacted(
                _compute_tile_splits(level_sample_df, sort_key, len(split_keys) - level)
            )
        )
        sample_df, df = (
            _assign_to_child_tiles(frame, splits_df, sort_key, level == 0)
            for frame in (sample_df, df)
        )
    return df.drop("_blocks")


def _compute_tile_splits(
    sample_df: DataFrame, sort_key: Column, remaining_levels: int
) -> DataFrame:
    """Compute each tile's sorted child tiles (``_parts``): lower bound, first block, block count."""
    tile_window = Window.partitionBy(BLOCK_NO)
    ranked_df = sample_df.select(
        BLOCK_NO,
        "_blocks",
        sort_key.alias("place"),
        (row_number().over(tile_window.orderBy(sort_key)) - 1).alias("rank"),
        count("*").over(tile_window).alias("size"),
        F.round(F.pow("_blocks", 1 / remaining_levels)).cast("long").alias("width"),
    )
    child_index = expr("rank * _blocks div size * width div _blocks").alias("part")
    start_offset, end_offset = (
        expr(f"((part + {n}) * _blocks + width - 1) div width") for n in (0, 1)
    )
    child_tile = struct(
        "start",
        (col(BLOCK_NO) + start_offset).cast("int").alias(BLOCK_NO),
        (end_offset - start_offset).alias("_blocks"),
    )
    return (
        ranked_df.groupBy(BLOCK_NO, "_blocks", "width", child_index)
        .agg(F.min("place").alias("start"))
        .groupBy(BLOCK_NO)
        .agg(sort_array(collect_list(child_tile)).alias("_parts"))
    )


def _assign_to_child_tiles(
    df: DataFrame, splits_df: DataFrame, sort_key: Column, is_root: bool
) -> DataFrame:
    """Assign each row to the last child tile starting at or before its sort key, else the first."""
    if is_root:
        df = df.withColumn("_parts", splits_df.select("_parts").scalar())
    else:
        df = df.join(broadcast_if_small(splits_df), BLOCK_NO)
    # The binary search is unrolled so that it is included in whole-stage codegen.
    max_children = splits_df.agg(F.max(size("_parts"))).first()[0] or 1
    df = df.withColumns({"_part": lit(0), "_place": sort_key})
    for bit in reversed(range((max_children - 1).bit_length())):
        probe_index = col("_part") + 2**bit
        should_advance = get("_parts", probe_index)["start"] <= col("_place")
        df = df.withColumn(
            "_part", when(should_advance, probe_index).otherwise(col("_part"))
        )
    child_tile_cols = {
        name: get("_parts", "_part")[name] for name in (BLOCK_NO, "_blocks")
    }
    return df.withColumns(child_tile_cols).drop("_parts", "_part", "_place")
