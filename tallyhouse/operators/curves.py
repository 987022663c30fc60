"""Hilbert curve clustering: a single sort key that preserves locality in several integer keys.

Consecutive positions on the curve are adjacent cells, so any contiguous run covers a narrow range
of every key. Sorted rows can therefore be split anywhere into files, row groups and pages, and
Parquet min/max statistics skip most of them for a filter on any key.

A row's cell is derived from the quantile ranks of its keys, which evens out gaps and skew in the
ids. The index is computed with a state table (Hamilton, "Compact Hilbert indices", 2006).
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, zeroifnull

from tallyhouse.functions.draws import uniform

RANK_BITS = 10
# Rows sampled per rank boundary; a single task sorts about 65,000 values per key.
SAMPLES_PER_RANK = 64

_NUM_RANKS = 1 << RANK_BITS


def with_curve_position(
    df: DataFrame, keys: Sequence[str], row_id: str, output_col: str
) -> DataFrame:
    """Add each row's Hilbert index over the ranks of its keys, without a shuffle.

    Ranks are estimated from a deterministic sample on the unique ``row_id``, so the same input
    always gets the same indices. Nulls rank lowest. A hot key gets the midpoint of the ranks it
    spans, which isolates it from other values, so its rows are ordered by the other keys alone.
    """
    if not 0 < len(keys) * RANK_BITS < 64:
        raise ValueError(f"A curve runs through 1 to {63 // RANK_BITS} keys.")
    ranked_df = df.withColumn("_cell", lit(0).cast("long"))
    for axis, (key, boundaries) in enumerate(
        zip(keys, _estimate_rank_boundaries(df, keys, row_id), strict=True)
    ):
        ranked_df, ranks = _with_interval(ranked_df, key, boundaries)
        axis_bits = lit(spread_bits(ranks, len(keys)) << axis)
        cell = col("_cell").bitwiseOR(get(axis_bits, col("_interval").cast("int")))
        ranked_df = ranked_df.withColumn("_cell", zeroifnull(cell)).drop("_interval")
    return with_hilbert_index(
        ranked_df, "_cell", len(keys), RANK_BITS, output_col
    ).drop("_cell")


def spread_bits(ranks: np.ndarray, axes: int) -> np.ndarray:
    """Space out each rank's bits so they can be interleaved with those of the other axes."""
    return sum(
        (ranks.astype(np.int64) >> bit & 1) << bit * axes for bit in range(RANK_BITS)
    )


def with_hilbert_index(
    df: DataFrame, cell_col: str, axes: int, bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of ``cell_col``, which holds bit-interleaved grid coordinates."""
    state_table = lit(np.array(_build_hilbert_state_table(axes), np.int32))
    mask = (1 << axes) - 1
    df = df.withColumns({"_turn": lit(0), output_col: lit(0).cast("long")})
    for bit in reversed(range(bits)):
        table_index = expr(
            f"(_turn & {~mask}) | int(({cell_col} >> {bit * axes}) & {mask})"
        )
        df = df.withColumn("_turn", zeroifnull(get(state_table, table_index)))
        df = df.withColumn(
            output_col, expr(f"({output_col} << {axes}) | (_turn & {mask})")
        )
    return df.drop("_turn")


def _estimate_rank_boundaries(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> Sequence[list[int | None]]:
    """Estimate the lower bound of every rank for each key."""
    sample_df = df.where(
        uniform(row_id) < _NUM_RANKS * SAMPLES_PER_RANK / max(df.count(), 1)
    )
    sorted_samples = sample_df.selectExpr(
        *(f"sort_array(collect_list(struct({k}))) AS {k}" for k in keys)
    )
    quantiles_sql = "transform(sequence(0L, {1} - 1), n -> get({0}, int(n * size({0}) div {1})).{0})"
    return sorted_samples.selectExpr(
        *(quantiles_sql.format(key, _NUM_RANKS) for key in keys)
    ).first()


def _with_interval(
    df: DataFrame, key: str, boundaries: list[int | None]
) -> tuple[DataFrame, np.ndarray]:
    """Bucketize the key as ``_interval``, and return the rows and the rank of each bucket.

    Each boundary value and each gap between boundaries gets a bucket. Bucketizer works on doubles,
    so values are centered on the median to keep very large ids from losing precision.
    """
    non_null_boundaries = [
        boundary for boundary in boundaries if boundary is not None
    ] or [0]
    median = non_null_boundaries[len(non_null_boundaries) // 2]
    lower_bounds = np.array(
        [
            -np.inf if boundary is None else float(boundary - median)
            for boundary in boundaries
        ]
    )
    splits = np.unique([-np.inf, *lower_bounds, *np.nextafter(lower_bounds, np.inf)])
    rank_start, rank_end = (
        np.searchsorted(lower_bounds, splits, side) for side in ("left", "right")
    )

    offset = expr(f"coalesce(double(try_subtract({key}, {median}L)), double('-inf'))")
    bucketizer = Bucketizer(
        splits=[*splits, np.inf], inputCol="_offset", outputCol="_interval"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_offset", offset)).drop("_offset")
    return bucketed_df, np.maximum(rank_start + rank_end - 1, 0) // 2


@cache
def _build_hilbert_state_table(axes: int) -> list[int]:
    """Build the Hilbert curve's state transition table, indexed by state and hypercube corner.

    A state encodes the curve's entry corner and exit axis. Each table entry holds the state for
    the corner's subcube in its high bits, and that subcube's visit order in its low bits.
    """
    num_corners = 1 << axes

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> axes - shift) % num_corners

    transitions = [0] * (axes * num_corners * num_corners)
    for state in range(axes * num_corners):
        axis, entry = divmod(state, num_corners)
        for position in range(num_corners):
            corner = entry ^ rotate_left(gray_code(position), axis + 1)
            next_entry = entry ^ rotate_left(
                gray_code(max(position - 1, 0) & ~1), axis + 1
            )
            odd_position = max(position - 1, 0) | min(position, 1)
            next_axis = (axis + (odd_position ^ odd_position + 1).bit_length()) % axes
            transitions[state * num_corners + corner] = (
                next_axis * num_corners + next_entry
            ) * num_corners + position
    return transitions
