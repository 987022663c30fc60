"""Harmonic packing of documents into training sequences.

A piece is in size class k if it is longer than 1/(k + 1) of the capacity and at most 1/k of it. Any
k pieces of that class fit in one sequence (Lee and Lee, "A simple on-line bin-packing algorithm",
1985), so packing reduces to numbering rows, which each task does for its own part of a class.

A piece just over half the capacity would waste nearly half a sequence. Documents are therefore
split into low-padding pieces, whose lengths are close to the upper bound of their size class.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, pmod, when

from tallyhouse.llm.arrays import Batches, pack_binary_runs, counts_to_offsets
from tallyhouse.llm.columns import pack_input_columns, doc_id, with_results
from tallyhouse.llm.tables import with_random_draws
from tallyhouse.llm.tokenizing import (
    sanitized_text,
    encode_batches,
    broadcast_vocabulary,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import with_row_numbers

CAPACITY = 1024
MAX_PADDING = 0.02

_CLASS_PLAN_SCHEMA = (
    "size_class long, first long, first_sequence long, filled long, last_sequence long"
)


def split_harmonic_pieces(
    docs: DataFrame,
    vocabulary: str,
    *,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into the longest allowed pieces.

    A length is allowed if a sequence filled with pieces of that length has a padding fraction of
    at most ``max_padding``. With ``max_padding=1``, only documents over the capacity are split.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, the document's ``doc_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece with
    only the end id, and texts are never truncated. Rows are split independently, even with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and max_padding between 0 and 1."
        )
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        partial(
            _cut,
            vocabulary=vocabulary_broadcast,
            capacity=capacity,
            max_padding=max_padding,
            end_id=end_id,
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def compute_harmonic_lengths(
    doc_lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every piece, in document order."""
    lengths = np.arange(1, capacity + 1)
    is_allowed = capacity % lengths <= max_padding * capacity
    longest_allowed = np.append(0, np.maximum.accumulate(lengths * is_allowed))

    doc_indices = [np.repeat(np.arange(len(doc_lengths)), doc_lengths // capacity)]
    piece_lengths = [np.full(len(doc_indices[0]), capacity)]
    remaining = doc_lengths % capacity
    while remaining.any():
        doc_indices.append(np.flatnonzero(remaining))
        piece_lengths.append(longest_allowed[remaining[doc_indices[-1]]])
        remaining -= longest_allowed[remaining]
    doc_indices = np.concatenate(doc_indices)
    piece_lengths = np.concatenate(piece_lengths)
    order = np.argsort(doc_indices, kind="stable")
    return doc_indices[order], piece_lengths[order]


def _cut(
    batches: Batches,
    vocabulary: Broadcast,
    capacity: int,
    max_padding: float,
    end_id: int,
) -> Batches:
    for batch, token_ids, offsets in encode_batches(batches, vocabulary, end_id):
        doc_lengths = np.diff(offsets)
        doc_indices, piece_lengths = compute_harmonic_lengths(
            doc_lengths, capacity, max_padding
        )
        piece_offsets = counts_to_offsets(piece_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - offsets[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": pack_binary_runs(
                    token_ids.astype("<u4", copy=False), piece_offsets
                ),
            }
        )


def pack_by_class(
    pieces: DataFrame, *, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Add a 0-based ``sequence_id``, contiguous ``offset`` and ``size_class`` based on ``length``.

    A sequence of class k holds k pieces. Their order is determined by the seed and the row values,
    so equal lengths need no tie-breaker and reruns produce the same layout. Only the last sequence
    of each class can be partially filled, and these partial sequences are merged where they fit.

    Duplicate rows are placed separately. A row whose length is null, or not between 1 and the
    capacity, is not placed and gets nulls. Empty input produces empty output. Other columns are
    preserved unless their names conflict with an output column.
    """
    result_columns = ["sequence_id", "offset", "size_class"]
    length = col("length").cast("long")
    size_class = when(length.between(1, capacity), floor(capacity / length)).otherwise(
        0
    )
    columns = (
        pack_input_columns(pieces, result_columns),
        length.alias("length"),
        size_class.alias("size_class"),
    )
    randomized = with_random_draws(pieces.select(*columns), seed)
    valid_pieces = randomized.where("size_class > 0")
    # Safe to collect: there are fewer than 2 * sqrt(capacity) size classes.
    plan = _plan_size_classes(
        dict(valid_pieces.groupBy("size_class").count().collect()), capacity
    )
    plan_df = broadcast_if_small(
        create_local_dataframe(pieces.sparkSession, plan, _CLASS_PLAN_SCHEMA)
    )

    # Salt the sort key to spread a large class, such as the full-length pieces, over many tasks.
    salt_range = 2**62 // capacity
    salted = valid_pieces.withColumn(
        "order", col("size_class") * salt_range + pmod("draw", salt_range)
    )
    sequence_index = expr("(number - first) div size_class")
    sequence_id = when(
        sequence_index < col("filled"), col("first_sequence") + sequence_index
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("number")
    )
    placed = (
        with_row_numbers(salted, "order", "number")
        .join(plan_df, "size_class")
        .withColumn("sequence_id", sequence_id.otherwise(col("last_sequence")))
        .withColumn("offset", cumulative_length - col("length"))
        .select("row", *result_columns)
    )
    unplaced = randomized.where("size_class = 0").select("row")
    return with_results(
        placed.unionByName(unplaced, allowMissingColumns=True), *result_columns
    )


def _plan_size_classes(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[int | None, ...]]:
    """Return each class's first row number, range of full sequences, and remainder sequence id."""
    plan, first_row, next_sequence_id = [], 1, 0
    for size_class, count in sorted(counts.items()):
        plan.append((size_class, first_row, next_sequence_id, count // size_class))
        first_row = first_row + count
        next_sequence_id = next_sequence_id + count // size_class

    remainders = [
        (count % k * (capacity // k), k) for k, count in counts.items() if count % k
    ]
    free_space, last_sequences = [], {}
    for required, size_class in sorted(remainders, reverse=True):
        first_fit = next(
            (i for i, available in enumerate(free_space) if available >= required),
            len(free_space),
        )
        if first_fit == len(free_space):
            free_space.append(capacity)
        free_space[first_fit] -= required
        last_sequences[size_class] = next_sequence_id + first_fit
    return [(*row, last_sequences.get(row[0])) for row in plan]
