"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Sequences are planned for the whole corpus from its length histogram (see ``configurations``).
Pieces get row numbers in length order, and the plan maps each range of row numbers to its
placement. Neither the histogram nor the plan grows with the corpus.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    Batches,
    pack_binary_runs,
    counts_to_offsets,
    expand_runs,
)
from tallyhouse.llm.columns import pack_input_columns, doc_id, with_results
from tallyhouse.llm.configurations import SequenceGroup, plan_sequences
from tallyhouse.llm.tables import with_random_draws
from tallyhouse.llm.tokenizing import (
    sanitized_text,
    encode_batches,
    broadcast_vocabulary,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import with_row_numbers

CAPACITY = 2048
LENGTH_GROUPS = 250
SMALL_PIECE_FRACTION = 1 / 4
# Each part needs its own plan, so ``apart_by`` values are mapped to parts modulo this count.
PARTS = 64


def split_into_pieces(
    docs: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    the end id. Texts are never truncated. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        partial(
            _cut, vocabulary=vocabulary_broadcast, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _cut(
    batches: Batches, vocabulary: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch, token_ids, offsets in encode_batches(batches, vocabulary, end_id):
        token_counts = np.diff(offsets)
        row_idx, piece_idx = expand_runs(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pack_binary_runs(
                    token_ids.astype("<u4", copy=False), counts_to_offsets(lengths)
                ),
            }
        )


def with_epochs(pieces_df: DataFrame) -> DataFrame:
    """Give each copy of a row a zero-based ``epoch``. Copies are counted, not shuffled together."""
    counts_df = pieces_df.groupBy(pack_input_columns(pieces_df, ["epoch"])).count()
    epochs = explode(sequence(lit(0), col("count").cast("int") - 1))
    return with_results(counts_df, epochs.alias("epoch"))


def pack_pieces(
    pieces_df: DataFrame,
    *,
    capacity: int = CAPACITY,
    groups: int = LENGTH_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
    apart_by: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to rows with a ``length``.

    Lengths above ``small_share`` of the capacity are rounded up within ``groups`` groups; more
    groups waste less space. Ties on length are broken by the seed and the row values, so the layout
    is independent of input partitioning. Rows whose values in the integer column ``apart_by`` (such
    as the epochs of a mix) are distinct and less than 64 apart never share a sequence.

    Duplicate rows are placed separately. Rows whose length is null or not between 1 and the
    capacity are not placed and get null results. Empty input produces empty output. Other columns
    are preserved unless their names collide with a result column.
    """
    length = col("length").cast("long")
    length = when(length.between(1, capacity), length).otherwise(0)
    part = pmod(zeroifnull(apart_by), PARTS) if apart_by else lit(0)
    # ``kind`` encodes (part, length). Pieces of the same kind are interchangeable.
    kind = (part * (capacity + 1) + length).alias("own_kind")
    keyed_df = with_random_draws(
        pieces_df.select(
            pack_input_columns(pieces_df, ["sequence_id", "offset"]), kind
        ),
        seed,
    )
    kind_counts = dict(keyed_df.groupBy("own_kind").count().collect())
    plan_fn = partial(
        plan_sequences, capacity=capacity, groups=groups, small_share=small_share
    )
    runs_df = create_local_dataframe(
        pieces_df.sparkSession,
        _iter_placement_runs(kind_counts, capacity + 1, plan_fn),
        "kind long, length long, first long, last long, pieces long, sequence long, opening long",
    )

    # Salt the sort key to spread a skewed kind, such as full-length pieces, across many tasks.
    salt_range = 2**62 // (1 + max(kind_counts, default=0))
    salted_df = keyed_df.withColumn(
        "order", col("own_kind") * salt_range + pmod("draw", salt_range)
    )
    join_condition = expr("own_kind = kind AND number BETWEEN first AND last")
    return with_results(
        with_row_numbers(salted_df, "order", "number").join(
            broadcast_if_small(runs_df), join_condition, "left"
        ),
        expr("sequence + (number - first) div pieces AS sequence_id"),
        expr("opening + (number - first) % pieces * length AS offset"),
    )


def _iter_placement_runs(
    kind_counts: Mapping[int, int],
    stride: int,
    plan_fn: Callable[[Mapping[int, int]], list[SequenceGroup]],
) -> Iterator[tuple[int, ...]]:
    """Yield row number ranges with their pieces per sequence, first sequence id and start offset."""
    kinds = sorted(kind_counts)
    next_row_number = dict(
        zip(kinds, accumulate((kind_counts[kind] for kind in kinds), initial=1))
    )
    sequence_id = 0
    for part, part_kinds in groupby(kinds, lambda kind: kind // stride):
        for group in plan_fn(
            {kind % stride: kind_counts[kind] for kind in part_kinds if kind % stride}
        ):
            offset = 0
            for length, num_pieces in group.contents:
                kind = part * stride + length
                first_row = next_row_number[kind]
                next_row_number[kind] += num_pieces * group.count
                yield kind, length, first_row, next_row_number[
                    kind
                ] - 1, num_pieces, sequence_id, offset
                offset += length * num_pieces
            sequence_id += group.count


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    by_sequence = packed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
