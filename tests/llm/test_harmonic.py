"""Test harmonic packing: document splitting, size classes and the resulting sequences."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.harmonic import (
    split_harmonic_pieces,
    pack_by_class,
    compute_harmonic_lengths,
)
from tallyhouse.llm.packing import assemble_sequences
from tallyhouse.llm.queries import EXPORT_VOCABULARY, harmonic_packing
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
)


def split_lengths_naively(size: int, capacity: int, max_padding: float) -> list[int]:
    lengths = []
    while size:
        length = min(size, capacity)
        while capacity - length * (capacity // length) > max_padding * capacity:
            length -= 1
        lengths.append(length)
        size -= length
    return lengths


def compute_expected_chunks(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_text(text, EXPORT_VOCABULARY), 0], "<u4")
        start = 0
        for length in split_lengths_naively(len(ids), capacity, 0.02):
            pieces[
                doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)
            ] += 1
            start += length
    return pieces


def validate_and_group_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group rows by sequence, asserting contiguous IDs and offsets and no capacity overflow."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert (
            row.offset + row.length <= capacity
            and row.size_class == capacity // row.length
        )
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(
    st.lists(st.integers(1, 5000)),
    st.integers(1, 1024),
    st.sampled_from([0, 0.02, 0.2, 1]),
)
def test_splits_at_longest_length_within_padding_limit(sizes, capacity, max_padding):
    row_indices, lengths = compute_harmonic_lengths(
        np.array(sizes, np.int64), capacity, max_padding
    )
    assert list(zip(row_indices, lengths)) == [
        (row_index, length)
        for row_index, size in enumerate(sizes)
        for length in split_lengths_naively(size, capacity, max_padding)
    ]


def test_full_sequence_counts_per_size_class_match_sequential_algorithm(spark):
    rng = Random(0)
    lengths = [100 if n % 3 == 0 else rng.randint(1, 100) for n in range(3000)]
    closed_counts = Counter()
    pending_counts = Counter()
    for length in lengths:
        size_class = next(k for k in range(1, 101) if 100 / (k + 1) < length <= 100 / k)
        pending_counts[size_class] = (pending_counts[size_class] + 1) % size_class
        closed_counts[size_class] += not pending_counts[size_class]

    pieces = create_local_dataframe(
        spark, enumerate(lengths), "doc_id long, length int"
    )
    sequences = validate_and_group_sequences(
        pack_by_class(pieces, capacity=100).collect(), 100
    )
    sequence_classes = [[row.size_class for row in rows] for rows in sequences.values()]
    full_classes = [
        classes[0]
        for classes in sequence_classes
        if classes == [len(classes)] * len(classes)
    ]
    assert Counter(full_classes) == +closed_counts and len(sequences) - len(
        full_classes
    ) < len(+pending_counts)


def test_preserves_token_ids_of_edge_case_long_and_duplicate_documents(spark, tmp_path):
    rng = Random(0)
    texts = [
        generate_text(rng, rng.randrange(40)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [" a" * 62, " a" * 63, " a" * 64, generate_text(rng, 30_000)]
    rows = [
        *enumerate(texts),
        *[(7, texts[7])] * 100,
        (7, "other text"),
        (None, "unnamed"),
    ]
    pieces = split_harmonic_pieces(
        create_documents_df(spark, tmp_path, rows), EXPORT_VOCABULARY, capacity=64
    )
    packed_df = pack_by_class(pieces, capacity=64)

    packed_rows = packed_df.collect()
    actual = Counter(
        (*row[:3], zlib.crc32(row.ids), row.doc_tokens) for row in packed_rows
    )
    assert actual == compute_expected_chunks(rows, 64)
    expected_sequences = {
        n: b"".join(row.ids for row in group)
        for n, group in validate_and_group_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_layout_depends_on_seed_but_not_on_partitioning(spark):
    def collect_layout(num_partitions: int, seed: int) -> list:
        pieces = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "id", "1 + id * id % 64 length"
        )
        return sorted(pack_by_class(pieces, capacity=64, seed=seed).collect())

    assert (
        collect_layout(2, seed=0)
        == collect_layout(7, seed=0)
        != collect_layout(7, seed=1)
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [
        (n, length, "mine", "mine", -1) for n, length in enumerate([None, 0, 9, 4, 2])
    ]
    schema = "doc_id long, length int, draw string, order string, offset int"
    packed_rows = sorted(
        pack_by_class(create_local_dataframe(spark, rows, schema), capacity=8).collect()
    )
    placements = [(None, None, None)] * 3 + [(0, 0, 2), (0, 4, 4)]
    assert packed_rows == [
        (*row[:4], *placement) for row, placement in zip(rows, placements)
    ]


def test_packs_entire_corpus_with_under_one_percent_padding(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01" / "documents.parquet")
    packed_rows = harmonic_packing(spark, str(data_dir / "sf0.01")).collect()

    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert Counter(row[:5] for row in packed_rows) == compute_expected_chunks(
        rows, 1024
    )
    assert sum(row.length for row in packed_rows) > 0.99 * 1024 * len(
        validate_and_group_sequences(packed_rows, 1024)
    )
