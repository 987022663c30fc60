"""Test bin packing by linear grouping: histogram-based plans and the resulting sequences."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.configurations import (
    pack_best_fit_decreasing,
    group_by_equal_count,
    plan_sequences,
)
from tallyhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    with_epochs,
)
from tallyhouse.llm.queries import PACKING_VOCABULARY
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
)


def count_sequences(plan) -> int:
    return sum(configuration.count for configuration in plan)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**10)), st.integers(1, 30))
def test_plan_assigns_every_piece_once_within_capacity(histogram, num_groups):
    assigned_counts = Counter()
    for free_space, count, contents in plan_sequences(histogram, 60, num_groups, 1 / 8):
        assert (
            count > 0
            and 0
            <= free_space
            == 60 - sum(size * num_pieces for size, num_pieces in contents)
            < 60
        )
        for size, num_pieces in contents:
            assigned_counts[size] += num_pieces * count
    assert assigned_counts == histogram


def test_groups_have_equal_counts_in_descending_length_order():
    groups = group_by_equal_count({9: 1, 8: 5, 5: 2}, 3)
    assert list(map(list, groups)) == [[[9, 1], [8, 2]], [[8, 3]], [[5, 2]]]


def test_configuration_plan_outperforms_best_fit_decreasing():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 100)) == 11000
    assert count_sequences(plan_sequences(histogram, 100, 5, 1 / 8)) == 9000


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 200_000).astype(int) % 2048 + 1
    )
    histogram = {
        size: 50_000 * count for size, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, 2048, 250, 1 / 4)
    assert len(plan) < 10_000
    assert count_sequences(plan) < 1.005 * 50_000 * lengths.sum() / 2048


def test_sequences_preserve_document_token_ids(spark, tmp_path):
    rng = Random(0)
    texts = [
        generate_text(rng, rng.randrange(40)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += ["a " * 62, "a " * 63, "a " * 64, generate_text(rng, 30_000)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "unnamed")]
    pieces = split_into_pieces(
        create_documents_df(spark, tmp_path, rows), PACKING_VOCABULARY, capacity=64
    )
    packed_df = pack_pieces(pieces, capacity=64, groups=12)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_text(text, PACKING_VOCABULARY), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            expected[doc_id, piece, start, ids[start : start + 64].tobytes()] += 1
    packed_rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert (
        Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in packed_rows)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert (
            len(sequences[row.sequence_id]) == 4 * row.offset <= 4 * (64 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) < 1.02 * sum(row.length for row in packed_rows) / 64
    assert {
        r.sequence_id: r.ids for r in assemble_sequences(packed_df).collect()
    } == sequences


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [
        (n, 0, length, "mine", "mine", -1)
        for n, length in enumerate([None, 0, 9, 5, 3])
    ]
    schema = (
        "doc_id long, piece int, length int, number string, order string, offset int"
    )
    packed_rows = sorted(
        pack_pieces(create_local_dataframe(spark, rows, schema), capacity=8).collect()
    )
    placements = [(None, None)] * 3 + [(0, 0), (0, 5)]
    assert packed_rows == [
        (*row[:5], *placement) for row, placement in zip(rows, placements)
    ]


def brute_force_min_sequences(
    lengths: list[int], free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences of capacity 60, found by exhaustive search."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    next_states = {(*free_space, 60 - first)}
    next_states |= {
        (*free_space[:n], space - first, *free_space[n + 1 :])
        for n, space in enumerate(free_space)
    }
    return min(
        brute_force_min_sequences(rest, state)
        for state in next_states
        if min(state) >= 0
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 60), max_size=8))
def test_plan_is_within_one_sequence_of_optimum(lengths):
    num_sequences = count_sequences(plan_sequences(Counter(lengths), 60, 8, 1 / 8))
    assert 0 <= num_sequences - brute_force_min_sequences(lengths) <= 1


def test_packs_epochs_separately_and_independently_of_partitioning(spark):
    rng = Random(3)
    rows = [(n, rng.randint(1, 40)) for n in range(300)]
    pieces = create_local_dataframe(
        spark, rows + rows[:100] + rows[:10], "doc_id long, length int"
    )
    baseline, repartitioned = (
        sorted(pack_pieces(with_epochs(df), capacity=64, apart_by="epoch").collect())
        for df in (pieces, pieces.repartition(5))
    )
    assert baseline == repartitioned and Counter(row.epoch for row in baseline) == {
        0: 300,
        1: 100,
        2: 10,
    }
    sequence_lengths = Counter()
    for row in sorted(baseline, key=lambda row: row.offset):
        assert (
            sequence_lengths[row.sequence_id, row.epoch]
            == row.offset
            <= 64 - row.length
        )
        sequence_lengths[row.sequence_id, row.epoch] += row.length
    assert sorted(sequence_id for sequence_id, _ in sequence_lengths) == list(
        range(len(sequence_lengths))
    )
