"""Test periodic run detection against a brute-force search over every start and period."""

from collections import Counter
from itertools import groupby
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import periodic_runs
from tallyhouse.llm.arrays import split_words
from tallyhouse.llm.periodic_runs import (
    describe_runs,
    find_periodic_runs,
    find_candidate_segments,
)
from tallyhouse.llm.queries import build_periodic_run_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    words,
)
from tests.support import plan_of


def brute_force_periodic_runs(
    text: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return ``(start, length, period)`` for each run, computed directly from the definition."""
    runs = []
    for period in range(1, len(text) // min_repeats + 1):
        start = 0
        while start + period < len(text):
            stop = start + period
            while stop < len(text) and text[stop] == text[stop - period]:
                stop += 1
            if stop - start >= max(min_words, min_repeats * period):
                run = text[start:stop]
                if not any(run[lag:] == run[:-lag] for lag in range(1, period)):
                    runs.append((start, stop - start, period))
            start = stop - period + 1
    return sorted(runs)


def described(text: str | None, *limits: int) -> dict:
    tokens = words(text)
    runs = brute_force_periodic_runs(tokens, *limits)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return {
        "n_words": len(tokens),
        "n_dropped": len(dropped),
        "runs": [dict(zip(["start", "length", "period"], run)) for run in runs],
        "collapsed_text": " ".join(
            word for pos, word in enumerate(tokens) if pos not in dropped
        ),
    }


def repeated(parts: st.SearchStrategy) -> st.SearchStrategy:
    units = st.lists(parts, max_size=3)
    counts = st.integers(1, 6)
    return st.builds(lambda unit, count: sum(unit, []) * count, units, counts)


NESTED_REPEATS = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=3), repeated, max_leaves=8
)
TEXTS = st.lists(NESTED_REPEATS, max_size=4).map(
    lambda parts: " ".join(sum(parts, [])[:400])
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 9), st.integers(3, 5))
def test_nested_and_overlapping_runs_match_brute_force(texts, min_words, min_repeats):
    actual = describe_runs(pa.array(texts), min_words, min_repeats).to_pylist()
    assert actual == [described(text, min_words, min_repeats) for text in texts]


@pytest.mark.parametrize("name, value", [("_BASE", np.uint64(0)), ("JOINT_PASSES", 0)])
def test_runs_are_unaffected_by_hash_collisions_or_split_strategy(
    monkeypatch, name, value
):
    rng = Random(0)
    repeats = [
        rng.choices("ab", k=rng.randint(1, 9)) * rng.randint(1, 7) for _ in range(90)
    ]
    texts = [" ".join(sum(repeats[start : start + 9], [])) for start in range(0, 90, 9)]
    monkeypatch.setattr(periodic_runs, name, value)
    assert describe_runs(pa.array(texts), 6, 4).to_pylist() == list(
        map(described, texts)
    )


def test_repeated_splitting_on_rare_words_isolates_periodic_segment():
    text = "a b a b a b once a b x y x y x y x y b"
    _, codes, offsets = split_words(pa.array([text, generate_text(Random(0), 5000)]))
    positions, sizes = find_candidate_segments(codes, offsets, 6, 4)
    assert (positions.tolist(), sizes.tolist()) == (list(range(9, 17)), [8])


def reference_stable_segments(text: list[str], positions: list[int]) -> list[list[int]]:
    """Recursively split each segment at words that are rare within it, until none remain."""
    counts = Counter(text[pos] for pos in positions)
    runs = groupby(positions, lambda pos: counts[text[pos]] >= 4)
    parts = [
        part for is_frequent, run in runs if len(part := list(run)) >= 6 and is_frequent
    ]
    return (
        parts
        if parts == [positions]
        else sum((reference_stable_segments(text, p) for p in parts), [])
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(), st.sampled_from([0, 1, 2, 16]))
def test_candidate_segments_match_recursive_reference(seed, num_passes):
    rng = Random(seed)
    weights = [2**-rank for rank in range(9)]
    texts = [rng.choices("abcdefghi", weights, k=rng.randrange(150)) for _ in range(4)]
    _, codes, offsets = split_words(pa.array(map(" ".join, texts)))
    with patch.object(periodic_runs, "JOINT_PASSES", num_passes):
        positions, sizes = find_candidate_segments(codes, offsets, 6, 4)
    initial_segments = [
        list(range(start, stop)) for start, stop in zip(offsets, offsets[1:])
    ]
    expected = sum(
        (
            reference_stable_segments(sum(texts, []), segment)
            for segment in initial_segments
        ),
        [],
    )
    assert (positions.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_isolates_periodic_segment_after_fifty_thousand_nested_splits():
    # Constructed so that each word becomes rare only after the text is split at the previous one.
    chain = " ".join(f"w{n + 1} w{n} w{n} w{n}" for n in range(50_000))
    _, codes, offsets = split_words(pa.array([chain + " w50000" * 9]))
    positions, sizes = find_candidate_segments(codes, offsets, 6, 4)
    assert (positions[0], sizes.tolist()) == (200_000, [9])


def test_handles_million_word_runs_in_subquadratic_time():
    texts = ["la " * 1_000_000, ("la " * 200_000 + "stop ") * 5]
    flat, nested = describe_runs(pa.array(texts), 6, 4).to_pylist()
    assert flat["runs"] == [{"start": 0, "length": 1_000_000, "period": 1}]
    assert [run["period"] for run in nested["runs"]] == [1, 200_001, 1, 1, 1, 1]
    assert (flat["collapsed_text"], nested["collapsed_text"]) == ("la", "la stop")


def test_processes_edge_case_and_duplicate_rows_without_shuffle(spark, tmp_path):
    periodic_text = (
        generate_text(Random(1), 300)
        + " "
        + (generate_text(Random(2), 40) + "\n") * 5
        + "end"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a a a", "a a a", "A a a a a a"]),
        *[(None, periodic_text)] * 2,
    ]
    docs = create_documents_df(spark, tmp_path, rows).withColumns(
        {"runs": lit(1), "found": lit(2)}
    )
    result_df = find_periodic_runs(docs)

    actual = result_df.collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (
            described(row.text).items() <= row.asDict(recursive=True).items()
            and row.found == 2
        )
    assert "Exchange" not in plan_of(result_df)
    assert find_periodic_runs(docs.where("doc_id < 0")).collect() == []


def test_report_ranks_runs_by_exact_exponent_then_start(spark, tmp_path):
    texts = ["a b " * 6 + "x " + "c " * 6, "a b " * 4 + "x " + "c d e " * 4 + "c", None]
    report = sorted(
        build_periodic_run_report(
            create_documents_df(spark, tmp_path, enumerate(texts))
        ).collect()
    )
    assert [row[:6] for row in report] == [
        (0, 2, 0, 12, 2, 6000),
        (1, 2, 9, 13, 3, 4333),
        (2, 0, None, None, None, None),
    ]
