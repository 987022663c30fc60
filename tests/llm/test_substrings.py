"""Test substring deduplication against a brute-force search of all windows."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import routing, substrings
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.clashes import ShardHashes
from tallyhouse.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    words,
)

LETTERS = st.text("ab", max_size=12)


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    def sliding_windows(text: str | None) -> list[tuple]:
        return list(zip(*(words(text)[start:] for start in range(width))))

    min_doc_id: dict[tuple, int] = {}
    for doc_id, text in rows:
        for window in sliding_windows(text) if doc_id is not None else ():
            min_doc_id[window] = min(doc_id, min_doc_id.get(window, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        windows = enumerate(sliding_windows(text) if doc_id is not None else ())
        removed = {
            start + i
            for start, window in windows
            if min_doc_id[window] < doc_id
            for i in range(width)
        }
        kept_words = [
            word for position, word in enumerate(words(text)) if position not in removed
        ]
        expected[doc_id, len(words(text)), len(removed), " ".join(kept_words)] += 1
    return expected


def count_result_rows(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in rows
    )


@given(st.lists(LETTERS, max_size=4), LETTERS, st.integers(0, 4))
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    automaton = SuffixAutomaton.of(
        enumerate(" ".join(passage).encode() for passage in passages)
    )
    earlier_text = "|".join(passages[:doc_id])
    expected = [
        max(
            size for size in range(stop + 1) if text[stop - size : stop] in earlier_text
        )
        for stop in range(1, len(text) + 1)
    ]
    assert (
        list(automaton.matching_statistics(" ".join(text).encode().split(), doc_id))
        == expected
    )


@pytest.mark.parametrize("broadcast_tiles", [0, 40, 10_000])
def test_result_is_independent_of_broadcast_tile_limit(
    spark, tmp_path, broadcast_tiles
):
    rng = Random(1)
    long_text = generate_text(rng, 90_000)
    licence = generate_text(rng, 60)
    source_words = words(long_text)

    def embed_excerpt(size: int) -> str:
        start = rng.randrange(len(source_words) - size)
        return f"{generate_text(rng, 20)} {'\n'.join(source_words[start : start + size])} {generate_text(rng, 5)}"

    texts = [
        long_text,
        "x " + long_text,
        *map(embed_excerpt, [12, 13, 14, 127, 128, 129, 400] * 3),
    ]
    texts += [f"{generate_text(rng, size)} {licence}" for size in range(0, 300, 10)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "la " * 500,
        "la " * 13,
        f"{generate_text(rng, 30)} " * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, licence),
        (2**62, licence),
        (2**62, licence),
        (2**62, embed_excerpt(50)),
        rows[2],
    ]

    docs_df = create_documents_df(spark, tmp_path, rows)
    result = remove_repeated_spans(docs_df, broadcast_tiles=broadcast_tiles).collect()

    assert count_result_rows(result) == brute_force_dedup(rows, 13)
    assert preserves_conflicting_columns(result)
    for row in result:
        boundaries = [boundary for span in row.removed_spans for boundary in span]
        assert boundaries == sorted(set(boundaries))


def test_large_corpus_code_paths_match_brute_force(spark, tmp_path, monkeypatch):
    """Force multi-stage routing of windows to buckets and skip broadcasting the hot shard."""
    monkeypatch.setattr(routing, "FAN_OUT", 2)
    monkeypatch.setattr(routing, "TEXT_BYTES_PER_BUCKET", 900)
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", 10)
    rng = Random(2)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(200)))) for n in range(30)]
    result = remove_repeated_spans(
        create_documents_df(spark, tmp_path, rows), min_words=7
    )
    assert count_result_rows(result.collect()) == brute_force_dedup(rows, 7)


def test_readers_of_non_broadcast_hot_tile_are_split_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(substrings, "TILES_PER_SHARD", 20)
    rows = [(n, f"{n} {generate_text(Random(n % 3), 30)}") for n in range(900)]
    docs_df = create_documents_df(spark, tmp_path, rows)

    tiles_df = substrings._build_shard_tiles(
        docs_df.selectExpr("doc_id", "0L version", "text"), 13, 2
    )
    readers_per_shard = Counter(
        row.shard for row in tiles_df.where("is_reader").collect()
    )
    assert (
        readers_per_shard.total() >= 897 and max(readers_per_shard.values()) <= 6 * 20
    )
    result = remove_repeated_spans(docs_df, broadcast_tiles=2)
    assert count_result_rows(result.collect()) == brute_force_dedup(rows, 13)


@given(
    st.lists(LETTERS, max_size=4),
    st.lists(st.tuples(st.integers(0, 4), LETTERS), max_size=3),
)
def test_shard_has_no_unresolved_windows_without_hash_collisions(references, readers):
    passages = [(n, " ".join(text).encode()) for n, text in enumerate(references)]
    readers = [(n, " ".join(text).encode()) for n, text in readers]
    matched_spans = [
        (reader_index, *span)
        for reader_index, (n, text) in enumerate(readers)
        for span in SuffixAutomaton.of(passages).matching_spans(text.split(), n, 3)
    ]
    assert not list(ShardHashes.of(passages, 3, 64).doubts(readers, matched_spans))


@pytest.mark.parametrize(("hash_bits", "broadcast_tiles"), [(3, 1024), (11, 0)])
def test_hash_collisions_do_not_change_result(
    spark, tmp_path, large_dimensions, hash_bits, broadcast_tiles
):
    """The first text shares no windows but covers most hash values, so others are misrouted to it."""
    rng = Random(3)
    passages = [generate_text(rng, size) for size in (12, 13, 40, 200)]
    texts = [generate_text(rng, 3000), *EDGE_CASE_TEXTS * 2]
    texts += [
        f"{generate_text(rng, n)} {passages[n % 4]} {generate_text(rng, 9)}"
        for n in range(1, 150, 5)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (999, texts[-1]), (999, texts[-2])]
    settings = {"hash_bits": hash_bits, "broadcast_tiles": broadcast_tiles}
    result = remove_repeated_spans(
        create_documents_df(spark, tmp_path, rows), **settings
    ).collect()
    assert count_result_rows(result) == brute_force_dedup(rows, 13)
    assert sum(row.n_removed for row in result) > 1000
