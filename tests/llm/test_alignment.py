"""Test cross-tokenizer alignment against a byte-by-byte reference that encodes whole texts."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.alignment import (
    align_tokens,
    explode_links,
    format_alignment_groups,
)
from tallyhouse.llm.galloping import galloping_search
from tallyhouse.llm.link_counts import count_id_pairs, score_links
from tallyhouse.llm.queries import (
    EXPORT_VOCABULARY,
    PIECE_VOCABULARY,
    tokenizer_alignment,
)
from tallyhouse.llm.token_bytes import load_byte_encoder
from tallyhouse.llm.tokenizing import resolve_vocabulary_path
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    byte_level_spellings,
    create_documents_df,
    generate_text,
    encode_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁marked space",
    " ",
    "end ",
    "=" * 300,
    generate_text(Random(0), 30_000),
]
ROWS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (3, "another text"),
    (None, "no id"),
    (None, "no id"),
]


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_VOCABULARY))
    )


@cache
def encoder(vocabulary: str):
    return load_byte_encoder(resolve_vocabulary_path(vocabulary).read_bytes())


def piece_bytes(number: int) -> bytes:
    piece = piece_model().id_to_piece(number)
    is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


def compute_expected_links(text: str | None) -> list[tuple]:
    """Return ``(group, a_index, a_id, b_index, b_id)`` for each token pair that shares a byte."""
    if not text:
        return []
    a_ids = encode_text(f" {text}", EXPORT_VOCABULARY, plain_specials=True)
    b_ids = piece_model().encode(text)
    token_bytes = [byte_level_spellings()[token_id] for token_id in a_ids], list(
        map(piece_bytes, b_ids)
    )
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    shared_boundaries = set.intersection(
        *(set(accumulate(map(len, tokens))) for tokens in token_bytes)
    )
    byte_to_token = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in token_bytes
    ]
    groups = accumulate(
        int(offset in shared_boundaries) for offset in range(len(byte_to_token[0]))
    )
    return [
        (group, i, a_ids[i], j, b_ids[j])
        for group, i, j in sorted(set(zip(groups, *byte_to_token)))
    ]


def serialize_links(links: list[tuple]) -> str:
    groups = {}
    for group, i, a_id, j, b_id in links:
        a_tokens, b_tokens = groups.setdefault(group, ({}, {}))
        a_tokens[i], b_tokens[j] = str(a_id), str(b_id)
    return ";".join(
        "|".join(",".join(side.values()) for side in sides) for sides in groups.values()
    )


def build_expected_report(rows: list[tuple]) -> Counter:
    doc_links = [(doc_id, compute_expected_links(text)) for doc_id, text in rows]
    pair_counts = Counter((a, b) for _, links in doc_links for _, _, a, _, b in links)
    max_counts = Counter()
    for (_, b), count in pair_counts.items():
        max_counts[b] = max(max_counts[b], count)
    return Counter(
        (
            doc_id,
            *(len({link[field] for link in links}) for field in (1, 3, 0)),
            len(links),
            sum(pair_counts[a, b] == max_counts[b] for _, _, a, _, b in links),
            sum(pair_counts[a, b] for _, _, a, _, b in links),
            (
                hashlib.sha256(serialize_links(links).encode()).hexdigest()
                if links
                else ""
            ),
        )
        for doc_id, links in doc_links
    )


@given(st.sets(st.integers(0, 3000), max_size=200), st.integers(1, 9))
def test_galloping_search_matches_binary_search(values, stride):
    targets = np.array(sorted(values), np.int64)
    sorted_array = np.append(np.arange(0, 3000, stride), 3000)
    assert (
        galloping_search(targets, sorted_array).tolist()
        == np.searchsorted(sorted_array, targets).tolist()
    )


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\r", "the", "é", "東", ".", "'s", "<s>", "<|endoftext|>"]
)


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, min_size=1).map("".join), min_size=1))
def test_per_word_encoding_matches_whole_text_encoding(texts):
    prefixed_texts = pa.array([f" {text}" for text in texts])
    expected_by_vocabulary = {
        EXPORT_VOCABULARY: [
            encode_text(f" {text}", EXPORT_VOCABULARY, True) for text in texts
        ],
        PIECE_VOCABULARY: piece_model().encode(texts),
    }
    for vocabulary, expected in expected_by_vocabulary.items():
        [(ids, offsets)] = encoder(vocabulary).encode([prefixed_texts])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_links_and_groups_match_byte_reference_in_both_directions(spark, tmp_path):
    docs_df = create_documents_df(spark, tmp_path, ROWS)
    aligned_df = stage(align_tokens(docs_df, EXPORT_VOCABULARY, PIECE_VOCABULARY))
    expected = Counter(
        (doc_id, *link)
        for doc_id, text in ROWS
        for link in compute_expected_links(text)
    )

    assert Counter(map(tuple, explode_links(aligned_df).collect())) == expected
    formatted_groups = Counter(
        map(tuple, aligned_df.select("doc_id", format_alignment_groups()).collect())
    )
    assert formatted_groups == Counter(
        (doc_id, serialize_links(compute_expected_links(text))) for doc_id, text in ROWS
    )
    assert {np.sign(row.n_a - row.n_b) for row in aligned_df.collect()} == {-1, 0, 1}
    swapped_links = explode_links(
        align_tokens(docs_df, PIECE_VOCABULARY, EXPORT_VOCABULARY)
    ).collect()
    assert Counter((*row[:2], *row[4:], *row[2:4]) for row in swapped_links) == expected


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_scores_are_independent_of_broadcast_limit(spark, tmp_path, broadcast_pairs):
    docs_df = create_documents_df(spark, tmp_path, ROWS)
    aligned_df = stage(align_tokens(docs_df, EXPORT_VOCABULARY, PIECE_VOCABULARY))
    conflicting_df = aligned_df.withColumns(
        dict.fromkeys(["rare", "locator", "n_best"], lit("mine"))
    )
    scored_df = score_links(
        conflicting_df, count_id_pairs(aligned_df), broadcast_pairs=broadcast_pairs
    )

    expected = Counter(row[:-1] for row in build_expected_report(ROWS).elements())
    actual_df = scored_df.where("rare = 'mine' AND locator = 'mine'").drop(
        "rare", "locator"
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_report_matches_brute_force_on_edge_cases_and_corpus(spark, tmp_path, data_dir):
    create_documents_df(spark, tmp_path, ROWS)
    for folder in (tmp_path, data_dir / "sf0.001"):
        table = pq.read_table(folder / "documents.parquet")
        rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        report = tokenizer_alignment(spark, str(folder)).collect()
        assert Counter(map(tuple, report)) == build_expected_report(rows)
