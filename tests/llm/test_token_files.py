"""Test tokenization and lossless round trips through Simple-8b encoding and token files."""

from collections import Counter
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm import tokenizing
from tallyhouse.llm.queries import EXPORT_VOCABULARY, PACKING_VOCABULARY
from tallyhouse.llm.simple8b import encode
from tallyhouse.llm.token_files import Segment, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=6)


def encode_texts(texts: list[str], tokenizer_json: str) -> list[list[int]]:
    batches = pa.table({"text": texts}).to_batches(500)
    encoded_batches = tokenizing.encode_batches(
        iter(batches), SimpleNamespace(value=tokenizer_json)
    )
    return [
        tokens.tolist()
        for _, ids, offsets in encoded_batches
        for tokens in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("vocabulary", [EXPORT_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(tokenizing, "CHUNKS_TOGETHER", 3)
    rng = Random(0)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + " \n.,'ßÿ　" * 9
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(4000)]
    tokenizer_json = tokenizing.resolve_vocabulary_path(vocabulary).read_bytes()
    assert encode_texts(["", ""], tokenizer_json) == [[], []]
    assert encode_texts(texts, tokenizer_json) == [
        encode_text(text, vocabulary) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    model = models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    assert encode_texts(["a a", ""], Tokenizer(model).to_str().encode()) == [[2, 0], []]


def test_simple8b_word_stores_selector_and_packs_codes_lsb_first():
    [word] = encode(np.array([0, 1, 2, 3, 1000], np.uint32)).words.tolist()
    assert word == 11 << 60 | 1001 << 48 | 4 << 36 | 3 << 24 | 2 << 12 | 1


def test_outlier_id_is_escaped_without_increasing_bit_width():
    ids = np.array([0] * 30 + [2**32 - 1] + [0] * 29, np.uint32)
    encoded = encode(ids)
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [2**32 - 1])
    assert encoded.decode(0, 60).tolist() == ids.tolist()


@settings(deadline=None)
@given(RUNS)
def test_segment_documents_decode_independently(runs):
    rng = np.random.default_rng(0)
    token_arrays = [
        rng.integers(0, 2**bits, count, np.uint32) for bits, count in [*runs, (0, 0)]
    ]
    doc_ids = pa.array([*range(len(runs)), None], pa.int64())
    offsets = np.cumsum([0, *map(len, token_arrays)])
    serialized = Segment(
        doc_ids, offsets, encode(np.concatenate(token_arrays))
    ).to_bytes()

    segment = Segment.from_bytes(serialized)
    assert len(serialized) % 8 == 0 and segment.doc_ids == doc_ids
    assert all(
        segment.document(n).tolist() == ids.tolist()
        for n, ids in enumerate(token_arrays)
    )


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rng = Random(1)
    texts = [generate_text(rng, rng.randrange(300)) for _ in range(80)] + [
        generate_text(rng, 60_000)
    ]
    rows = list(zip(rng.sample(range(-99, 2**40), 200), texts + EDGE_CASE_TEXTS))
    rows += [rows[0], (rows[0][0], "same id"), (None, "unnamed")]
    docs_df = create_documents_df(spark, tmp_path, rows)
    output_dir = tmp_path / "token files"
    write_token_files(docs_df, str(output_dir), EXPORT_VOCABULARY)
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "tokens-000000-lost.s8b").write_bytes(b"TOKENS8B and no more")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == Counter(
        (doc_id, *encode_text(text, EXPORT_VOCABULARY), 0) for doc_id, text in rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), EXPORT_VOCABULARY)
