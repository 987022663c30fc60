"""Align the tokens of two tokenizers, A and B, by byte offset.

This is the first step in cross-vocabulary distillation and embedding transfer. A *link* pairs an A
token with a B token whose byte range overlaps it. A *group* ends wherever both tokenizers have a
token boundary at the same byte, so its A tokens and its B tokens decode to the same bytes.

For each text, galloping search locates the shorter list of token end offsets in the longer one.
Exact matches are group boundaries, and consecutive ranks give the range that a token overlaps.
"""

from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, when

from tallyhouse.llm.arrays import (
    Batches,
    pack_binary_runs,
    unpack_binary_runs,
    rebatch_by_size,
    counts_to_offsets,
    expand_runs,
)
from tallyhouse.llm.columns import doc_id
from tallyhouse.llm.galloping import galloping_search
from tallyhouse.llm.token_bytes import load_byte_encoder
from tallyhouse.llm.tokenizing import (
    TokenIds,
    iter_chunk_groups,
    sanitized_text,
    broadcast_vocabulary,
)

# A link's step is a bitmask of which of its two tokens have no further links.
A_ENDS, B_ENDS = 1, 2
GROUP_END_MASK = A_ENDS | B_ENDS

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")
LINKS_PER_CHUNK = 1 << 19

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " a_ids binary, b_ids binary, steps binary"
)


def align_tokens(docs_df: DataFrame, vocabulary_a: str, vocabulary_b: str) -> DataFrame:
    """Encode each space-prefixed text with two tokenizers and align the tokens, without a shuffle.

    A vocabulary is a byte-level ``tokenizers`` file or a SentencePiece model. No special tokens
    are added, and special-token strings are treated as plain text. Returns one row per input row,
    with ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``a_ids`` and ``b_ids`` as
    little-endian uint32 values; and ``steps``, one byte per link in order, which is 1 if its A
    token ends there, 2 if its B token does and 3 if both do. Use ``explode_links`` to decode them.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes exactly. Texts are never truncated. Each row is aligned independently, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    broadcasts = [
        broadcast_vocabulary(docs_df.sparkSession, name)
        for name in (vocabulary_a, vocabulary_b)
    ]
    prefixed_text = concat(when(col("text") != "", " ").otherwise(""), sanitized_text())
    texts_df = docs_df.select(doc_id(), prefixed_text.alias("text"))
    return texts_df.mapInArrow(
        partial(_align_batches, vocabularies=broadcasts), _ALIGNMENT_SCHEMA
    )


def explode_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per link: ``doc_id``, ``group``, and each token's index in the text and id."""
    schema = "doc_id long, group long, a_index long, a_id long, b_index long, b_id long"
    return aligned_df.select("doc_id", *ALIGNMENT_COLUMNS).mapInArrow(
        _explode_link_batches, schema
    )


def format_alignment_groups() -> Column:
    """Format an aligned row's groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids; empty if it has none."""

    @arrow_udf("string")
    def format_groups_udf(
        a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch([a_ids, b_ids, steps], names=ALIGNMENT_COLUMNS)
        max_id = max(
            unpack_binary_runs(ids, "<u4")[0].max(initial=0) for ids in (a_ids, b_ids)
        )
        id_strings = _build_id_strings(1 << int(max_id).bit_length())
        return pa.concat_arrays(
            [_format_groups(chunk, id_strings) for chunk in rebatch_by_links([batch])]
        )

    return format_groups_udf(*ALIGNMENT_COLUMNS)


class Links(NamedTuple):
    """Links of aligned rows, as indexes into the flattened ids; row i spans ``offsets[i:i + 2]``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a: np.ndarray
    b: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Links":
        steps, offsets = unpack_binary_runs(batch["steps"], "u1")
        ids = [unpack_binary_runs(batch[name], "<u4")[0] for name in ("a_ids", "b_ids")]
        indexes = [
            counts_to_offsets((steps & end_flag) > 0)[:-1]
            for end_flag in (A_ENDS, B_ENDS)
        ]
        return cls(*ids, *indexes, steps, offsets)


def rebatch_by_links(batches: Batches) -> Batches:
    return rebatch_by_size(batches, LINKS_PER_CHUNK, "steps")


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ids, their byte sizes, and token counts per text."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        """Keep only the tokens of texts selected by the mask; other texts get a count of zero."""
        token_mask = np.repeat(text_mask, self.counts)
        return _Tokens(
            self.ids[token_mask], self.sizes[token_mask], self.counts * text_mask
        )


def _align_batches(batches: Batches, vocabularies: Sequence[Broadcast]) -> Batches:
    encoders = []
    for chunks in iter_chunk_groups(batches):
        encoders = encoders or [
            load_byte_encoder(vocabulary.value) for vocabulary in vocabularies
        ]
        texts = [chunk["text"] for chunk in chunks]
        for batch, a_encoded, b_encoded in zip(
            chunks, *(encoder.encode(texts) for encoder in encoders)
        ):
            a, a_is_lossless = _measure_tokens(
                batch["text"], a_encoded, encoders[0].spellings
            )
            b, b_is_lossless = _measure_tokens(
                batch["text"], b_encoded, encoders[1].spellings
            )
            for a_is_shorter in (True, False):
                row_mask = (a.counts <= b.counts) == a_is_shorter
                valid_mask = row_mask & a_is_lossless & b_is_lossless
                aligned = _align_chunk(
                    batch["doc_id"],
                    a.only(valid_mask),
                    b.only(valid_mask),
                    a_is_shorter,
                )
                yield aligned.filter(row_mask)


def _measure_tokens(
    texts: pa.Array, encoded: TokenIds, token_bytes: pa.Array
) -> tuple[_Tokens, np.ndarray]:
    """Return the tokens with their byte sizes, and whether each text round-trips exactly."""
    ids, offsets = encoded
    data, byte_offsets = unpack_binary_runs(token_bytes.take(ids), "u1")
    is_lossless = pc.equal(
        pack_binary_runs(data, byte_offsets[offsets]), texts.cast(pa.binary())
    )
    return _Tokens(ids, np.diff(byte_offsets), np.diff(offsets)), np.array(is_lossless)


def _align_chunk(
    doc_ids: pa.Array, a: _Tokens, b: _Tokens, a_is_shorter: bool
) -> pa.RecordBatch:
    """Align concatenated texts. Each ends on a shared token boundary, so no link spans two texts."""
    short, long = (a, b) if a_is_shorter else (b, a)
    short_ends = np.cumsum(short.sizes)
    long_ends = np.cumsum(long.sizes)
    ranks = galloping_search(short_ends, long_ends)
    is_shared_boundary = long_ends[ranks] == short_ends

    # A token overlaps the tokens from its predecessor's rank through its own rank, excluding the
    # first of them if the predecessor ends on a shared boundary.
    overlap_counts = np.diff(ranks, prepend=-1) + ~np.roll(is_shared_boundary, 1)
    link_offsets = counts_to_offsets(overlap_counts)
    short_flag, long_flag = (A_ENDS, B_ENDS) if a_is_shorter else (B_ENDS, A_ENDS)
    steps = np.full(link_offsets[-1], long_flag, np.uint8)
    steps[link_offsets[1:] - 1] = np.where(
        is_shared_boundary, np.uint8(GROUP_END_MASK), np.uint8(short_flag)
    )

    row_offsets = link_offsets[counts_to_offsets(short.counts)]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_a": a.counts,
            "n_b": b.counts,
            "n_groups": a.counts + b.counts - np.diff(row_offsets),
            "n_links": np.diff(row_offsets),
            "a_ids": pack_binary_runs(
                a.ids.astype("<u4", copy=False), counts_to_offsets(a.counts)
            ),
            "b_ids": pack_binary_runs(
                b.ids.astype("<u4", copy=False), counts_to_offsets(b.counts)
            ),
            "steps": pack_binary_runs(steps, row_offsets),
        }
    )


def _explode_link_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_links(batches):
        links = Links.of(batch)
        row_indices, _ = expand_runs(np.diff(links.offsets))
        row_starts = links.offsets[row_indices]
        group_ids = counts_to_offsets(links.steps == GROUP_END_MASK)[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "group": group_ids - group_ids[row_starts],
                "a_index": links.a - links.a[row_starts],
                "a_id": links.a_ids[links.a].astype(np.int64),
                "b_index": links.b - links.b[row_starts],
                "b_id": links.b_ids[links.b].astype(np.int64),
            }
        )


def _format_groups(batch: pa.RecordBatch, id_strings: pa.Array) -> pa.Array:
    steps, _ = unpack_binary_runs(batch["steps"], "u1")
    (a_ids, a_offsets), (b_ids, b_offsets) = (
        unpack_binary_runs(batch[name], "<u4") for name in ("a_ids", "b_ids")
    )
    a_ends_group, b_ends_group = (
        steps[(steps & end_flag) > 0] == GROUP_END_MASK for end_flag in (A_ENDS, B_ENDS)
    )
    # Each B token is preceded by all earlier B tokens and all A tokens through the end of its group.
    b_positions = (
        np.arange(len(b_ids))
        + 1
        + np.flatnonzero(a_ends_group)[counts_to_offsets(b_ends_group)[:-1]]
    )
    is_a = np.ones(len(a_ids) + len(b_ids), bool)
    is_a[b_positions] = False
    string_indices = np.empty(len(is_a), np.uint32)
    string_indices[is_a], string_indices[b_positions] = (
        3 * a_ids + a_ends_group,
        3 * b_ids + np.uint32(2) * b_ends_group,
    )

    data, byte_offsets = unpack_binary_runs(id_strings.take(string_indices), "u1")
    return pc.ascii_rtrim(
        pack_binary_runs(data, byte_offsets[a_offsets + b_offsets]).view(pa.string()),
        ";",
    )


@lru_cache(maxsize=1)
def _build_id_strings(count: int) -> pa.Array:
    """Build three strings per id, ending in ``,`` (mid-list), ``|`` (last A) and ``;`` (last B)."""
    ids = pa.array(np.repeat(np.arange(count), 3)).cast(pa.string())
    delimiters = pa.array([",", "|", ";"]).take(np.tile(np.arange(3), count))
    return pc.binary_join_element_wise(ids, delimiters, "")
