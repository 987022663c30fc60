"""Exact-match fallback for windows that a hash collision routed to the wrong document.

Each window is routed to one earlier window with the same hash. If the two differ, the automaton
finds no match, even though another document may contain the window. Each shard therefore also
stores its window hashes, and reports a query window as a collision candidate if the hash matches
but the words do not. These few candidates are then checked against the whole corpus by exact text.
With 64-bit hashes, a corpus of 10^13 windows has a few million of them, and a corpus of a billion
windows most likely has none.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.llm.arrays import Batches, to_utf8_bytes, rebatch_by_size
from tallyhouse.llm.routing import TEXT_BYTES_PER_CHUNK, hash_windows
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

# The filter is a bitmap indexed by a hash's leading bits, so its size is fixed at 32 MB.
FILTER_BITS = 28

# A document id and an excerpt of its text.
Passage = tuple[int, bytes]


class ShardHashes(NamedTuple):
    """A shard's sorted distinct window hashes, and the first document containing each."""

    width: int
    bits: int
    hashes: np.ndarray
    first_doc: np.ndarray

    @classmethod
    def of(cls, passages: Sequence[Passage], width: int, bits: int) -> "ShardHashes":
        """Build the hash index from passages sorted by ascending document id."""
        hashes, row_indices, _ = _hash_passage_windows(passages, width, bits)
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(
            width,
            bits,
            unique_hashes,
            _get_doc_ids(passages)[row_indices[first_indices]],
        )

    def doubts(
        self, queries: Sequence[Passage], matched_spans: Sequence[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int, bytes, int]]:
        """Yield ``(query index, start, text, filter bit)`` for each window matching by hash only.

        ``matched_spans`` is the sorted ``(query index, start, stop)`` list of spans that are
        already marked for removal.
        """
        hashes, row_indices, starts = _hash_passage_windows(
            queries, self.width, self.bits
        )
        span_rows, span_starts, span_stops = np.array(
            [(-1, 0, 0), *matched_spans], np.int64
        ).T
        span_indices = (
            np.searchsorted(
                (span_rows << 32) + span_starts, (row_indices << 32) + starts, "right"
            )
            - 1
        )
        unmatched = np.flatnonzero(
            (span_rows[span_indices] != row_indices)
            | (span_stops[span_indices] < starts + self.width)
        )

        positions = np.searchsorted(self.hashes, hashes[unmatched])
        unmatched = unmatched[positions < len(self.hashes)]
        positions = positions[positions < len(self.hashes)]
        is_earlier = (
            self.first_doc[positions] < _get_doc_ids(queries)[row_indices[unmatched]]
        )
        for i in unmatched[is_earlier & (self.hashes[positions] == hashes[unmatched])]:
            words = queries[row_indices[i]][1].split()[
                starts[i] : starts[i] + self.width
            ]
            yield int(row_indices[i]), int(starts[i]), b" ".join(words), int(
                _filter_bit_indices(hashes[i])
            )


def verify_collision_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, width: int, bits: int
) -> DataFrame:
    """Return the candidates whose ``window`` occurs word for word in a text with a smaller id.

    The texts are scanned again, and only windows that pass a bitmap filter of the candidates'
    hashes are shuffled.
    """
    hash_filter = texts_df.sparkSession.sparkContext.broadcast(
        _build_hash_filter(candidates_df)
    )
    filter_fn = partial(_filter_windows, wanted=hash_filter, width=width, bits=bits)
    windows_df = texts_df.select("doc_id", "text").mapInArrow(
        filter_fn, "window binary, doc_id long"
    )
    first_docs_df = stage(
        windows_df.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    )
    joined_df = lookup(
        candidates_df,
        first_docs_df,
        ["window"],
        spread_by=["doc_id", "start"],
        how="inner",
    )
    return joined_df.where("first_doc < doc_id").select(candidates_df.columns)


def _build_hash_filter(candidates_df: DataFrame) -> np.ndarray:
    flags = expr("bit_or(shiftleft(1L, slot % 64))").alias("flags")
    bitmap_words = (
        candidates_df.groupBy(expr("slot div 64").alias("word")).agg(flags).toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["flags"].to_numpy()
    return bitmap


def _filter_windows(
    batches: Batches, wanted: Broadcast, width: int, bits: int
) -> Batches:
    for chunk in rebatch_by_size(batches, TEXT_BYTES_PER_CHUNK):
        hashes, row_indices, starts = hash_windows(chunk["text"], width, bits)
        word_indices, bit_offsets = np.divmod(_filter_bit_indices(hashes), 64)
        hits = np.flatnonzero(wanted.value[word_indices] >> bit_offsets & 1)
        texts, windows = to_utf8_bytes(chunk["text"]), []
        for row_index, row_hits in groupby(
            zip(row_indices[hits], starts[hits]), itemgetter(0)
        ):
            words = texts[row_index].split()
            windows += [
                b" ".join(words[start : start + width]) for _, start in row_hits
            ]
        if windows:
            yield pa.record_batch(
                {"window": windows, "doc_id": chunk["doc_id"].take(row_indices[hits])}
            )


def _filter_bit_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FILTER_BITS).astype(np.int64)


def _hash_passage_windows(
    passages: Sequence[Passage], width: int, bits: int
) -> tuple[np.ndarray, ...]:
    texts = pa.array([text for _, text in passages], pa.large_binary())
    return hash_windows(texts.view(pa.large_string()), width, bits)


def _get_doc_ids(passages: Sequence[Passage]) -> np.ndarray:
    return np.array([doc_id for doc_id, _ in passages], np.int64)
