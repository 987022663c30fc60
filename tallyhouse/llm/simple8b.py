"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of each word are a selector giving the number of equal-width codes packed into the
other 60, least significant bits first. A code is the id plus one. Code 0 is an escape for an id
too large to justify widening its neighbours; such ids are stored in order in a separate array.
Words never cross a block boundary, and the offsets of each block's first word and first escape are
recorded, so any range can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import counts_to_offsets

IDS_PER_BLOCK = 512

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_OVERFLOW_WIDTH = 255
_ESCAPE_WIDTHS = (10, 12, 15, 20, 30)


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus an end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, unpacking only the blocks that contain them."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        codes = _unpack_words(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        ids = codes - np.uint32(1)
        ids[codes == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode an array of unsigned 32-bit ids."""
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")

    def estimate_encoded_bytes(width: int) -> float:
        num_escapes = np.count_nonzero(ids >= (1 << width) - 1)
        return (
            8 * len(ids) / (_PAYLOAD_BITS // width)
            + num_escapes * escape_dtype.itemsize
        )

    escape_idx = np.flatnonzero(
        ids >= (1 << min(_ESCAPE_WIDTHS, key=estimate_encoded_bytes)) - 1
    )
    codes = ids + np.uint32(1)
    codes[escape_idx] = 0
    starts, selectors = _choose_selectors(codes)
    block_boundaries = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.searchsorted(starts, block_boundaries), np.searchsorted(
        escape_idx, block_boundaries
    )
    return EncodedIds(
        _pack_words(codes, starts, selectors),
        *offsets,
        ids[escape_idx].astype(escape_dtype)
    )


def _choose_selectors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, greedily packing as many codes as fit."""
    bit_widths = np.frexp(codes)[1].astype(np.uint8)
    max_widths = np.pad(
        bit_widths,
        (0, -len(bit_widths) % IDS_PER_BLOCK),
        constant_values=_OVERFLOW_WIDTH,
    )
    max_widths = max_widths.reshape(-1, IDS_PER_BLOCK)
    # If a selector fits, so do all those with fewer codes, so counting the fits gives the best one.
    best_selectors = np.full(max_widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_codes = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_codes], max_widths[:, extra_codes:]
        )
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= int(
            SELECTOR_WIDTHS[selector]
        )
    best_selectors = best_selectors.ravel()

    # Vectorized across blocks: each iteration advances every block by one word.
    is_word_start = np.zeros(len(codes), bool)
    positions = np.arange(0, len(codes), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(codes))
        ]
    starts = np.flatnonzero(is_word_start)
    return starts, best_selectors[starts]


def _pack_words(
    codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        word_starts = starts[word_idx]
        packed = np.full(len(word_idx), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= codes[slot:][word_starts].astype(np.uint64) << int(
                slot * SELECTOR_WIDTHS[selector]
            )
        words[word_idx] = packed
    return words


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = counts_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        word_starts = starts[word_idx]
        packed = words[word_idx]
        width = int(SELECTOR_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            codes[slot:][word_starts] = packed >> slot * width & (1 << width) - 1
    return codes
