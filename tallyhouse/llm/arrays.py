"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 8 << 20
ROW_BYTES = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Batches:
    """Regroup rows into batches with about ``target_bytes`` of ``column`` each, preserving order."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        byte_offsets = counts_to_offsets(row_sizes)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
                # Workers are reused across tasks, and Arrow's allocator would retain freed memory.
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text i is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(word_counts)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, to_utf8_bytes(texts)), np.uint64, len(texts)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def dot(left: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``left @ vector`` without BLAS, whose threads stall small products on a busy host."""
    return np.einsum("...i,i", left, vector)


def pack_binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value per run."""
    offsets_buffer = pa.py_buffer(
        pa.array(offsets * values.itemsize, pa.int32()).to_numpy()
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary_runs(runs: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets packed by ``pack_binary_runs``."""
    runs = runs.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets_buffer, data_buffer = runs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        runs.offset : runs.offset + len(runs) + 1
    ]
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // itemsize,
    )


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those that differ from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in keys])
    return is_start
