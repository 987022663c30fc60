"""Find candidate pairs of overlapping document ranges by hashing sliding windows of words.

Each document is split into tiles of ``WINDOWS_PER_TILE`` consecutive windows. A route is a
candidate pair: a tile and a tile of an earlier document that may share a window. It does not
record the position of the match, and may be a false positive.

There is one window per word, so windows are shuffled as compressed blocks rather than as rows. To
keep the blocks large, each task splits its windows into at most ``FAN_OUT`` hash ranges. A corpus
that needs more buckets than that is partitioned over several shuffle rounds.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyhouse.llm.arrays import (
    Batches,
    to_utf8_bytes,
    hash_texts,
    rebatch_by_size,
    split_words,
    expand_runs,
)
from tallyhouse.llm.tables import partition_count

WINDOWS_PER_TILE = 128
TEXT_BYTES_PER_CHUNK = 3 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
FAN_OUT = 1024
HASH_BITS = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# `places` (tile locations) and `routes` are matrices with one row per field below and one column
# per record.
_TILE_COLUMNS = ("doc_id", "tile")
_ROUTE_COLUMNS = (*_TILE_COLUMNS, "ref_id", "ref_tile")
_BLOCKS_SCHEMA = "bucket int, hashes binary, places binary, routes binary"


def find_routes(texts_df: DataFrame, width: int, bits: int = HASH_BITS) -> DataFrame:
    """Return ``doc_id, tile, ref_id, ref_tile`` routes for windows seen in an earlier document.

    One earlier occurrence is enough, so each round emits routes for the duplicates it sees and
    forwards only the earliest occurrence. This limits skew: even a window shared by a third of the
    corpus is shuffled only once per chunk.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = partition_count(texts_df, total_bytes, TEXT_BYTES_PER_BUCKET)
    ranges = min(FAN_OUT, buckets)
    scatter = partial(
        _scatter_windows, width=width, bits=bits, ranges=ranges, buckets=buckets
    )
    blocks_df = texts_df.mapInArrow(scatter, _BLOCKS_SCHEMA)
    while ranges < buckets:
        ranges = min(ranges * FAN_OUT, buckets)
        relay = partial(_relay_blocks, ranges=ranges, buckets=buckets)
        # Sort so that a retried task emits identical blocks.
        shuffled_df = blocks_df.repartitionById(buckets, "bucket").sortWithinPartitions(
            blocks_df.columns
        )
        blocks_df = shuffled_df.mapInArrow(relay, _BLOCKS_SCHEMA)
    return (
        blocks_df.repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_partition_routes_by_reader, buckets=buckets),
            "bucket int, routes binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            _deduplicate_routes, ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
        )
    )


def hash_windows(texts: pa.Array, width: int, bits: int) -> tuple[np.ndarray, ...]:
    """Return each window's hash (top ``bits`` only), text index and word offset, in input order."""
    words = split_words(texts)
    word_hashes = hash_texts(words.vocabulary)[words.codes]
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes &= np.uint64(2**HASH_BITS - 2 ** (HASH_BITS - bits))
    row_idx, starts = expand_runs(np.maximum(np.diff(words.offsets) - width + 1, 0))
    return hashes[words.offsets[row_idx] + starts], row_idx, starts


def _scatter_windows(
    batches: Batches, width: int, bits: int, ranges: int, buckets: int
) -> Batches:
    for chunk in rebatch_by_size(batches, TEXT_BYTES_PER_CHUNK):
        yield from _blocks(
            *_keep_earliest(*_extract_windows(chunk, width, bits)), ranges, buckets
        )


def _relay_blocks(batches: Batches, ranges: int, buckets: int) -> Batches:
    return _blocks(*_merge_blocks(batches), ranges, buckets)


def _blocks(
    hashes: np.ndarray,
    places: np.ndarray,
    routes: np.ndarray,
    ranges: int,
    buckets: int,
) -> Batches:
    """Emit one row per hash range, holding its windows and a slice of the routes found so far.

    While there are fewer ranges than buckets, each range spans several buckets, and a salt derived
    from the hashes selects one of them.
    """
    if not len(hashes):
        return
    range_ids, range_indices = _partition_by_hash_range(hashes, ranges)
    buckets_per_range = buckets // ranges
    yield pa.record_batch(
        {
            "bucket": range_ids * buckets_per_range
            + int(np.bitwise_xor.reduce(hashes) % buckets_per_range),
            "hashes": [hashes[idx].tobytes() for idx in range_indices],
            "places": [_compress_matrix(places[:, idx]) for idx in range_indices],
            "routes": list(
                map(
                    _compress_matrix, np.array_split(routes, len(range_indices), axis=1)
                )
            ),
        }
    )


def _merge_blocks(batches: Batches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a bucket's blocks, returning the earliest windows and all existing and new routes."""
    hashes = np.empty(0, np.uint64)
    places = _decompress_matrices([], _TILE_COLUMNS)
    routes = [_decompress_matrices([], _ROUTE_COLUMNS)]
    for batch in batches:
        hashes = np.append(
            hashes, np.frombuffer(b"".join(to_utf8_bytes(batch["hashes"])), np.uint64)
        )
        places = np.hstack(
            [
                places,
                _decompress_matrices(to_utf8_bytes(batch["places"]), _TILE_COLUMNS),
            ]
        )
        hashes, places, new_routes = _keep_earliest(hashes, places)
        routes += [
            new_routes,
            _decompress_matrices(to_utf8_bytes(batch["routes"]), _ROUTE_COLUMNS),
        ]
    return hashes, places, np.hstack(routes)


def _partition_routes_by_reader(batches: Batches, buckets: int) -> Batches:
    """Partition routes by ``doc_id`` to co-locate duplicates found in different buckets."""
    *_, routes = _merge_blocks(batches)
    if routes.size:
        bucket_ids, bucket_indices = _partition_by_hash_range(
            routes[0].astype(np.uint64) * _HASH_MULTIPLIER, buckets
        )
        blocks = [_compress_matrix(routes[:, idx]) for idx in bucket_indices]
        yield pa.record_batch({"bucket": bucket_ids, "routes": blocks})


def _deduplicate_routes(batches: Batches) -> Batches:
    """Yield distinct routes. Input is sorted by bucket, so only one is held in memory at a time."""
    bucketed_blocks = (
        (
            bucket,
            to_utf8_bytes(batch["routes"].filter(batch["bucket"].to_numpy() == bucket)),
        )
        for batch in batches
        for bucket in np.unique(batch["bucket"])
    )
    for _, bucket_group in groupby(bucketed_blocks, itemgetter(0)):
        tables = []
        for _, blocks in bucket_group:
            tables.append(
                pa.table(
                    dict(
                        zip(
                            _ROUTE_COLUMNS, _decompress_matrices(blocks, _ROUTE_COLUMNS)
                        )
                    )
                )
            )
            tables = [
                pa.concat_tables(tables)
                .group_by(_ROUTE_COLUMNS, use_threads=False)
                .aggregate([])
            ]
        yield from tables[0].to_batches()


def _partition_by_hash_range(
    hashes: np.ndarray, ranges: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the ids of the non-empty hash ranges and the sorted indices of the hashes in each."""
    range_ids = ((hashes >> 32) * ranges >> 32).astype(np.min_scalar_type(ranges))
    order = np.argsort(range_ids, kind="stable")
    starts = np.flatnonzero(_differs_from_previous([range_ids[order]]))
    return range_ids[order[starts]].astype(np.int32), np.split(order, starts[1:])


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress. Slowly increasing rows take a few bits per value."""
    deltas = np.diff(matrix.ravel(), prepend=0)
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.copy(), 1)


def _decompress_matrices(blocks: Sequence[bytes], fields: Sequence[str]) -> np.ndarray:
    byte_planes = (
        np.frombuffer(zstandard.decompress(block), np.uint8) for block in blocks
    )
    block_deltas = (
        planes.reshape(8, -1).T.ravel().view(np.int64) for planes in byte_planes
    )
    matrices = [np.cumsum(deltas).reshape(len(fields), -1) for deltas in block_deltas]
    return np.hstack([np.empty((len(fields), 0), np.int64), *matrices])


def _extract_windows(
    chunk: pa.RecordBatch, width: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, row_idx, starts = hash_windows(chunk["text"], width, bits)
    return hashes, np.array(
        [chunk["doc_id"].to_numpy()[row_idx], starts // WINDOWS_PER_TILE]
    )


def _keep_earliest(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep each hash once per tile of its earliest document, and emit routes for later ones."""
    order = np.argsort(hashes)
    is_duplicate = ~_differs_from_previous([hashes[order]])
    duplicate_idx = np.sort(order[is_duplicate | np.roll(is_duplicate, -1)])
    sorted_idx = duplicate_idx[
        np.lexsort([*places[::-1, duplicate_idx], hashes[duplicate_idx]])
    ]

    is_first = _differs_from_previous([hashes[sorted_idx]])
    earliest_idx = np.empty_like(order)
    earliest_idx[sorted_idx] = sorted_idx[is_first][np.cumsum(is_first) - 1]
    later_idx = duplicate_idx[
        places[0, duplicate_idx] > places[0, earliest_idx[duplicate_idx]]
    ]
    routes = np.vstack([places[:, later_idx], places[:, earliest_idx[later_idx]]])

    keep_mask = np.ones(len(hashes), bool)
    keep_mask[sorted_idx] = is_first | _differs_from_previous(places[:, sorted_idx])
    keep_mask[later_idx] = False
    return (
        hashes[keep_mask],
        places.compress(keep_mask, axis=1),
        routes[:, _differs_from_previous(routes)],
    )


def _differs_from_previous(arrays: Sequence[np.ndarray]) -> np.ndarray:
    differs = np.ones(len(arrays[0]), bool)
    differs[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in arrays])
    return differs
