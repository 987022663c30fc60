"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i >= -1, with the thresholds summing to
distance - m + 1. Two fingerprints within the distance then differ by at most t_i bits in some
part i. Correlated bits are grouped into the same part, and each fingerprint uses the thresholds
that minimise its candidate count, which avoids probing skewed buckets (Qin et al., "GPH: similarity
search in Hamming space", 2018). The statistics affect only performance, never recall.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches, counts_to_offsets, expand_runs
from tallyhouse.llm.tables import partition_count

FINGERPRINT_BITS = 64
# Keys are hashed to cell ids of this many bits, so the histogram has a fixed size.
CELL_BITS = 14
# Cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 50
ENTRIES_PER_BUCKET = 2_000
ENTRIES_PER_TASK = 1 << 20

_NUM_CELLS = 1 << CELL_BITS
_PAIRS_PER_CHUNK = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BitPartition(NamedTuple):
    """A subset of the fingerprint's bits and its search plan.

    ``flips[t]`` holds the XOR masks that generate all keys within t bits of a key. Per cell,
    ``costs[t]`` estimates the cost of probing those keys, and ``slices`` is the number of salted
    buckets that a key's entries are split across.
    """

    bits: np.ndarray
    flips: list[np.ndarray]
    costs: np.ndarray
    slices: np.ndarray


def find_hamming_edges(
    nodes_df: DataFrame, distance: int, *, bucket_entries: int = ENTRIES_PER_BUCKET
) -> DataFrame:
    """Return ``left, right`` edges with the same connected components as all pairs within range.

    ``nodes_df`` is a staged table of unique ``node`` ids and distinct ``fingerprint`` values.
    Buckets larger than ``bucket_entries`` are split across tasks. Each task emits star edges that
    span its verified pairs rather than the pairs themselves.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}.")
    num_nodes = nodes_df.count()
    cooccurrence = _sum_fingerprint_counts(
        nodes_df, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    groups = group_correlated_bits(
        cooccurrence, num_nodes, part_count(num_nodes, distance)
    )
    cell_counts = _sum_fingerprint_counts(
        nodes_df, partial(_count_cells, groups=groups), len(groups) * _NUM_CELLS
    )
    max_threshold = min(distance, distance // len(groups) + 2)
    parts = [
        _plan_bit_partition(bits, counts, max_threshold, bucket_entries)
        for bits, counts in zip(groups, cell_counts.reshape(-1, _NUM_CELLS))
    ]

    parts_broadcast = nodes_df.sparkSession.sparkContext.broadcast(
        [tuple(part) for part in parts]
    )
    return (
        nodes_df.mapInArrow(
            partial(
                _emit_entries_and_probes, shared=parts_broadcast, distance=distance
            ),
            "bucket long, is_probe boolean, node long, fingerprint long",
        )
        .repartition(
            partition_count(nodes_df, num_nodes * len(parts), ENTRIES_PER_TASK),
            "bucket",
        )
        # Sort in a total order so that a retried task returns the same star edges.
        .sortWithinPartitions("is_probe", "bucket", "node")
        .mapInArrow(
            partial(_verify_candidates, distance=distance), "left long, right long"
        )
    )


def part_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of parts. Larger corpora need wider parts and more probes."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        units_per_part = map(len, np.array_split(range(distance + 1), num_parts))
        num_probes = sum(
            math.comb(width, num_flips)
            for units in units_per_part
            for num_flips in range(units)
        )
        return (
            PROBE_COST * (num_parts + num_probes)
            + num_probes * num_fingerprints / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    together: np.ndarray, count: int, num_parts: int
) -> list[np.ndarray]:
    """Build equal-width parts by greedily adding the unassigned bit most correlated with each."""
    mean = np.diag(together) / max(count, 1)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    abs_correlation = np.abs(
        together / max(count, 1) - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_parts)):
        group: list[int] = []
        while len(group) < width:
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds per part and fingerprint by dynamic programming over parts.

    ``costs[i][t]`` holds each fingerprint's cost for threshold t in part i; threshold -1 is free.
    Threshold t uses t + 1 units, and the units across all parts must sum to distance + 1.
    """
    num_fingerprints = costs[0].shape[1]
    min_cost = np.full((distance + 2, num_fingerprints), np.inf)
    min_cost[0] = 0
    choices = []
    for part_costs in costs:
        options = np.full((len(part_costs) + 1, *min_cost.shape), np.inf)
        options[0] = min_cost
        for units, cost in enumerate(part_costs, 1):
            options[units, units:] = min_cost[:-units] + cost
        min_cost = options.min(axis=0)
        choices.append(options.argmin(axis=0))

    remaining_units = np.full(num_fingerprints, distance + 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[remaining_units, np.arange(num_fingerprints)]
        thresholds.append(units - 1)
        remaining_units -= units
    return np.array(thresholds[::-1])


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    raw_bytes = values.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _compute_bucket_keys(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return bits[:, group] @ (np.uint64(1) << np.arange(len(group), dtype=np.uint64))


def _cell(keys: np.ndarray) -> np.ndarray:
    """XOR-fold keys into cell ids, so that flipping one key bit flips one bit of its cell id."""
    folded = np.bitwise_xor.reduce(
        [keys >> shift for shift in range(0, FINGERPRINT_BITS, CELL_BITS)]
    )
    return (folded % _NUM_CELLS).astype(np.int64)


def _sum_fingerprint_counts(nodes_df: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum the fixed-size count arrays returned by ``count_fn`` over all fingerprints."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = nodes_df.select("fingerprint").mapInArrow(
        count_partition, "place long, count long"
    )
    totals = (
        partial_counts_df.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["place"].to_numpy(), totals["count"].to_numpy(), size)


def _count_bit_pairs(bits: np.ndarray) -> np.ndarray:
    bit_matrix = bits.astype(np.float64)
    return (bit_matrix.T @ bit_matrix).astype(np.int64).ravel()


def _count_cells(bits: np.ndarray, groups: Sequence[np.ndarray]) -> np.ndarray:
    cells_by_group = [_cell(_compute_bucket_keys(bits, group)) for group in groups]
    return np.concatenate(
        [np.bincount(cells, minlength=_NUM_CELLS) for cells in cells_by_group]
    )


def _plan_bit_partition(
    bits: np.ndarray, cell_counts: np.ndarray, max_threshold: int, bucket_entries: int
) -> BitPartition:
    """Plan a part, assuming a cell's baseline is uniform over its keys and any excess is one key."""
    median_count = np.median(cell_counts)
    excess = np.maximum(cell_counts - median_count - 5 * math.sqrt(median_count), 0)
    entries_per_key = excess + (cell_counts - excess) / 2.0 ** max(
        len(bits) - CELL_BITS, 0
    )

    masks = []
    flips = []
    costs = []
    cost = np.zeros(_NUM_CELLS)
    for num_flips in range(max_threshold + 1):
        bit_combinations = combinations(range(len(bits)), num_flips)
        new_masks = [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ]
        for cell_mask in _cell(np.array(new_masks, np.uint64)):
            cost = (
                cost + PROBE_COST + entries_per_key[np.arange(_NUM_CELLS) ^ cell_mask]
            )
        masks += new_masks
        flips.append(np.array(masks, np.uint64))
        costs.append(cost)
    return BitPartition(
        bits,
        flips,
        np.array(costs),
        (1 + entries_per_key // bucket_entries).astype(np.int64),
    )


def _emit_entries_and_probes(
    batches: Batches, shared: Broadcast, distance: int
) -> Batches:
    """Per part, emit each node's entry to one salted bucket and probes to all buckets in range."""

    def build_batch(
        batch: pa.RecordBatch,
        keys: np.ndarray,
        salts: np.ndarray,
        part_idx: int,
        is_probe: bool,
    ):
        # Bucket id collisions are harmless: they only add candidates to verify.
        bucket = keys * _HASH_MULTIPLIER + (salts * FINGERPRINT_BITS + part_idx).astype(
            np.uint64
        )
        columns = {
            "bucket": bucket.view(np.int64),
            "is_probe": np.full(len(keys), is_probe),
        }
        return pa.record_batch(
            columns | {name: batch[name] for name in ("node", "fingerprint")}
        )

    parts = [BitPartition(*fields) for fields in shared.value]
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        bits, hashes = unpack_bits(fingerprints), (
            fingerprints * _HASH_MULTIPLIER >> 32
        ).astype(np.int64)
        part_keys = [(part, _compute_bucket_keys(bits, part.bits)) for part in parts]
        costs = [part.costs[:, _cell(keys)] for part, keys in part_keys]
        thresholds = allocate_thresholds(costs, distance)
        for part_idx, (part, keys) in enumerate(part_keys):
            yield build_batch(
                batch, keys, hashes % part.slices[_cell(keys)], part_idx, False
            )
            for threshold, masks in enumerate(part.flips):
                row_idx = np.flatnonzero(thresholds[part_idx] == threshold)
                for chunk in _blocks(np.full(len(row_idx), len(masks))):
                    neighbour_keys = (keys[row_idx[chunk], None] ^ masks).ravel()
                    probe_idx, salts = expand_runs(part.slices[_cell(neighbour_keys)])
                    probe_rows = batch.take(row_idx[chunk][probe_idx // len(masks)])
                    yield build_batch(
                        probe_rows, neighbour_keys[probe_idx], salts, part_idx, True
                    )


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Buffer the partition's entries, which sort first, then stream its probes against them."""
    entry_buffer = [np.empty((3, 0), np.int64)]
    for batch in batches:
        columns = np.array([batch[name] for name in ("bucket", "node", "fingerprint")])
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        if not is_probe.all():
            entry_buffer.append(columns[:, ~is_probe])
        if not is_probe.any():
            continue
        if len(entry_buffer) > 1:
            entry_buffer = [np.ascontiguousarray(np.hstack(entry_buffer))]
        entry_buckets, entry_nodes, entry_fingerprints = entry_buffer[0]
        probe_buckets, probe_nodes, probe_fingerprints = columns[:, is_probe]
        bucket_starts = np.searchsorted(entry_buckets, probe_buckets)
        bucket_sizes = (
            np.searchsorted(entry_buckets, probe_buckets, "right") - bucket_starts
        )
        for chunk in _blocks(bucket_sizes):
            probe_idx, offset = expand_runs(bucket_sizes[chunk])
            probe_idx += chunk.start
            entry_idx = bucket_starts[probe_idx] + offset
            diff_bits = (
                entry_fingerprints[entry_idx] ^ probe_fingerprints[probe_idx]
            ).view(np.uint64)
            is_match = (np.bitwise_count(diff_bits) <= distance) & (
                entry_nodes[entry_idx] < probe_nodes[probe_idx]
            )
            yield _reduce_to_star_edges(
                entry_nodes[entry_idx[is_match]], probe_nodes[probe_idx[is_match]]
            )


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices of items whose sizes sum to roughly ``_PAIRS_PER_CHUNK``."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(offsets, offsets[start] + _PAIRS_PER_CHUNK))
        yield slice(start, stop)
        start = stop


def _reduce_to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"left": nodes[root][is_non_root], "right": nodes[is_non_root]}
    )
