"""Detect word runs that repeat with a fixed period, as in looping model output or stuck scrapers.

Every word of a run occurs at least once per repeat. A word with fewer occurrences in its segment
(initially the whole text) cannot belong to a run, so the segment is split at that word. Splitting
can make other words rare, so it repeats until convergence. Ordinary prose is pruned entirely.

The remaining segments are scanned at each lag for words that equal the word one lag later. Each
step is vectorised over all texts in a chunk, and no shuffle is needed.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from tallyhouse.llm.arrays import (
    rebatch_by_size,
    counts_to_offsets,
    is_group_start,
    split_words,
    expand_runs,
)
from tallyhouse.llm.columns import pack_input_columns, with_results

MIN_WORDS, MIN_REPEATS = 6, 4
CHUNK_BYTES = 2 << 20
# A pathological text loses only one word per pass over its chunk. Segments that have not converged
# after this many vectorised passes are split individually, which gives the same result.
JOINT_PASSES = 16

_RESULT_TYPES = {
    "n_words": "long",
    "n_dropped": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed_text": "string",
}
_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed_text`` with each run reduced to its first period.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats``
    times its smallest ``period``. Runs may overlap and are sorted by ``start`` (a zero-based word
    index), then period. A word is dropped if it falls after the first period of any run.
    ``n_dropped`` counts those out of ``n_words``, and the rest are joined with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Texts are never
    truncated. Results depend only on each row's text, so ids may be null or duplicated. Empty input
    produces empty output. Other columns are preserved unless they collide with a result column.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError(
            "A run needs min_words of at least 1 and min_repeats of at least 3."
        )
    describe_chunk = partial(
        describe_runs, min_words=min_words, min_repeats=min_repeats
    )

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def periodic_runs(texts: pa.Array) -> pa.Array:
        chunks = rebatch_by_size([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.concat_arrays([describe_chunk(chunk["text"]) for chunk in chunks])

    runs_df = docs.select(
        pack_input_columns(docs, _RESULT_TYPES), periodic_runs("text").alias("found")
    )
    return with_results(runs_df, "found.*")


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length / period: the first on a tie, null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def describe_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    """Compute the ``find_periodic_runs`` result fields for an array of texts."""
    vocabulary, word_ids, offsets = split_words(texts)
    positions, segment_sizes = find_candidate_segments(
        word_ids, offsets, min_words, min_repeats
    )
    start, stop, period = _scan_lags(
        word_ids[positions], segment_sizes, min_words, min_repeats
    )
    start, length = positions[start], stop - start

    coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    retained_positions = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    retained_offsets = np.searchsorted(retained_positions, offsets)
    retained_words = pa.ListArray.from_arrays(
        retained_offsets, vocabulary.take(word_ids[retained_positions])
    )

    run_offsets = np.searchsorted(start, offsets)
    start = start - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    results = [
        np.diff(offsets),
        np.diff(offsets - retained_offsets),
        pa.ListArray.from_arrays(run_offsets, runs),
        pc.binary_join(retained_words, pa.scalar(" ", vocabulary.type)),
    ]
    return pa.StructArray.from_arrays(results, list(_RESULT_TYPES))


def find_candidate_segments(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word positions left after splitting on rare words, and the segment sizes."""
    segment_ids = np.repeat(offsets[:-1], np.diff(offsets))
    # Sort once by (word, position), so a word's occurrences in any later segment are contiguous.
    word_order = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    )
    positions = np.arange(len(word_ids))
    is_candidate = np.ones(len(word_ids), bool)
    for _ in range(JOINT_PASSES):
        counts = _group_sizes(
            is_group_start(word_ids[word_order], segment_ids[word_order])
        )
        is_candidate[word_order[np.repeat(counts < min_repeats, counts)]] = False
        remaining = positions[is_candidate[positions]]
        # A segment that lost no words has converged and is skipped in later passes.
        was_split, is_active = np.zeros((2, len(word_ids)), bool)
        was_split[segment_ids[positions[~is_candidate[positions]]]] = True
        is_active[remaining] = was_split[segment_ids[remaining]]

        is_start = is_group_start(
            segment_ids[remaining], remaining - np.arange(len(remaining))
        )
        sizes = _group_sizes(is_start)
        segment_ids[remaining] = np.repeat(remaining[is_start], sizes)
        is_candidate[remaining[np.repeat(sizes < min_words, sizes)]] = False
        is_active &= is_candidate
        positions = remaining[is_active[remaining]]
        word_order = word_order[is_active[word_order]]
        if not len(positions):
            break

    is_candidate[positions], is_start = False, is_group_start(segment_ids[positions])
    for segment_start, size in zip(
        positions[is_start], _group_sizes(is_start), strict=True
    ):
        words = word_ids[segment_start : segment_start + size].tolist()
        for start, stop in _split_on_rare_words(words, min_words, min_repeats):
            span = slice(segment_start + start, segment_start + stop)
            is_candidate[span], segment_ids[span] = True, span.start
    positions = np.flatnonzero(is_candidate)
    return positions, _group_sizes(is_group_start(segment_ids[positions]))


def _split_on_rare_words(
    words: Sequence[int], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and stop of each subsegment that contains no rare words.

    The search for a rare word alternates between both ends, so the cost of a split is proportional
    to its smaller side and each word is visited O(log n) times regardless of split depth.
    """
    positions_by_word = defaultdict(list)
    for position, word in enumerate(words):
        positions_by_word[word].append(position)
    stack = [(0, len(words))]
    while stack:
        start, stop = stack.pop()
        if stop - start < min_words:
            continue
        for step in range(stop - start):
            position = stop - 1 - step // 2 if step % 2 else start + step // 2
            occurrences = positions_by_word[words[position]]
            if (
                bisect_left(occurrences, stop) - bisect_left(occurrences, start)
                < min_repeats
            ):
                stack += [(start, position), (position + 1, stop)]
                break
        else:
            yield start, stop


def _group_sizes(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def _scan_lags(
    words: np.ndarray, segment_sizes: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return run starts, stops and periods for consecutive segments, sorted by start and period.

    Comparing all words at all lags would take quadratic time. However, every run covers a window of
    ``min_repeats - 1`` periods aligned to a multiple of its period, and a rolling hash rules out
    most such windows. The rest are verified word by word, so collisions cause no false positives.

    Lags are processed in bands that double in size. Windows inside a run from an earlier band are
    skipped, since they could only rediscover that run at a multiple of its period.
    """
    offsets = counts_to_offsets(segment_sizes)
    powers = np.cumprod(np.full(len(words), _BASE))
    prefix_hashes = np.append(np.uint64(0), np.cumsum(words.astype(np.uint64) * powers))
    runs, min_lag = np.empty((3, 0), np.int64), 1
    while (
        lag_counts := np.clip(segment_sizes // min_repeats - min_lag + 1, 0, min_lag)
    ).any():
        segment_idx, lag_offset = expand_runs(lag_counts)
        pair_idx, block_idx = expand_runs(
            segment_sizes[segment_idx] // (min_lag + lag_offset) - min_repeats + 2
        )
        segment_idx = segment_idx[pair_idx]
        lag = min_lag + lag_offset[pair_idx]
        start = offsets[segment_idx] + block_idx * lag
        stop = start + (min_repeats - 1) * lag

        shifted_hash = (prefix_hashes[stop - lag] - prefix_hashes[start]) * powers[
            lag - 1
        ]
        max_run_stop = np.append(0, np.maximum.accumulate(runs[1]))
        is_new = max_run_stop[np.searchsorted(runs[0], start, "right")] < stop
        windows = np.flatnonzero(
            is_new & (shifted_hash == prefix_hashes[stop] - prefix_hashes[start + lag])
        )

        is_start = is_group_start(pair_idx[windows], windows - np.arange(len(windows)))
        first = windows[is_start]
        last = windows[np.roll(is_start, -1)]
        lag, segment_idx = lag[first], segment_idx[first]
        start = np.maximum(start[first] - lag + 1, offsets[segment_idx])
        stop = np.minimum(stop[last] + lag - 1, offsets[segment_idx + 1])
        spans = _find_periodic_spans(words, start, stop, lag)

        is_long_enough = spans[1] - spans[0] >= np.maximum(
            min_words, min_repeats * spans[2]
        )
        runs = np.hstack([runs, spans[:, is_long_enough]])
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
        min_lag = 2 * min_lag
    return runs


def _find_periodic_spans(
    words: np.ndarray, start: np.ndarray, stop: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    """Return the maximal spans in each region whose words repeat at that region's lag."""
    region_idx, offset = expand_runs(stop - start - lag)
    positions = start[region_idx] + offset
    is_match = words[positions] == words[positions + lag[region_idx]]
    region_idx = region_idx[is_match]
    positions = positions[is_match]
    is_start = is_group_start(region_idx, positions - np.arange(len(positions)))
    period = lag[region_idx[is_start]]
    return np.array(
        [positions[is_start], positions[np.roll(is_start, -1)] + 1 + period, period]
    )
