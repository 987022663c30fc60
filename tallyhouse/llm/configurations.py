"""Bin packing by linear grouping, on a histogram of lengths.

Implements the scheme of Fernandez de la Vega and Lueker ("Bin packing can be solved within
1 + epsilon in linear time", 1981). Sequences with identical contents are processed as one group, so
the runtime and plan size depend on the capacity rather than on the number of pieces.
"""

import logging
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import dot

log = logging.getLogger(__name__)

# Guards against simplex cycling. The LP converges in less than one pricing round per size.
_PRICINGS_PER_SIZE = 20
_MIN_IMPROVEMENT = 1e-4
_PIVOT_TOLERANCE = 1e-7


class SequenceGroup(NamedTuple):
    """``count`` identical sequences, with free space ``room`` and ordered ``(length, pieces)``."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[SequenceGroup]:
    """Plan sequences that together contain exactly the pieces in a length histogram.

    Lengths up to ``small_share`` of the capacity are small. Small pieces, and pieces that leave
    space only for small ones, skip the configuration LP and are packed by best-fit decreasing.
    """
    small_threshold = int(capacity * small_share)
    large_counts = {
        size: count
        for size, count in histogram.items()
        if small_threshold < size < capacity - small_threshold
    }
    queues = group_by_equal_count(large_counts, groups)
    planned = []
    if queues:
        rounded_sizes = np.array([queue[0][0] for queue in queues])
        demand = np.array([sum(count for _, count in queue) for queue in queues])
        for configuration, count in solve_configuration_lp(
            rounded_sizes, demand, capacity
        ):
            planned += _fill_configuration(configuration, count, queues, capacity)

    unpacked_counts = Counter(histogram)
    for sequence_group in planned:
        for length, num_pieces in sequence_group.contents:
            unpacked_counts[length] -= num_pieces * sequence_group.count
    return pack_best_fit_decreasing(planned, unpacked_counts, capacity)


def group_by_equal_count(
    histogram: Mapping[int, int], groups: int
) -> list[deque[list[int]]]:
    """Split the pieces, longest first, into equal-count groups of ``[length, count]`` runs."""
    group_size = -(-sum(histogram.values()) // groups)
    queues: list[deque[list[int]]] = []
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queues.append(deque())
                free_slots = group_size
            run_count = min(count, free_slots)
            queues[-1].append([length, run_count])
            count = count - run_count
            free_slots = free_slots - run_count
    return queues


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP and return each configuration with its count, rounded down.

    Uses the revised simplex method with knapsack column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal demands make nearly every pivot degenerate.
    perturbed_demand = demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        primal = np.maximum(dot(basis_inverse, perturbed_demand), 0)
        duals = basis_inverse.sum(axis=0)
        candidates = _price_configurations(sizes, duals, capacity)
        if dot(candidates, duals).max() <= 1 + _MIN_IMPROVEMENT:
            break
        while (values := dot(candidates, duals)).max() > 1 + _MIN_IMPROVEMENT:
            entering = candidates[values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = dot(basis_inverse[:, nonzero], entering[nonzero])
            eligible_rows = np.flatnonzero(direction > _PIVOT_TOLERANCE)
            leaving = eligible_rows[
                np.argmin(primal[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = primal[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _PIVOT_TOLERANCE**2)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            primal = np.maximum(primal - step * direction, 0)
            duals = duals + (1 - values.max()) * pivot_row
            basis_inverse[leaving], primal[leaving], basis[:, leaving] = (
                pivot_row,
                step,
                entering,
            )
            entering[:] = 0
    else:
        log.warning(
            "The packing plan did not converge; it is valid, but may not be the tightest."
        )
    return list(
        zip(
            basis.T,
            np.floor(dot(basis_inverse, demand) + 1e-6).astype(np.int64).tolist(),
        )
    )


def _price_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    stride = min(sizes.min(), 1024)
    for start in range(sizes.min(), capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, best_value[remaining] + duals, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


def _fill_configuration(
    configuration: np.ndarray, count: int, queues: list[deque[list[int]]], capacity: int
) -> Iterator[SequenceGroup]:
    """Fill a configuration's slots with actual lengths, consuming them from the group queues."""
    slots = [
        (queues[group], int(configuration[group]))
        for group in np.flatnonzero(configuration)
    ]
    while count > 0:
        allocations = []
        for queue, needed in slots:
            while queue and not queue[0][1]:
                queue.popleft()
            for run in queue:
                if needed:
                    allocations.append((run, min(run[1], needed)))
                    needed -= allocations[-1][1]
        if not allocations:
            return
        repeats = min(count, *(run[1] // num_pieces for run, num_pieces in allocations))
        for run, num_pieces in allocations:
            run[1] -= num_pieces * repeats
        count -= repeats
        contents = tuple((run[0], num_pieces) for run, num_pieces in allocations)
        yield SequenceGroup(
            capacity - sum(size * num_pieces for size, num_pieces in contents),
            repeats,
            contents,
        )


def pack_best_fit_decreasing(
    planned: list[SequenceGroup], unpacked_counts: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Add each unpacked piece, longest first, to the best-fitting sequence or to a new one."""
    by_free_space = sorted(planned)
    for length, remaining in sorted(unpacked_counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_free_space, (length,))
            best_fit = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else SequenceGroup(capacity, remaining, ())
            )
            num_pieces = min(best_fit.room // length, remaining)
            num_filled = min(best_fit.count, remaining // num_pieces)
            contents = (*best_fit.contents, (length, num_pieces))
            insort(
                by_free_space,
                SequenceGroup(
                    best_fit.room - length * num_pieces, num_filled, contents
                ),
            )
            if best_fit.contents and num_filled < best_fit.count:
                insort(
                    by_free_space, best_fit._replace(count=best_fit.count - num_filled)
                )
            remaining -= num_filled * num_pieces
    return by_free_space
