"""Galloping (exponential) search for the values of a sorted array in a longer sorted array.

Each search starts where the previous one ended, doubles its stride until it overshoots, then
binary searches the last stride (Bentley and Yao, "An almost optimal algorithm for unbounded
searching", 1976). The cost is logarithmic in the distance covered rather than in the array length.
"""

import numpy as np

# The shorter array is split into lanes of this length, which are searched in lockstep.
LANE_SIZE = 32


def galloping_search(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each target, return the first index in ``values`` whose value is at least the target.

    The last element of ``values`` must be at least the last element of ``targets``.
    """
    indices = np.empty(len(targets), np.int64)
    cursors = np.zeros(len(targets[::LANE_SIZE]), np.int64)
    for step in range(min(LANE_SIZE, len(targets))):
        lane_targets = np.ascontiguousarray(targets[step::LANE_SIZE])
        cursors = indices[step::LANE_SIZE] = _gallop_lower_bound(
            values, cursors[: len(lane_targets)], lane_targets
        )
    return indices


def _gallop_lower_bound(
    values: np.ndarray, start: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the lower bound of each ``wanted`` value, searching from its ``start`` index."""
    low, high, stride = start.copy(), start.copy(), 1
    active = np.flatnonzero(values[high] < wanted)
    while len(active):
        previous = high[active]
        probe = np.minimum(previous + stride, len(values) - 1)
        low[active], high[active], stride = previous + 1, probe, 2 * stride
        active = active[values[probe] < wanted[active]]

    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) // 2
        is_below = values[middle] < wanted[unresolved]
        low[unresolved] = np.where(is_below, middle + 1, low[unresolved])
        high[unresolved] = np.where(is_below, high[unresolved], middle)
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return high
