"""Splitting a short series into runs of steady level, by dynamic programming."""

from __future__ import annotations

import numpy as np

# Costs closer than this part of the whole variation count as equal.
EQUAL_COST = 1e-9


def run_costs(values: np.ndarray) -> np.ndarray:
    """Summed squared differences from their mean of ``values[i:j]``, for all i < j; infinite elsewhere."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = np.maximum(end - start, 1)
    costs = np.maximum((squares - squares[:, None]) - (sums - sums[:, None]) ** 2 / length, 0.0)
    return np.where(end > start, costs, np.inf)


def best_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where runs begin, the first one left out, so that cost plus ``penalty`` per break is least.

    On equal cost, fewer breaks win.  Best splits with one break more are found
    from those with one less, until the penalties alone cost more than the best split.
    """
    n = len(values)
    costs = run_costs(values)
    margin = EQUAL_COST * (costs[0, n] + n * np.finfo(float).eps * float(np.square(values).max()))
    least, before = costs[0], []
    best, breaks = least[n], 0
    for k in range(1, n):
        if k * penalty >= best - margin:
            break
        options = least[:, None] + costs
        before.append(options.argmin(0))
        least = options.min(0)
        if least[n] + k * penalty < best - margin:
            best, breaks = least[n] + k * penalty, k
    starts, end = [], n
    for k in range(breaks, 0, -1):
        end = int(before[k - 1][end])
        starts.append(end)
    return starts[::-1]
