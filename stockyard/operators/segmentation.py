"""Change points: the cheapest cut of a series into stretches of a steady level."""

from __future__ import annotations

import numpy as np


def steady_segments(values: np.ndarray) -> list[int]:
    """Ends of the segments of the best cut of ``values``.

    A cut costs the squared deviations of all values from their segment's mean, plus
    ``2 * ln(n) * variance`` for each segment; on a tie the fewest segments win. Positions that
    can no longer start the last segment of a better cut are dropped along the way, which keeps the
    search exact and its cost near linear for series with many changes.
    """
    n = len(values)
    if n == 0 or values.min() == values.max():
        return [n] if n else []
    centred = values - values.mean()
    penalty = 2 * np.log(n) * np.mean(centred ** 2)
    slack = 1e-9 * penalty
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred ** 2)]
    best, segments, previous = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        cost = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        least = cost.min()
        tied = starts[cost <= least + slack]
        chosen = tied[np.argmin(segments[tied])]
        best[end], segments[end], previous[end] = least + penalty, segments[chosen] + 1, chosen
        starts = np.append(starts[cost <= best[end] + slack], end)
    ends = [n]
    while previous[ends[-1]]:
        ends.append(int(previous[ends[-1]]))
    return ends[::-1]
