"""Multiway number partitioning (Karmarkar and Karp, "The differencing method of set partitioning", 1982)."""

import heapq
from collections.abc import Sequence

# A window is a (total load, item indices) pair.
Window = tuple[int, list[int]]


def partition(sizes: Sequence[int], max_windows: int) -> list[Window]:
    """Partition items into at most ``max_windows`` windows of nearly equal load.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the heaviest windows with the lightest, until one remains. A partial partition
    is a heap of only its non-empty windows, so the cost of a merge scales with the smaller of the two.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        # The heaviest windows on each side pair with empty ones on the other, so only the rest need merging.
        n_merges = max(len(windows) + len(other_windows) - max_windows, 0)
        other_windows.sort()
        for i in reversed(range(n_merges)):
            load, items = heapq.heappop(windows)
            other_windows[i] = (load + other_windows[i][0], items + other_windows[i][1])
            max_load = max(max_load, other_windows[i][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == max_windows else 0
        heapq.heappush(partials, (min_load - max_load, tiebreaker, max_load, windows))
    return partials[0][3] if partials else []
