"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range from ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def maximal_segments(
    positive_items: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return the disjoint segments whose score cannot be improved by extending or shrinking them, left to right.

    The input contains only items with a positive score, each as its position and the cumulative scores before and
    after it.
    """
    segments: list[Segment] = []
    back_pointers: list[int] = []
    for position, before, after in positive_items:
        first, candidate_idx = position, len(segments) - 1
        while True:
            # Each segment points to the nearest earlier one with a lower starting score, so no range is rescanned.
            while candidate_idx >= 0 and segments[candidate_idx].before >= before:
                candidate_idx = back_pointers[candidate_idx]
            if candidate_idx < 0 or segments[candidate_idx].after >= after:
                break
            first = segments[candidate_idx].first
            before = segments[candidate_idx].before
            prev_idx = back_pointers[candidate_idx]
            del segments[candidate_idx:], back_pointers[candidate_idx:]
            candidate_idx = prev_idx
        segments.append(Segment(first, position, before, after))
        back_pointers.append(candidate_idx)
    return segments
