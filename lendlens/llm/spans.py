"""Spans of characters found in a text."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate


def without_overlaps(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ``spans`` (kind, start, end) that share no character with one of those ``taken``."""
    taken = sorted((start, end) for _, start, end in taken)
    starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max, initial=-1))
    return [span for span in spans if ends[bisect_left(starts, span[2])] <= span[1]]
