"""Matching criteria for near-duplicate passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import interval_coverage, find_true_intervals
from tillhouse.llm.compact_windows import aligned_overlaps


@dataclass(frozen=True)
class PassageMatchConfig:
    """Two windows are a candidate pair if at least ``min_hashes`` of their ``hashes`` MinHash values match."""

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and min_hashes lie between 1 and hashes"
            )

    @property
    def run_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_similar_spans(
    shingles: np.ndarray, reference: np.ndarray, config: PassageMatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the first and last shingle index of each span covered by similar windows.

    Spans are trimmed to start and end on shared shingles, then dropped if shorter than one window.
    """
    window_size = config.run_shingles
    if len(shingles) < window_size:
        return
    if np.array_equal(shingles, reference):
        yield 0, len(shingles) - 1
        return
    intersection_sizes, union_sizes = aligned_overlaps(shingles, reference, window_size)
    match_starts = np.flatnonzero(
        100 * intersection_sizes >= config.min_percent * union_sizes
    )
    for start, end in zip(
        *find_true_intervals(
            interval_coverage(match_starts, match_starts + window_size, len(shingles))
            > 0
        )
    ):
        sorted_reference = np.sort(reference[start:end])
        shared_positions = np.flatnonzero(
            sorted_reference.take(
                np.searchsorted(sorted_reference, shingles[start:end]), mode="clip"
            )
            == shingles[start:end]
        )
        if (
            len(shared_positions)
            and shared_positions[-1] - shared_positions[0] + 1 >= window_size
        ):
            yield start + shared_positions[0], start + shared_positions[-1]
