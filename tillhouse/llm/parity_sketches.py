"""Parity sketches for sets of hashed tokens.

Each token flips one bit of its set's sketch. Shared tokens cancel out, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. By the pigeonhole principle, two
sketches split into more segments than that must have at least one identical segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
)
from tillhouse.llm.words import TextBuffer

_SKETCH_BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class TokenSets:
    """Sets of 64-bit tokens, each in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, column: pa.Array, width: int) -> TokenSets:
        """Build each text's set of ``width``-word shingles. Shorter texts yield one shingle, or none without words."""
        words = TextBuffer.of(column, lower=True).words()
        shingles, token_sets = words.shingles(width), []
        short_rows = np.flatnonzero(words.counts < width)
        word_indices = concat_ranges(words.bounds[short_rows], words.counts[short_rows])
        positions = (
            word_indices - np.repeat(words.bounds[short_rows], words.counts[short_rows])
        ).astype(np.uint64)
        positional_hashes = combine(
            words.texts.hash_spans(
                words.starts[word_indices], words.ends[word_indices]
            ),
            positions,
        )
        short_text_hashes = np.zeros(len(column), np.uint64)
        short_text_hashes[short_rows] = segment_sums(
            positional_hashes, lengths_to_offsets(words.counts[short_rows])
        )
        for row, (start, count) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            if count < width:
                token_sets.append(short_text_hashes[row : row + (count > 0)])
            else:
                tokens = np.sort(shingles[start : start + count - width + 1])
                token_sets.append(tokens[run_starts(tokens)])
        return cls(
            np.concatenate(token_sets),
            lengths_to_offsets([len(tokens) for tokens in token_sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.tokens[self.bounds[row] : self.bounds[row + 1]]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        return segment_sums(self.tokens, self.bounds), segment_sums(
            mix64(self.tokens), self.bounds
        )

    def sketches(self, n_words: int) -> np.ndarray:
        """Return one sketch of ``n_words`` 64-bit words per set."""
        sketches = np.zeros((len(self.sizes), n_words), np.uint64)
        flat_indices = offsets_to_segment_ids(
            self.bounds
        ) * n_words + _bucketize_tokens(self.tokens, n_words)
        np.bitwise_xor.at(
            sketches.reshape(-1),
            flat_indices,
            np.uint64(1) << (self.tokens & np.uint64(63)),
        )
        return sketches

    def segment_keys(
        self, rows: np.ndarray, segment_counts: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return a flat array with one join key per sketch segment of the given rows.

        These sketches have one bit per possible token and are never materialized: each segment is
        represented by the XOR of its tokens. Unrelated sets therefore share a key only if that segment
        is empty in both, regardless of the number of sets.
        """
        sizes = self.sizes[rows]
        offsets = lengths_to_offsets(segment_counts)
        tokens = self.tokens[concat_ranges(self.bounds[rows], sizes)]
        segment_ids = np.repeat(offsets[:-1], sizes) + _bucketize_tokens(
            tokens, np.repeat(segment_counts, sizes)
        )
        segment_starts = np.flatnonzero(run_starts(segment_ids))
        parities = np.zeros(offsets[-1], np.uint64)
        parities[segment_ids[segment_starts]] = np.bitwise_xor.reduceat(
            mix64(tokens), segment_starts
        )
        return combine(
            parities,
            mix64(concat_ranges(salts << 32, segment_counts).astype(np.uint64)),
        )


def _bucketize_tokens(tokens: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Assign each token to one of ``n_buckets`` equal-width buckets."""
    return (tokens >> np.uint64(33)).astype(np.int64) * n_buckets >> 31


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match if their Jaccard similarity is at least ``percent`` / 100. Uses only integer arithmetic."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("the similarity must be between 50 and 100 percent")

    def max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between matching sets."""
        return smaller_size * (100 - self.percent) // self.percent

    def bands(
        self, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to size bands, returning rows, bands, segment counts and droppable segment counts.

        A pair is compared in the band of its smaller set, so each set is assigned to its own band, and to
        the one below if that could contain a match. Matching sets still share a key after each removes
        its droppable segments, provided that all sets drop keys in the same order.
        """
        upper_bounds = [1]
        while upper_bounds[-1] < sizes.max(initial=0):
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, upper_bounds[-1] * 100 // self.percent)
                + 1
            )
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * self.percent // 100))
        band_counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        rows = offsets_to_segment_ids(lengths_to_offsets(band_counts))
        bands = concat_ranges(min_band, band_counts)
        max_sizes = np.array(upper_bounds)[bands]
        segment_counts = self.max_difference(max_sizes) * 9 // 8 + 2
        return (
            rows,
            bands,
            segment_counts,
            segment_counts
            - self.max_difference(np.minimum(sizes[rows], max_sizes))
            - 1,
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def spanning_links(
        self, token_sets: TokenSets, component_ids: np.ndarray, n_probes: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield a subset of :meth:`links_between` that forms a spanning forest over the components."""
        component_ids = component_ids.copy()
        for row, other in self.links_between(token_sets, component_ids, n_probes):
            component_ids[component_ids == component_ids[other]] = component_ids[row]
            yield row, other

    def links_between(
        self, token_sets: TokenSets, component_ids: np.ndarray, n_probes: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield matching row pairs from different components. The caller may merge components while iterating.

        If ``n_probes`` is nonzero, only compare the first ``n_probes`` rows with the remaining rows. Sketches
        prune most pairs; the rest are verified exactly, smallest Hamming distance first.
        """
        sizes = token_sets.sizes
        n_bits = _SKETCH_BITS_PER_DIFFERENCE * self.max_difference(int(sizes.mean()))
        sketches = token_sets.sketches(n_bits // 64 + 1)
        for row in range(n_probes or len(sizes) - 1):
            start = n_probes or row + 1
            candidates = start + np.flatnonzero(
                component_ids[start:] != component_ids[row]
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            within_bound = (100 + self.percent) * distances <= (100 - self.percent) * (
                sizes[row] + sizes[candidates]
            )
            for other in candidates[within_bound][
                np.argsort(distances[within_bound])
            ].tolist():
                if component_ids[other] != component_ids[row] and self.links(
                    token_sets[row], token_sets[other]
                ):
                    yield row, other
