"""Vectorized word splitting for batches of texts, producing UTF-8 byte offsets and 64-bit hashes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_intervals,
    segment_sums,
    rolling_hashes,
)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE_TABLE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
NON_PUNCTUATION_TABLE = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")

_PADDING = b"\n" * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """A buffer of concatenated texts, each followed by a newline. Nulls are treated as empty strings."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TextBuffer:
        """Build a buffer from an Arrow array. ``lower`` lowercases only A-Z, which preserves byte offsets."""
        raw, bounds = concat_texts(texts, suffix=b"\n")
        return cls((raw.lower() if lower else raw) + _PADDING, bounds)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes selected by a table from :func:`build_byte_class_table`."""
        return np.frombuffer(self.raw.translate(table), bool)

    def continuations(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return self.data.view(np.int8) < -64

    def characters(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets within the corresponding texts."""
        continuation_offsets = np.flatnonzero(self.continuations())
        text_offsets = self.bounds[text_indices]
        return (
            byte_offsets
            - text_offsets
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_offsets)
            )
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        lengths = ends - starts
        hashes = combine(
            lengths.astype(np.uint64),
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_chunk_counts), tail_chunk_counts)
        tail_chunks = (
            uint64_view[starts[span_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        tail_chunks = combine(mix64(tail_chunks), offsets.astype(np.uint64))
        hashes[long_spans] = combine(
            hashes[long_spans],
            segment_sums(tail_chunks, lengths_to_offsets(tail_chunk_counts)),
        )
        return hashes

    def words(self, word_byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
        """Split into words, the maximal runs of bytes in a byte class. The class must exclude newline."""
        starts, ends = find_true_intervals(self.flags(word_byte_table))
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of all words in a buffer, with offsets that group them by text."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        return self.texts.hash_spans(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word sliding window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle at each word. Only those in :meth:`windows` stay within one text."""
        return rolling_hashes(self.hashes(), width)


def concat_texts(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each wrapped in the prefix and suffix, and return the bytes and text offsets."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix_scalar,
        texts.cast(pa.large_binary()).fill_null(b""),
        suffix_scalar,
        separator,
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return data[: bounds[-1]].to_pybytes(), bounds


def split_at_offsets(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Split the bytes at the given offsets into a zero-copy Arrow binary array."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(raw)]
    )
