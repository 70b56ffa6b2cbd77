"""Detect benchmark contamination in documents with a single Aho-Corasick scan of each text.

Texts are normalised to words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The automaton contains every window of consecutive words (n-gram) of every benchmark item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    segment_counts,
    interval_coverage,
    offsets_to_segment_ids,
)
from tillhouse.llm.batches import to_list_array, with_arrow_columns
from tillhouse.llm.words import NON_PUNCTUATION_TABLE, TextBuffer, WordSpans
from tillhouse.llm.workspace import materialize_result

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# An automaton uses up to about 700 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 512 << 10

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's full text and the benchmark.

    ``benchmark`` has ``item_id`` and the text ``fields``, such as question and answer. A field that has
    words but is shorter than a window counts as one window. A word inside any occurrence of a window
    is a hit. The added columns are ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted as strings),
    ``hit_spans`` (half-open, in code points of the original text) and ``contaminated`` (there is at
    least one hit, and at least ``min_hit_percent`` of the words are hits).

    No shuffle is required. A benchmark larger than ``automaton_text_bytes`` is processed in chunks, with
    one scan per chunk and the same result.

    Null texts have no words. An item with a null id produces hits but is omitted from ``item_ids``. Each
    document is processed independently, including duplicates. Other columns pass through, and existing
    columns with the same names as the added ones are overwritten.
    """
    empty_columns = {
        "item_ids": array().cast("array<string>"),
        "hit_spans": array().cast(_SPANS_TYPE),
    }
    result_df = documents.withColumns(empty_columns)
    for chunk_index, items in enumerate(
        _parts(benchmark, fields, automaton_text_bytes)
    ):
        scanner = _ContaminationScanner(items, window_words)
        result_df = materialize_result(result_df) if chunk_index else result_df
        result_df = with_arrow_columns(
            result_df,
            scanner.scan,
            _CONTAMINATION_SCHEMA,
            "text",
            "item_ids",
            "hit_spans",
        )
    hit_count = col("n_hit")
    return result_df.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words")),
    )


def _parts(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Lazily fetch the benchmark's (id, text) pairs in chunks. Always yields at least one chunk."""
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items.filter("text <> ''").toLocalIterator():
        text_bytes = len(text.encode())
        if chunk and chunk_bytes + text_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += text_bytes
    yield chunk


def _normalise(words: WordSpans) -> tuple[str, np.ndarray]:
    """Return a string of all words surrounded by spaces, one character per byte, and the offset of each space."""
    keep_mask = words.texts.flags(NON_PUNCTUATION_TABLE).copy()
    data = words.texts.data.copy()
    keep_mask[words.ends], data[words.ends] = True, ord(" ")
    return " " + data[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(
        words.ends - words.starts + 1
    )


@dataclass
class _ContaminationScanner:
    """Scans texts for benchmark windows. The automaton is built from the item texts once per task."""

    items: list[tuple[str | None, str]]
    window_words: int

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        """The automaton that maps windows to window ids, plus each window's word count and item ids."""
        words = TextBuffer.of(
            pa.array([text for _, text in self.items], pa.string()), lower=True
        )
        words = words.words(NON_PUNCTUATION_TABLE)
        normalised, space_offsets = _normalise(words)
        items_by_window = defaultdict(set)
        for (item_id, _), first, end in zip(self.items, words.bounds, words.bounds[1:]):
            width = min(self.window_words, end - first)
            for start in range(first, end - width + 1) if width else ():
                items_by_window[
                    normalised[space_offsets[start] : space_offsets[start + width] + 1]
                ].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(items_by_window):
            automaton.add_word(window, window_id)
        automaton.make_automaton()
        widths = np.array(
            [window.count(" ") - 1 for window in items_by_window], np.int64
        )
        return (
            automaton,
            widths,
            [item_ids - {None} for item_ids in items_by_window.values()],
        )

    def scan(
        self,
        texts: pa.Array,
        previous_item_ids: pa.ListArray,
        previous_spans: pa.ListArray,
    ) -> dict:
        """Scan a batch of texts and merge the matches with those from earlier benchmark chunks."""
        automaton, widths, items_by_window = self._index
        words = TextBuffer.of(texts, lower=True).words(NON_PUNCTUATION_TABLE)
        normalised, space_offsets = _normalise(words)
        matches = chain.from_iterable(
            automaton.iter(normalised) if items_by_window else ()
        )
        positions, window_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        ends = np.searchsorted(space_offsets, positions)
        starts = ends - widths[window_ids]
        text_ids = words.owners()
        in_same_text = text_ids[starts] == text_ids[ends - 1]
        starts = starts[in_same_text]
        ends = ends[in_same_text]
        window_ids = window_ids[in_same_text]

        item_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
        for text_id, window_id in set(
            zip(text_ids[starts].tolist(), window_ids.tolist())
        ):
            item_ids[text_id] |= items_by_window[window_id]
        hit_mask = (
            interval_coverage(starts, ends, len(text_ids)) > 0
        ) | _spans_to_word_mask(previous_spans, words)
        return {
            "n_words": words.counts,
            "n_hit": segment_counts(hit_mask, words.bounds),
            "item_ids": [sorted(ids) for ids in item_ids],
            "hit_spans": _word_mask_to_spans(hit_mask, words),
        }


def _word_mask_to_spans(hit_mask: np.ndarray, words: WordSpans) -> pa.ListArray:
    """Merge each text's consecutive hits into spans of character offsets into the original text."""
    indices = np.flatnonzero(hit_mask)
    text_ids = np.searchsorted(words.bounds, indices, "right") - 1
    # Adding the text id creates a gap between the last word of one text and the first word of the next.
    is_span_start = np.diff(indices + text_ids, prepend=-2) > 1
    is_span_end = np.roll(is_span_start, -1)
    byte_offsets = np.array(
        [words.starts[indices[is_span_start]], words.ends[indices[is_span_end]]]
    )
    spans = pa.StructArray.from_arrays(
        words.texts.characters(byte_offsets, text_ids[is_span_start]), ["start", "end"]
    )
    return to_list_array(np.searchsorted(indices[is_span_start], words.bounds), spans)


def _spans_to_word_mask(spans: pa.ListArray, words: WordSpans) -> np.ndarray:
    """Return a mask of the words that fall within one of their text's spans."""
    flat_spans = spans.flatten()
    if not len(flat_spans):
        return np.zeros(len(words.starts), bool)
    text_ids = words.owners()
    text_offsets = words.texts.bounds
    positions = text_offsets[text_ids] + words.texts.characters(words.starts, text_ids)
    base_offsets = text_offsets[offsets_to_segment_ids(spans.offsets.to_numpy())]
    word_bounds = (
        np.searchsorted(positions, base_offsets + bound.to_numpy())
        for bound in flat_spans.flatten()
    )
    return interval_coverage(*word_bounds, len(positions)) > 0
