"""Rule-based quality filtering: repetition counts, symbol counts and metrics from a public tokenizer.

Prose in a given language has a typical tokenizer fertility: characters per token, fraction of
byte-fallback tokens, and token entropy. Tables, encoded blobs, mis-encoded text and spam fall outside
that range.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.llm.arrays import (
    combine,
    segment_counts,
    interval_coverage,
    distinct,
    offsets_to_segment_ids,
    run_starts,
    segment_sums,
)
from tillhouse.llm.batches import with_arrow_columns
from tillhouse.llm.sentence_pieces import PieceModel
from tillhouse.llm.words import (
    NON_PUNCTUATION_TABLE,
    TextBuffer,
    WordSpans,
    build_byte_class_table,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")

# Inclusive Unicode code point ranges for the scripts that have their own thresholds.
SCRIPT_BLOCKS = {
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF)],
    "indic": [(0x0900, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
    "other": [(0x0530, 0x058F), (0x0700, 0x08FF), (0x0E80, 0x1CFF)],
}
MIN_SCRIPT_SHARE = 0.3


@dataclass(frozen=True)
class TokenThresholds:
    """Limits on a text's token metrics. The defaults below suit a 32,000-piece vocabulary."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


SCRIPT_THRESHOLDS = {
    "latin": TokenThresholds(1.0, 6.5, 0.25, 4.0),
    "greek": TokenThresholds(0.6, 4.0, 0.25, 3.0),
    "cyrillic": TokenThresholds(1.0, 5.0, 0.2, 4.0),
    "hebrew": TokenThresholds(0.6, 4.0, 0.25, 3.0),
    "arabic": TokenThresholds(0.6, 4.0, 0.25, 3.0),
    "indic": TokenThresholds(0.25, 4.0, 1.0, 2.0),
    "thai": TokenThresholds(0.6, 4.0, 0.3, 3.0),
    "cjk": TokenThresholds(0.45, 3.0, 0.7, 4.0),
    "hangul": TokenThresholds(0.35, 3.0, 0.6, 3.0),
    "other": TokenThresholds(0.25, 4.0, 1.0, 2.0),
}
LANGUAGE_THRESHOLDS = {
    ("en", "latin"): TokenThresholds(1.5, 6.5, 0.15, 4.75),
    ("de", "latin"): TokenThresholds(1.5, 5.5, 0.15, 4.75),
    ("es", "latin"): TokenThresholds(1.4, 5.5, 0.15, 4.75),
    ("fr", "latin"): TokenThresholds(1.4, 5.5, 0.15, 4.75),
}

_SLICE_BYTES = 4 << 20
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


def apply_quality_rules(
    documents: DataFrame,
    tokenizer: PieceModel,
    script_thresholds: Mapping[str, TokenThresholds] = SCRIPT_THRESHOLDS,
    language_thresholds: Mapping[
        tuple[str, str], TokenThresholds
    ] = LANGUAGE_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics computed over each full text, plus ``base_failed``, ``rejected_for`` and ``kept``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by 8-word windows that occur more than
    once. ``chars_per_token`` excludes ASCII whitespace and punctuation from the character count, and
    ``token_entropy`` is in bits.

    A text fails the base rules if it has fewer than 20 words or more than 30% of them are repeated.
    It is kept if it passes the base rules and its token metrics are within the inclusive thresholds
    for its ``lang`` and dominant script. Script-level thresholds apply when that pair has no entry or
    ``lang`` is null or missing.

    Null or empty text scores zero on every metric and fails. Rows are processed independently,
    including duplicates. Existing columns with the output names are overwritten, and all others are
    preserved.
    """
    is_byte = np.isin(np.arange(len(tokenizer.scores)), tokenizer.byte_ids)

    def compute_metrics(column: pa.Array) -> dict:
        texts = TextBuffer.of(column)
        base_counts = _compute_base_counts(texts.words())
        is_excluded = ~texts.flags(NON_PUNCTUATION_TABLE) | texts.continuations()
        char_counts = np.diff(texts.bounds) - segment_counts(is_excluded, texts.bounds)
        token_ids, offsets = tokenizer.encode(column)
        token_counts = np.diff(offsets)
        return base_counts | {
            "script": _detect_dominant_scripts(texts, base_counts["word_chars"]),
            "n_tokens": token_counts,
            "chars_per_token": char_counts / np.maximum(token_counts, 1),
            "byte_share": segment_counts(is_byte[token_ids], offsets)
            / np.maximum(token_counts, 1),
            "token_entropy": _compute_collision_entropies(
                token_ids, offsets, len(is_byte)
            ),
        }

    metrics_df = with_arrow_columns(
        documents, compute_metrics, _METRICS_SCHEMA, "text", slice_bytes=_SLICE_BYTES
    )
    language = col("lang") if "lang" in documents.columns else lit(None)
    thresholds = _lookup_thresholds(language, script_thresholds, language_thresholds)
    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            col("chars_per_token") < thresholds["min_chars_per_token"], "short_tokens"
        )
        .when(col("chars_per_token") > thresholds["max_chars_per_token"], "long_tokens")
        .when(col("byte_share") > thresholds["max_byte_share"], "byte_fallback")
        .when(col("token_entropy") < thresholds["min_entropy"], "low_entropy")
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "rejected_for": reason,
        "kept": reason.isNull(),
    }
    return metrics_df.withColumns(result_columns)


def _lookup_thresholds(
    language: Column,
    script_thresholds: Mapping[str, TokenThresholds],
    language_thresholds: Mapping[tuple[str, str], TokenThresholds],
) -> Column:
    """Return each row's thresholds as a struct, or null (which rejects nothing) if none are configured."""
    script = col("script")
    cases = [
        ((language == code) & (script == name), limits)
        for (code, name), limits in language_thresholds.items()
    ]
    cases += [(script == name, limits) for name, limits in script_thresholds.items()]
    struct_type = f"struct<{', '.join(f'{field.name}: double' for field in fields(TokenThresholds))}>"
    branches = [
        when(cond, struct(*map(lit, astuple(limits))).cast(struct_type))
        for cond, limits in cases
    ]
    return coalesce(*branches, lit(None).cast(struct_type))


def _compute_base_counts(words: WordSpans) -> dict[str, np.ndarray]:
    texts = words.texts
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - segment_counts(texts.continuations(), texts.bounds),
        "n_symbols": segment_counts(texts.flags(SYMBOLS), texts.bounds),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    texts = words.texts
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, texts.bounds)
    row_ids = offsets_to_segment_ids(offsets)
    unique_indices, _ = distinct(
        combine(texts.hash_spans(starts, ends), row_ids.astype(np.uint64))
    )
    return np.diff(offsets) - np.bincount(
        row_ids[unique_indices], minlength=len(offsets) - 1
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts, offsets = words.windows(REPEAT_WINDOW)
    _, ranks = distinct(
        combine(
            words.shingles(REPEAT_WINDOW)[starts],
            offsets_to_segment_ids(offsets).astype(np.uint64),
        )
    )
    repeated = starts[np.bincount(ranks)[ranks] > 1]
    return segment_counts(
        interval_coverage(repeated, repeated + REPEAT_WINDOW, len(words.starts)) > 0,
        words.bounds,
    )


def _compute_collision_entropies(
    token_ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each text's collision entropy: -log2 of the fraction of its token pairs that are equal.

    Unlike Shannon entropy, it is nearly independent of text length, so one threshold works for both
    short and long texts. A text with no equal pairs is treated as having one.
    """
    token_counts = np.diff(offsets)
    key_bases = np.arange(len(token_counts)) * vocab_size
    keys = np.repeat(
        key_bases.astype(np.min_scalar_type(len(token_counts) * vocab_size)),
        token_counts,
    )
    keys += token_ids.astype(keys.dtype)
    keys.sort()
    key_starts = np.flatnonzero(run_starts(keys))
    key_counts = np.diff(key_starts, append=len(keys))
    equal_pairs = segment_sums(
        key_counts * (key_counts - 1) // 2, np.searchsorted(key_starts, offsets)
    )
    return np.log2(
        np.maximum(token_counts * (token_counts - 1) // 2, 1)
        / np.maximum(equal_pairs, 1)
    )


def _detect_dominant_scripts(texts: TextBuffer, word_chars: np.ndarray) -> np.ndarray:
    """Return each text's most frequent listed script if its share exceeds ``MIN_SCRIPT_SHARE``, else Latin."""
    data = texts.data
    lead_positions = np.flatnonzero((data >= 0xCD) & (data < 0xF0))
    byte1, byte2, byte3 = (data[lead_positions + i].astype(np.int64) for i in range(3))
    prefix = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(byte1 < 0xE0, prefix, prefix << 6 | byte3 & 0x3F)
    offsets = np.searchsorted(lead_positions, texts.bounds)
    counts = [
        sum(
            segment_counts((code_points >= low) & (code_points <= high), offsets)
            for low, high in blocks
        )
        for blocks in SCRIPT_BLOCKS.values()
    ]
    return np.array(["latin", *SCRIPT_BLOCKS])[
        np.argmax([MIN_SCRIPT_SHARE * word_chars, *counts], axis=0)
    ]
