"""SentencePiece encoding (unigram Viterbi search) and decoding.

Text is segmented into the pieces with the highest total log score. A character with no piece of its
own can fall back to one piece per byte, so any text can be encoded and decoded losslessly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    segment_counts,
    concat_ranges,
    run_starts,
)
from tillhouse.llm.batches import to_list_array, with_arrow_columns
from tillhouse.llm.double_array import DoubleArrayTrie
from tillhouse.llm.vocabularies import read_vocabulary
from tillhouse.llm.words import concat_texts, split_at_offsets

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
FALLBACK_PENALTY = 10.0
SLICE_BYTES = 4 << 20

# Scores are stored in fixed point so that totals do not depend on summation order.
SCORE_UNIT = 2.0**-20

_LATTICE_BYTES = 1 << 15
_UNREACHABLE = -(1 << 61)
_SPACE = ord(" ")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces`` maps ids to decoded bytes; its last entry is for unknown ids."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    fallback_score: int
    adds_space: bool
    pieces_span_words: bool

    @classmethod
    def load(cls, path: str | os.PathLike) -> PieceModel:
        """Load a SentencePiece model with byte fallback. Its Unicode normalisation is not applied.

        Unigram scores are used unchanged. A BPE model stores merge ranks instead, which are converted
        to log probabilities using Zipf's law. Its token ids are preserved, but Viterbi search may
        segment a word differently than BPE merging would.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(path)
        )
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if np.all(scores == np.round(scores)):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(weights / weights.sum())
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces to fall back to")
        pieces = {
            piece_id: (processor.id_to_piece(piece_id), score)
            for piece_id, score in zip(normal_ids, scores)
        }
        control_ids = [piece_id for piece_id in ids if processor.is_control(piece_id)]
        return cls.of(
            pieces, byte_ids, control_ids, adds_space=processor.normalize("a") != "a"
        )

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
        adds_space: bool = True,
    ) -> PieceModel:
        """Build a model from ``{id: (piece, log score)}``. ``adds_space`` prepends a space marker to each text."""
        piece_bytes = {
            piece_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece_id, (piece, _) in pieces.items()
        }
        surface_by_id = piece_bytes | {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        surface_by_id |= dict.fromkeys(control_ids, b"")
        scores = np.zeros(max(surface_by_id) + 1, np.int64)
        scores[list(pieces)] = [
            round(score / SCORE_UNIT) for _, score in pieces.values()
        ]
        surfaces = [
            surface_by_id.get(piece_id, UNKNOWN_SURFACE)
            for piece_id in range(len(scores) + 1)
        ]
        return cls(
            trie=DoubleArrayTrie.build(
                {piece: piece_id for piece_id, piece in piece_bytes.items()}
            ),
            scores=scores,
            surfaces=pa.array(surfaces, pa.large_binary()),
            byte_ids=np.array(byte_ids, np.int32),
            fallback_score=int(scores.min() - FALLBACK_PENALTY / SCORE_UNIT),
            adds_space=adds_space,
            pieces_span_words=any(
                re.search(rb"[^ ] ", piece) for piece in piece_bytes.values()
            ),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct word is encoded only once."""
        is_nonempty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        raw, text_offsets = concat_texts(
            texts.filter(is_nonempty), prefix=b" " * self.adds_space
        )
        is_boundary = np.zeros(len(raw) + 1, bool)
        if not self.pieces_span_words:
            is_space = np.frombuffer(raw, np.uint8) == _SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(raw, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets[
            lengths_to_offsets(is_nonempty)
        ].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        surface_ids = np.where(
            (ids >= 0) & (ids < len(self.scores)), ids, len(self.scores)
        )
        joined = pc.binary_join(
            to_list_array(offsets, self.surfaces.take(surface_ids)),
            pa.scalar(b"", pa.large_binary()),
        )
        prefix = b" " * self.adds_space
        return [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        raw, offsets = concat_texts(words)
        data = np.frombuffer(raw, np.uint8)
        id_at_byte = np.empty(len(data), np.int32)
        chunk_starts = np.searchsorted(offsets, np.arange(0, len(data), _LATTICE_BYTES))
        chunk_offsets = np.unique(np.append(chunk_starts, len(words)))
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            chunk = slice(offsets[start], offsets[end])
            id_at_byte[chunk] = self._best_path(
                data[chunk], offsets[start : end + 1] - offsets[start]
            )
        positions = np.flatnonzero(id_at_byte >= 0)
        return to_list_array(np.searchsorted(positions, offsets), id_at_byte[positions])

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return starts, ends and ids of all candidate pieces within words. Id -1 marks a byte-fallback character."""
        matches = list(
            self.trie.matches(data, limits=np.repeat(offsets[1:], np.diff(offsets)))
        )
        starts = np.concatenate([starts for _, starts, _ in matches])
        ends = np.concatenate([starts + length for length, starts, _ in matches])
        is_char_start = data.view(np.int8) >= -64
        is_char_start[offsets[:-1]] = True
        char_starts = np.flatnonzero(is_char_start)
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts[1:], len(data))
        char_ends[starts[ends == char_ends[starts]]] = 0
        fallback_starts = np.flatnonzero(char_ends)
        ids = np.concatenate(
            [
                *(ids for _, _, ids in matches),
                np.full(len(fallback_starts), -1, np.int32),
            ]
        )
        return (
            np.append(starts, fallback_starts),
            np.append(ends, char_ends[fallback_starts]),
            ids,
        )

    def _best_path(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the id of the Viterbi path's piece that starts there, or -1 if none does.

        The search is vectorised across words: step *n* relaxes the pieces that start *n* bytes into
        their section of a word. Ties go to the path with the longer last piece.
        """
        starts, ends, ids = self._lattice(data, offsets)
        section_starts = _find_section_starts(starts, ends, len(data))
        depths = starts - section_starts[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        piece_scores = np.append(self.scores, self.fallback_score)[ids]
        best_scores = np.full(len(data) + 1, _UNREACHABLE)
        backpointers = np.zeros(len(data) + 1, np.int64)
        step_offsets = np.unique(lengths_to_offsets(np.bincount(depths)))
        for lo, hi in zip(step_offsets, step_offsets[1:]):
            path_scores = piece_scores[lo:hi] + (
                best_scores[starts[lo:hi]] if lo else 0
            )
            improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
            best_scores[ends[lo + improved]], backpointers[ends[lo + improved]] = (
                path_scores[improved],
                lo + improved,
            )

        path = []
        positions = np.append(np.flatnonzero(run_starts(section_starts))[1:], len(data))
        while len(positions):
            path.append(backpointers[positions])
            positions = starts[path[-1][path[-1] >= step_offsets[1]]]
        path = np.concatenate(path)
        id_at_byte = np.full(len(data), -1, np.int32)
        id_at_byte[starts[path]] = ids[path]
        fallback_edges = path[ids[path] < 0]
        fallback_positions = concat_ranges(
            starts[fallback_edges], ends[fallback_edges] - starts[fallback_edges]
        )
        id_at_byte[fallback_positions] = self.byte_ids[data[fallback_positions]]
        return id_at_byte


def _find_section_starts(
    starts: np.ndarray, ends: np.ndarray, num_bytes: int
) -> np.ndarray:
    """Return the nearest position at or before each byte that no piece spans. Every path passes through these."""
    max_ends = np.zeros(num_bytes + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    positions = np.arange(num_bytes)
    return np.maximum.accumulate(
        np.where(np.maximum.accumulate(max_ends[:-1]) <= positions, positions, 0)
    )


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode each full text, adding ``token_ids`` and ``n_byte_tokens`` (the number of byte-fallback tokens).

    If ``verify`` is set, the ids are decoded in the same pass and ``round_trip`` indicates whether the
    result matches the input.

    Spaces are encoded as space markers; a literal marker in the text uses byte fallback so that it
    round-trips. Null or empty text produces no tokens. Rows are encoded independently, including
    duplicates. Existing columns with the output names are overwritten, and all others are preserved.
    """
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = model.encode(texts)
        columns = {
            "token_ids": to_list_array(offsets, ids),
            "n_byte_tokens": segment_counts(is_byte[ids], offsets),
        }
        if verify:
            columns["round_trip"] = pc.equal(
                pa.array(model.decode(ids, offsets)), texts.fill_null("")
            )
        return columns

    schema = "token_ids array<int>, n_byte_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_arrow_columns(
        documents, encode_batch, schema, "text", slice_bytes=SLICE_BYTES
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    A null list decodes to an empty string. Control ids are skipped, null and unknown ids decode to " ⁇ ",
    and invalid UTF-8 bytes decode to the replacement character.
    """

    def decode_batch(token_ids: pa.Array) -> dict:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return {
            "decoded": model.decode(
                token_ids.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return with_arrow_columns(df, decode_batch, "decoded string", "token_ids")
