"""Tiled self-join that compares each window with all earlier windows that share its signature.

A window's *context* is the shingles of all runs through its center, zero-padded beyond the ends of the
text. The join key is its signature: the center shingle, regardless of which hash function selected it, so
contexts with the same signature are aligned. Contexts are compared in tiles of bounded size, and a hot
signature gets as many tiles as are needed to cover every pair. Pairs are never materialized as rows. Within
a tile, a pair is skipped only if an upper bound shows that it cannot remove any more words.

Contexts are replicated across tiles, quadratically for a hot signature. Those contexts are therefore pruned
first, by applying the same bound to the whole group, and tiles are shuffled in waves no larger than the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.execution import observe_metrics
from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tillhouse.llm.batches import map_slices
from tillhouse.llm.compact_windows import common_ancestors, count_distinct_per_run
from tillhouse.llm.passages import PassageMatchConfig, find_similar_spans
from tillhouse.llm.words import WordSpans, split_at_offsets
from tillhouse.llm.workspace import Workspace, materialize_result, workspace
from tillhouse.operators.joins import broadcast_if_small, join_lookup, union_all

CONTEXT_SCHEMA = (
    "signature bigint, position bigint, shingles binary, uncut binary, open boolean"
)

CONTEXTS_PER_TILE = 2048
TILES_PER_TASK = 8
MIN_WAVE_TILES = 128

# The first pass closes contexts. The second drops the candidates that only those contexts needed.
_PRUNING_PASSES = 2
_INT64_LIMITS = np.iinfo(np.int64)
_MEMBER_COLUMNS = ("doc_id", "text_hash", "position", "shingles", "uncut")


def build_contexts(
    windows: pa.ListArray,
    words: WordSpans,
    shingles: np.ndarray,
    is_removed: np.ndarray,
    is_duplicate: np.ndarray,
    rule: PassageMatchConfig,
) -> tuple[np.ndarray, dict]:
    """Return the text index and the ``CONTEXT_SCHEMA`` columns of each window's context.

    A context is ``open`` if it has words that are not yet removed. A tied window produces a context for each
    occurrence of its signature. A context is omitted if ``is_duplicate`` marks all its runs as exact
    duplicates, since earlier windows already represent them.
    """
    run_length = rule.run_shingles
    rows, centers = _find_centers(windows, words, shingles, run_length)
    positions = centers[:, None] + np.arange(1 - run_length, rule.min_words)
    remaining_words = np.where(positions < 0, 0, words.counts[rows, None] - positions)
    positions += words.bounds[rows, None]
    is_original = ~is_duplicate.take(positions[:, :run_length], mode="clip")
    selected = np.flatnonzero(
        (is_original & (remaining_words[:, :run_length] >= rule.min_words)).any(axis=1)
    )
    positions = positions[selected]
    remaining_words = remaining_words[selected]
    context = np.where(
        remaining_words >= rule.shingle_words, shingles.take(positions, mode="clip"), 0
    )
    uncut_mask = (remaining_words > 0) & ~is_removed.take(positions, mode="clip")
    return rows[selected], {
        "signature": context[:, run_length - 1].view(np.int64),
        "position": centers[selected] + 1 - run_length,
        "shingles": _matrix_to_binary(context[:, : 2 * run_length - 1]),
        "uncut": _matrix_to_binary(uncut_mask),
        "open": uncut_mask.any(axis=1),
    }


def _find_centers(
    windows: pa.ListArray, words: WordSpans, shingles: np.ndarray, run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of every occurrence of a window's center shingle within its runs.

    Consecutive repetitions of one word count as a single occurrence, aligned at both ends. A run that reaches
    neither end has only one distinct shingle, so it matches either exactly or not at all.
    """
    rows = offsets_to_segment_ids(windows.offsets.to_numpy())
    centers, ends, is_tied = (
        field.to_numpy(zero_copy_only=False) for field in windows.flatten().flatten()
    )
    starts = words.bounds[rows] + centers
    counts = np.clip(
        len(shingles) - starts, 0, np.where(is_tied, ends + run_length - 1 - centers, 1)
    )
    window_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    positions = concat_ranges(starts, counts)
    is_center = shingles[positions] == shingles[starts[window_ids]]
    repeats_previous = is_center & np.roll(is_center, 1) & ~run_starts(window_ids)
    is_center &= ~(repeats_previous & np.roll(repeats_previous, -1))
    positions = np.unique(positions[is_center])
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    return rows, positions - words.bounds[rows]


def join_contexts(
    contexts: DataFrame, rule: PassageMatchConfig, tile_size: int = CONTEXTS_PER_TILE
) -> DataFrame:
    """Find the duplicate spans that remove additional words.

    Returns ``doc_id``, ``text_hash``, and the word offsets ``start`` and ``end``.
    """

    def find_duplicate_spans(batch: pa.RecordBatch) -> dict:
        members = batch["text"].flatten()
        rows, starts, ends = (
            np.array(list(_TileIndex(batch["text"], rule).repeats()), np.int64)
            .reshape(-1, 3)
            .T
        )
        positions = members.field("position").to_numpy()[rows]
        key_columns = {
            name: members.field(name).take(rows) for name in ("doc_id", "text_hash")
        }
        return key_columns | {"start": positions + starts, "end": positions + ends}

    schema = "doc_id bigint, text_hash bigint, start bigint, end bigint"
    contexts = contexts.select("signature", *_MEMBER_COLUMNS, "open")
    with workspace(contexts.sparkSession) as work:
        grids, counts = _plan_grids(contexts, tile_size, work)
        members_per_wave = max(counts["contexts"] * 2 // 3, MIN_WAVE_TILES * tile_size)
        single_row_dfs, num_members = [], 0
        for _ in range(_PRUNING_PASSES):
            if not counts["crowded"]:
                break
            salted_df = _assign_grid_cells(contexts, grids)
            single_row_dfs.append(salted_df.filter("height = 1"))
            num_members += counts["flat"]
            contexts = work.save(
                _prune_contexts(salted_df.filter("height > 1"), rule, tile_size)
            )
            grids, counts = _plan_grids(contexts, tile_size, work)
        salted_df = union_all([*single_row_dfs, _assign_grid_cells(contexts, grids)])
        num_members += counts["flat"] + counts["crowded"]
        num_waves = num_members // members_per_wave + 1
        parallelism = contexts.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            num_members // (num_waves * TILES_PER_TASK * tile_size),
            min(num_members // tile_size + 1, parallelism),
        )
        wave_dfs = (
            _build_tiles(salted_df, wave, num_waves, num_partitions)
            for wave in range(num_waves)
        )
        return union_all(
            materialize_result(
                map_slices(tiles, find_duplicate_spans, schema, tile_size)
            )
            for tiles in wave_dfs
        )


def _plan_grids(
    contexts: DataFrame, tile_size: int, work: Workspace
) -> tuple[DataFrame, dict[str, int]]:
    """Return the grid dimensions of the signatures that need more than one tile, along with size metrics.

    The metrics count all ``contexts``, and the tile members in single-row (``flat``) and multi-row (``crowded``) grids.
    """
    counts = contexts.groupBy("signature").agg(
        count_if("open").alias("askers"), count("*").alias("holders")
    )
    member_count_expr = "holders * height + askers * (width - 1)"
    grids, observation = observe_metrics(
        counts.selectExpr(
            "*",
            f"ceil(askers / {tile_size}) AS height",
            f"ceil(holders / {tile_size}) AS width",
        ),
        contexts="coalesce(sum(holders), 0)",
        flat=f"coalesce(sum(IF(height = 1, {member_count_expr}, 0)), 0)",
        crowded=f"coalesce(sum(IF(height > 1, {member_count_expr}, 0)), 0)",
    )
    saved_grids = work.save(
        grids.filter("width > 1").select("signature", "height", "width")
    )
    return broadcast_if_small(saved_grids), observation.get


def _assign_grid_cells(contexts: DataFrame, grids: DataFrame) -> DataFrame:
    """Add each context's grid dimensions and salt it into grid row ``y`` and column ``x``."""
    joined_df = join_lookup(contexts, grids, "signature").fillna(1, ["height", "width"])
    salt = xxhash64("doc_id", "position")
    return joined_df.filter("height > 0").withColumns(
        {"y": pmod(salt, "height"), "x": pmod(salt, "width")}
    )


def _prune_contexts(
    salted_df: DataFrame, rule: PassageMatchConfig, tile_size: int
) -> DataFrame:
    """Drop the contexts that cannot be part of a match, in linear time.

    A context stays open if all earlier candidates combined could remove more of its words. It is retained if
    it is open, or if the later open contexts combined share enough shingles with one of its runs.
    """

    def prune_batch(batch: pa.RecordBatch) -> dict:
        index = _TileIndex(batch["text"], rule)
        members = batch["text"].flatten()
        shingles, *doc_id_bounds = (
            field.to_numpy() for field in batch["shared"].flatten().flatten()
        )
        tokens = index.tokens_of(
            shingles.view(np.uint64),
            offsets_to_segment_ids(batch["shared"].offsets.to_numpy()),
        )
        min_candidate_ids = np.full(len(index.keys), _INT64_LIMITS.max)
        max_query_ids = np.full(len(index.keys), _INT64_LIMITS.min)
        min_candidate_ids[tokens], max_query_ids[tokens] = doc_id_bounds
        is_open = index.asks & index.wanted(min_candidate_ids).any(axis=1)
        selected = np.flatnonzero(
            is_open
            | index.possible(max_query_ids[index.tokens] > index.ids[:, None]).any(
                axis=1
            )
        )
        signatures = batch["signature"].take(
            offsets_to_segment_ids(batch["text"].offsets.to_numpy())[selected]
        )
        columns = {name: members.field(name).take(selected) for name in _MEMBER_COLUMNS}
        return columns | {"signature": signatures, "open": is_open[selected]}

    member = struct(
        *_MEMBER_COLUMNS, col("open").alias("asks"), lit(True).alias("holds")
    )
    partitioned_df = salted_df.select(
        "signature", "x", member.alias("member")
    ).repartition("signature", "x")
    blocks = partitioned_df.groupBy("signature", "x").agg(
        collect_list("member").alias("text")
    )
    joined_df = blocks.join(
        _find_shared_shingles(blocks, rule, tile_size).hint("merge"), ["signature", "x"]
    )
    return map_slices(
        joined_df,
        prune_batch,
        f"doc_id bigint, text_hash bigint, {CONTEXT_SCHEMA}",
        tile_size,
    )


def _find_shared_shingles(
    blocks: DataFrame, rule: PassageMatchConfig, tile_size: int
) -> DataFrame:
    """Collect each grid column's shingles whose ``first`` candidate in the grid precedes their ``last`` query."""

    def compute_doc_id_bounds(batch: pa.RecordBatch) -> dict:
        index = _TileIndex(batch["text"], rule)
        block_ids = offsets_to_segment_ids(batch["text"].offsets.to_numpy())[
            index.postings[index.bounds[:-1]]
        ]
        shingles = np.empty(len(index.keys), np.uint64)
        shingles[index.tokens] = index.shingles
        key_columns = {name: batch[name].take(block_ids) for name in ("signature", "x")}
        return key_columns | {
            "shingle": shingles.view(np.int64),
            "first": index.first_holders(),
            "last": index.last_askers(),
        }

    block_bounds_df = map_slices(
        blocks,
        compute_doc_id_bounds,
        "signature bigint, x bigint, shingle bigint, first bigint, last bigint",
        tile_size,
    )
    window_spec = Window.partitionBy("shingle", "signature")
    grid_bounds_df = block_bounds_df.withColumns(
        {
            "first": F.min("first").over(window_spec),
            "last": F.max("last").over(window_spec),
        }
    )
    grouped = grid_bounds_df.filter("first < last").groupBy("signature", "x")
    return grouped.agg(collect_list(struct("shingle", "first", "last")).alias("shared"))


def _build_tiles(
    salted_df: DataFrame, wave: int, num_waves: int, num_partitions: int
) -> DataFrame:
    """Return one row per tile in the given wave.

    A context is a candidate (``holds``) in one column of its grid and, if open, a query (``asks``) in one row.
    """
    tile_expr = """explode(array_union(
        transform(sequence(0, height - 1), i -> i * width + x),
        IF(open, sequence(y * width, y * width + width - 1), array())))"""
    member_expr = """struct(doc_id, text_hash, position, shingles, uncut,
        open AND tile div width = y AS asks, tile % width = x AS holds)"""
    wave_df = salted_df.withColumn("tile", expr(tile_expr)).filter(
        f"pmod(xxhash64(signature, tile), {num_waves}) = {wave}"
    )
    members_df = wave_df.selectExpr("signature", "tile", f"{member_expr} AS member")
    has_pair = expr(
        "min(IF(member.holds, member.doc_id, NULL)) < max(IF(member.asks, member.doc_id, NULL))"
    )
    grouped = members_df.repartition(num_partitions, "signature", "tile").groupBy(
        "signature", "tile"
    )
    tiles = grouped.agg(
        collect_list("member").alias("text"), has_pair.alias("has_pair")
    )
    return tiles.filter("has_pair").select("text")


class _TileIndex:
    """The contexts of a batch of tiles, one per row, with an inverted index from each tile's shingles to rows."""

    def __init__(self, tiles: pa.ListArray, rule: PassageMatchConfig):
        members = tiles.flatten()
        run_length = rule.run_shingles
        self.rule = rule
        self.ids = members.field("doc_id").to_numpy()
        self.asks, self.holds = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("asks", "holds")
        )
        self.shingles = _binary_to_matrix(members.field("shingles"), np.uint64)
        self.uncut = _binary_to_matrix(members.field("uncut"), bool)
        num_rows, width = self.shingles.shape

        keys = combine(
            self.shingles,
            offsets_to_segment_ids(tiles.offsets.to_numpy()).astype(np.uint64)[:, None],
        ).ravel()
        order = np.argsort(keys)
        is_new_key = run_starts(keys[order])
        self.keys = keys[order[is_new_key]]
        self.postings = order // width
        self.bounds = np.append(np.flatnonzero(is_new_key), len(keys))
        self.tokens = np.empty((num_rows, width), np.int64)
        self.tokens.ravel()[order] = np.cumsum(is_new_key) - 1
        self.columns = np.full(len(self.bounds), width)

        self.runs = width * np.arange(num_rows)[:, None] + np.arange(run_length)
        self.is_run = (self.shingles[:, :run_length] != 0) & (
            self.shingles[:, run_length - 1 :] != 0
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return count_distinct_per_run(self.tokens.ravel(), self.rule.run_shingles)[
            self.runs
        ].astype(np.float32)

    @cached_property
    def centers(self) -> np.ndarray:
        runs = self.runs
        run_length = self.rule.run_shingles
        hashes_per_seed = (
            combine(self.shingles.ravel(), np.uint64(seed))
            for seed in range(self.rule.hashes)
        )
        return np.stack(
            [
                common_ancestors(hashes, run_length)[runs] - runs[:, :1]
                for hashes in hashes_per_seed
            ],
            axis=1,
        )

    def tokens_of(self, shingles: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, combine(shingles, tile_ids.astype(np.uint64)))

    def first_holders(self) -> np.ndarray:
        return np.minimum.reduceat(
            np.where(self.holds, self.ids, _INT64_LIMITS.max)[self.postings],
            self.bounds[:-1],
        )

    def last_askers(self) -> np.ndarray:
        return np.maximum.reduceat(
            np.where(self.asks, self.ids, _INT64_LIMITS.min)[self.postings],
            self.bounds[:-1],
        )

    def possible(self, is_shared: np.ndarray) -> np.ndarray:
        """Flag the runs that would meet the similarity threshold against a run of only their shared shingles."""
        overlap = count_distinct_per_run(
            self.tokens.ravel(), self.rule.run_shingles, is_shared.ravel()
        )[self.runs]
        return self.is_run & (100 * overlap >= self.rule.min_percent * self.sizes)

    def wanted(self, min_candidate_ids: np.ndarray) -> np.ndarray:
        """Flag the remaining words that all earlier candidates combined could remove.

        ``min_candidate_ids`` is the lowest candidate document id for each token.
        """
        is_shared = min_candidate_ids[self.tokens] < self.ids[:, None]
        starts, ends = self._reach(is_shared, self.possible(is_shared))
        positions = np.arange(self.uncut.shape[1])
        return self.uncut & (starts[:, None] <= positions) & (positions < ends[:, None])

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield the row and the start and end word offsets of each duplicate span.

        A row is searched only if all earlier candidates combined could remove more of its words. This rules
        out frequent lines, and the edges of frequent passages, without pairwise comparisons.
        """
        is_removable = self.wanted(self.first_holders())
        for row in np.flatnonzero(self.asks & is_removable.any(axis=1)):
            for start, end in self._search(
                row, self._holders(row, is_removable[row]), is_removable[row]
            ):
                yield row, start, end

    def _holders(self, row: int, is_removable: np.ndarray) -> np.ndarray:
        """Return the earlier candidate rows that could remove a word from this row.

        Duplicate spans start and end with shared shingles, so a candidate must share a shingle at least as far
        from the center as any word it removes.
        """
        is_outer = np.zeros(self.tokens.shape[1], bool)
        positions = np.flatnonzero(is_removable)
        is_left = positions < self.rule.run_shingles
        is_outer[: positions[is_left].max(initial=-1) + 1] = True
        is_outer[
            max(
                positions[~is_left].min(initial=len(is_removable))
                - self.rule.shingle_words
                + 1,
                0,
            ) :
        ] = True
        tokens = np.unique(self.tokens[row, is_outer & (self.shingles[row] != 0)])
        has_overlap = np.zeros(len(self.ids), bool)
        has_overlap[
            self.postings[
                concat_ranges(
                    self.bounds[tokens], self.bounds[tokens + 1] - self.bounds[tokens]
                )
            ]
        ] = True
        return np.flatnonzero(has_overlap & self.holds & (self.ids < self.ids[row]))

    def _search(
        self, row: int, candidates: np.ndarray, is_removable: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Greedily verify the candidate with the highest potential gain until none can remove another word."""
        rule = self.rule
        query_shingles = self.shingles[row]
        is_shared = self._held_by(row, candidates)
        sizes = self.sizes[candidates]
        max_overlap = np.minimum(
            is_shared.astype(np.float32) @ self._counted(row), sizes
        )
        may_match = (100 + rule.min_percent) * max_overlap >= rule.min_percent * (
            sizes + self.sizes[row]
        )
        may_match &= self.is_run[candidates] & self.is_run[row]
        selected = np.flatnonzero(may_match.any(axis=1))
        if not len(selected):
            return
        candidate_shingles = self.shingles[candidates[selected]]
        is_shared = is_shared[selected]
        may_match = may_match[selected]
        may_match &= (candidate_shingles == query_shingles)[:, self.centers[row]].sum(
            axis=1
        ) >= rule.min_hashes
        starts, ends = self._reach(is_shared, may_match)
        while True:
            prefix_sums = lengths_to_offsets(is_removable)
            gains = prefix_sums[ends] - prefix_sums[starts]
            best = gains.argmax()
            if not gains[best]:
                return
            ends[best] = starts[best]
            runs = np.flatnonzero(may_match[best])
            region = slice(runs[0], runs[-1] + rule.run_shingles)
            for first, last in find_similar_spans(
                query_shingles[region], candidate_shingles[best, region], rule
            ):
                start = runs[0] + first
                end = runs[0] + last + rule.shingle_words
                is_removable[start:end] = False
                yield start, end

    def _held_by(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Flag which of the row's shingles appear anywhere in each candidate's context."""
        query_tokens = self.tokens[row]
        self.columns[query_tokens] = np.arange(len(query_tokens))
        is_shared = np.zeros((len(candidates), len(query_tokens) + 1), bool)
        is_shared[
            np.arange(len(candidates))[:, None], self.columns[self.tokens[candidates]]
        ] = True
        is_shared = is_shared.take(self.columns[query_tokens], axis=1)
        self.columns[query_tokens] = len(query_tokens)
        return is_shared

    def _counted(self, row: int) -> np.ndarray:
        """Return the row's shingle-by-run matrix, with 1 at each shingle's first occurrence in a run."""
        tokens = self.tokens[row]
        run_length = self.rule.run_shingles
        order = np.argsort(tokens, kind="stable")
        previous = np.full(len(tokens), -1)
        previous[order[1:]] = np.where(
            tokens[order[1:]] == tokens[order[:-1]], order[:-1], -1
        )
        positions = np.arange(len(tokens))[:, None]
        runs = np.arange(run_length)
        return (
            (np.maximum(previous[:, None], positions - run_length) < runs)
            & (runs <= positions)
        ).astype(np.float32)

    def _reach(
        self, is_shared: np.ndarray, run_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range that would be removed if all flagged runs and shingles matched."""
        run_length = self.rule.run_shingles
        positions = np.arange(is_shared.shape[1])
        first, last = _first_and_last_true(run_mask)
        first, last = _first_and_last_true(
            is_shared
            & (first[:, None] <= positions)
            & (positions < last[:, None] + run_length)
        )
        return first, np.where(
            last - first + 1 >= run_length, last + self.rule.shingle_words, first
        )


def _first_and_last_true(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last true value in each row, or 0 and -1 if there is none."""
    return mask.argmax(axis=1), np.where(
        mask.any(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1), -1
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return split_at_offsets(
        matrix.tobytes(), matrix.shape[1] * matrix.itemsize * np.arange(len(matrix) + 1)
    )


def _binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
