"""Remove passages that are exact or near duplicates of a passage in a document with a smaller id.

A *run* is a word sequence of the minimum passage length, represented as the set of its word shingles.

1. Compute compact windows, which give every run a MinHash under each of several hash functions.
2. Join each window to the earliest window in the corpus with the same signature. That window is found by
   an aggregation and resolves most duplicates, even if a third of all documents share the passage.
3. Use an interval join to find the runs where enough hash functions agree on the source and alignment.
4. Verify those candidate runs against source excerpts using exact Jaccard similarity.
5. When earlier fragments of a passage share its signatures, step 2 matches the wrong sources. Compare
   these ambiguous runs directly with each other, whether or not they are already marked for removal.
6. Verify windows that still have retained words against all other earlier windows with the same signature.

Every word of an exactly duplicated run is therefore removed. A near duplicate with similarity s is detected
if enough of its MinHashes match any earlier run, each with probability s. With the defaults, recall at 0.8 is
97% for a single run and close to 100% for longer passages. Words and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    desc,
    lead,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    interval_coverage,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from tillhouse.llm.batches import map_slices, unique_column_name
from tillhouse.llm.compact_windows import compact_windows
from tillhouse.llm.context_join import CONTEXT_SCHEMA, build_contexts, join_contexts
from tillhouse.llm.passages import PassageMatchConfig, find_similar_spans
from tillhouse.llm.words import TextBuffer, WordSpans, split_at_offsets
from tillhouse.llm.workspace import materialize_result, workspace
from tillhouse.operators.joins import join_lookup, union_all

_EXCERPT_SHINGLES = 64
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``n_removed_chars``.

    A passage is kept in the document with the smallest id. Words are split on ASCII whitespace and
    compared after lowercasing A-Z. Spans are half-open code point ranges in the original text and
    include the whitespace after their last word. Duplicates within a single document are kept.

    Ids must be integers. All rows are returned. Null, empty and short texts are unchanged, as are rows
    with a null id. Rows that share an id are treated as one document and are not deduplicated against
    each other. Other columns pass through, and existing columns with the output names are replaced.
    """
    key_col = unique_column_name(documents, "row_key")
    grouped_spans = find_repeated_passages(documents, rule).groupBy(
        struct("doc_id", "text_hash").alias(key_col)
    )
    spans = grouped_spans.agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_spans")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    with_spans = join_lookup(
        documents.drop("removed_spans").withColumn(key_col, join_key), spans, key_col
    ).drop(key_col)
    remaining_text_expr = """concat(
        left(text, removed_spans[0].start),
        array_join(transform(removed_spans, (span, i) -> substr(
            text, span.end + 1, coalesce(get(removed_spans, i + 1).start, length(text)) - span.end)), ''))"""
    column_exprs = {
        "text": f"IF(removed_spans IS NULL, text, {remaining_text_expr})",
        "removed_spans": f"coalesce(removed_spans, CAST(array() AS {_SPANS_TYPE}))",
        "n_removed_chars": "coalesce(aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start), 0)",
    }
    return with_spans.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def find_repeated_passages(
    documents: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return disjoint spans to remove as ``doc_id``, ``text_hash`` (xxhash64 of the text), ``start``, ``end``."""
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    with workspace(documents.sparkSession) as scratch:
        with workspace(documents.sparkSession) as index_scratch:
            matches = scratch.save(
                _match_windows(
                    index_scratch.save(
                        _find_shared_windows(
                            index_scratch.save(_compute_windows(texts, rule))
                        )
                    )
                )
            )
        later_matches = matches.filter("doc_id > source")
        candidates = scratch.save(
            _find_covered_intervals(
                later_matches, ["doc_id", "source", "shift"], rule.min_hashes
            )
        )
        # Duplicates are only guaranteed to match a run if enough of its windows are first occurrences.
        ambiguous_windows = matches.filter("doc_id > source OR shift <> 0 OR tied")
        ambiguous_intervals = _find_covered_intervals(
            ambiguous_windows, ["doc_id"], rule.hashes - rule.min_hashes + 1
        )
        competing_windows = matches.filter("is_rival").select(
            "doc_id", "center", "end", "tied"
        )
        required_parts = _find_required_excerpts(candidates, rule)
        sources = required_parts.groupBy(col("source").alias("doc_id")).agg(
            collect_set("part").alias("parts")
        )
        # Fetch sources and duplicates in one query so that they reuse a single shuffle of the texts.
        # Plain joins preserve the partitioning of the verification inputs, which avoids reshuffling the excerpts.
        excerpts = _extract_excerpts(texts.join(sources, "doc_id"), rule)
        verification_inputs = _build_verification_inputs(
            candidates,
            join_lookup(required_parts, excerpts, ["source", "part"], "inner"),
            ambiguous_intervals,
            competing_windows,
        )
        results = scratch.save(
            _verify_candidates(texts.join(verification_inputs, "doc_id"), rule)
        )

        ambiguous_runs = results.filter("run_hash IS NOT NULL")
        first_occurrences = ambiguous_runs.groupBy("run_hash").agg(
            F.min("doc_id").alias("source")
        )
        duplicate_runs = (
            join_lookup(ambiguous_runs, first_occurrences, "run_hash")
            .filter("doc_id > source")
            .drop("source")
        )
        context_matches = join_contexts(results.filter("signature IS NOT NULL"), rule)
        passages = _find_covered_intervals(
            context_matches, ["doc_id", "text_hash"], 1
        ).groupBy("doc_id", "text_hash")
        passages = scratch.save(
            passages.agg(collect_list(struct("start", "end")).alias("passages"))
        )
        verified = results.filter("run_hash IS NULL AND signature IS NULL")
        spans = union_all(
            [verified, duplicate_runs, scratch.save(_locate_passages(texts, passages))]
        )
        return materialize_result(
            _find_covered_intervals(spans, ["doc_id", "text_hash"], 1)
        )


def _compute_shingles(
    texts: pa.Array, rule: PassageMatchConfig
) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Return the word spans, the hash of the shingle starting at each word, and the shingle count per text."""
    words = TextBuffer.of(texts, lower=True).words()
    return (
        words,
        words.shingles(rule.shingle_words),
        np.maximum(words.counts - rule.shingle_words + 1, 0),
    )


def _compute_windows(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> dict:
        words, shingles, shingle_counts = _compute_shingles(batch["text"], rule)
        windows = compact_windows(
            shingles, words.bounds[:-1], shingle_counts, rule.run_shingles, rule.hashes
        )
        return windows | {"doc_id": batch["doc_id"].take(windows["row"])}

    return map_slices(
        texts,
        process_batch,
        "doc_id bigint, signature bigint, center int, start int, end int, tied boolean",
    )


def _find_shared_windows(windows: DataFrame) -> DataFrame:
    """Return windows whose signature occurs in multiple documents, with the smallest id as ``source``."""
    doc_id_ranges = windows.groupBy("signature").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
    )
    return join_lookup(
        windows,
        doc_id_ranges.filter("source < last").drop("last"),
        "signature",
        "inner",
    )


def _match_windows(shared_windows: DataFrame) -> DataFrame:
    """Add ``shift``, the offset to the signature's earliest window, and propagate ``tied`` per signature.

    ``is_rival`` flags competing windows, which may have a source or duplicate that the earliest match misses.
    """
    source_center = when(col("doc_id") == col("source"), col("center"))
    second_doc_id = F.min(when(col("doc_id") > col("source"), col("doc_id")))
    is_contested = (second_doc_id < F.max("doc_id")) | (
        F.min(source_center) < F.max(source_center)
    )
    signature_stats = shared_windows.groupBy("signature").agg(
        F.min(source_center).alias("origin"),
        bool_or("tied").alias("tied"),
        is_contested.alias("contested"),
    )
    matched = join_lookup(
        shared_windows.drop("tied"), signature_stats, "signature", "inner"
    )
    is_competing_expr = (
        "tied OR contested AND (doc_id > source OR center <> origin) AS is_rival"
    )
    shift_expr = "origin - center AS shift"
    return matched.selectExpr(
        "doc_id",
        "source",
        shift_expr,
        "center",
        "start",
        "end",
        "tied",
        is_competing_expr,
    )


def _find_covered_intervals(
    intervals: DataFrame, keys: Sequence[str], min_coverage: int
) -> DataFrame:
    """Return the maximal ``start`` to ``end`` ranges covered by at least ``min_coverage`` intervals of a group.

    This interval join uses a sweep line over the sorted endpoints, so it never generates pairs. Each
    group is limited to a single document.
    """
    endpoints_expr = (
        "inline(array(struct(start AS at, 1 AS step), struct(end AS at, -1 AS step)))"
    )
    window_spec = Window.partitionBy(*keys).orderBy("at", desc("step"))
    coverage = F.sum("step").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    endpoints = intervals.selectExpr(*keys, endpoints_expr).withColumn(
        "level", coverage
    )
    crossings = endpoints.filter(
        f"level = IF(step = 1, {min_coverage}, {min_coverage - 1})"
    )
    paired = crossings.withColumn("end", lead("at").over(window_spec))
    return paired.filter("step = 1 AND at < end").select(
        *keys, col("at").alias("start"), "end"
    )


def _find_required_excerpts(
    candidates: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """List the fixed-size source parts that each document needs, to avoid shuffling whole sources to it."""
    first_part = f"greatest(start + shift, 0) div {_EXCERPT_SHINGLES}"
    last_part = (
        f"greatest(end + shift + {rule.run_shingles - 2}, 0) div {_EXCERPT_SHINGLES}"
    )
    return candidates.selectExpr(
        "doc_id", "source", f"explode(sequence({first_part}, {last_part})) AS part"
    ).distinct()


def _extract_excerpts(sources: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> dict:
        words, shingles, shingle_counts = _compute_shingles(batch["text"], rule)
        row_indices = offsets_to_segment_ids(batch["parts"].offsets.to_numpy())
        parts = batch["parts"].flatten().to_numpy()
        lengths = np.clip(
            shingle_counts[row_indices] - parts * _EXCERPT_SHINGLES,
            0,
            _EXCERPT_SHINGLES,
        )
        excerpt_shingles = shingles[
            concat_ranges(
                words.bounds[row_indices] + parts * _EXCERPT_SHINGLES, lengths
            )
        ]
        serialized = split_at_offsets(
            excerpt_shingles.tobytes(), 8 * lengths_to_offsets(lengths)
        )
        source = batch["doc_id"].take(row_indices)
        text_hash = batch["text_hash"].take(row_indices)
        return {
            "source": source,
            "text_hash": text_hash,
            "part": parts,
            "shingles": serialized,
        }

    schema = "source bigint, text_hash bigint, part bigint, shingles binary"
    return map_slices(
        sources.withColumn("text_hash", xxhash64("text")), process_batch, schema
    )


def _build_verification_inputs(
    candidates: DataFrame,
    excerpts: DataFrame,
    ambiguous_intervals: DataFrame,
    competing_windows: DataFrame,
) -> DataFrame:
    """Collect each input into one array per document. Row size is bounded by the document's window count."""
    inputs = {
        "candidates": candidates,
        "excerpts": excerpts,
        "doubts": ambiguous_intervals,
        "rivals": competing_windows,
    }
    combined = union_all(
        df.select("doc_id", struct(*df.drop("doc_id").columns).alias(name))
        for name, df in inputs.items()
    )
    return combined.groupBy("doc_id").agg(
        *(collect_list(name).alias(name) for name in inputs)
    )


def _verify_candidates(
    verification_inputs: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return verified passage spans, ambiguous run spans (with ``run_hash``) and competing window contexts.

    Only confirmed exact duplicate runs are omitted: they are fully removed and represented by an earlier run.
    """

    def process_batch(batch: pa.RecordBatch) -> dict:
        words, shingles, shingle_counts = _compute_shingles(batch["text"], rule)
        passages = []
        is_exact_duplicate = np.zeros(len(words.starts) + 1, bool)
        for text_offset, shingle_count, record in zip(
            words.bounds,
            shingle_counts,
            batch.select(["candidates", "excerpts"]).to_pylist(),
        ):
            for start, candidate_shingles, source_shingles in _iter_alignments(
                shingles[text_offset : text_offset + shingle_count], rule, **record
            ):
                offset = text_offset + start
                is_exact_duplicate[
                    offset
                    + _find_equal_runs(
                        candidate_shingles, source_shingles, rule.run_shingles
                    )
                ] = True
                for first, last in find_similar_spans(
                    candidate_shingles, source_shingles, rule
                ):
                    passages.append(
                        (offset + first, offset + last + rule.shingle_words)
                    )
        starts, ends = np.array(passages, np.int64).reshape(-1, 2).T
        run_starts = _find_runs_in_intervals(batch["doubts"], words, rule)
        run_starts = run_starts[~is_exact_duplicate[run_starts]]

        run_row_indices, ambiguous_spans = _to_char_spans(
            words, run_starts, run_starts + rule.min_words
        )
        ambiguous_spans["run_hash"] = rolling_hashes(shingles, rule.run_shingles)[
            run_starts
        ].view(np.int64)
        outputs = [
            _to_char_spans(words, starts, ends),
            (run_row_indices, ambiguous_spans),
        ]
        is_removed = interval_coverage(starts, ends, len(is_exact_duplicate)) > 0
        outputs.append(
            build_contexts(
                batch["rivals"], words, shingles, is_removed, is_exact_duplicate, rule
            )
        )
        tables = [
            pa.table(
                columns
                | {
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", "text_hash")
                }
            )
            for row_indices, columns in outputs
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    schema = f"{_MATCH_SCHEMA}, run_hash bigint, {CONTEXT_SCHEMA}"
    return map_slices(
        verification_inputs.withColumn("text_hash", xxhash64("text")),
        process_batch,
        schema,
    )


def _locate_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Convert each text's ``passages`` from word intervals to character spans."""

    def process_batch(batch: pa.RecordBatch) -> dict:
        words = TextBuffer.of(batch["text"]).words()
        text_offsets = words.bounds[
            offsets_to_segment_ids(batch["passages"].offsets.to_numpy())
        ]
        row_indices, spans = _to_char_spans(
            words,
            *(
                text_offsets + endpoint.to_numpy()
                for endpoint in batch["passages"].flatten().flatten()
            ),
        )
        return spans | {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
        }

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return map_slices(
        join_lookup(hashed, passages, ["doc_id", "text_hash"], "inner"),
        process_batch,
        _MATCH_SCHEMA,
    )


def _to_char_spans(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return each word interval's text index and its ``start`` and ``end`` code point offsets in that text."""
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    next_word_starts = np.append(words.starts, len(words.texts.raw))[ends]
    byte_offsets = np.array(
        [
            words.starts[starts],
            np.minimum(next_word_starts, words.texts.bounds[row_indices + 1] - 1),
        ]
    )
    start, end = words.texts.characters(byte_offsets, row_indices)
    return row_indices, {"start": start, "end": end}


def _iter_alignments(
    shingles: np.ndarray,
    rule: PassageMatchConfig,
    candidates: list[dict],
    excerpts: list[dict],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start, shingles and equal-length aligned source shingles of each candidate in a document."""
    # A source id maps to multiple texts when rows share that id.
    excerpts_by_source: dict[int, dict[int, dict[int, bytes]]] = defaultdict(
        lambda: defaultdict(dict)
    )
    for excerpt in excerpts:
        excerpts_by_source[excerpt["source"]][excerpt["text_hash"]][excerpt["part"]] = (
            excerpt["shingles"]
        )
    for candidate in candidates:
        shift = candidate["shift"]
        start = max(candidate["start"], -shift)
        end = candidate["end"] + rule.run_shingles - 1
        part_indices = range(
            (start + shift) // _EXCERPT_SHINGLES,
            (end - 1 + shift) // _EXCERPT_SHINGLES + 1,
        )
        for parts in excerpts_by_source[candidate["source"]].values():
            excerpt_shingles = np.frombuffer(
                b"".join(parts[index] for index in part_indices), np.uint64
            )
            source_shingles = excerpt_shingles[(start + shift) % _EXCERPT_SHINGLES :]
            candidate_shingles = shingles[
                start : min(end, start + len(source_shingles))
            ]
            yield start, candidate_shingles, source_shingles[: len(candidate_shingles)]


def _find_equal_runs(
    candidate_shingles: np.ndarray, source_shingles: np.ndarray, length: int
) -> np.ndarray:
    cumulative_mismatches = lengths_to_offsets(candidate_shingles != source_shingles)
    return np.flatnonzero(
        cumulative_mismatches[length:] == cumulative_mismatches[:-length]
    )


def _find_runs_in_intervals(
    intervals: pa.ListArray, words: WordSpans, rule: PassageMatchConfig
) -> np.ndarray:
    """Return the index of the first word of every run that starts within its text's intervals."""
    row_indices = offsets_to_segment_ids(intervals.offsets.to_numpy())
    starts, ends = (endpoint.to_numpy() for endpoint in intervals.flatten().flatten())
    counts = np.maximum(
        np.minimum(ends, words.counts[row_indices] - rule.min_words + 1) - starts, 0
    )
    return concat_ranges(words.bounds[row_indices] + starts, counts)
