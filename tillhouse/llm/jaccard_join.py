"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Compute each document's parity sketch segment keys in one or two size bands. Identical shingle sets
   are deduplicated to one representative.
2. Join the sets on these blocking keys. Each set first drops as many of its most frequent keys as the
   pigeonhole principle allows, so boilerplate generates no candidates and most sets have none at all.
3. Merge buckets with the same minimum id (the anchor) into a candidate group, so that a pair is
   compared a few times rather than once per shared key.
4. Split candidate groups into tiles of bounded size. Each task compares a tile's sketches, verifies the
   close pairs, and emits only the edges that merge components. Candidate pairs are never shuffled.
5. In multi-tile groups, compare the sets outside the largest component with all other sets. A cluster
   of near-duplicates therefore takes linear time at any size; only sets just below the threshold need
   a sketch comparison per pair.

Shingles are identified by 64-bit hashes. No matches are lost to sampling or caps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.batches import to_list_array, with_arrow_columns
from tillhouse.llm.parity_sketches import JaccardThreshold, TokenSets
from tillhouse.llm.words import concat_texts, split_at_offsets
from tillhouse.llm.workspace import Workspace, materialize_result, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Approximate token budget for each side of a tile. Every set counts as at least 1/1000 of it.
TOKENS_PER_TILE = 500_000

_FINGERPRINT_COLUMNS = ("hash_a", "hash_b")
_SKETCH_SCHEMA = (
    "n_shingles bigint, hash_a bigint, hash_b bigint, "
    "bands array<struct<band: int, spare: int, keys: array<bigint>>>"
)


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_tokens: int = TOKENS_PER_TILE,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set contains its distinct
    shingles, or its entire word sequence if that is shorter than one shingle. Two documents match if
    the intersection of their sets is at least ``min_percent`` percent of the union.

    ``count_links`` adds ``n_links``, each document's number of direct matches. This still shuffles no
    pairs, but requires comparing all members of a near-duplicate cluster.

    Ids must be integers. Text that is null or has no words yields an empty set and matches nothing.
    Rows with a null id also match nothing and get a null component. Rows with the same id share a
    component and are all returned. Other columns are ignored.
    """
    threshold = JaccardThreshold(min_percent)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    with workspace(documents.sparkSession) as work:
        sketches = work.save(_compute_sketches(texts, shingle_words, threshold))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        fingerprint_groups = valid_sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
            expr("min(doc_id) AS first_id"), expr("count(*) AS copies")
        )
        duplicates = join_lookup(
            valid_sketches.drop("bands"), fingerprint_groups, _FINGERPRINT_COLUMNS
        ).filter("doc_id <> first_id")
        duplicates = work.save(
            duplicates.select("doc_id", "hash_a", "first_id").distinct()
        )
        representatives = join_lookup(
            valid_sketches,
            duplicates.drop("first_id"),
            ["doc_id", "hash_a"],
            "left_anti",
        )

        candidates = work.save(
            _build_candidate_groups(
                work, work.save(_select_blocking_keys(work, representatives))
            )
        )
        token_sets = work.save(
            _build_token_sets(
                texts, work.save(candidates.select("doc_id").distinct()), shingle_words
            )
        )
        candidates = work.save(_with_tile_counts(candidates, token_sets, tile_tokens))
        edges = _find_component_edges(
            _build_initial_tiles(candidates), token_sets, threshold
        ).union(duplicates.drop("hash_a"))
        components = connected_components(work.save(edges)).toDF(
            "doc_id", "component_id"
        )
        labelled = _assign_component_ids(sketches.drop("bands"), components)

        multi_tile_candidates = candidates.filter("tiles > 1")
        if not multi_tile_candidates.isEmpty():
            tiles = _build_cross_component_tiles(
                work.save(_assign_component_ids(multi_tile_candidates, components))
            )
            merged_components = connected_components(
                work.save(_find_component_edges(tiles, token_sets, threshold))
            )
            labelled = join_lookup(
                labelled,
                merged_components.toDF("component_id", "merged"),
                "component_id",
            )
            labelled = labelled.withColumn(
                "component_id", coalesce("merged", "component_id")
            )
        if count_links:
            link_counts = _count_links(
                candidates, token_sets, fingerprint_groups, threshold
            )
            labelled = join_lookup(labelled, link_counts, _FINGERPRINT_COLUMNS)
            labelled = labelled.withColumn(
                "n_links", expr("nvl2(doc_id, coalesce(n_links, 0), 0)")
            )
        return materialize_result(labelled.drop("merged", *_FINGERPRINT_COLUMNS))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    components = jaccard_components(documents, shingle_words, min_percent)
    doc_id = col("doc_id").cast(documents.schema["doc_id"].dataType)
    id_counts = components.groupBy(
        doc_id.alias("doc_id"), expr("doc_id = component_id AS is_first")
    ).count()
    duplicate_ids = materialize_result(id_counts.filter("NOT is_first OR count > 1"))
    unique_docs = join_lookup(documents, duplicate_ids, "doc_id", "left_anti")
    repeated_first_ids = duplicate_ids.filter("is_first")
    if repeated_first_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(
            documents, repeated_first_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    def sketch_batch(column: pa.Array) -> dict:
        token_sets = TokenSets.of_shingles(column, shingle_words)
        rows, bands, segment_counts, droppable_counts = threshold.bands(
            token_sets.sizes
        )
        keys = to_list_array(
            lengths_to_offsets(segment_counts),
            token_sets.segment_keys(rows, segment_counts, bands).view(np.int64),
        )
        band_structs = pa.StructArray.from_arrays(
            [bands, droppable_counts, keys], ["band", "spare", "keys"]
        )
        hash_a, hash_b = token_sets.fingerprints()
        return {
            "n_shingles": token_sets.sizes,
            "hash_a": hash_a.view(np.int64),
            "hash_b": hash_b.view(np.int64),
            "bands": to_list_array(
                np.searchsorted(rows, np.arange(len(column) + 1)), band_structs
            ),
        }

    return with_arrow_columns(texts, sketch_batch, _SKETCH_SCHEMA, "text").drop("text")


def _select_blocking_keys(work: Workspace, sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, key)`` for shared keys, excluding each set's ``spare`` most frequent keys per band."""
    keys = (
        sketches.select("doc_id", inline("bands"))
        .withColumn("key", explode("keys"))
        .drop("keys")
    )
    shared_keys = work.save(keys.groupBy("key").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "key"
    )
    ranked = join_lookup(keys, shared_keys, "key", "inner").withColumn(
        "rank", dense_rank().over(frequency_window)
    )
    return ranked.filter("rank > spare").select("doc_id", "key")


def _build_candidate_groups(work: Workspace, keys: DataFrame) -> DataFrame:
    """Return ``(doc_id, anchor)`` rows such that sets with a common key share an anchor."""
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last")
    )
    candidates = join_lookup(
        keys, buckets.filter("anchor < last"), "key", "inner"
    ).select("doc_id", "anchor")
    candidates = work.save(candidates.distinct())
    # Remap each anchor to its own minimum anchor, which merges most of a cluster's candidate groups.
    min_anchors = (
        candidates.groupBy("doc_id").agg(F.min("anchor")).toDF("anchor", "lowest")
    )
    return (
        join_lookup(candidates, min_anchors, "anchor")
        .selectExpr("doc_id", "lowest AS anchor")
        .distinct()
    )


def _build_token_sets(
    texts: DataFrame, candidate_ids: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(column: pa.Array) -> dict:
        token_sets = TokenSets.of_shingles(column, shingle_words)
        return {
            "size": token_sets.sizes,
            "tokens": split_at_offsets(
                token_sets.tokens.tobytes(), 8 * token_sets.bounds
            ),
        }

    candidate_texts = join_lookup(texts, candidate_ids, "doc_id", "left_semi")
    return (
        with_arrow_columns(
            candidate_texts, shingle_batch, "size bigint, tokens binary", "text"
        )
        .filter("size > 0")
        .drop("text")
    )


def _with_tile_counts(
    candidates: DataFrame, token_sets: DataFrame, tile_tokens: int
) -> DataFrame:
    """Add ``load``, the fraction of a tile that a set occupies, and ``tiles``, its candidate group's tile count."""
    loads = token_sets.groupBy("doc_id").agg(
        greatest(F.sum("size") / tile_tokens, lit(0.001)).alias("load")
    )
    candidates = join_lookup(candidates, loads, "doc_id", "inner")
    return join_lookup(
        candidates,
        candidates.groupBy("anchor").agg(ceil(F.sum("load")).alias("tiles")),
        "anchor",
    )


def _assign_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(df, components, "doc_id").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Hash each set to up to two tiles of its candidate group, so edges within tiles also connect the tiles."""
    tile_expr = "explode(array_distinct(array(pmod(xxhash64(doc_id), tiles), pmod(xxhash64(doc_id, 1), tiles))))"
    assignments = candidates.selectExpr(
        "doc_id", "doc_id AS component_id", "anchor", f"{tile_expr} AS row"
    )
    return assignments.withColumns({"column": col("row"), "probes": lit(False)})


def _build_cross_component_tiles(candidates: DataFrame) -> DataFrame:
    """Build a grid per candidate group: sets outside its largest component in rows, all sets in columns."""
    loads = candidates.groupBy("anchor", "component_id").agg(
        F.sum(col("load").cast("decimal(20,6)")).alias("load")
    )
    grids = loads.groupBy("anchor").agg(
        max_by("component_id", struct("load", "component_id")).alias("largest"),
        ceil(F.sum("load") - F.max("load")).cast("bigint").alias("rows"),
    )
    candidates = join_lookup(candidates, grids.filter("rows > 0"), "anchor", "inner")
    return _build_tile_grid(
        candidates.filter("component_id <> largest"), candidates, "component_id"
    )


def _build_tile_grid(
    probes: DataFrame, targets: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build a ``rows`` by ``tiles`` grid per candidate group, with each probe-target pair in exactly one tile."""

    def assign_tiles(
        candidates: DataFrame, row_expr: str, column_expr: str, is_probe: bool
    ) -> DataFrame:
        tile_exprs = (
            f"{row_expr} AS row",
            f"{column_expr} AS column",
            f"{is_probe} AS probes",
        )
        return candidates.selectExpr(
            "doc_id", "anchor", *passthrough_columns, *tile_exprs
        )

    hash_bucket = "pmod(xxhash64(doc_id), {})".format
    all_buckets = "explode(sequence(0L, {} - 1))".format
    probe_tiles = assign_tiles(
        probes, hash_bucket("rows"), all_buckets("tiles"), is_probe=True
    )
    return probe_tiles.union(
        assign_tiles(targets, all_buckets("rows"), hash_bucket("tiles"), is_probe=False)
    )


def _map_tiles(
    tiles: DataFrame,
    token_sets: DataFrame,
    compare: Callable[[pa.Table, TokenSets, int], dict],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with each tile's rows (probes first), their token sets and the number of probes."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("probes", "descending"), ("doc_id", "ascending")]
        ).combine_chunks()
        token_bytes, offsets = concat_texts(tile["tokens"].chunk(0))
        tile_sets = TokenSets(np.frombuffer(token_bytes, np.uint64), offsets // 8)
        return pa.table(compare(tile, tile_sets, tile["probes"].chunk(0).true_count))

    tiles_with_tokens = join_lookup(tiles, token_sets.drop("size"), "doc_id", "inner")
    return tiles_with_tokens.groupBy("anchor", "row", "column").applyInArrow(
        process_tile, schema
    )


def _find_component_edges(
    tiles: DataFrame, token_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges between components that match within a tile. Each tile emits fewer edges than it has sets."""

    def find_spanning_edges(
        tile: pa.Table, tile_sets: TokenSets, n_probes: int
    ) -> dict:
        component_ids = tile["component_id"].to_numpy()
        left, right = (
            np.array(
                list(threshold.spanning_links(tile_sets, component_ids, n_probes)),
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        return {"left": component_ids[left], "right": component_ids[right]}

    return _map_tiles(
        tiles, token_sets, find_spanning_edges, "left bigint, right bigint"
    )


def _count_links(
    candidates: DataFrame,
    token_sets: DataFrame,
    fingerprint_groups: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return ``n_links`` per fingerprint: how many other documents match a document with that fingerprint."""

    def count_matches(tile: pa.Table, tile_sets: TokenSets, n_probes: int) -> dict:
        anchors = list(map(set, tile["anchors"].to_pylist()))
        current_anchor = tile["anchor"][0].as_py()
        copy_counts = tile["copies"].to_numpy()
        match_counts = np.zeros(n_probes, np.int64)
        for row, other in (
            threshold.links_between(tile_sets, np.arange(len(tile)), n_probes)
            if n_probes
            else ()
        ):
            # Count a pair only under its smallest shared anchor to avoid double counting.
            match_counts[row] += copy_counts[other] * (
                min(anchors[row] & anchors[other]) == current_anchor
            )
        return {"first_id": tile["doc_id"][:n_probes], "partners": match_counts}

    copy_counts = fingerprint_groups.groupBy(col("first_id").alias("doc_id")).agg(
        F.max("copies").alias("copies")
    )
    anchors = collect_list("anchor").over(Window.partitionBy("doc_id"))
    candidates = candidates.withColumns(
        {"anchors": anchors, "rows": col("tiles")}
    ).join(copy_counts, "doc_id")
    partial_counts = _map_tiles(
        _build_tile_grid(candidates, candidates, "anchors", "copies"),
        token_sets,
        count_matches,
        "first_id bigint, partners bigint",
    )
    totals = join_lookup(
        fingerprint_groups,
        partial_counts.groupBy("first_id").agg(F.sum("partners").alias("partners")),
        "first_id",
    )
    return totals.selectExpr(
        *_FINGERPRINT_COLUMNS, "coalesce(partners, copies) - 1 AS n_links"
    )
