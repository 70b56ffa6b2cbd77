"""Compact representation of the min-hashes of all fixed-length runs (contiguous subsequences) of tokens.

In the Cartesian tree of the token hashes, the minimum of a run is the lowest common ancestor of its
endpoints. All runs with the same ancestor share a min-hash and form one *compact window* (Peng, Wang
and Deng, "Near-Duplicate Sequence Search at Scale", 2023). Only nodes whose subtree spans at least one
run produce a window, so n tokens yield about 2n / (length + 1) windows per hash function.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine,
    interval_coverage,
    concat_ranges,
    run_starts,
)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def common_ancestors(hashes: np.ndarray, run_length: int) -> np.ndarray:
    """Return each run's Cartesian tree node: the position of its minimum hash, leftmost on ties.

    Hashes are compared by their upper 32 bits. Ancestors are computed as range minima by doubling, which
    needs no pointers and whose running time is independent of the shape of the tree.
    """
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < run_length:
        step = min(span, run_length - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_32_MASK).view(np.int64)


def compact_windows(
    tokens: np.ndarray,
    seq_starts: np.ndarray,
    seq_lengths: np.ndarray,
    run_length: int,
    num_hashes: int,
) -> dict[str, np.ndarray]:
    """Compute the compact windows of the sequences beginning at ``seq_starts``, for each hash function.

    A window of sequence ``row`` covers the runs that start in ``[start, end)``. Their min-hash is
    ``signature``, the hash of the token at ``center``. Adjacent nodes with equal hashes, as found in
    repetitive text, are merged into one window that is flagged as ``tied``.
    """
    run_counts = np.maximum(seq_lengths - run_length + 1, 0)
    run_positions = concat_ranges(seq_starts, run_counts)
    run_offsets = lengths_to_offsets(run_counts)
    windows = []
    for seed in range(num_hashes):
        hashes = combine(tokens, np.uint64(seed))
        centers = common_ancestors(hashes, run_length)[run_positions]
        is_window_start = run_starts(hashes[centers])
        is_window_start[run_offsets[:-1][run_counts > 0]] = True
        first_runs = np.flatnonzero(is_window_start)
        last_runs = np.flatnonzero(np.roll(is_window_start, -1))
        rows = np.searchsorted(run_offsets, first_runs, "right") - 1
        windows.append(
            {
                "row": rows,
                "signature": hashes[centers[first_runs]].view(np.int64),
                "center": centers[first_runs] - seq_starts[rows],
                "start": first_runs - run_offsets[rows],
                "end": last_runs + 1 - run_offsets[rows],
                "tied": centers[first_runs] != centers[last_runs],
            }
        )
    return {
        name: np.concatenate([columns[name] for columns in windows])
        for name in windows[0]
    }


def aligned_overlaps(
    left: np.ndarray, right: np.ndarray, run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set intersection and union sizes of the runs at each offset of two equal-length sequences."""
    union = count_distinct_per_run(
        np.column_stack([left, right]).ravel(), 2 * run_length
    )[::2]
    return (
        count_distinct_per_run(left, run_length)
        + count_distinct_per_run(right, run_length)
        - union,
        union,
    )


def count_distinct_per_run(
    tokens: np.ndarray, run_length: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Count the distinct tokens in each run, optionally only those selected by ``mask``.

    A token is counted in the runs that contain it but not its previous occurrence.
    """
    order = np.argsort(tokens, kind="stable")
    previous = np.where(run_starts(tokens[order]), -1, np.roll(order, 1))
    if mask is not None:
        order, previous = order[mask[order]], previous[mask[order]]
    distinct_counts = interval_coverage(
        np.maximum(previous, order - run_length) + 1, order + 1, len(tokens)
    )
    return distinct_counts[: len(tokens) - run_length + 1]
