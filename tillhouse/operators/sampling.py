"""Deterministic, exact-size sampling without sorting or collecting the input rows.

Each row's identifier is hashed. A sample of size *k* consists of the rows with the *k* smallest
hashes, so only the *k*-th smallest hash is needed as a threshold. It is found by radix selection
over fixed-size histograms, with each pass narrowing the search range about a thousandfold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.literals import literal

SAMPLE_HASH_BITS = 60
RADIX_BITS = 10


def ticket(id_expr: str, *salts: str | int) -> str:
    """Return SQL for a uniform ``SAMPLE_HASH_BITS``-bit hash, independent across different salts."""
    hash_args = ", ".join([*map(literal, salts), id_expr])
    return f"shiftrightunsigned(xxhash64({hash_args}), {64 - SAMPLE_HASH_BITS})"


@dataclass(frozen=True)
class SampleSpec:
    """The hash expression and size of a sample.

    ``ticket`` is the SQL hash expression, which is null for ineligible rows. ``winners`` maps the
    number of eligible rows to the sample size.
    """

    ticket: str
    winners: Callable[[int], int]


@dataclass(frozen=True)
class _RadixSearchState:
    """Search state: the target is the ``rank``-th smallest hash that starts with ``prefix``."""

    prefix: int = 0
    rank: int | None = None


def find_sample_thresholds(df: DataFrame, specs: Sequence[SampleSpec]) -> list[int]:
    """Return each sample's inclusive hash threshold, or -1 if it is empty. All samples share each scan."""
    thresholds = [-1] * len(specs)
    searches = {index: _RadixSearchState() for index in range(len(specs))}
    shift = SAMPLE_HASH_BITS
    while searches:
        shift -= RADIX_BITS
        histograms = _compute_histograms(df, specs, searches, shift)
        next_searches = {}
        for index, search in searches.items():
            rank = search.rank
            if rank is None:
                population_size = sum(count for _, count, _, _ in histograms[index])
                rank = min(specs[index].winners(population_size), population_size)
            for prefix, count, min_hash, max_hash in histograms[index]:
                if rank >= count:
                    thresholds[index] = max_hash
                elif rank == 1 or (rank > 1 and min_hash == max_hash):
                    thresholds[index] = min_hash
                elif rank > 1:
                    next_searches[index] = _RadixSearchState(prefix, rank)
                rank -= count
        searches = next_searches
    return thresholds


def _compute_histograms(
    df: DataFrame,
    specs: Sequence[SampleSpec],
    searches: dict[int, _RadixSearchState],
    shift: int,
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Bucket each search's hashes by the next digit, returning sorted ``(prefix, count, min, max)`` tuples."""
    stack_args = ", ".join(
        f"{index}, {search.prefix}L, {specs[index].ticket}"
        for index, search in searches.items()
    )
    buckets = (
        df.selectExpr(
            f"stack({len(searches)}, {stack_args}) AS (lottery, wanted, ticket)"
        )
        .filter(f"shiftright(ticket, {shift + RADIX_BITS}) = wanted")
        .groupBy("lottery", expr(f"shiftright(ticket, {shift}) AS prefix"))
        .agg(F.count("ticket"), F.min("ticket"), F.max("ticket"))
        .toArrow()
    )
    histograms = defaultdict(list)
    for index, *bucket in sorted(zip(*buckets.to_pydict().values(), strict=True)):
        histograms[index].append(tuple(bucket))
    return histograms
