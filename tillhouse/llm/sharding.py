"""Size-balanced sharding over a fixed number of virtual slots. All per-record work runs in the JVM.

Each record hashes to a stable slot. Only the small slot-to-shard map is planned, versioned, and
updated when the data grows or the shard count changes. A rebalance therefore moves whole slots, and
only as many as necessary.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.execution import collect_bounded
from tillhouse.llm.batches import unique_column_name
from tillhouse.storage import RunLog

NUM_VIRTUAL_SLOTS = 8192
SKEW_TOLERANCE = 0.01

_POSITION_CELLS = 1 << 16


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. ``spread`` lists skewed slots whose records are rehashed by id."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]

    @classmethod
    def read(cls, log: RunLog, version: int | None = None) -> ShardMap | None:
        """Read the given version (the latest by default), or return None if it does not exist."""
        entry = log.last() if version is None else log.entry(version)
        return cls(**entry["map"]) if entry else None


def plan_shards(
    records: DataFrame,
    num_shards: int,
    log: RunLog,
    num_slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = SKEW_TOLERANCE,
) -> ShardMap:
    """Commit and return the next version of the shard map, balanced for these records.

    ``records`` must have ``doc_id``, ``size`` (in bytes) and ``group_key``. Records with the same key
    share a slot, and therefore a shard, unless that slot alone exceeds the mean shard size. The latest
    map in the log is rebalanced until the largest and smallest shards differ by at most ``tolerance``
    times the mean shard size, or no slot move reduces the skew. An existing map keeps its slot count.

    A null size counts as zero, and a null id or key hashes like any other value. Rows with duplicate
    ids stay together. Empty input still produces a valid map.
    """
    previous = ShardMap.read(log)
    num_slots = len(previous.shard_of_slot) if previous else num_slots
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"the number of shards must be between 1 and {num_slots}")
    skewed_slots = previous.spread if previous else []
    sizes = _collect_slot_sizes(records, num_slots, skewed_slots)
    target_size = sum(sizes) / num_shards
    if oversized := {
        slot for slot, size in enumerate(sizes) if size > target_size
    } - set(skewed_slots):
        skewed_slots = sorted(oversized.union(skewed_slots))
        sizes = _collect_slot_sizes(records, num_slots, skewed_slots)
    new_assignment = rebalance_slots(
        sizes, num_shards, previous.shard_of_slot if previous else None, tolerance
    )
    shard_map = ShardMap(
        previous.version + 1 if previous else 1,
        num_shards,
        new_assignment,
        skewed_slots,
    )
    old_assignment = previous.shard_of_slot if previous else new_assignment
    moved_bytes = sum(
        size
        for size, old, new in zip(sizes, old_assignment, new_assignment)
        if old != new
    )
    log.commit(
        shard_map.version,
        map=asdict(shard_map),
        total_bytes=sum(sizes),
        moved_bytes=moved_bytes,
    )
    return shard_map


def assign_shards(records: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or overwrite the ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = _slot_expr(len(shard_map.shard_of_slot), shard_map.spread)
    shard_lookup = from_json(lit(json.dumps(shard_map.shard_of_slot)), "array<int>")
    return records.withColumns({"virtual_slot": slot, "shard": get(shard_lookup, slot)})


def write_shards(records: DataFrame, shard_map: ShardMap, folder: str) -> str:
    """Write the records to ``<folder>/version=<n>/shard=<k>`` and return that version's path.

    Large shards are written by multiple tasks. An existing version is never overwritten.
    """
    path = f"{folder}/version={shard_map.version}"
    assign_shards(records, shard_map).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )
    return path


def number_within_shards(records: DataFrame, num_shards: int) -> DataFrame:
    """Add ``position``, a contiguous zero-based index within each shard, ordered by id hash bucket and then id.

    To avoid sorting a whole shard in one task, each shard is split into hash buckets whose row counts
    (at most 65,536 of them) give each bucket's starting offset. Rows with duplicate ids get consecutive
    positions.
    """
    bucket_col = unique_column_name(records, "cell")
    offset_col = unique_column_name(records, "cell_offset")
    bucketed_df = records.withColumn(
        bucket_col, pmod(F.hash("doc_id"), lit(max(1, _POSITION_CELLS // num_shards)))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets_df = (
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, (running_count - col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy("doc_id")
    )
    joined_df = bucketed_df.join(broadcast(offsets_df), ["shard", bucket_col])
    return joined_df.withColumn("position", col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )


def rebalance_slots(
    sizes: Sequence[int],
    num_shards: int,
    previous: Sequence[int] | None = None,
    tolerance: float = SKEW_TOLERANCE,
) -> list[int]:
    """Return the shard for each slot. A slot keeps its previous shard unless that shard is removed or overloaded."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, size in enumerate(sizes):
        has_shard = previous is not None and previous[slot] < num_shards
        (slots_by_shard[previous[slot]] if has_shard else unassigned).append(
            (size, slot)
        )
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]

    load_heap = sorted(
        (load, len(slots_by_shard[shard]), shard) for shard, load in enumerate(loads)
    )
    for size, slot in sorted(unassigned, reverse=True):
        # Assign empty slots round-robin so that future data is distributed evenly.
        shard = load_heap[0][2] if size else slot % num_shards
        slots_by_shard[shard].append((size, slot))
        if size:
            loads[shard] += size
            heapq.heapreplace(
                load_heap, (loads[shard], len(slots_by_shard[shard]), shard)
            )

    for slots in slots_by_shard:
        slots.sort()
    while _move_one_slot(slots_by_shard, loads, tolerance * sum(sizes) / num_shards):
        pass
    shard_of_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    return [shard_of_slot[slot] for slot in range(len(sizes))]


def _move_one_slot(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], max_skew: float
) -> bool:
    """Move a slot to the smallest shard from the largest one where that reduces skew. Return whether one moved."""
    destination, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    target_size = sum(loads) / len(loads)
    for source in reversed(sources):
        skew = loads[source] - loads[destination]
        if skew <= max_skew:
            break
        slots = slots_by_shard[source]
        ideal_move_size = min(skew / 2, loads[source] - target_size)
        index = max(
            bisect_left(slots, (ideal_move_size, 0)) - 1, bisect_left(slots, (1, 0))
        )
        if slots[index][0] < skew:
            size, slot = slots.pop(index)
            insort(slots_by_shard[destination], (size, slot))
            loads[source] -= size
            loads[destination] += size
            return True
    return False


def _slot_expr(num_slots: int, skewed_slots: Sequence[int]) -> Column:
    by_group, by_id = (
        pmod(xxhash64(name), lit(num_slots)).cast("int")
        for name in ("group_key", "doc_id")
    )
    return (
        when(by_group.isin(*skewed_slots), by_id).otherwise(by_group)
        if skewed_slots
        else by_group
    )


def _collect_slot_sizes(
    records: DataFrame, num_slots: int, skewed_slots: Sequence[int]
) -> list[int]:
    size_by_slot = dict(
        collect_bounded(
            records.groupBy(_slot_expr(num_slots, skewed_slots)).agg(F.sum("size")),
            num_slots,
        )
    )
    return [size_by_slot.get(slot) or 0 for slot in range(num_slots)]
