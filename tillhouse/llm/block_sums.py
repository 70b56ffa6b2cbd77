"""Compute corpus-wide sums per key and return them to every block that contains the key.

This combines an aggregation and a join back in one round trip. Each block pre-aggregates its keys, so a
hot key costs one entry per block. Keys are hash-partitioned into shards, and each (block, shard) pair
is shuffled as a single row of compressed arrays. Responses preserve request order, so they can omit
the keys. This shuffles about seven bytes per key, compared with over forty for one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import lengths_to_offsets, distinct

MESSAGE_SCHEMA = "block bigint, shard bigint, size bigint, arrays array<binary>"


def build_sum_requests(
    block_id: int, keys: np.ndarray, partial_sums: Sequence[np.ndarray], n_shards: int
) -> pa.Table:
    """Build a block's per-shard requests from its partial sums and distinct, ascending 64-bit keys."""
    key_shards = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shard_ids, sizes = np.unique(key_shards, return_counts=True)
    return _encode_messages(
        np.full(len(shard_ids), block_id),
        shard_ids.astype(np.int64),
        sizes,
        [keys, *partial_sums],
    )


def aggregate_sum_requests(requests_df: DataFrame) -> DataFrame:
    """Return an ownership flag and the corpus-wide sums for each key in each request.

    Exactly one block is flagged as the owner of each key, so downstream steps can count distinct keys.
    """

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        keys, *partial_sums = _decode_arrays(messages)
        owner_indices, ranks = distinct(keys)
        is_owner = np.zeros(len(keys), bool)
        is_owner[owner_indices] = True
        totals = [
            np.bincount(ranks, values).astype(np.int64)[ranks]
            for values in partial_sums
        ]
        return _encode_messages(
            messages["block"],
            messages["shard"],
            messages["size"].to_numpy(),
            [is_owner, *totals],
        )

    return requests_df.groupBy("shard").applyInArrow(aggregate_shard, MESSAGE_SCHEMA)


def decode_sum_responses(messages: pa.Table) -> list[np.ndarray]:
    """Decode one block's responses into arrays in key order: the ownership flags, then each sum."""
    return _decode_arrays(messages.sort_by("shard"))


def _encode_messages(
    blocks: Sequence, shards: Sequence, sizes: np.ndarray, arrays: Sequence[np.ndarray]
) -> pa.Table:
    """Encode integer arrays as byte planes for better compression, dropping all-zero high-order planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    offsets = lengths_to_offsets(sizes)
    compressed = []
    for array in arrays:
        byte_width = (int(array.max()).bit_length() + 7) // 8
        planes = array.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
        compressed.append(
            [
                compressor.compress(planes[:, a:b].tobytes())
                for a, b in zip(offsets, offsets[1:])
            ]
        )
    payloads = pa.array(list(zip(*compressed)), pa.list_(pa.binary()))
    return pa.table(
        {"block": blocks, "shard": shards, "size": sizes, "arrays": payloads}
    )


def _decode_arrays(messages: pa.Table) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    offsets = lengths_to_offsets(messages["size"].to_numpy())
    arrays = []
    for payloads in zip(*messages["arrays"].to_pylist()):
        value_bytes = np.zeros((offsets[-1], 8), np.uint8)
        for payload, start, end in zip(payloads, offsets, offsets[1:]):
            planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                -1, end - start
            )
            value_bytes[start:end, : len(planes)] = planes.T
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays
