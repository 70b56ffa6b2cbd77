"""Compute log probabilities of texts under an n-gram model of the whole corpus.

The model is unpruned and grows with the corpus, so it is never loaded on a single machine. Instead, the
corpus is split into blocks of a few megabytes, as in Brants et al., "Large Language Models in Machine
Translation" (2007). For each order, highest first, counts are aggregated across blocks and each block
receives the global totals for its own n-grams. It then builds the part of the backoff automaton that is
reachable from its texts and uses it to score them. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine,
    distinct,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.backoff_automaton import BackoffAutomaton, NGramTable
from tillhouse.llm.batches import map_slices
from tillhouse.llm.block_sums import (
    MESSAGE_SCHEMA,
    aggregate_sum_requests,
    build_sum_requests,
    decode_sum_responses,
)
from tillhouse.llm.words import TextBuffer
from tillhouse.llm.workspace import materialize_result, workspace
from tillhouse.operators.joins import union_all

ORDER = 3
DISCOUNT = 0.75
BLOCK_BYTES = 4 << 20

_BEGIN, _END = np.uint64(0), np.uint64(1)
_BLOCKS_PER_SHARD = 2
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double"


def score_texts(
    documents: DataFrame,
    train: Column,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an interpolated Kneser-Ney model on the rows where ``train`` is true, and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    Returns each row's ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (baseline log10 probability under add-one smoothed unigrams) and
    ``score`` (log10 probability under the model).

    Null or empty text yields only the end token. A null ``train`` is treated as false. Ids are passed
    through, so they may be null or duplicated; duplicate rows are each counted and scored. With no
    training data, every token is out of vocabulary and both scores are 0. Other columns are ignored.
    """
    if order < 2 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be 2 or more, and the discount above 0 and at most 1"
        )
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", coalesce(train, lit(False)).alias("trained_on"), "text"
    )
    with workspace(spark) as work:
        serialized = map_slices(
            texts,
            lambda batch: {"rows": [_serialize_block(batch)]},
            "rows binary",
            block_bytes,
        )
        blocks = work.save(
            serialized.withColumn("block", monotonically_increasing_id())
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(blocks.count() // _BLOCKS_PER_SHARD, n_partitions)
        responses_by_order = {
            order: work.save(
                aggregate_sum_requests(
                    _request_highest_order_counts(blocks, order, n_shards)
                )
            )
        }
        for length in range(order - 1, 0, -1):
            responses_by_order[length] = work.save(
                aggregate_sum_requests(
                    _request_lower_order_counts(
                        blocks, responses_by_order[length + 1], length, order, n_shards
                    )
                )
            )
        corpus_stats = _CorpusStats.of(responses_by_order[1])

        def score_block(serialized_block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score(
                _TokenBlock.read(serialized_block, order),
                responses,
                corpus_stats,
                discount,
            )

        all_responses = union_all(
            responses.withColumn("length", lit(length))
            for length, responses in responses_by_order.items()
        )
        schema = f"{texts.drop('text').schema.toDDL()}, {_SCORE_SCHEMA}"
        return materialize_result(
            blocks.groupBy("block")
            .cogroup(all_responses.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class _TokenBlock:
    """A block's tokenized texts, each left-padded with ``order - 1`` begin tokens."""

    number: int
    order: int
    rows: pa.RecordBatch
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(
        cls, serialized_block: pa.Table | pa.RecordBatch, order: int
    ) -> _TokenBlock:
        batch = pa.ipc.open_stream(
            serialized_block["rows"][0].as_buffer()
        ).read_next_batch()
        words = TextBuffer.of(batch["text"], lower=True).words()
        offsets = lengths_to_offsets(words.counts + order)
        tokens = np.full(offsets[-1], _BEGIN)
        tokens[concat_ranges(offsets[:-1] + order - 1, words.counts)] = words.hashes()
        tokens[offsets[1:] - 1] = _END
        return cls(
            serialized_block["block"][0].as_py(),
            order,
            batch.drop_columns("text"),
            tokens,
            offsets,
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, one end position per key, and the key index at each position."""
        keys = self.tokens
        for _ in range(length - 1):
            keys = combine(np.roll(keys, 1), self.tokens)
        positions, ngram_ids = distinct(keys)
        return keys[positions], positions, ngram_ids

    def occurrences(self, ngram_ids: np.ndarray, size: int) -> np.ndarray:
        """Count each n-gram's occurrences in the training texts, excluding those that end in a begin token."""
        train_mask = np.repeat(
            self.rows["trained_on"].to_numpy(zero_copy_only=False), np.diff(self.bounds)
        )
        return np.bincount(
            ngram_ids[train_mask & (self.tokens != _BEGIN)], minlength=size
        )


def _request_highest_order_counts(
    blocks: DataFrame, order: int, n_shards: int
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _TokenBlock.read(batch[row:], order)
                keys, _, ngram_ids = block.grams(order)
                yield from build_sum_requests(
                    block.number,
                    keys,
                    [block.occurrences(ngram_ids, len(keys))],
                    n_shards,
                ).to_batches()

    return blocks.mapInArrow(build_requests, MESSAGE_SCHEMA)


def _request_lower_order_counts(
    blocks: DataFrame,
    higher_order_responses: DataFrame,
    length: int,
    order: int,
    n_shards: int,
) -> DataFrame:
    """Build sum requests for each higher-order n-gram's suffix and prefix, counting it only in its owner block."""

    def build_requests(serialized_block: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock.read(serialized_block, order)
        is_owner, counts, *_ = decode_sum_responses(responses)
        owned_ids = np.flatnonzero(is_owner * counts)
        positions = block.grams(length + 1)[1][owned_ids]
        keys, _, ngram_ids = block.grams(length)
        partial_counts = [
            np.bincount(ngram_ids[positions], minlength=len(keys)),
            np.bincount(ngram_ids[positions - 1], counts[owned_ids], len(keys)),
            np.bincount(ngram_ids[positions - 1], minlength=len(keys)),
        ]
        if length == 1:
            partial_counts.append(block.occurrences(ngram_ids, len(keys)))
        return build_sum_requests(block.number, keys, partial_counts, n_shards)

    return (
        blocks.groupBy("block")
        .cogroup(higher_order_responses.groupBy("block"))
        .applyInArrow(build_requests, MESSAGE_SCHEMA)
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size, distinct bigram count and total token count of the training texts."""

    vocabulary: int
    bigrams: int
    tokens: int

    @classmethod
    def of(cls, unigram_responses: DataFrame) -> _CorpusStats:
        def sum_block_stats(responses: pa.Table) -> pa.Table:
            is_owner, counts, _, _, occurrences = decode_sum_responses(responses)
            stats = {"vocabulary": counts > 0, "bigrams": counts, "tokens": occurrences}
            return pa.table(
                {name: [np.sum(is_owner * values)] for name, values in stats.items()}
            )

        schema = "vocabulary bigint, bigrams bigint, tokens bigint"
        totals = (
            unigram_responses.groupBy("block")
            .applyInArrow(sum_block_stats, schema)
            .groupBy()
            .sum()
            .first()
        )
        return cls(*(total or 0 for total in totals))


def _score(
    block: _TokenBlock, responses: pa.Table, corpus_stats: _CorpusStats, discount: float
) -> pa.Table:
    ngram_tables = []
    lower_order_ids = np.zeros(len(block.tokens), np.int32)
    for length in range(1, block.order + 1):
        _, positions, ngram_ids = block.grams(length)
        _, *totals = decode_sum_responses(
            responses.filter(pc.equal(responses["length"], length))
        )
        if length == 1:
            word_ids, occurrences = ngram_ids, totals.pop()
        ngram_tables.append(
            NGramTable(
                lower_order_ids[positions - 1], lower_order_ids[positions], *totals
            )
        )
        start_state = lower_order_ids[block.order - 2]
        lower_order_ids = ngram_ids.astype(np.int32)
    automaton = BackoffAutomaton.kneser_ney(
        ngram_tables,
        corpus_stats.bigrams,
        corpus_stats.vocabulary,
        start_state,
        discount,
    )
    unigram_log_probs = np.log10(
        (occurrences + 1) / (corpus_stats.tokens + corpus_stats.vocabulary + 1)
    )
    score_mask = block.tokens != _BEGIN
    scores = {
        "n_tokens": segment_sums(score_mask, block.bounds),
        "n_known": segment_sums(occurrences[word_ids] > 0, block.bounds),
        "train_tokens": np.full(len(block.rows), corpus_stats.tokens),
        "unigram_score": segment_sums(
            unigram_log_probs[word_ids] * score_mask, block.bounds
        ),
        "score": segment_sums(
            automaton.traverse(word_ids, begin=word_ids[0]) * score_mask, block.bounds
        ),
    }
    return pa.table(dict(zip(block.rows.column_names, block.rows.columns)) | scores)
