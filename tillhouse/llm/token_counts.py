"""Token counting with a cache keyed by content digest and tokenizer digest."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import cached_property
from importlib import metadata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    xxhash64,
)

from tillhouse.llm.arrays import segment_sums
from tillhouse.llm.batches import unique_column_name, with_arrow_columns
from tillhouse.llm.vocabularies import read_vocabulary
from tillhouse.llm.workspace import materialize_result, workspace
from tillhouse.operators.joins import join_lookup
from tillhouse.storage import WarehouseLike, open_warehouse
from tillhouse.storage.files import Folder

CACHE_SCHEMA = "digest binary, n_tokens bigint"

_SLICE_BYTES = 16 << 20
_WORDS_PER_CALL = 2_000

# Normalizers that process each word independently, and pre-tokenizers that discard whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass
class TokenCounter:
    """Count tokens as the tokenizer's library does, excluding BOS, EOS and padding tokens.

    A tokenizer is ``wordwise`` if its configuration shows that it discards whitespace and encodes each
    word independently. Its counts do not depend on spacing, and each distinct word is encoded only once.
    """

    library: str
    model: bytes = field(repr=False)
    wordwise: bool

    @classmethod
    def load(cls, path: str | os.PathLike) -> TokenCounter:
        """Load a ``.json`` file from the tokenizers library or a SentencePiece ``.model`` file."""
        model = read_vocabulary(path)
        if os.fspath(path).endswith(".model"):
            return cls("sentencepiece", model, wordwise=False)
        return cls("tokenizers", model, _is_wordwise(json.loads(model)))

    @property
    def version(self) -> str:
        """A digest of everything other than the text that affects a token count."""
        header = f"{self.library} {metadata.version(self.library)} wordwise={self.wordwise}\n"
        return hashlib.sha256(header.encode() + self.model).hexdigest()

    def digest(self, text: Column) -> Column:
        """Return the SHA-256 of the text, normalized only in ways that preserve its token count."""
        text = coalesce(text, lit(""))
        if self.wordwise:
            text = trim(regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
        return unhex(sha2(text, 256))

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        if not self.wordwise:
            dict_encoded = texts.dictionary_encode()
            counts = [
                len(self._encode(text)) for text in dict_encoded.dictionary.to_pylist()
            ]
            return np.array(counts, np.int64)[dict_encoded.indices.to_numpy()]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        starts = range(0, len(dict_encoded.dictionary), _WORDS_PER_CALL)
        counts = [
            self._count_words(
                dict_encoded.dictionary[start : start + _WORDS_PER_CALL].to_pylist()
            )
            for start in starts
        ]
        return segment_sums(
            np.concatenate(counts)[dict_encoded.indices.to_numpy()],
            words.offsets.to_numpy(),
        )

    def _encode(self, text: str) -> list[int]:
        if self.library == "sentencepiece":
            return self._tokenizer.encode(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _count_words(self, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))

    @cached_property
    def _tokenizer(self):
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.model)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_wordwise(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORDWISE_SPLITS
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def count_tokens(
    documents: DataFrame, counter: TokenCounter, warehouse: WarehouseLike = None
) -> DataFrame:
    """Add ``n_tokens``, tokenizing only the distinct texts that are not already cached.

    The cache is the warehouse's ``token_counts`` table, partitioned by tokenizer version, and new
    counts are appended to it. Without a warehouse, it lasts only for the lifetime of the application.
    Entries are deterministic, so repeated or concurrent runs are safe.

    Texts are encoded in full. A null is treated as an empty string, which has no tokens. All rows are
    returned, regardless of id and including duplicates. An existing ``n_tokens`` column is replaced.
    """
    spark = documents.sparkSession
    cache_dir = Folder(
        spark,
        open_warehouse(spark, warehouse).path(
            f"token_counts/tokenizer={counter.version}"
        ),
    )
    cache_dir.create()
    cached_counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir.path)

    # Join rows to their digests on a cheap key so that texts are normalized only once.
    key_col = unique_column_name(documents, "row_key")
    keyed = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    with workspace(spark) as scratch:
        digests = scratch.save(
            keyed.select(
                key_col, counter.digest(col("text")).alias("digest")
            ).distinct()
        )
        unique_digests = digests.groupBy("digest").agg(F.min(key_col).alias(key_col))
        unique_digests = scratch.save(
            unique_digests.join(cached_counts.distinct(), "digest", "left")
        )
        cache_misses = scratch.save(
            unique_digests.filter("n_tokens IS NULL").drop("n_tokens")
        )
        encoded = with_arrow_columns(
            join_lookup(keyed.select(key_col, "text"), cache_misses, key_col, "inner"),
            lambda texts: {"n_tokens": counter.count(texts)},
            "n_tokens bigint",
            "text",
            slice_bytes=_SLICE_BYTES,
        )
        new_counts = scratch.save(encoded.select("digest", "n_tokens").distinct())
        if not new_counts.isEmpty():
            new_counts.write.parquet(cache_dir.path, mode="append")
        counts_by_digest = (
            unique_digests.filter("n_tokens IS NOT NULL")
            .drop(key_col)
            .unionByName(new_counts)
        )
        counts_by_key = materialize_result(
            join_lookup(digests, counts_by_digest, "digest").drop("digest")
        )
    return join_lookup(keyed.drop("n_tokens"), counts_by_key, key_col).drop(key_col)
