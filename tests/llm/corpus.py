"""Small synthetic corpora and simple reference text processing for verifying the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import collect_records
from tillhouse.execution import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE école İstanbul ß   no break   \x85",
    "nul\x00inside \x00 \x00\x00 \x1c",
    "漢字とかな 😀👍🏽 é \U0010ffff ▁marker",
    "x" * 30_000,
    "la " * 3_000,
]


def generate_words(seed: int, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random synthetic words. Sequences from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1])] = [
            f"edit{seed}x{edit}"
        ] * rng.choice([0, 1, 1])
    return words


def tokenize_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, list(rows), "doc_id bigint, text string").coalesce(
        2
    )


def create_documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with sequential ids starting at 0."""
    return create_documents_with_ids(
        spark,
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts),
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the given columns, plus columns whose names collide with the operators' internal columns."""
    internal_columns = [
        "computed",
        "row_key",
        "_their_row_key",
        "_their_doc_id",
        "count",
        "start",
        "key",
        "odd name.x",
    ]
    return df.withColumns(
        {name: lit("extra") for name in [*internal_columns, *extra_columns]}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_records(df)}


def read_parquet_records(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()
