"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillhouse.llm.batches import apply_document_filter
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.queries import encode_and_verify
from tillhouse.llm.sentence_pieces import PieceModel
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tables import read_table
from tillhouse.llm.vocabularies import SENTENCEPIECE_MODEL_FILE
from tillhouse.llm.workspace import materialize_result, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    tokenizer = PieceModel.load(SENTENCEPIECE_MODEL_FILE)
    return apply_document_filter(
        docs, lambda df: apply_quality_rules(df, tokenizer).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Clusters are connected components at an 80% Jaccard similarity threshold on 5-word shingles.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop documents with no words left, and recompute ``n_chars``."""
    has_word = col("text").rlike(r"\S")
    deduped_df = apply_document_filter(
        docs, lambda df: remove_repeated_passages(df).filter(has_word)
    )
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_document_filter(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether they decode to the original text."""
    return encode_and_verify(docs, PieceModel.load(SENTENCEPIECE_MODEL_FILE))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with workspace(spark) as checkpoints:
        for _, stage in cleaning_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
