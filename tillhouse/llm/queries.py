"""Jobs that run each operator on a corpus folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.jaccard_join import jaccard_components
from tillhouse.llm.language_model import score_texts
from tillhouse.llm.quality_classifier import grade_documents, train_quality_classifier
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.sentence_pieces import PieceModel, encode_pieces
from tillhouse.llm.sharding import assign_shards, number_within_shards, plan_shards
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tables import read_table
from tillhouse.llm.token_counts import TokenCounter, count_tokens
from tillhouse.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, WORD_BPE_FILE
from tillhouse.llm.workspace import materialize_result
from tillhouse.storage import WarehouseLike, open_warehouse

CONTEXT_TOKENS = 2048
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8

JUNK, TOXIC, CLEAN = range(3)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    warehouse: WarehouseLike = None,
    tokenizer: str = WORD_BPE_FILE,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. The warehouse stores the cache."""
    documents = read_table(spark, folder, "documents").withColumn(
        "n_bytes", _text_bytes()
    )
    counts_df = count_tokens(documents, TokenCounter.load(tokenizer), warehouse)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    has_repeats = (col("n_removed_chars") > 0).alias("has_repeats")
    return deduped_df.select(
        "doc_id", has_repeats, "n_removed_chars", "removed_spans", "text"
    )


def document_pieces(
    spark: SparkSession, folder: str, vocabulary: str = SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), PieceModel.load(vocabulary)
    )


def encode_and_verify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode the documents and report whether each one round-trips through decoding."""
    encoded_df = encode_pieces(documents, model, verify=True).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trip"
    )


def document_shards(
    spark: SparkSession,
    folder: str,
    warehouse: WarehouseLike = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Assign each document a shard and a position (``slot``) within it, balancing shards by byte size.

    Identical texts are co-located unless they would exceed the target shard size. The warehouse stores
    the versioned shard map, and each run starts from the latest version. Null text is treated as empty.
    ``law`` names the balancing criterion. ``grown_shard`` is null because a document's assignment after
    adding a shard cannot be derived from its id alone.
    """
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (_text_bytes() + RECORD_HEADER_BYTES).alias("size"),
        crc32(_text().cast("binary")).alias("text_crc32"),
        xxhash64(_text()).alias("group_key"),
    )
    records = materialize_result(records)
    shard_map = plan_shards(
        records, shards, open_warehouse(spark, warehouse).log("shard_map")
    )
    return number_within_shards(assign_shards(records, shard_map), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        f"{shard_map.version} AS map_version",
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade (0 = junk, 1 = toxic, 2 = clean) and whether it is likely clean."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_classifier(
        documents, ratings_from_labels(read_table(spark, folder, "labels"))
    )
    graded_df = grade_documents(documents, model, min_grade=CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a grade, or to null if a flag needed to decide is null."""
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    return labels.select(
        "doc_id",
        when(quality == 0, JUNK).when(quality == 1, toxicity_grade).alias("grade"),
    )


def document_quality(
    spark: SparkSession, folder: str, vocabulary: str = SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Return each document's repetition counts, tokenizer fertility and whether it passes the quality rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return apply_quality_rules(documents, PieceModel.load(vocabulary)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "rejected_for",
            "script",
            "n_tokens",
            "chars_per_token",
            "byte_share",
            "token_entropy",
        ),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(
        read_table(spark, folder, "documents"), train=~held_out
    ).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and summarise the matching items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, min_percent=85
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _text_bytes() -> Column:
    return octet_length(_text()).cast("bigint")


JOBS = {
    job.__name__: job
    for job in (
        page_main_texts,
        document_quality,
        document_grades,
        document_likelihoods,
        near_duplicate_components,
        deduplicated_passages,
        benchmark_contamination,
        document_token_counts,
        document_pieces,
        document_shards,
    )
}
