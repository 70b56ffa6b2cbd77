"""Document quality grading with an ordinal regression trained on hashed text features of rated documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from tillhouse.llm.arrays import combine, run_starts
from tillhouse.llm.batches import to_list_array, with_arrow_columns
from tillhouse.llm.ordinal_regression import OrdinalModel, SparseRows, fit_ordinal
from tillhouse.llm.words import TextBuffer
from tillhouse.llm.workspace import workspace

DIMENSIONS = 1 << 20
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_VALUES = 5_000_000
PENALTY = 0.005
STEM_BYTES = range(3, 8)

# Feature significance is a z-score (in standard errors), smoothed with _PRIOR_ROWS neutral pseudo-observations.
_PRIOR_ROWS, _MIN_ERRORS, _CLEAR_ERRORS = 10, 2, 5

_WORD_SHAPE, _ECHO = np.uint64(1), np.uint64(2)


def train_quality_classifier(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_values: int = MAX_TRAINING_VALUES,
    num_features: int = DIMENSIONS,
    penalty: float = PENALTY,
) -> OrdinalModel | None:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``, where higher is better).

    Training uses a bounded sample selected by ``doc_id`` hash: at most ``max_rows`` ratings, further
    limited to the whole documents that fit within ``max_values`` feature values in total. Only the
    sample's features are collected to the driver.

    Ratings with a null field or no matching document are ignored. Exact duplicates are dropped, while
    conflicting ratings for a document are all used. Null text has no features. Returns None if there
    are no usable ratings.
    """
    sample_order = [xxhash64("doc_id"), "doc_id", "grade"]
    sample_df = (
        ratings.select("doc_id", "grade")
        .dropna()
        .distinct()
        .orderBy(*sample_order)
        .limit(max_rows)
    )

    def featurize_batch(texts: pa.Array) -> dict:
        rows = extract_hashed_features(texts, num_features)
        return {
            "indices": to_list_array(rows.bounds, rows.indices),
            "values": to_list_array(rows.bounds, rows.values),
        }

    rated_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    rated_df = with_arrow_columns(
        rated_df.distinct(),
        featurize_batch,
        "indices array<int>, values array<float>",
        "text",
    )
    with workspace(documents.sparkSession) as scratch:
        features_df = scratch.save(rated_df.drop("text"))
        sizes_df = features_df.groupBy("doc_id", "grade").agg(
            F.sum(size("indices") + 1).alias("size")
        )
        cumulative_df = sizes_df.withColumn(
            "size", F.sum("size").over(Window.orderBy(*sample_order))
        )
        within_budget_df = broadcast(cumulative_df.filter(col("size") <= max_values))
        table = features_df.join(
            within_budget_df, ["doc_id", "grade"], "left_semi"
        ).toArrow()
    if not table.num_rows:
        return None
    (batch,) = (
        table.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    indices = batch["indices"]
    grades = batch["grade"].to_numpy()
    rows = SparseRows(
        indices.offsets.to_numpy(),
        indices.values.to_numpy(),
        batch["values"].values.to_numpy(),
    )
    return fit_ordinal(
        rows, grades, _compute_feature_scales(rows, grades, num_features), penalty
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of grade >= ``min_grade``) and ``kept``.

    A document is kept if that probability is at least ``min_probability``. Texts are scored in full;
    null or empty text is scored from the model's thresholds alone. If ``model`` is None, both scores
    are null and every document is kept. Rows are scored independently, including duplicates. Existing
    columns with the output names are overwritten, and all others are preserved.
    """
    if model is None:
        null_score = lit(None).cast("double")
        return documents.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": lit(True),
            }
        )

    def score_batch(texts: pa.Array) -> dict:
        tail_probs = model.tails(extract_hashed_features(texts, len(model.weights)))
        return {
            "expected_grade": (tail_probs * np.diff(model.grades, prepend=0)).sum(
                axis=1
            ),
            "tail_probability": tail_probs.max(
                axis=1, where=model.grades >= min_grade, initial=0
            ),
        }

    graded_df = with_arrow_columns(
        documents, score_batch, "expected_grade double, tail_probability double", "text"
    )
    return graded_df.withColumn("kept", col("tail_probability") >= min_probability)


def extract_hashed_features(texts: pa.Array, num_features: int) -> SparseRows:
    """Return hashed features for each text's words, stems, word endings and consecutive repeated words.

    Feature values are square roots of relative frequencies. Words are lowercased, and byte prefixes
    approximate stems so that rare words share features with related ones. Word endings preserve case
    and punctuation to capture writing style.
    """
    words = TextBuffer.of(texts, lower=True).words()
    hashes, row_ids = words.hashes(), words.owners()
    last_bytes = TextBuffer.of(texts).data[words.ends - 1].astype(np.uint64)
    repeat_rows = row_ids[1:][
        (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    features = [
        (row_ids, hashes),
        (row_ids, combine(last_bytes, _WORD_SHAPE)),
        (repeat_rows, np.full(len(repeat_rows), _ECHO)),
    ]
    for length in STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > length)
        features.append(
            (
                row_ids[longer],
                words.texts.hash_spans(
                    words.starts[longer], words.starts[longer] + length
                ),
            )
        )
    keys = np.concatenate(
        [
            rows * num_features + (hashed % num_features).view(np.int64)
            for rows, hashed in features
        ]
    )
    keys.sort()
    key_starts = np.flatnonzero(run_starts(keys))
    offsets = np.searchsorted(
        keys[key_starts], np.arange(len(texts) + 1) * num_features
    )
    freqs = np.diff(key_starts, append=len(keys)) / np.repeat(
        words.counts, np.diff(offsets)
    )
    return SparseRows(
        offsets,
        (keys[key_starts] % num_features).astype(np.int32),
        np.sqrt(freqs, dtype=np.float32),
    )


def _compute_feature_scales(
    rows: SparseRows, grades: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a scale for each feature based on how well it separates any two adjacent grades.

    Weights are regularised relative to this scale, so a few discriminative words can outweigh the
    hundreds of rare ones that would otherwise let the model overfit the training sample.
    """
    levels = np.unique(grades)
    row_sizes = np.diff(rows.bounds)
    squares = rows.values**2
    prior = _PRIOR_ROWS * squares.sum() / max(len(squares), 1) or 1
    z_scores = np.zeros(num_features)
    for lower, upper in zip(levels, levels[1:]):
        in_pair = np.isin(grades, (lower, upper))
        is_upper = grades == upper
        contrast = (
            in_pair * (is_upper - is_upper[in_pair].mean()) / is_upper[in_pair].std()
        )
        std_errors = np.sqrt(
            np.bincount(
                rows.indices, np.repeat(in_pair, row_sizes) * squares, num_features
            )
            + prior
        )
        z_scores = np.maximum(
            z_scores, np.abs(rows.weighted_sum(contrast, num_features)) / std_errors
        )
    # If there are too few ratings for any z-score to reach _CLEAR_ERRORS, rescale so that the highest one does.
    z_scores *= max(1, _CLEAR_ERRORS / (z_scores.max() or 1))
    return np.where(
        z_scores >= _MIN_ERRORS, z_scores**4 / (z_scores**4 + _CLEAR_ERRORS**4), 0
    )
