"""Training a probability model on the past, scoring a later period, and reporting how well it did."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.execution import cached
from tillhouse.storage import Warehouse

# Categories are hashed into this many slots, which bounds the model whatever values the data holds.
NUM_HASH_FEATURES = 1 << 14

# The L2 penalty counts as much as this many examples, so it fades as the training set grows.
PRIOR_STRENGTH = 4.0


def train_and_score(
    examples: DataFrame,
    features: Mapping[str, str],
    keep: Sequence[str],
    warehouse: Warehouse,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on categorical features and score the later period.

    ``examples`` has a boolean ``label``, null where unknown, and a boolean ``is_scored``; the model
    sees only labelled rows that are not scored. ``features`` are SQL expressions by name. Stores
    features, model and scores under ``models/<name>``, logs the quality on the scored rows that
    have a label, and returns ``keep`` with ``probability``.
    """
    table = warehouse.table(f"models/{name}/features")
    trained = "NOT is_scored AND label IS NOT NULL"
    counts = table.write(
        examples.filter(f"is_scored OR {trained}").selectExpr(
            *keep,
            "is_scored",
            "double(label) AS label",
            *(
                f"coalesce(string({value}), '') AS x_{feature}"
                for feature, value in features.items()
            ),
        ),
        examples=f"count_if({trained})",
        positives=f"count_if({trained} AND label = 1)",
    )
    past = table.read().filter(trained)
    later = table.read().filter("is_scored")
    if 0 < counts["positives"] < counts["examples"]:
        inputs = [f"x_{feature}" for feature in features]
        hasher = FeatureHasher(
            inputCols=inputs, outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        model = _fit(
            past, hasher, counts["examples"], warehouse.path(f"models/{name}/model")
        )
        scored = model.transform(hasher.transform(later))
        scored = scored.withColumn(
            "probability", vector_to_array("class_probabilities")[1]
        )
    else:
        # With one class or none there is nothing to learn, so all rows get the smoothed base rate.
        base_rate = (counts["positives"] + 1) / (counts["examples"] + 2)
        scored = later.withColumn("probability", lit(base_rate))

    scores = warehouse.table(f"models/{name}/scores")
    quality = scores.write(
        scored.selectExpr(*keep, "probability", "label"),
        labelled="count(label)",
        observed_share="avg(label)",
        mean_probability="avg(IF(label IS NULL, NULL, probability))",
        brier_score="avg(pow(probability - label, 2))",
    )
    both_classes = quality["labelled"] > 0 and 0 < quality["observed_share"] < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area = (
        evaluator.evaluate(scores.read().filter("label IS NOT NULL"))
        if both_classes
        else None
    )
    warehouse.log(name).append(
        training_rows=counts["examples"], **quality, area_under_roc=area
    )
    return scores.read().drop("label")


def _fit(
    past: DataFrame, hasher: FeatureHasher, examples: int, path: str
) -> LogisticRegressionModel:
    """Fit and store the model, and return it as stored.

    The stored model has no training summary, whose hold on the session would keep it from being
    sent to executors.
    """
    regression = LogisticRegression(
        weightCol="count",
        probabilityCol="class_probabilities",
        regParam=PRIOR_STRENGTH / examples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Equal examples are merged into one weighted row, so the optimiser's passes read the distinct
    # feature combinations instead of the whole history. The fitted model is the same.
    with cached(past.groupBy(*hasher.getInputCols(), "label").count()) as combinations:
        regression.fit(hasher.transform(combinations)).write().overwrite().save(path)
    return LogisticRegressionModel.load(path)
