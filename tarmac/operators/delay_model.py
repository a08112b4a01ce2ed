"""The arrival-delay classifier: drop-first dummy encoding, class weights, a random forest, metrics.

Levels of the categorical features come from the training sample and sort by
code point; the first level of each is dropped, numeric features pass through.
Class weights make both classes count equally.  Evaluation counts true and
false positives and negatives in a single aggregate over the test rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("MONTH", "DAY_OF_WEEK", "DISTANCE")
CATEGORICAL_FEATURES = ("AIRLINE_NAME", "SEASON")
LABEL = "IS_DELAYED"
WEIGHT = "_WEIGHT"
FEATURES = "features"

# Forest settings: 50 trees of depth at most 10, seed 42.
NUM_TREES = 50
MAX_DEPTH = 10
SEED = 42
# A forest tries cuts between at most this many values of a number (MLlib's maxBins).
MAX_STEPS = 32


@dataclass(frozen=True)
class Encoding:
    """Kept levels of each categorical feature and the numeric fills for the model.

    A number with ``steps``, in rising order, counts as the highest step that it reaches.
    """

    levels: dict[str, list[str]]
    numeric_fill: dict[str, float]
    steps: dict[str, list[float]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """Encoded feature names in model order."""
        names = list(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            names += [f"{c}_{level}" for level in self.levels[c][1:]]
        return names


def sorted_levels(sample: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column`` in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders code points;
    the distinct values number no more than the dimension rows they come from.
    """
    rows = sample.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def numeric_medians(train: DataFrame) -> dict[str, float]:
    """Medians of the numeric features over the training rows; 0 for an all-null column."""
    row = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in NUMERIC_FEATURES}


def step_of(value: Column, steps: list[float]) -> Column:
    """The highest step that a number reaches, or one less than the lowest."""
    found = F.when(value.isNull(), F.lit(None))
    for step in reversed(steps):
        found = found.when(value >= step, F.lit(step))
    return found.otherwise(F.lit(steps[0] - 1))


def feature_array(enc: Encoding, fill: bool = True) -> Column:
    """The encoded features of a row as ``array<double>``, in ``enc.names`` order.

    Numbers pass through (a null filled with the training median when ``fill``);
    each kept level becomes a 0/1 indicator, so a null or the dropped level is all zeros.
    """
    parts = []
    for c in NUMERIC_FEATURES:
        value = F.col(c).cast("double")
        value = F.coalesce(value, F.lit(enc.numeric_fill[c])) if fill else value
        parts.append(step_of(value, enc.steps[c]) if enc.steps.get(c) else value)
    for c in CATEGORICAL_FEATURES:
        for level in enc.levels[c][1:]:
            parts.append(F.when(F.col(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*parts)


def class_weights(train: DataFrame, count: str | None = None) -> DataFrame:
    """Rows and weight per label present: weight = t / (k * rows), t training rows, k classes.

    ``count`` names a column that tells how many rows each one stands for.
    """
    per_class = train.groupBy(LABEL).agg((F.sum(count) if count else F.count(F.lit(1))).alias("rows"))
    # One row per label present (at most two), so the totals are two numbers.
    totals = per_class.agg(F.sum("rows").alias("t"), F.count(F.lit(1)).alias("k")).first()
    t, k = totals["t"] or 0, totals["k"] or 0
    return per_class.select(
        F.col(LABEL).cast("int").alias(LABEL),
        F.col("rows").cast("bigint").alias("rows"),
        (F.lit(float(t)) / (F.lit(k) * F.col("rows"))).cast("double").alias("weight"),
    )


def subset_size(p: int) -> str:
    """Features tried per split: floor(sqrt(p)), at least 1, as an exact count."""
    return str(max(1, math.isqrt(p)))


def fit_forest(train: DataFrame, enc: Encoding, weights: DataFrame, count: str | None = None) -> RandomForestClassificationModel:
    """Fit the weighted forest on the training rows (label ``IS_DELAYED``), each of which may stand for ``count`` rows."""
    # One weight per label present: at most two rows, so the broadcast is bounded.
    rows = train.join(F.broadcast(weights.select(LABEL, F.col("weight").alias(WEIGHT))), LABEL)
    rows = rows.select(
        F.col(LABEL).cast("double").alias(LABEL),
        (F.col(WEIGHT) * (F.col(count) if count else 1)).alias(WEIGHT),
        array_to_vector(feature_array(enc)).alias(FEATURES),
    )
    forest = RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, seed=SEED, impurity="gini",
        bootstrap=True, featureSubsetStrategy=subset_size(len(enc.names)),
    )
    return forest.fit(rows)


def save_model(model: RandomForestClassificationModel, enc: Encoding, path: str) -> None:
    """Keep a fitted forest in a new folder, with the encoding that its features need."""
    model.write().save(f"{path}/forest")
    spark = SparkSession.active()
    spark.createDataFrame([(json.dumps(asdict(enc)),)], "value string").coalesce(1).write.text(f"{path}/encoding")


def load_model(spark: SparkSession, path: str) -> tuple[RandomForestClassificationModel, Encoding]:
    """A forest that ``save_model`` kept, and its encoding."""
    encoding = Encoding(**json.loads(spark.read.text(f"{path}/encoding").first()[0]))
    return RandomForestClassificationModel.load(f"{path}/forest"), encoding


def importances(model: RandomForestClassificationModel, enc: Encoding) -> DataFrame:
    """Every encoded feature with its impurity importance: one small row per feature, from the model."""
    rows = list(zip(enc.names, map(float, model.featureImportances.toArray()), strict=True))
    return SparkSession.active().createDataFrame(rows, "Feature string, Importance double")


def predict(model: RandomForestClassificationModel, test: DataFrame, enc: Encoding) -> DataFrame:
    """``FLIGHT_ID``, true ``IS_DELAYED`` and the forest's 0/1 ``PREDICTION`` per test row."""
    rows = test.select("FLIGHT_ID", LABEL, array_to_vector(feature_array(enc)).alias(FEATURES))
    return model.transform(rows).select(
        "FLIGHT_ID", F.col(LABEL).cast("int").alias(LABEL),
        F.col("prediction").cast("int").alias("PREDICTION"),
    )


def confusion_counts(predictions: DataFrame, count: str | None = None) -> DataFrame:
    """One row of TP, FP, FN and TN over the predictions, each of which may stand for ``count`` rows."""
    y, p = F.col(LABEL), F.col("PREDICTION")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count) if count else 1)), F.lit(0)).cast("bigint")

    return predictions.agg(
        rows((y == 1) & (p == 1)).alias("TP"),
        rows((y == 0) & (p == 1)).alias("FP"),
        rows((y == 1) & (p == 0)).alias("FN"),
        rows((y == 0) & (p == 0)).alias("TN"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metric_columns() -> dict[str, Column]:
    """Accuracy, precision and recall of class 1 from the TP/FP/FN/TN columns."""
    tp, fp, fn, tn = (F.col(c) for c in ("TP", "FP", "FN", "TN"))
    n = tp + fp + fn + tn
    return {
        "accuracy": F.try_divide((tp + tn).cast("double"), n.cast("double")),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
    }


def model_metrics(predictions: DataFrame) -> DataFrame:
    """Rows ``Accuracy``, ``Precision`` and ``Recall`` with their values."""
    m = metric_columns()
    wide = confusion_counts(predictions).select(
        m["accuracy"].alias("Accuracy"), m["precision"].alias("Precision"), m["recall"].alias("Recall")
    )
    return wide.unpivot([], ["Accuracy", "Precision", "Recall"], "Metric", "Value")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Always two rows, ``Actual_OnTime`` then ``Actual_Delayed``, with zero-filled counts."""
    c = confusion_counts(predictions)
    on_time = c.select(F.lit("Actual_OnTime").alias("Actual"),
                       F.col("TN").alias("Predicted_OnTime"), F.col("FP").alias("Predicted_Delayed"))
    delayed = c.select(F.lit("Actual_Delayed").alias("Actual"),
                       F.col("FN").alias("Predicted_OnTime"), F.col("TP").alias("Predicted_Delayed"))
    return on_time.unionByName(delayed)
