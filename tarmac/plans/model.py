"""Delay-model queries: the training sample, its split and encoding, the forest and its evaluation.

Each query runs the model branch only as far as its answer needs: samples,
splits and encodings are answered without fitting a forest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delay_model as dm
from tarmac.operators.profile import ranked
from tarmac.plans.common import clean
from tarmac.plans.results import (
    MODEL_COLUMNS,
    ModelRun,
    draw_training_sample,
    encoding_of,
    model_tables,
    split_sample,
    stored_result,
    train_model,
)
from tarmac.session import job_folder, new_run_dir
from tarmac.sources.results import ResultStore

TRAINING_SAMPLE_COLUMNS = (*MODEL_COLUMNS, dm.LABEL)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded, exact-size model sample of clean flights with its delay label."""
    return stored_result(spark, "training-sample", lambda folder: draw_training_sample(
        clean(spark, data_dir), folder).select(*TRAINING_SAMPLE_COLUMNS))


def _from_split(spark: SparkSession, data_dir: str, answer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``answer`` makes of the split sample, stored."""
    return stored_result(spark, "sample-split", lambda folder: answer(
        split_sample(draw_training_sample(clean(spark, data_dir), folder), folder)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample row's part: exactly ceil(0.3 m) rows 'test', the rest 'train'."""
    return _from_split(spark, data_dir, lambda split: split.select("FLIGHT_ID", "IS_DELAYED", "part"))


def feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded feature names in model order, numbered from 1."""
    return _from_split(spark, data_dir, lambda split: spark.createDataFrame(
        list(enumerate(encoding_of(split).names, start=1)), "position int, Feature string"))


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample row's encoded features as a list: numbers, then drop-first indicators."""
    return _from_split(spark, data_dir, lambda split: split.select(
        "FLIGHT_ID", "IS_DELAYED", dm.feature_array(encoding_of(split)).alias("features")))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and weight of each delay class in the training part."""
    return _from_split(spark, data_dir, lambda split: dm.class_weights(split.where("part = 'train'")))


def _from_model(spark: SparkSession, data_dir: str, answer: Callable[[ModelRun], DataFrame]) -> DataFrame:
    """What ``answer`` makes of a newly trained model, stored.

    The model itself stays in a folder of its own, from which ``delay_model.load_model`` reads it for later flights.
    """
    path = new_run_dir(spark, "stored-model")
    return stored_result(spark, "delay-model",
                         lambda folder: answer(train_model(clean(spark, data_dir), folder, model_path=path)))


def model_settings(run: ModelRun) -> DataFrame:
    """Trees, greatest depth, encoded features and training rows of a fitted forest."""
    depth = max((t.depth for t in run.model.trees), default=0)
    stats = run.split.where("part = 'train'").agg(F.count(F.lit(1)).cast("bigint").alias("training_rows"))
    return stats.select(
        F.lit(run.model.getNumTrees).cast("int").alias("num_trees"),
        F.lit(depth).cast("int").alias("max_depth"),
        F.lit(len(run.encoding.names)).cast("int").alias("num_features"),
        "training_rows",
    )


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, keep it, and return its settings and the number of training rows."""
    return _from_model(spark, data_dir, model_settings)


def predict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's prediction for every held-out test flight, beside its true label."""
    return _from_model(spark, data_dir, lambda run: run.predictions)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded feature with its impurity importance; they sum to 1."""
    return _from_model(spark, data_dir, lambda run: run.importances())


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    value = dm.metric_columns()[name].alias(name)
    return _from_model(spark, data_dir, lambda run: dm.confusion_counts(run.predictions).select(value))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test flights predicted correctly."""
    return _metric(spark, data_dir, "accuracy")


def precision_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the delayed class; 0 when nothing is predicted delayed."""
    return _metric(spark, data_dir, "precision")


def recall_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the delayed class; 0 when no test flight is delayed."""
    return _metric(spark, data_dir, "recall")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, Precision and Recall as the three rows of the stored metrics table."""
    return store_model(spark, data_dir).read("model_metrics")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions counted by actual and predicted class, as the stored 2x2 table."""
    return store_model(spark, data_dir).read("confusion_matrix")


def store_model(spark: SparkSession, data_dir: str) -> ResultStore:
    """Train and evaluate the model, and commit its three tables to a new result store."""
    store = ResultStore(spark, new_run_dir(spark, "results"))
    with job_folder(spark, "delay-model") as folder:
        store.publish(model_tables(train_model(clean(spark, data_dir), folder)))
    return store


def delay_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the model, store its three tables and return the stored metrics."""
    return store_model(spark, data_dir).read("model_metrics")


def feature_ranking(importances: DataFrame) -> DataFrame:
    """Stored features ranked by importance, which shows as Weight; ties by name."""
    order = [F.desc_nulls_last("Importance"), F.asc_nulls_last("Feature")]
    return ranked(importances, order).select("rank", "Feature", F.col("Importance").alias("Weight"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ten most important features, ranked, with the importance shown as Weight."""
    return feature_ranking(store_model(spark, data_dir).read("feature_importance"))


def metric_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Accuracy, Precision and Recall in one row; 0 for a metric not stored."""
    return scorecard(store_model(spark, data_dir).read("model_metrics"))


def scorecard(metrics: DataFrame) -> DataFrame:
    """Pivot metric rows into one row of Accuracy, Precision, Recall (0 when absent)."""
    def pick(name: str):
        return F.coalesce(F.max(F.when(F.col("Metric") == name, F.col("Value"))), F.lit(0.0)).alias(name)

    return metrics.agg(pick("Accuracy"), pick("Precision"), pick("Recall"))


CONFUSION_LABELS = {"Actual_OnTime": "On Time", "Actual_Delayed": "Delayed"}


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four labelled cells of the stored confusion matrix, keyed by the Actual label."""
    return cells(store_model(spark, data_dir).read("confusion_matrix"))


def cells(matrix: DataFrame) -> DataFrame:
    """Unpivot a stored 2x2 matrix into (Actual, Predicted, Count), zero-filling missing rows."""
    spark = matrix.sparkSession
    frame = spark.createDataFrame(
        [(stored, label, predicted) for stored, label in CONFUSION_LABELS.items()
         for predicted in ("On Time", "Delayed")],
        "_stored string, Actual string, Predicted string",
    )
    long = matrix.unpivot("Actual", ["Predicted_OnTime", "Predicted_Delayed"], "_column", "_count").select(
        F.col("Actual").alias("_stored"),
        F.when(F.col("_column") == "Predicted_OnTime", F.lit("On Time")).otherwise(F.lit("Delayed"))
        .alias("Predicted"),
        F.col("_count"),
    )
    joined = frame.join(long, ["_stored", "Predicted"], "left")
    return joined.groupBy("Actual", "Predicted").agg(
        F.coalesce(F.sum("_count"), F.lit(0)).cast("bigint").alias("Count")
    )
