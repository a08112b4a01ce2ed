"""The branches of a build: airport segmentation, report sample and delay model.

Each branch takes the clean flights, so a report runs only the branch it needs
and always sees the inputs as they are now.  A branch writes its steps into the
folder it is given, which its job removes at the end; what a caller keeps is
written apart.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import delay_label
from tarmac.operators import delay_model as dm
from tarmac.operators import enrich
from tarmac.operators import profile as prof
from tarmac.operators import sampling
from tarmac.operators import segmentation as seg
from tarmac.plans.common import clean
from tarmac.session import job_folder, new_run_dir, write_stage
from tarmac.sources.results import ResultStore
from tarmac.sources.tables import ROW_KEY, Inputs, read_inputs, with_row_key

# Default size of the stored report sample.
REPORT_ROWS = 100_000
# Size of the model's draw, its seed and its test share.
SAMPLE_ROWS = 100_000
MODEL_SEED = 42
TEST_FRACTION = 0.3

REPORT_COLUMNS = ("AIRLINE_NAME", "ARRIVAL_DELAY", "SEASON", "MONTH")
MODEL_COLUMNS = ("FLIGHT_ID", "MONTH", "DAY_OF_WEEK", "DISTANCE", "AIRLINE_NAME", "SEASON", "ARRIVAL_DELAY")


def stored_result(spark: SparkSession, purpose: str, compute: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``compute`` with a folder for its steps; keep its rows and remove the folder."""
    with job_folder(spark, purpose) as folder:
        return write_stage(compute(folder), new_run_dir(spark, f"{purpose}-result"))


def segment_airports(clean_flights: DataFrame, folder: str) -> DataFrame:
    """The ``airport_data`` rows: airport profile plus meaning-numbered k-means cluster."""
    profile = write_stage(prof.airport_profile(clean_flights), f"{folder}/airport-profile")
    return seg.cluster_airports(profile).select(*seg.AIRPORT_DATA_COLUMNS)


def airport_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmented airports of the inputs in ``data_dir``."""
    return stored_result(spark, "airport-data",
                         lambda folder: segment_airports(clean(spark, data_dir), folder))


def draw_report_sample(stored_flights: DataFrame, rows: int | None = REPORT_ROWS) -> DataFrame:
    """``min(rows, n)`` uniformly drawn clean flights, or all for None; four report columns.

    Unseeded: every call draws afresh, independently of the model's sample.
    ``stored_flights`` must be a Parquet table as read, whose rows have a place
    in a file; that place tells copies apart.
    """
    keyed = with_row_key(stored_flights).select(*REPORT_COLUMNS, ROW_KEY)
    drawn = sampling.exact_sample(keyed, rows, secrets.randbits(31), "report-sample", keys=(ROW_KEY,))
    return drawn.select(*REPORT_COLUMNS)


def flights_sample(spark: SparkSession, data_dir: str, rows: int | None = REPORT_ROWS) -> DataFrame:
    """A new report sample of the inputs in ``data_dir``, drawn once and then stored."""

    def draw(folder: str) -> DataFrame:
        flights = write_stage(clean(spark, data_dir).select(*REPORT_COLUMNS), f"{folder}/flights")
        return draw_report_sample(flights, rows)

    return stored_result(spark, "flights-sample", draw)


def draw_training_sample(clean_flights: DataFrame, folder: str, rows: int | None = SAMPLE_ROWS,
                         seed: int = MODEL_SEED) -> DataFrame:
    """The seeded model sample with its label; the same flights give the same sample."""
    drawn = sampling.seeded_sample(clean_flights.select(*MODEL_COLUMNS), rows, seed, "training-sample", folder)
    return write_stage(drawn.withColumn(dm.LABEL, delay_label("ARRIVAL_DELAY")), f"{folder}/training-sample")


def split_sample(sample: DataFrame, folder: str, test_fraction: float = TEST_FRACTION,
                 seed: int = MODEL_SEED) -> DataFrame:
    """The sample with ``part``: exactly ``ceil(test_fraction * m)`` rows 'test', the others 'train'."""
    split = sampling.exact_split(sample, test_fraction, seed=seed, salt="train-test-split",
                                 keys=(sampling.RECORD, sampling.COPY))
    return write_stage(split, f"{folder}/train-test-split")


def encoding_of(split: DataFrame) -> dm.Encoding:
    """Category levels of the whole sample, and the training part's medians for missing numbers."""
    levels = {c: dm.sorted_levels(split, c) for c in dm.CATEGORICAL_FEATURES}
    return dm.Encoding(levels, dm.numeric_medians(split.where(F.col("part") == "train")))


@dataclass(frozen=True)
class ModelRun:
    """A stored delay model with its sample split, encoding and test predictions."""

    split: DataFrame
    encoding: dm.Encoding
    model: RandomForestClassificationModel
    predictions: DataFrame

    def importances(self) -> DataFrame:
        """Every encoded feature with its impurity importance."""
        return dm.importances(self.model, self.encoding)


def train_model(clean_flights: DataFrame, folder: str, rows: int | None = SAMPLE_ROWS, seed: int = MODEL_SEED,
                test_fraction: float = TEST_FRACTION, model_path: str | None = None) -> ModelRun:
    """Draw, label, split, encode, weight, fit, save and predict, each step's rows stored in ``folder``.

    The model is saved at ``model_path``, or among the steps; predictions and importances come from the saved copy.
    """
    split = split_sample(draw_training_sample(clean_flights, folder, rows, seed), folder, test_fraction, seed)
    encoding = encoding_of(split)
    train = split.where(F.col("part") == "train")
    model_path = model_path or f"{folder}/model"
    dm.save_model(dm.fit_forest(train, encoding, dm.class_weights(train)), encoding, model_path)
    model, encoding = dm.load_model(split.sparkSession, model_path)
    predictions = dm.predict(model, split.where(F.col("part") == "test"), encoding)
    return ModelRun(split, encoding, model, write_stage(predictions, f"{folder}/predictions"))


def model_tables(run: ModelRun) -> dict[str, DataFrame]:
    """The three stored model tables: metrics, top-ten importances and the 2x2 confusion matrix."""
    top = run.importances().orderBy(F.desc("Importance"), F.asc("Feature")).limit(10)
    return {
        "model_metrics": dm.model_metrics(run.predictions),
        "feature_importance": top,
        "confusion_matrix": dm.confusion_matrix(run.predictions),
    }


def build_store(inputs: Inputs, results_root: str, report_rows: int | None = REPORT_ROWS) -> ResultStore:
    """Compute all five result tables from ``inputs`` and commit them as one build.

    Readers see the earlier build until the commit, then this one.
    ``report_rows`` is the size of the stored report sample, or None for all flights.
    """
    spark = inputs.flights.sparkSession
    store = ResultStore(spark, results_root)
    with job_folder(spark, "build") as folder:
        cleaned = enrich.clean_flights(inputs.flights, inputs.airlines, inputs.airports)
        flights = write_stage(cleaned, f"{folder}/clean-flights")
        store.publish_build({
            "airport_data": segment_airports(flights, folder),
            "flights_sample": draw_report_sample(flights, report_rows),
            **model_tables(train_model(flights, folder)),
        })
    return store


def built_store(spark: SparkSession, data_dir: str) -> ResultStore:
    """A new result store holding one complete build of ``data_dir``."""
    return build_store(read_inputs(spark, data_dir), new_run_dir(spark, "results"))
