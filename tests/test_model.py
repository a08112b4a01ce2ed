"""Laws of the delay model on the sf0.001 tables: sample, split, encoding, weights, forest, metrics."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tarmac.plans import model, results
from tarmac.plans.common import clean


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, small, tmp_path_factory):
    return results.train_model(clean(spark, small), str(tmp_path_factory.mktemp("model")))


def test_sample_split_and_levels(spark, small):
    sample = model.training_sample(spark, small)
    m = sample.count()
    assert m == clean(spark, small).count()
    split = model.train_test_split(spark, small)
    assert split.where("part = 'test'").count() == math.ceil(3 * m / 10) and split.count() == m
    names = [r.Feature for r in model.feature_levels(spark, small).orderBy("position").collect()]
    airlines = sorted({r.AIRLINE_NAME for r in sample.collect() if r.AIRLINE_NAME is not None})
    seasons = sorted({r.SEASON for r in sample.collect() if r.SEASON is not None})
    assert names == ["MONTH", "DAY_OF_WEEK", "DISTANCE"] + [f"AIRLINE_NAME_{a}" for a in airlines[1:]] + [
        f"SEASON_{s}" for s in seasons[1:]]
    for row in model.dummy_encode(spark, small).limit(500).collect():
        air, season = row.features[3:2 + len(airlines)], row.features[2 + len(airlines):]
        assert sum(air) <= 1 and sum(season) <= 1 and set(air) | set(season) <= {0.0, 1.0}


def test_a_real_draw_has_the_asked_size_and_repeats(spark, small, scratch):
    draws = [results.draw_training_sample(clean(spark, small), f"{scratch}/{i}", rows=500) for i in range(2)]
    first, second = (sorted(r.FLIGHT_ID for r in draw.collect()) for draw in draws)
    assert first == second and len(first) == 500


def test_weights_balance_the_classes(spark, small):
    rows = model.balanced_class_weights(spark, small).collect()
    t = sum(r.rows for r in rows)
    for r in rows:
        assert math.isclose(r.rows * r.weight, t / len(rows))


def test_forest_learns_and_metrics_agree_with_counts(run):
    info = model.model_settings(run).first()
    assert info.num_trees == 50 and info.max_depth <= 10
    preds = run.predictions.collect()
    assert {p.PREDICTION for p in preds} == {0, 1}
    counts = Counter((p.IS_DELAYED, p.PREDICTION) for p in preds)
    tp, fp, fn, tn = counts[1, 1], counts[0, 1], counts[1, 0], counts[0, 0]
    assert 0.5 * (tp / (tp + fn) + tn / (tn + fp)) > 0.5
    tables = results.model_tables(run)
    metrics = {r.Metric: r.Value for r in tables["model_metrics"].collect()}
    assert math.isclose(metrics["Accuracy"], (tp + tn) / len(preds))
    assert math.isclose(metrics["Precision"], tp / (tp + fp))
    assert math.isclose(metrics["Recall"], tp / (tp + fn))
    matrix = {r.Actual: (r.Predicted_OnTime, r.Predicted_Delayed) for r in tables["confusion_matrix"].collect()}
    assert matrix == {"Actual_OnTime": (tn, fp), "Actual_Delayed": (fn, tp)}
    weights = {r.Feature: r.Importance for r in run.importances().collect()}
    assert abs(sum(weights.values()) - 1) < 1e-9 and min(weights.values()) >= 0
    ranking = model.feature_ranking(tables["feature_importance"]).orderBy("rank").collect()
    assert [(r.Feature, r.Weight) for r in ranking] == sorted(weights.items(), key=lambda f: (-f[1], f[0]))[:10]


def test_metrics_are_zero_on_empty_denominators(spark):
    from tarmac.operators import delay_model as dm

    preds = spark.createDataFrame([(1, 0, 0), (2, 0, 0)], "FLIGHT_ID bigint, IS_DELAYED int, PREDICTION int")
    got = {r.Metric: r.Value for r in dm.model_metrics(preds).collect()}
    assert got == {"Accuracy": 1.0, "Precision": 0.0, "Recall": 0.0}
    matrix = {r.Actual: (r.Predicted_OnTime, r.Predicted_Delayed) for r in dm.confusion_matrix(preds).collect()}
    assert matrix == {"Actual_OnTime": (2, 0), "Actual_Delayed": (0, 0)}


def test_scorecard_and_cells_fill_missing_with_zero(spark):
    metrics = spark.createDataFrame([("Accuracy", 0.5), ("accuracy", 0.9)], "Metric string, Value double")
    assert tuple(model.scorecard(metrics).first()) == (0.5, 0.0, 0.0)
    matrix = spark.createDataFrame([("Actual_Delayed", 3, 4)], "Actual string, Predicted_OnTime bigint, "
                                                                "Predicted_Delayed bigint")
    got = {(r.Actual, r.Predicted): r.Count for r in model.cells(matrix).collect()}
    assert got == {("On Time", "On Time"): 0, ("On Time", "Delayed"): 0,
                   ("Delayed", "On Time"): 3, ("Delayed", "Delayed"): 4}
