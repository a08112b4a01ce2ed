"""Result tables: atomic commits, idempotent creation, schema-replacing overwrite and the key check."""

from __future__ import annotations

from tarmac.plans.build import validate_table
from tarmac.sources.results import RESULT_TABLES, ResultStore, declared_schema, overwrite_table


def _tables(spark, marker: float):
    return {
        "airport_data": spark.createDataFrame([("A", 1.0, 2.0, marker, 3, 0), ("A", 5.0, 6.0, 1.0, 1, 1)],
                                              declared_schema("airport_data")),
        "flights_sample": spark.createDataFrame([("X", marker, "Winter", 1)], declared_schema("flights_sample")),
        "model_metrics": spark.createDataFrame([("Accuracy", marker)], declared_schema("model_metrics")),
        "feature_importance": spark.createDataFrame([("MONTH", 1.0)], declared_schema("feature_importance")),
        "confusion_matrix": spark.createDataFrame([("Actual_OnTime", 1, 0), ("Actual_Delayed", 0, 1)],
                                                  declared_schema("confusion_matrix")),
    }


def test_uncommitted_writes_stay_invisible_and_a_rerun_commits_one_build(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    store.publish_build(_tables(spark, 1.0))
    # A stopped build: its table files exist but no commit names them.
    _tables(spark, 2.0)["model_metrics"].write.parquet(f"{scratch}/store/builds/stopped/model_metrics")
    assert store.read("model_metrics").first().Value == 1.0
    store.publish_build(_tables(spark, 3.0))
    assert {store.read(t).schema == declared_schema(t) for t in RESULT_TABLES} == {True}
    assert store.read("model_metrics").first().Value == 3.0
    assert store.read("flights_sample").first().ARRIVAL_DELAY == 3.0


def test_create_missing_is_idempotent_and_keeps_existing_rows(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    assert store.create_missing() == list(RESULT_TABLES)
    assert store.create_missing() == []
    store.publish({"model_metrics": _tables(spark, 7.0)["model_metrics"]})
    store.create_missing()
    assert store.read("model_metrics").first().Value == 7.0
    assert store.read("airport_data").count() == 0


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double").write.parquet(path)
    new = spark.createDataFrame([("n", 1.5), ("n", 1.5)], "name string, v double")
    back = overwrite_table(new, path)
    first = back.collect()
    assert back.columns == ["name", "v"] and len(first) == 2
    assert overwrite_table(new, path).collect() == first


def test_validation_counts_shared_and_null_keys(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0, 1.0, 3, 0), ("A", 5.0, 6.0, 1.0, 1, 1), (None, 0.0, 0.0, 0.0, 1, 2),
                                ("B", 0.0, 0.0, 0.0, 1, 2)], declared_schema("airport_data"))
    r = validate_table(df, "airport_data").first()
    assert (r.rows, r.duplicate_keys, r.null_keys, r.columns_ok) == (4, 2, 1, True)
    bad = spark.createDataFrame([("Accuracy", 1)], "Metric string, Value int")
    assert validate_table(bad, "model_metrics").first().columns_ok is False


def test_overlapping_builds_do_not_mix(spark, scratch):
    """A build that starts and ends inside another one is replaced by it as a whole."""
    outer, inner = ResultStore(spark, scratch), ResultStore(spark, scratch)
    empty = {name: spark.createDataFrame([], declared_schema(name)) for name in RESULT_TABLES}

    class Interrupting(dict):
        def __getitem__(self, name):
            if name == list(RESULT_TABLES)[2]:
                inner.publish_build(empty)
            return super().__getitem__(name)

    build = outer.publish_build(Interrupting(empty))
    assert all(build in location for location in outer.locations().values())
