"""The build job end to end: five declared tables, sizes by rule, and a rerun replacing the first build."""

from __future__ import annotations

from tarmac.plans.build import run_build
from tarmac.plans.common import clean
from tarmac.plans.reports import report_values
from tarmac.sources.results import RESULT_TABLES, ResultStore, declared_schema, load_tables


def test_build_writes_five_declared_tables_and_a_rerun_replaces_them(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    root = f"{scratch}/results"
    first = {r.table_name: r.row_count for r in run_build(spark, data_dir, root).collect()}
    store = ResultStore(spark, root)
    first_paths = store.locations()
    completed = clean(spark, data_dir).count()
    assert first["flights_sample"] == min(100_000, completed)
    assert first["model_metrics"] == 3 and first["confusion_matrix"] == 2 and first["feature_importance"] == 10
    assert first["airport_data"] == store.read("airport_data").select("ORIGIN_AIRPORT_NAME", "LATITUDE",
                                                                        "LONGITUDE").distinct().count()
    for name in RESULT_TABLES:
        assert store.read(name).schema == declared_schema(name)
    assert_report_values_match(load_tables(store))
    second = {r.table_name: r.row_count for r in run_build(spark, data_dir, root).collect()}
    assert second == first
    assert all(store.locations()[t] != first_paths[t] for t in RESULT_TABLES)


def assert_report_values_match(tables):
    """The printed summary and scorecard agree with the stored tables, figure by figure."""
    airports = tables["airport_data"].select("AVG_DELAY", "TOTAL_FLIGHTS").collect()
    metrics = {r.Metric: r.Value for r in tables["model_metrics"].collect()}
    got = report_values(tables).collect()
    assert len(got) == 1
    row = got[0].asDict()
    assert row["airports"] == str(len(airports))
    average = sum(r.AVG_DELAY for r in airports) / len(airports)
    assert row["global_average_delay"] == f"{average:.2f} min"
    assert row["flight_volume"] == f"{sum(r.TOTAL_FLIGHTS for r in airports):,}".replace(",", ".")
    for name, column in (("Accuracy", "accuracy"), ("Precision", "precision"), ("Recall", "recall")):
        assert row[column] == f"{metrics.get(name, 0.0) * 100:.1f}%"
