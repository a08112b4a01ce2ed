"""Reports over thirteen flights made up for the test, with answers worked out by hand.

Airport A is busy, B is late, C and D are small and punctual.
"""

from __future__ import annotations

import json

import pytest

from tarmac.plans import airports, build, cleaning, csv_files, model, reports, streams

# Airport: flights, delay in minutes, airline.
PLACES = {"A": (6, 10.0, "XX"), "B": (3, 40.0, "YY"), "C": (2, 0.0, "XX"), "D": (2, 1.0, "XX")}
AIRPORT_ROWS = {("A", 10.0, 6, 2), ("B", 40.0, 3, 0), ("C", 0.0, 2, 1), ("D", 1.0, 2, 1)}
HEADER = "MONTH,DAY_OF_WEEK,AIRLINE,ORIGIN_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,DIVERTED,CANCELLED"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("thirteen"))
    rows = [(1, 1, airline, place, delay, delay, 500, 0, 0)
            for place, (flights, delay, airline) in PLACES.items() for _ in range(flights)]
    types = "long, long, string, string, double, double, long, long, long".split(", ")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(HEADER.split(","), types, strict=True))
    flights = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"FLIGHT_ID long, {schema}")
    flights.selectExpr("*", "timestamp '2025-01-02 00:00:00' AS RECEIVED_AT").write.parquet(f"{folder}/flights.parquet")
    names = [("XX", "Ex Air"), ("YY", "Why Air")]
    spark.createDataFrame(names, "iata_code string, airline string").write.parquet(f"{folder}/airlines.parquet")
    places = [(name, name, 10.0 + i, 20.0) for i, name in enumerate(PLACES)]
    schema = "IATA_CODE string, AIRPORT string, LATITUDE double, LONGITUDE double"
    spark.createDataFrame(places, schema).write.parquet(f"{folder}/airports.parquet")
    texts = [HEADER, *[",".join(map(str, row)) for row in rows], "bad,line"]
    lines = [("f.csv", number, text) for number, text in enumerate(texts, start=1)]
    schema = "FILE_NAME string, LINE_NUMBER long, LINE string"
    spark.createDataFrame(lines, schema).write.parquet(f"{folder}/flight_csv_lines.parquet")
    return folder


@pytest.mark.parametrize("query", [build.airport_segmentation_job, build.table_scan])
def test_stored_airports(spark, data_dir, query):
    rows = query(spark, data_dir).collect()
    assert {(r.ORIGIN_AIRPORT_NAME, r.AVG_DELAY, r.TOTAL_FLIGHTS, r.CLUSTER) for r in rows} == AIRPORT_ROWS


def test_cluster_reports(spark, data_dir):
    listing = airports.cluster_listing(spark, data_dir).orderBy("row_order").collect()
    assert [(r.row_order, r.CLUSTER, r.ORIGIN_AIRPORT_NAME) for r in listing] == [
        (1, 0, "B"), (2, 1, "D"), (3, 1, "C"), (4, 2, "A")]
    profile = {tuple(r) for r in airports.cluster_profile(spark, data_dir).collect()}
    assert profile == {(0, 1, 40.0, 3.0), (1, 2, 0.5, 2.0), (2, 1, 10.0, 6.0)}
    segments = {r.ORIGIN_AIRPORT_NAME: r.SEGMENT for r in airports.cluster_segments(spark, data_dir).collect()}
    assert segments == {"A": "Critical Hubs", "B": "Small/Unstable", "C": "Efficient", "D": "Efficient"}
    points = {tuple(r) for r in airports.cluster_scatter_points(spark, data_dir).collect()}
    assert points == {(flights, delay, cluster) for _, delay, flights, cluster in AIRPORT_ROWS}


def test_cluster_counts(spark, data_dir):
    """Both z-scores have a total of one per airport, and as many clusters as airports cost nothing."""
    rows = {r.k: r for r in airports.compare_cluster_counts(spark, data_dir).collect()}
    assert sorted(rows) == [2, 3, 4] and {r.airports for r in rows.values()} == {4}
    assert rows[4].cost == pytest.approx(0) and rows[4].explained == pytest.approx(1) and rows[4].silhouette == 0
    # With three clusters only C and D share one: half their squared distance, one minute of delay.
    delays = [10.0, 40.0, 0.0, 1.0]
    mean = sum(delays) / 4
    assert rows[3].cost == pytest.approx(0.5 / (sum((d - mean) ** 2 for d in delays) / 4))
    assert rows[3].explained == pytest.approx(1 - rows[3].cost / 8) and rows[3].smallest == 1


def test_sample_reports(spark, data_dir):
    want = sorted(("Ex Air" if a == "XX" else "Why Air", d, "Winter", 1) for n, d, a in PLACES.values() for _ in range(n))
    for query in (reports.report_sample, reports.publish_flights_sample, build.projected_scan):
        assert sorted(map(tuple, query(spark, data_dir).collect())) == want
    ranking = reports.airline_ranking(spark, data_dir).orderBy("rank").collect()
    assert [tuple(r) for r in ranking] == [(1, "Why Air", 40.0), (2, "Ex Air", 6.2)]


def test_input_checks(spark, data_dir):
    assert cleaning.approx_column_medians(spark, data_dir).first().DEPARTURE_DELAY == 10.0
    features = cleaning.available_features(spark, data_dir).orderBy("position").collect()
    assert [r.feature for r in features] == ["MONTH", "DAY_OF_WEEK", "DISTANCE", "AIRLINE_NAME", "SEASON"]


def test_whole_builds(spark, data_dir):
    # Three numbers, and the second of two airlines; all flights are in winter.
    counts = {"airport_data": 4, "flights_sample": 13, "model_metrics": 3, "feature_importance": 4, "confusion_matrix": 2}
    loaded = {r.table_name: r for r in build.load_results(spark, data_dir).collect()}
    assert {name: r.row_count for name, r in loaded.items()} == counts
    assert loaded["model_metrics"]["columns"] == ["Metric", "Value"]
    from_csv = csv_files.build_results_from_csv(spark, data_dir).collect()
    assert {r.table_name: r.row_count for r in from_csv} == counts | {"quarantine": 1}


def test_dashboard_and_model_reports(spark, data_dir):
    panels = {}
    for row in reports.dashboard_reports(spark, data_dir).collect():
        panels.setdefault(row.panel, []).append(json.loads(row.row))
    assert panels["operational_summary"] == [{"airports": 4, "global_average_delay": 12.75, "flight_volume": 13}]
    assert panels["delay_by_season"] == [{"Season": "Winter", "Average_Delay": pytest.approx(182 / 13)}]
    assert len(panels) == 11 and len(panels["top_features"]) == 4 and len(panels["confusion_cells"]) == 4
    metrics = {r.Metric for r in model.delay_model_job(spark, data_dir).collect()}
    assert metrics == {"Accuracy", "Precision", "Recall"}
    assert [r["rank"] for r in model.top_features(spark, data_dir).collect()] == [1, 2, 3, 4]


def test_running_airport_profile(spark, data_dir):
    rows = streams.streaming_airport_profile(spark, data_dir).collect()
    assert {(r.ORIGIN_AIRPORT_NAME, r.AVG_DELAY, r.TOTAL_FLIGHTS) for r in rows} == {row[:3] for row in AIRPORT_ROWS}
