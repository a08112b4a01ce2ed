"""An 11-flight edge case, made up for the test, with answers worked out by hand.

It has a southern airport, one on the equator, one without coordinates, an
unknown airline, a numeric origin code, a missing month, missing delays and
cancelled, diverted and unflagged rows.
"""

from __future__ import annotations

import math

import pytest

from tarmac.functions.columns import delay_label
from tarmac.operators import delay_model as dm
from tarmac.operators import enrich
from tarmac.operators import profile as prof
from tarmac.plans.model import TRAINING_SAMPLE_COLUMNS
from tarmac.plans.reports import airline_delays, season_delays
from tarmac.sources.tables import AIRLINE_TYPES, AIRPORT_TYPES, FLIGHT_TYPES, read_csv_table

AIRLINES = "iata_code,airline\nAA,Alpha Air Inc.\nBB,Beta Air\n"
AIRPORTS = """IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE
NOR,North Field,N,S1,XX,40,-100
SOU,South Field,S,S2,XX,-30,150
EQU,Equator Field,E,S3,XX,0,10
BLK,Blank Field,B,S4,XX,,
IDL,Idle Field,I,S5,XX,-60,20
"""
FLIGHTS = """FLIGHT_ID,MONTH,DAY_OF_WEEK,AIRLINE,ORIGIN_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,CANCELLED,DIVERTED
1,1,1,AA,NOR,10,15,500,0,0
2,7,2,AA,NOR,20,16,500,0,0
3,1,3,BB,SOU,,30,900,0,0
4,4,4,BB,SOU,-4,,900,0,0
5,4,5,ZZ,EQU,5,-10,300,0,0
6,10,6,AA,BLK,0,0,200,0,0
7,12,7,BB,10001,40,45,700,0,0
8,,1,AA,NOR,,2,500,0,0
9,6,1,AA,NOR,999,999,500,1,0
10,6,1,AA,NOR,999,999,500,0,1
11,6,1,AA,NOR,999,999,500,,0
"""


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, text in (("airlines", AIRLINES), ("airports", AIRPORTS), ("flights", FLIGHTS)):
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    flights = read_csv_table(spark, str(folder / "flights.csv"), FLIGHT_TYPES)
    airlines = read_csv_table(spark, str(folder / "airlines.csv"), AIRLINE_TYPES)
    airports = read_csv_table(spark, str(folder / "airports.csv"), AIRPORT_TYPES)
    enriched = enrich.enriched_completed(flights, airlines, airports)
    medians = enrich.median_values(enriched)
    return medians, enrich.clean_flights(flights, airlines, airports).cache()


def test_filter_medians_seasons_and_labels(cleaned):
    medians, clean = cleaned
    assert medians == {"DEPARTURE_DELAY": 7.5, "ARRIVAL_DELAY": 15.0, "LATITUDE": 20.0, "LONGITUDE": -45.0}
    rows = sorted(clean.collect(), key=lambda r: r.FLIGHT_ID)
    assert [r.FLIGHT_ID for r in rows] == list(range(1, 9))
    assert [r.SEASON for r in rows] == ["Winter", "Summer", "Summer", "Autumn", "Spring", "Autumn", "Winter", "Autumn"]
    labels = [r[0] for r in clean.orderBy("FLIGHT_ID").select(delay_label("ARRIVAL_DELAY")).collect()]
    assert labels == [0, 1, 1, 0, 0, 0, 1, 0]


def test_airport_profile_and_summary(cleaned):
    _, clean = cleaned
    profile = {r.ORIGIN_AIRPORT_NAME: (r.LATITUDE, r.LONGITUDE, r.AVG_DELAY, r.TOTAL_FLIGHTS)
               for r in prof.airport_profile(clean).collect()}
    assert profile == {"North Field": (40.0, -100.0, 12.5, 2), "Equator Field": (0.0, 10.0, 5.0, 1),
                       "South Field": (-30.0, 150.0, 1.75, 2), "Blank Field": (20.0, -45.0, 0.0, 1)}
    summary = prof.operational_summary(prof.airport_profile(clean)).first()
    assert (summary.airports, summary.global_average_delay, summary.flight_volume) == (4, 4.8125, 6)


def test_season_and_airline_reports(cleaned):
    _, clean = cleaned
    seasons = {r.Season: r.Average_Delay for r in season_delays(clean).collect()}
    assert seasons.keys() == {"Autumn", "Spring", "Summer", "Winter"}
    assert math.isclose(seasons["Autumn"], 17 / 3) and seasons["Spring"] == -10 and seasons["Summer"] == 23
    assert seasons["Winter"] == 30
    airlines = {r.Airline: r.Average_Delay for r in airline_delays(clean).collect()}
    assert airlines == {"Beta Air": 30.0, "Alpha Air Inc.": 8.25}


def test_encoding_and_class_weights(cleaned):
    _, clean = cleaned
    sample = clean.withColumn(dm.LABEL, delay_label("ARRIVAL_DELAY")).select(*TRAINING_SAMPLE_COLUMNS)
    levels = {c: dm.sorted_levels(sample, c) for c in dm.CATEGORICAL_FEATURES}
    enc = dm.Encoding(levels, dm.numeric_medians(sample))
    assert enc.names == ["MONTH", "DAY_OF_WEEK", "DISTANCE", "AIRLINE_NAME_Beta Air", "SEASON_Spring",
                         "SEASON_Summer", "SEASON_Winter"]
    row5 = sample.where("FLIGHT_ID = 5").select(dm.feature_array(enc).alias("f")).first().f
    assert row5[3] == 0.0
    weights = {r.IS_DELAYED: r.weight for r in dm.class_weights(sample).collect()}
    assert math.isclose(weights[0], 0.8) and math.isclose(weights[1], 8 / 6)


@pytest.mark.parametrize("labels,preds,expected", [
    ([0, 0, 0, 0, 0, 1, 1, 1], [0, 0, 0, 1, 1, 0, 1, 1], (0.625, 0.5, 2 / 3, (3, 2), (1, 2))),
    ([0, 0, 1, 1], [0, 0, 0, 0], (0.5, 0.0, 0.0, (2, 0), (2, 0))),
    ([0, 0], [0, 0], (1.0, 0.0, 0.0, (2, 0), (0, 0))),
])
def test_evaluation_cases(spark, labels, preds, expected):
    df = spark.createDataFrame([(i, y, p) for i, (y, p) in enumerate(zip(labels, preds))],
                               "FLIGHT_ID bigint, IS_DELAYED int, PREDICTION int")
    metrics = {r.Metric: r.Value for r in dm.model_metrics(df).collect()}
    matrix = {r.Actual: (r.Predicted_OnTime, r.Predicted_Delayed) for r in dm.confusion_matrix(df).collect()}
    acc, precision, recall, on_time, delayed = expected
    assert math.isclose(metrics["Accuracy"], acc) and math.isclose(metrics["Precision"], precision)
    assert math.isclose(metrics["Recall"], recall)
    assert matrix == {"Actual_OnTime": on_time, "Actual_Delayed": delayed}
