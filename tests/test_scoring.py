"""Scores of the newest month and merged deliveries, over flights made up for the test."""

from __future__ import annotations
from tarmac.sources.flight_table import merge_delivery
from tarmac.sources.tables import AIRLINE_TYPES, AIRPORT_TYPES, FLIGHT_TYPES, Inputs, conform


def _inputs(spark, flights):
    airlines = conform(spark.createDataFrame([("XX", "Ex Air")], "iata_code string, airline string"), AIRLINE_TYPES)
    places = spark.createDataFrame([("AAA", "A", 1.0, 1.0)], "IATA_CODE string, AIRPORT string, LATITUDE double, "
                                                             "LONGITUDE double")
    return Inputs(conform(flights, FLIGHT_TYPES), airlines, conform(places, AIRPORT_TYPES))


def test_merging_twice_and_in_any_order_keeps_each_record_once(spark, scratch):
    rows = [(i, 2025, None if i == 5 else i % 3, float("nan") if i == 4 else 1.0) for i in range(10)]
    flights = spark.createDataFrame(rows, "FLIGHT_ID long, YEAR long, MONTH long, DEPARTURE_DELAY double")
    parts = [flights.where("FLIGHT_ID >= 4"), flights.where("FLIGHT_ID < 6"), flights.where("FLIGHT_ID >= 4")]
    for part in parts:
        merge_delivery(part.unionByName(part), f"{scratch}/merged")
    merged = spark.read.parquet(f"{scratch}/merged").orderBy("FLIGHT_ID").collect()
    assert [(r.FLIGHT_ID, r.MONTH, r.DEPARTURE_DELAY) for r in merged] == [
        (i, month, None if i == 4 else 1.0) for i, _, month, _ in rows]
