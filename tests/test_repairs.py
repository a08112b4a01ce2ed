"""Five-digit airport codes are named by the distances of their flights; the flights are made up for the test."""

from __future__ import annotations

from tarmac.operators.airport_codes import code_routes
from tarmac.plans.repairs import repair_flights

# On the equator a degree is 69.09 miles long.
PLACES = [("AAA", "A", 0.0, 0.0), ("BBB", "B", 0.0, 10.0), ("CCC", "C", 0.0, -10.0), ("DDD", "D", 20.0, 0.0), ("EEE", "E", None, 5.0),
          ("55555", "Known", 60.0, 60.0)]


def test_codes_are_named_by_distance_and_replaced_at_both_ends(spark, scratch):
    airports = spark.createDataFrame(PLACES, "IATA_CODE string, AIRPORT string, LATITUDE double, LONGITUDE double")
    rows = [
        ("10001", "AAA", 691), ("CCC", "10001", 1382), ("EEE", "10001", 5),  # only B lies 691 miles from A and 1382 from C
        ("10002", "AAA", 691), ("AAA", "10002", 691),  # B and C fit alike
        ("10003", "BBB", 691),  # a single flight proves nothing
        ("10004", "AAA", 1382), ("10004", "AAA", 1382), ("10004", "BBB", 7), ("10004", "BBB", 7),  # D fits half, not more
        ("10001", "10001", 0), ("10001", "10002", None), ("55555", "AAA", 691), ("1000", "AAA", 691), ("10001\n", "AAA", 691),
        (None, "BBB", 691),
    ]
    flights = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                    "FLIGHT_ID long, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DISTANCE long")
    delivered = flights.union(flights.where("FLIGHT_ID = 0"))
    codes = repair_flights(delivered, airports, f"{scratch}/codes", f"{scratch}/flights")
    assert {tuple(row) for row in codes.collect()} == {
        ("10001", 5, "BBB", "B", 2), ("10002", 3, None, None, None), ("10003", 1, None, None, None), ("10004", 4, None, None, None)}
    stored = spark.read.parquet(f"{scratch}/flights").collect()
    swap = {"10001": "BBB"}
    wanted = [(i, swap.get(start, start), swap.get(end, end), miles) for i, (start, end, miles) in enumerate(rows)]
    assert sorted(map(tuple, stored), key=lambda row: row[0]) == [wanted[0], *wanted]


def test_no_codes(spark, scratch):
    airports = spark.createDataFrame(PLACES, "IATA_CODE string, AIRPORT string, LATITUDE double, LONGITUDE double")
    flights = spark.createDataFrame([], "FLIGHT_ID long, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DISTANCE long")
    assert code_routes(flights, airports).isEmpty()
    assert repair_flights(flights, airports, f"{scratch}/codes", f"{scratch}/flights").isEmpty()
