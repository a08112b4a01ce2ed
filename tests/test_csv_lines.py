"""CSV typing and quarantine on a few delivered lines made up for the test, dirt included."""

from __future__ import annotations

from tarmac.plans.csv_files import ingest_csv
from tarmac.sources.csv_lines import header_map

HEADER_A = "\ufeffYEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT," \
           "DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,DISTANCE,DIVERTED,CANCELLED\r"
# File b has lower-case names in another order and lacks DISTANCE and DAY_OF_WEEK.
HEADER_B = "cancelled,diverted,arrival_delay,departure_delay,destination_airport,origin_airport," \
           "tail_number,flight_number,airline,day,month,year"

LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, '2025,07,4,5,UK,4501,"N1",GCQ,BUD,67.0,48.0,1630,0,0\r'),
    ("a.csv", 3, "2025, 3 ,1,6, AA ,12,N2,XYZ,ABC,NA,N/A, 99 ,0,0\r"),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "2025,--,1,6,AA,12,N2,XYZ,ABC,1,2,99,0,0\r"),
    ("a.csv", 6, "2025,1,1\r"),
    ("a.csv", 7, HEADER_A.lstrip("\ufeff")),
    ("a.csv", 8, "2025,7.5,4,5,UK,4501,N1,GCQ,BUD,1,2,1630,0,0\r"),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "0,0,-3.0,NULL,BUB,RGI,NaN,2673,RQ,23,11,2025"),
    ("b.csv", 3, "0,1,,,BUB,RGI,,2673,,23,11,2025,extra"),
]


def test_lines_become_typed_rows_or_quarantine_with_reasons(spark, scratch):
    lines = spark.createDataFrame(LINES, "FILE_NAME string, LINE_NUMBER bigint, LINE string")
    flights, quarantine = ingest_csv(lines, f"{scratch}/out")
    rows = {(r.FILE_NAME, r.LINE_NUMBER): r.asDict() for r in flights.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    a2 = rows[("a.csv", 2)]
    assert (a2["MONTH"], a2["TAIL_NUMBER"], a2["DEPARTURE_DELAY"], a2["DISTANCE"]) == (7, "N1", 67.0, 1630)
    a3 = rows[("a.csv", 3)]
    assert (a3["MONTH"], a3["AIRLINE"], a3["DEPARTURE_DELAY"], a3["ARRIVAL_DELAY"], a3["DISTANCE"]) == (
        3, " AA ", None, None, 99)
    b2 = rows[("b.csv", 2)]
    assert (b2["YEAR"], b2["ARRIVAL_DELAY"], b2["DEPARTURE_DELAY"], b2["TAIL_NUMBER"], b2["DISTANCE"],
            b2["DAY_OF_WEEK"], b2["AIRLINE"]) == (2025, -3.0, None, None, None, None, "RQ")
    reasons = {(r.FILE_NAME, r.LINE_NUMBER): (r.REASON, r.LINE) for r in quarantine.collect()}
    assert {k: v[0] for k, v in reasons.items()} == {
        ("a.csv", 4): "blank", ("a.csv", 5): "bad_value", ("a.csv", 6): "field_count",
        ("a.csv", 7): "bad_value", ("a.csv", 8): "bad_value", ("b.csv", 3): "field_count",
    }
    assert reasons[("a.csv", 6)][1] == "2025,1,1\r"


def test_header_map_binds_names_in_any_case(spark):
    lines = spark.createDataFrame(LINES, "FILE_NAME string, LINE_NUMBER bigint, LINE string")
    got = {(r.FILE_NAME, r.position): (r.header, r.column) for r in header_map(lines).collect()}
    assert got[("a.csv", 1)] == ("YEAR", "YEAR")
    assert got[("a.csv", 14)] == ("CANCELLED", "CANCELLED")
    assert got[("b.csv", 3)] == ("arrival_delay", "ARRIVAL_DELAY")
    assert len([k for k in got if k[0] == "b.csv"]) == 12
