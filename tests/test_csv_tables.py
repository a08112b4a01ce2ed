"""CSV dimension tables round-trip into the same conformed rows as their Parquet copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.sources.tables import AIRPORT_TYPES, read_airports, read_csv_table, read_table
from tests.oracle import multiset


def test_airports_csv_round_trip(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    source = read_table(spark, data_dir, "airports")
    source.write.option("header", True).csv(f"{scratch}/airports")
    from_csv = read_csv_table(spark, f"{scratch}/airports", AIRPORT_TYPES)
    want = read_airports(spark, data_dir)
    cols = ["IATA_CODE", "AIRPORT", "LATITUDE", "LONGITUDE"]
    assert multiset(from_csv.select(*cols).collect()) == multiset(want.select(*cols).collect())


def test_missing_tokens_and_padded_numbers(spark, scratch):
    # Rows made up for the test: a missing token, a blank and a zero-padded month.
    path = f"{scratch}/f.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("month,arrival_delay,airline\n07,NA,AA\n,12.0,N/A\n")
    df = read_csv_table(spark, path, {"MONTH": "bigint", "ARRIVAL_DELAY": "double", "AIRLINE": "string"})
    assert [tuple(r) for r in df.orderBy(F.col("MONTH").asc_nulls_last()).collect()] == [(7, None, "AA"), (None, 12.0, None)]


def test_malformed_numbers_become_null(spark, scratch):
    """The bad month is made up for the test."""
    spark.createDataFrame([("month",), ("7",), ("x7",)], "value string").coalesce(1).write.text(f"{scratch}/bad")
    rows = read_csv_table(spark, f"{scratch}/bad", {"MONTH": "bigint"}).collect()
    assert [row["MONTH"] for row in rows] == [7, None]
