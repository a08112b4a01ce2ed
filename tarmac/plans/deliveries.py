"""Deliveries of flight records, merged one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir
from tarmac.sources.flight_table import merge_delivery
from tarmac.sources.tables import read_flights, read_or_empty


def merge_flight_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table after merging the records delivered in each quarter, one quarter at a time."""
    flights = read_flights(spark, data_dir)
    path = new_run_dir(spark, "merged-flights")
    quarter = F.date_trunc("quarter", "RECEIVED_AT")
    for row in flights.select(quarter.alias("start")).distinct().orderBy("start").collect():
        merge_delivery(flights.where(quarter == F.lit(row["start"])), path)
    return read_or_empty(spark, path, flights.schema).select(*flights.columns)


MERGE_FLIGHT_DELIVERIES_SQL = """
SELECT DISTINCT * REPLACE (
  CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS DEPARTURE_DELAY,
  CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS ARRIVAL_DELAY)
FROM flights
"""
