"""Shared building blocks for the query functions of ``tarmac.plans``.

Each public query function takes ``(spark, data_dir)``: the session and the
folder holding the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.enrich import (
    IMPUTED_COLUMNS,
    CLEAN_COLUMNS,
    add_season,
    enriched_completed,
    impute_with,
    median_values,
)
from tarmac.sources.tables import read_inputs


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights joined to airline and airport, before imputation."""
    i = read_inputs(spark, data_dir)
    return enriched_completed(i.flights, i.airlines, i.airports)


def medians(spark: SparkSession, data_dir: str) -> dict:
    """Exact medians of the imputed columns over completed flights, as the input is now."""
    return median_values(enriched(spark, data_dir), IMPUTED_COLUMNS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flights table, lazily: completed, enriched, imputed, with SEASON."""
    imputed = impute_with(enriched(spark, data_dir), medians(spark, data_dir))
    return add_season(imputed).select(*CLEAN_COLUMNS)


# The same chain in SQL (DuckDB dialect): completed flights with airline and
# origin airport attached, NaN read as null, before imputation.  Queries that
# state their answer in SQL build on these views.
ENRICHED_FLIGHTS_SQL = """
enriched AS (
  SELECT f.FLIGHT_ID, f.AIRLINE, f.ORIGIN_AIRPORT, f.MONTH, f.DAY_OF_WEEK, f.DISTANCE,
         CASE WHEN isnan(f.DEPARTURE_DELAY) THEN NULL ELSE f.DEPARTURE_DELAY END AS DEPARTURE_DELAY,
         CASE WHEN isnan(f.ARRIVAL_DELAY) THEN NULL ELSE f.ARRIVAL_DELAY END AS ARRIVAL_DELAY,
         al.airline AS AIRLINE_NAME, ap.AIRPORT AS ORIGIN_AIRPORT_NAME,
         CASE WHEN isnan(ap.LATITUDE) THEN NULL ELSE ap.LATITUDE END AS LATITUDE,
         CASE WHEN isnan(ap.LONGITUDE) THEN NULL ELSE ap.LONGITUDE END AS LONGITUDE
  FROM flights f
  LEFT JOIN airlines al ON f.AIRLINE = al.iata_code
  LEFT JOIN airports ap ON CAST(f.ORIGIN_AIRPORT AS VARCHAR) = ap.IATA_CODE
  WHERE f.CANCELLED = 0 AND f.DIVERTED = 0
),
medians AS (
  SELECT median(DEPARTURE_DELAY) AS m_dep, median(ARRIVAL_DELAY) AS m_arr,
         median(LATITUDE) AS m_lat, median(LONGITUDE) AS m_lon
  FROM enriched
),
clean AS (
  SELECT e.FLIGHT_ID, e.AIRLINE_NAME, e.ORIGIN_AIRPORT_NAME,
         coalesce(e.LATITUDE, m.m_lat) AS LATITUDE, coalesce(e.LONGITUDE, m.m_lon) AS LONGITUDE,
         e.MONTH, e.DAY_OF_WEEK, e.DISTANCE,
         coalesce(e.DEPARTURE_DELAY, m.m_dep) AS DEPARTURE_DELAY,
         coalesce(e.ARRIVAL_DELAY, m.m_arr) AS ARRIVAL_DELAY,
         CASE WHEN coalesce(e.LATITUDE, m.m_lat) >= 0 THEN
                CASE WHEN e.MONTH IN (12, 1, 2) THEN 'Winter' WHEN e.MONTH IN (3, 4, 5) THEN 'Spring'
                     WHEN e.MONTH IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END
              ELSE
                CASE WHEN e.MONTH IN (12, 1, 2) THEN 'Summer' WHEN e.MONTH IN (3, 4, 5) THEN 'Autumn'
                     WHEN e.MONTH IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END
         END AS SEASON
  FROM enriched e CROSS JOIN medians m
),
profile AS (
  SELECT ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE,
         avg(DEPARTURE_DELAY) AS AVG_DELAY, CAST(count(MONTH) AS BIGINT) AS TOTAL_FLIGHTS
  FROM clean WHERE ORIGIN_AIRPORT_NAME IS NOT NULL
  GROUP BY ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE
)"""


def with_views(select: str) -> str:
    """A full SQL statement: the shared views above, then ``select``."""
    return "WITH " + ENRICHED_FLIGHTS_SQL.strip() + "\n" + select.strip()
