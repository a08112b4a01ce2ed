"""Flights whose airports arrive under codes of another kind, put right before they are reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import airport_codes
from tarmac.session import new_run_dir, write_stage
from tarmac.sources.tables import read_airports, read_flights


def repair_flights(flights: DataFrame, airports: DataFrame, codes_path: str, flights_path: str) -> DataFrame:
    """Store what each unknown five-digit code stands for, then all flight records with these codes replaced.

    Returns the codes.  The intermediate counts lie beside them, in ``codes_path``.
    """
    routes = write_stage(airport_codes.code_routes(flights, airports), f"{codes_path}/routes")
    codes = write_stage(airport_codes.identify_codes(routes, airports), f"{codes_path}/codes")
    airport_codes.replace_codes(flights, codes).write.parquet(flights_path)
    return codes


def repair_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport behind each unknown five-digit code; the repaired flights are stored beside the answer."""
    folder = new_run_dir(spark, "repaired-flights")
    return repair_flights(read_flights(spark, data_dir), read_airports(spark, data_dir), folder, f"{folder}/flights.parquet")


REPAIR_AIRPORT_CODES_SQL = """
WITH once AS (SELECT DISTINCT FLIGHT_ID, DISTANCE, ORIGIN_AIRPORT AS o, DESTINATION_AIRPORT AS d FROM flights),
sides AS (
  SELECT FLIGHT_ID, DISTANCE, o AS CODE, d AS other FROM once UNION SELECT FLIGHT_ID, DISTANCE, d, o FROM once
),
coded AS (
  SELECT * FROM sides
  WHERE regexp_full_match(CODE, '[0-9]{5}') AND CODE NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)
),
places AS (
  SELECT IATA_CODE, AIRPORT, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon FROM airports
  WHERE NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE)
),
usable AS (SELECT c.*, lat, lon FROM coded c JOIN places ON other = IATA_CODE WHERE DISTANCE IS NOT NULL),
counted AS (
  SELECT u.CODE, p.IATA_CODE, p.AIRPORT, count(*) AS fits
  FROM usable u JOIN places p ON abs(DISTANCE - 3958.8 * acos(least(1, greatest(-1,
    sin(u.lat) * sin(p.lat) + cos(u.lat) * cos(p.lat) * cos(u.lon - p.lon))))) <= 1
  GROUP BY u.CODE, p.IATA_CODE, p.AIRPORT
),
fits AS (
  SELECT *, count(*) OVER (PARTITION BY CODE, fits) AS equals, row_number() OVER (PARTITION BY CODE ORDER BY fits DESC) AS place
  FROM counted
),
sure AS (
  SELECT * FROM fits f WHERE place = 1 AND equals = 1 AND fits >= 2
    AND 2 * fits > (SELECT count(*) FROM usable u WHERE u.CODE = f.CODE)
)
SELECT c.CODE, count(*) AS flights, any_value(s.IATA_CODE) AS IATA_CODE, any_value(s.AIRPORT) AS AIRPORT,
       any_value(s.fits) AS fits
FROM coded c LEFT JOIN sure s ON c.CODE = s.CODE GROUP BY c.CODE
"""
