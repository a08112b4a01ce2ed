"""Airport queries: profiles, the dashboard summary, the top-ten list, map points and segments.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same answer in DuckDB SQL over views named after
the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import profile as prof
from tarmac.operators import segmentation as seg
from tarmac.operators.enrich import completed_flights
from tarmac.plans.common import clean, with_views
from tarmac.plans.results import airport_data, stored_result
from tarmac.session import write_stage
from tarmac.sources.tables import read_inputs


def airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flight count per known origin airport (name plus coordinates)."""
    return prof.airport_profile(clean(spark, data_dir))


AIRPORT_PROFILE_SQL = with_views("SELECT * FROM profile")


def airport_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of profiled airports."""
    return airport_profile(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("airports"))


AIRPORT_COUNT_SQL = with_views("SELECT CAST(count(*) AS BIGINT) AS airports FROM profile")


def global_average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the airport mean delays: each airport counts once."""
    return airport_profile(spark, data_dir).agg(F.avg("AVG_DELAY").alias("global_average_delay"))


GLOBAL_AVERAGE_DELAY_SQL = with_views("SELECT avg(AVG_DELAY) AS global_average_delay FROM profile")


def flight_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the airport flight counts; 0 when no airport is profiled."""
    return airport_profile(spark, data_dir).agg(
        F.coalesce(F.sum("TOTAL_FLIGHTS"), F.lit(0)).cast("bigint").alias("flight_volume")
    )


FLIGHT_VOLUME_SQL = with_views(
    "SELECT CAST(coalesce(sum(TOTAL_FLIGHTS), 0) AS BIGINT) AS flight_volume FROM profile"
)


def operational_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's one-row summary: airports, global average delay, flight volume."""
    return prof.operational_summary(airport_profile(spark, data_dir))


OPERATIONAL_SUMMARY_SQL = with_views("""
SELECT CAST(count(*) AS BIGINT) AS airports, avg(AVG_DELAY) AS global_average_delay,
       CAST(coalesce(sum(TOTAL_FLIGHTS), 0) AS BIGINT) AS flight_volume
FROM profile
""")


def top_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airports with the worst mean departure delay, ranked from worst."""
    return prof.top_delayed_airports(airport_profile(spark, data_dir), n=10)


TOP_DELAYED_AIRPORTS_SQL = with_views("""
SELECT CAST(row_number() OVER (ORDER BY AVG_DELAY DESC NULLS LAST, ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE)
            AS INTEGER) AS rank,
       ORIGIN_AIRPORT_NAME AS Airport, AVG_DELAY AS Minutes
FROM profile
ORDER BY AVG_DELAY DESC NULLS LAST, ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE
LIMIT 10
""")


def airport_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, coordinates, mean delay (colour) and flight count (size) per airport."""
    return prof.airport_map_points(airport_profile(spark, data_dir))


AIRPORT_MAP_POINTS_SQL = with_views("""
SELECT ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE, AVG_DELAY, TOTAL_FLIGHTS FROM profile
""")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's mean delay and flight count as population z-scores."""
    return seg.standardize(airport_profile(spark, data_dir)).select(
        *prof.PROFILE_KEYS, "Z_DELAY", "Z_FLIGHTS"
    )


STANDARDIZE_FEATURES_SQL = with_views("""
, stats AS (
  SELECT avg(AVG_DELAY) AS md, stddev_pop(AVG_DELAY) AS sd,
         avg(TOTAL_FLIGHTS) AS mf, stddev_pop(TOTAL_FLIGHTS) AS sf
  FROM profile
)
SELECT p.ORIGIN_AIRPORT_NAME, p.LATITUDE, p.LONGITUDE,
       CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (p.AVG_DELAY - s.md) / s.sd END AS Z_DELAY,
       CASE WHEN s.sf = 0 OR s.sf IS NULL THEN 0.0 ELSE (p.TOTAL_FLIGHTS - s.mf) / s.sf END AS Z_FLIGHTS
FROM profile p CROSS JOIN stats s
""")


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled airport's k-means cluster (k = 3), numbered by meaning."""
    return airport_data(spark, data_dir).select(*prof.PROFILE_KEYS, "CLUSTER")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, mean delay and mean flight count of each cluster."""
    return seg.cluster_profile(airport_data(spark, data_dir))


def cluster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports by cluster, worst delay first within each cluster, numbered in that order."""
    order = [F.asc_nulls_last("CLUSTER"), F.desc_nulls_last("AVG_DELAY"),
             F.asc_nulls_last("ORIGIN_AIRPORT_NAME"), F.desc_nulls_last("TOTAL_FLIGHTS")]
    rows = airport_data(spark, data_dir)
    return prof.ranked(rows, order, rank_col="row_order").select(
        "row_order", "CLUSTER", "ORIGIN_AIRPORT_NAME", "TOTAL_FLIGHTS", "AVG_DELAY"
    )


def cluster_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled chart points: flight volume, mean delay and cluster per airport."""
    return airport_data(spark, data_dir).select(
        F.col("TOTAL_FLIGHTS").alias("Flight_Volume"),
        F.col("AVG_DELAY").alias("Average_Delay_min"),
        F.col("CLUSTER").alias("Cluster"),
    )


def cluster_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's segment name from its cluster number, as the dashboard legend reads."""
    return airport_data(spark, data_dir).select(
        *prof.PROFILE_KEYS, "CLUSTER", seg.segment_name("CLUSTER").alias("SEGMENT")
    )


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two to eight clusters fit the airports, to judge whether three is the right number."""
    return stored_result(spark, "cluster-counts", lambda folder: seg.compare_cluster_counts(
        write_stage(airport_profile(spark, data_dir), f"{folder}/airport-profile")))


def destination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean arrival delay and late arrivals per known destination airport."""
    inputs = read_inputs(spark, data_dir)
    return prof.destination_profile(completed_flights(inputs.flights), inputs.airports)


DESTINATION_PROFILE_SQL = """
WITH per_code AS (
  SELECT CAST(DESTINATION_AIRPORT AS VARCHAR) AS code,
         CAST(count(*) AS BIGINT) AS flights,
         avg(CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END) AS avg_arrival_delay,
         CAST(count(*) FILTER (WHERE ARRIVAL_DELAY > 15 AND NOT isnan(ARRIVAL_DELAY)) AS BIGINT) AS delayed_arrivals
  FROM flights
  WHERE CANCELLED = 0 AND DIVERTED = 0 AND DESTINATION_AIRPORT IS NOT NULL
  GROUP BY CAST(DESTINATION_AIRPORT AS VARCHAR)
)
SELECT p.code AS DESTINATION_AIRPORT, a.AIRPORT AS DESTINATION_AIRPORT_NAME,
       p.flights, p.avg_arrival_delay, p.delayed_arrivals
FROM per_code p JOIN airports a ON p.code = a.IATA_CODE
"""
