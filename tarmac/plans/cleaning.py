"""Queries over the enrichment and cleaning steps, plus data-quality checks of the inputs.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same answer in DuckDB SQL over views named after
the input tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import delay_label as delay_label_expr
from tarmac.operators import enrich
from tarmac.plans.common import clean, enriched, medians, with_views
from tarmac.sources.tables import read_airlines, read_airports, read_flights, read_table
from tarmac.sources.tables import uppercase_columns as upper_names
from tarmac.session import new_run_dir, write_stage

# Candidate model features, in the order the model uses them.
WANTED_FEATURES = ("MONTH", "DAY_OF_WEEK", "DISTANCE", "AIRLINE_NAME", "SEASON")
# Features that always exist after enrichment.
DERIVED_FEATURES = ("AIRLINE_NAME", "SEASON")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flights table, written under the shared folder and read back.

    Writing it cuts the lineage: whoever reads the stored copy after losing an
    executor re-reads files instead of re-running the joins and the median pass.
    """
    return write_stage(clean(spark, data_dir), new_run_dir(spark, "clean-flights"))


CLEAN_FLIGHTS_SQL = with_views("""
SELECT FLIGHT_ID, AIRLINE_NAME, ORIGIN_AIRPORT_NAME, LATITUDE, LONGITUDE, MONTH, DAY_OF_WEEK,
       DISTANCE, DEPARTURE_DELAY, ARRIVAL_DELAY, SEASON
FROM clean
""")


def join_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its airline name, matched on the exact carrier code."""
    flights = read_flights(spark, data_dir).select("FLIGHT_ID", "AIRLINE")
    return enrich.join_airlines(flights, read_airlines(spark, data_dir)).select(
        "FLIGHT_ID", "AIRLINE", "AIRLINE_NAME"
    )


JOIN_AIRLINES_SQL = """
SELECT f.FLIGHT_ID, f.AIRLINE, al.airline AS AIRLINE_NAME
FROM flights f LEFT JOIN airlines al ON f.AIRLINE = al.iata_code
"""


def join_origin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its origin airport's name and coordinates, code compared as text."""
    flights = read_flights(spark, data_dir).select("FLIGHT_ID", "ORIGIN_AIRPORT")
    return enrich.join_origin_airports(flights, read_airports(spark, data_dir)).select(
        "FLIGHT_ID", "ORIGIN_AIRPORT", "ORIGIN_AIRPORT_NAME", "LATITUDE", "LONGITUDE"
    )


JOIN_ORIGIN_AIRPORTS_SQL = """
SELECT f.FLIGHT_ID, CAST(f.ORIGIN_AIRPORT AS VARCHAR) AS ORIGIN_AIRPORT,
       ap.AIRPORT AS ORIGIN_AIRPORT_NAME,
       CASE WHEN isnan(ap.LATITUDE) THEN NULL ELSE ap.LATITUDE END AS LATITUDE,
       CASE WHEN isnan(ap.LONGITUDE) THEN NULL ELSE ap.LONGITUDE END AS LONGITUDE
FROM flights f LEFT JOIN airports ap ON CAST(f.ORIGIN_AIRPORT AS VARCHAR) = ap.IATA_CODE
"""


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights neither cancelled nor diverted, with NaN delays read as null."""
    return enrich.completed_flights(read_flights(spark, data_dir)).select(
        "FLIGHT_ID", "MONTH", "DEPARTURE_DELAY", "ARRIVAL_DELAY"
    )


COMPLETED_FLIGHTS_SQL = """
SELECT FLIGHT_ID, MONTH,
       CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS DEPARTURE_DELAY,
       CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS ARRIVAL_DELAY
FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0
"""


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of both delays and both coordinates over completed, enriched flights."""
    return enrich.column_medians(enriched(spark, data_dir))


COLUMN_MEDIANS_SQL = with_views("""
SELECT m_dep AS DEPARTURE_DELAY, m_arr AS ARRIVAL_DELAY, m_lat AS LATITUDE, m_lon AS LONGITUDE
FROM medians
""")


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the same four columns, within 0.1% of the middle rank."""
    return enrich.approx_column_medians(enriched(spark, data_dir), accuracy=10_000)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights with missing delays and coordinates filled by the exact medians."""
    return clean(spark, data_dir).select(
        "FLIGHT_ID", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "LATITUDE", "LONGITUDE"
    )


IMPUTE_MEDIAN_SQL = with_views("""
SELECT FLIGHT_ID, DEPARTURE_DELAY, ARRIVAL_DELAY, LATITUDE, LONGITUDE FROM clean
""")


def hemisphere_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed flight's season from its month and its airport's hemisphere."""
    return clean(spark, data_dir).select("FLIGHT_ID", "MONTH", "LATITUDE", "SEASON")


HEMISPHERE_SEASON_SQL = with_views("SELECT FLIGHT_ID, MONTH, LATITUDE, SEASON FROM clean")


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed flight labelled delayed when its imputed arrival delay exceeds 15 minutes."""
    return clean(spark, data_dir).select(
        "FLIGHT_ID", "ARRIVAL_DELAY", delay_label_expr("ARRIVAL_DELAY").alias("IS_DELAYED")
    )


DELAY_LABEL_SQL = with_views("""
SELECT FLIGHT_ID, ARRIVAL_DELAY, CAST(CASE WHEN ARRIVAL_DELAY > 15 THEN 1 ELSE 0 END AS INTEGER) AS IS_DELAYED
FROM clean
""")


def uppercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline table with upper-cased column names and untouched values."""
    return upper_names(read_table(spark, data_dir, "airlines"))


UPPERCASE_COLUMNS_SQL = "SELECT iata_code AS IATA_CODE, airline AS AIRLINE FROM airlines"


def available_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features the flight input carries, numbered in the fixed order.

    Only the flight table's schema is inspected; no data is read.
    """
    present = {c.upper() for c in read_table(spark, data_dir, "flights").columns}
    found = [f for f in WANTED_FEATURES if f in present or f in DERIVED_FEATURES]
    rows = [(i + 1, f) for i, f in enumerate(found)]
    return spark.createDataFrame(rows, "position int, feature string")


def flight_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the enrichment over completed flights, in one aggregate pass."""
    e = enriched(spark, data_dir)
    arr_median = medians(spark, data_dir)["ARRIVAL_DELAY"]
    arrival = F.col("ARRIVAL_DELAY")
    if arr_median is not None:
        arrival = F.coalesce(arrival, F.lit(float(arr_median)))
    name, lat = F.col("ORIGIN_AIRPORT_NAME"), F.col("LATITUDE")
    return e.agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(F.col("AIRLINE_NAME").isNull()).alias("unknown_airline"),
        F.count_if(name.isNull()).alias("unknown_airport"),
        F.count_if(name.isNotNull() & lat.isNull()).alias("missing_coordinates"),
        F.count_if(F.col("DEPARTURE_DELAY").isNull()).alias("missing_departure_delay"),
        F.count_if(F.col("ARRIVAL_DELAY").isNull()).alias("missing_arrival_delay"),
        F.count_if(lat < 0).alias("southern"),
        F.count_if(lat == 0).alias("equator"),
        F.count_if(arrival > 15).alias("delayed"),
    ).select(*[F.col(c).cast("bigint") for c in (
        "completed", "unknown_airline", "unknown_airport", "missing_coordinates",
        "missing_departure_delay", "missing_arrival_delay", "southern", "equator", "delayed")])


FLIGHT_ENRICHMENT_COVERAGE_SQL = with_views("""
SELECT CAST(count(*) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE e.AIRLINE_NAME IS NULL) AS BIGINT) AS unknown_airline,
       CAST(count(*) FILTER (WHERE e.ORIGIN_AIRPORT_NAME IS NULL) AS BIGINT) AS unknown_airport,
       CAST(count(*) FILTER (WHERE e.ORIGIN_AIRPORT_NAME IS NOT NULL AND e.LATITUDE IS NULL) AS BIGINT)
         AS missing_coordinates,
       CAST(count(*) FILTER (WHERE e.DEPARTURE_DELAY IS NULL) AS BIGINT) AS missing_departure_delay,
       CAST(count(*) FILTER (WHERE e.ARRIVAL_DELAY IS NULL) AS BIGINT) AS missing_arrival_delay,
       CAST(count(*) FILTER (WHERE e.LATITUDE < 0) AS BIGINT) AS southern,
       CAST(count(*) FILTER (WHERE e.LATITUDE = 0) AS BIGINT) AS equator,
       CAST(count(*) FILTER (WHERE coalesce(e.ARRIVAL_DELAY, m.m_arr) > 15) AS BIGINT) AS delayed
FROM enriched e CROSS JOIN medians m
""")


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and origin codes of completed flights that match no dimension row, with counts.

    Both checks are left-anti joins against broadcast dimension keys followed
    by a partially aggregated count, so no flight row leaves its partition.
    """
    flights = enrich.completed_flights(read_flights(spark, data_dir))
    airline_keys = read_airlines(spark, data_dir).select(F.col("IATA_CODE").alias("_K"))
    airport_keys = read_airports(spark, data_dir).select(F.col("IATA_CODE").alias("_K"))

    def unmatched(column: str, keys: DataFrame) -> DataFrame:
        code = F.col(column).cast("string")
        rows = flights.select(code.alias("code"))
        missing = rows.join(keys, rows["code"] == keys["_K"], "left_anti")
        return missing.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("flights")).select(
            F.lit(column).alias("column"), "code", "flights"
        )

    return unmatched("AIRLINE", airline_keys).unionByName(unmatched("ORIGIN_AIRPORT", airport_keys))


UNMATCHED_CODES_SQL = """
SELECT 'AIRLINE' AS "column", f.AIRLINE AS code, CAST(count(*) AS BIGINT) AS flights
FROM flights f
WHERE f.CANCELLED = 0 AND f.DIVERTED = 0
  AND (f.AIRLINE IS NULL OR f.AIRLINE NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL))
GROUP BY f.AIRLINE
UNION ALL
SELECT 'ORIGIN_AIRPORT', CAST(f.ORIGIN_AIRPORT AS VARCHAR), CAST(count(*) AS BIGINT)
FROM flights f
WHERE f.CANCELLED = 0 AND f.DIVERTED = 0
  AND (f.ORIGIN_AIRPORT IS NULL
       OR CAST(f.ORIGIN_AIRPORT AS VARCHAR) NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL))
GROUP BY CAST(f.ORIGIN_AIRPORT AS VARCHAR)
"""


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct, repeated and null code counts of the airline and airport tables."""

    def check(name: str, df: DataFrame, with_coordinates: bool) -> DataFrame:
        # One partial count per code, then one row for the table: no join.
        missing = (
            F.count_if(F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull())
            if with_coordinates else F.lit(None).cast("bigint")
        )
        per_code = df.groupBy("IATA_CODE").agg(
            F.count(F.lit(1)).alias("n"), missing.alias("missing"),
        )
        code = F.col("IATA_CODE")
        return per_code.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_if(code.isNotNull()).cast("bigint").alias("distinct_codes"),
            F.count_if(code.isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_codes"),
            F.coalesce(F.sum(F.when(code.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_codes"),
            (F.coalesce(F.sum("missing"), F.lit(0)) if with_coordinates
             else F.lit(None)).cast("bigint").alias("missing_coordinates"),
        ).select(
            F.lit(name).alias("table_name"), "rows", "distinct_codes", "repeated_codes",
            "null_codes", "missing_coordinates",
        )

    return check("airlines", read_airlines(spark, data_dir), False).unionByName(
        check("airports", read_airports(spark, data_dir), True)
    )


DIMENSION_KEY_CHECK_SQL = """
SELECT 'airlines' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT iata_code) AS BIGINT) AS distinct_codes,
       CAST((SELECT count(*) FROM (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL
             GROUP BY iata_code HAVING count(*) > 1)) AS BIGINT) AS repeated_codes,
       CAST(count(*) FILTER (WHERE iata_code IS NULL) AS BIGINT) AS null_codes,
       CAST(NULL AS BIGINT) AS missing_coordinates
FROM airlines
UNION ALL
SELECT 'airports', CAST(count(*) AS BIGINT), CAST(count(DISTINCT IATA_CODE) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL
             GROUP BY IATA_CODE HAVING count(*) > 1)) AS BIGINT),
       CAST(count(*) FILTER (WHERE IATA_CODE IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE LATITUDE IS NULL OR isnan(LATITUDE) OR LONGITUDE IS NULL OR isnan(LONGITUDE)) AS BIGINT)
FROM airports
"""


# A record delivered more than this many days after its flight date counts as late.
LATE_AFTER_DAYS = 1


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed timeliness per delivery month: records, undated ones, late ones and the longest lag.

    Every delivered record counts, repeats included.  Days are whole UTC days
    since the epoch, so the answer does not depend on the session time zone;
    a flight date that is not a real date (month 0 or 13, say) is undated.
    """
    flights = read_flights(spark, data_dir)
    text = F.format_string("%04d-%02d-%02d", F.col("YEAR"), F.col("MONTH"), F.col("DAY"))
    flight_day = F.unix_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    received_day = F.floor(F.unix_seconds(F.col("RECEIVED_AT")) / 86400).cast("int")
    days = flights.select(flight_day.alias("_flight_day"), received_day.alias("_received_day"))
    lag = F.col("_received_day") - F.col("_flight_day")
    per_month = days.groupBy(F.trunc(F.date_from_unix_date("_received_day"), "month").alias("delivery_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("_flight_day").isNull()).cast("bigint").alias("undated_records"),
        F.count_if(lag > LATE_AFTER_DAYS).cast("bigint").alias("late_records"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return per_month.select("delivery_month", "records", "undated_records", "late_records", "max_lag_days",
                            (F.col("late_records") / F.col("records")).alias("late_share"))


LATE_DELIVERY_REPORT_SQL = f"""
WITH days AS (
  SELECT CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) - DATE '1970-01-01'
           AS flight_day,
         CAST(floor(epoch(RECEIVED_AT) / 86400) AS INTEGER) AS received_day
  FROM flights
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + received_day) AS DATE) AS delivery_month,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE flight_day IS NULL) AS BIGINT) AS undated_records,
       CAST(count(*) FILTER (WHERE received_day - flight_day > {LATE_AFTER_DAYS}) AS BIGINT) AS late_records,
       CAST(max(received_day - flight_day) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE received_day - flight_day > {LATE_AFTER_DAYS}) / count(*) AS late_share
FROM days GROUP BY 1
"""
