"""Streaming queries: each runs its stream until caught up, restarts it once, and reads the result.

The restart shows the resume path: the second run finds every input file
already committed in its checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir
from tarmac.sources.csv_lines import CSV_COLUMNS
from tarmac.sources.tables import read_table, table_path, uppercase_columns
from tarmac.streaming import flights as fs
from tarmac.streaming import late_aircraft


def _enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = fs.file_stream(spark, table_path(data_dir, "flights"))
    return fs.completed_enriched(stream, read_table(spark, data_dir, "airlines"),
                                 read_table(spark, data_dir, "airports"))


def streaming_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed, enriched flight records appended by a restartable stream."""
    run = new_run_dir(spark, "stream-flights")
    out, checkpoint = f"{run}/flights", f"{run}/checkpoint"
    for _ in range(2):
        fs.run_until_caught_up(fs.start_flight_ingest(_enriched_stream(spark, data_dir), out, checkpoint))
    return spark.read.parquet(out)


def _running(spark: SparkSession, data_dir: str, state_of, purpose: str) -> DataFrame:
    run = new_run_dir(spark, purpose)
    snapshots, checkpoint = f"{run}/snapshots", f"{run}/checkpoint"
    for _ in range(2):
        fs.run_until_caught_up(fs.start_running_table(state_of(_enriched_stream(spark, data_dir)), snapshots,
                                                      checkpoint))
    return fs.latest_snapshot(spark, snapshots)


def streaming_airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean departure delay and flight count per airport, kept by a restartable stream."""
    return _running(spark, data_dir, fs.airport_profile_state, "stream-airport-profile")


def streaming_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean arrival delay and flight count per known airline, kept by a restartable stream."""
    return _running(spark, data_dir, fs.airline_delay_state, "stream-airline-delay")


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of CSV files ingested by a restartable stream; bad lines go to the quarantine rows."""
    run = new_run_dir(spark, "stream-csv")
    out = f"{run}/ingested"
    for _ in range(2):
        lines = fs.file_stream(spark, table_path(data_dir, "flight_csv_lines"))
        fs.run_until_caught_up(fs.start_csv_ingest(lines, out, f"{run}/ledger", f"{run}/checkpoint"))
    stored = spark.read.parquet(out)
    return stored.where(F.col("REASON").isNull()).select("FILE_NAME", "LINE_NUMBER", *CSV_COLUMNS)


def streaming_unique_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight record once, appended by a restartable stream when it first arrives."""
    run = new_run_dir(spark, "stream-unique-flights")
    path = table_path(data_dir, "flights")
    for _ in range(2):
        stream = fs.file_stream(spark, path)
        fs.run_until_caught_up(fs.start_unique_flights(stream, f"{run}/flights", f"{run}/checkpoint"))
    columns = uppercase_columns(spark.read.parquet(path)).columns
    return spark.read.parquet(f"{run}/flights").select(*columns)


def streaming_late_aircraft_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights directly after a late arrival of their aircraft, kept by a restartable stream of warnings."""
    run = new_run_dir(spark, "stream-late-aircraft")
    for _ in range(2):
        stream = fs.file_stream(spark, table_path(data_dir, "flights"))
        fs.run_until_caught_up(late_aircraft.start_late_aircraft_alerts(
            stream, f"{run}/records", f"{run}/warnings", f"{run}/checkpoint"))
    return late_aircraft.current_warnings(spark, f"{run}/warnings")


LATE_AIRCRAFT_ALERT_SQL = """
WITH dated AS (
  SELECT *, TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) AS flight_day FROM flights WHERE TAIL_NUMBER IS NOT NULL
),
once AS (
  SELECT DISTINCT FLIGHT_ID, TAIL_NUMBER, flight_day, SCHEDULED_DEPARTURE,
         CASE WHEN CANCELLED = 0 AND DIVERTED = 0 AND NOT isnan(ARRIVAL_DELAY) AND ARRIVAL_DELAY > 15
              THEN ARRIVAL_DELAY END AS late
  FROM dated WHERE CAST(RECEIVED_AT AT TIME ZONE 'UTC' AS DATE) <= flight_day + 1
),
following AS (
  SELECT FLIGHT_ID, TAIL_NUMBER, lag(FLIGHT_ID) OVER flown AS LATE_FLIGHT_ID, lag(late) OVER flown AS ARRIVAL_DELAY
  FROM once WINDOW flown AS (PARTITION BY TAIL_NUMBER, flight_day ORDER BY SCHEDULED_DEPARTURE, FLIGHT_ID)
)
SELECT * FROM following WHERE ARRIVAL_DELAY IS NOT NULL
"""
