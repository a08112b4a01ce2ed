"""Queries over delivered flight CSV files: typing, quarantine, header binding and a full build.

``ingest_csv`` is the job: it parses every line once and writes good rows and
quarantined lines in one pass, as two partitions of one output folder, so a
failed run never leaves one half without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.results import REPORT_ROWS, build_store
from tarmac.session import job_folder, new_run_dir
from tarmac.sources import csv_lines
from tarmac.sources.csv_lines import CSV_COLUMNS
from tarmac.sources.results import ResultStore
from tarmac.sources.tables import (
    AIRLINE_TYPES,
    AIRPORT_TYPES,
    FLIGHT_TYPES,
    Inputs,
    conform,
    read_airlines,
    read_airports,
    read_csv_lines,
    read_csv_table,
)

INGEST_FLIGHT_CSV_SQL = csv_lines.INGEST_FLIGHT_CSV_SQL
QUARANTINE_FLIGHT_CSV_SQL = csv_lines.QUARANTINE_FLIGHT_CSV_SQL
CSV_HEADER_MAP_SQL = csv_lines.CSV_HEADER_MAP_SQL

OUTCOME = "OUTCOME"


def ingest_csv(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type the good lines and quarantine the rest, written together under ``out_dir``.

    Returns the stored flight rows and the stored quarantine, read back by
    partition so that each read touches only its own files.
    """
    classified = csv_lines.classified_lines(lines)
    typed = {c: csv_lines.typed_value(c) for c in CSV_COLUMNS}
    out = classified.select(
        "FILE_NAME", F.col("LINE_NUMBER").cast("bigint").alias("LINE_NUMBER"),
        *[F.when(F.col("REASON").isNull(), expr).alias(c) for c, expr in typed.items()],
        F.when(F.col("REASON").isNotNull(), F.col("LINE")).alias("LINE"),
        "REASON",
        F.when(F.col("REASON").isNull(), F.lit("flight")).otherwise(F.lit("quarantine")).alias(OUTCOME),
    )
    out.write.mode("overwrite").partitionBy(OUTCOME).parquet(out_dir)
    stored = lines.sparkSession.read.parquet(out_dir)
    flights = stored.where(F.col(OUTCOME) == "flight").select("FILE_NAME", "LINE_NUMBER", *CSV_COLUMNS)
    quarantine = stored.where(F.col(OUTCOME) == "quarantine").select("FILE_NAME", "LINE_NUMBER", "LINE", "REASON")
    return flights, quarantine


def _ingested(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_csv_lines(spark, data_dir)
    return ingest_csv(lines, new_run_dir(spark, "csv-ingest"))


def ingest_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows of every valid CSV line, keyed by file and line number."""
    return _ingested(spark, data_dir)[0]


def quarantine_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV line that cannot become a flight row, with its reason."""
    return _ingested(spark, data_dir)[1]


def csv_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each file's header fields bind to the flight columns."""
    return csv_lines.header_map(read_csv_lines(spark, data_dir))


def with_flight_ids(rows: DataFrame) -> DataFrame:
    """Give typed CSV rows a ``FLIGHT_ID``: a 64-bit hash of their file name and line number."""
    return rows.withColumn("FLIGHT_ID", F.xxhash64(F.col("FILE_NAME"), F.col("LINE_NUMBER")))


def build_from_csv(lines: DataFrame, airlines: DataFrame, airports: DataFrame, results_root: str,
                   report_rows: int | None = REPORT_ROWS) -> tuple[ResultStore, DataFrame]:
    """The whole build from CSV lines: ingest, quarantine, then the five committed tables.

    Returns the result store and the stored quarantine.
    """
    flights, quarantine = ingest_csv(lines, new_run_dir(lines.sparkSession, "csv-ingest"))
    inputs = Inputs(conform(with_flight_ids(flights), FLIGHT_TYPES), airlines, airports)
    return build_store(inputs, results_root, report_rows), quarantine


def build_results_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build from the delivered CSV lines and report every stored table's rows."""
    store, quarantine = build_from_csv(
        read_csv_lines(spark, data_dir), read_airlines(spark, data_dir), read_airports(spark, data_dir),
        new_run_dir(spark, "csv-results"),
    )
    quarantined = quarantine.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("quarantine").alias("table_name"), "row_count"
    )
    return store.row_counts().unionByName(quarantined)


def build_from_folder(spark: SparkSession, flight_files: str, airlines_file: str, airports_file: str,
                      results_root: str, report_rows: int | None = REPORT_ROWS) -> tuple[ResultStore, DataFrame]:
    """The whole build from CSV files on disk; each path is a file, a folder or a glob of files.

    Every file's own header names its columns.  Returns the result store and
    the stored quarantine of flight lines.
    """
    with job_folder(spark, "csv-lines") as folder:
        return build_from_csv(
            csv_lines.read_lines(spark, flight_files, folder),
            read_csv_table(spark, airlines_file, AIRLINE_TYPES),
            read_csv_table(spark, airports_file, AIRPORT_TYPES),
            results_root, report_rows,
        )
