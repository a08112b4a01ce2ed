"""Enrichment and cleaning of flight records.

The chain is: broadcast-join the airline and airport dimensions, keep completed
flights, fill missing delays and coordinates with exact column medians and
derive the hemisphere-aware season.  The result, the *clean flights* table,
feeds the airport, sample and model branches of a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import hemisphere_season

IMPUTED_COLUMNS = ("DEPARTURE_DELAY", "ARRIVAL_DELAY", "LATITUDE", "LONGITUDE")

CLEAN_COLUMNS = (
    "FLIGHT_ID",
    "AIRLINE_NAME",
    "ORIGIN_AIRPORT_NAME",
    "LATITUDE",
    "LONGITUDE",
    "MONTH",
    "DAY_OF_WEEK",
    "DISTANCE",
    "DEPARTURE_DELAY",
    "ARRIVAL_DELAY",
    "SEASON",
)


def join_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Left-join each flight to its airline name on the exact carrier code.

    Case and blanks count, and a null code matches nothing.  The airline name
    arrives as ``AIRLINE_NAME``; the flight keeps its own ``AIRLINE`` code.
    """
    dim = airlines.select(
        F.col("IATA_CODE").alias("_AIRLINE_KEY"), F.col("AIRLINE").alias("AIRLINE_NAME")
    )
    return flights.join(dim, flights["AIRLINE"] == dim["_AIRLINE_KEY"], "left").drop("_AIRLINE_KEY")


def join_origin_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left-join each flight to its origin airport's name and coordinates.

    The origin code is compared as text with no trimming or case folding, so
    numeric, unknown and lower-case codes get null name and coordinates.
    """
    dim = airports.select(
        F.col("IATA_CODE").alias("_ORIGIN_KEY"),
        F.col("AIRPORT").alias("ORIGIN_AIRPORT_NAME"),
        F.col("LATITUDE"),
        F.col("LONGITUDE"),
    )
    origin = F.col("ORIGIN_AIRPORT").cast("string")
    return flights.join(dim, origin == dim["_ORIGIN_KEY"], "left").drop("_ORIGIN_KEY")


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted; a null flag drops the row."""
    return flights.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))


def enriched_completed(flights: DataFrame, airlines: DataFrame, airports: DataFrame, *more: str) -> DataFrame:
    """Completed flights with airline name and origin airport attached, before imputation.

    Only the columns later steps use are kept, so the flight scan reads just those; ``more`` names others to keep.
    """
    base = completed_flights(flights).select(
        "FLIGHT_ID",
        "AIRLINE",
        "ORIGIN_AIRPORT",
        "MONTH",
        "DAY_OF_WEEK",
        "DISTANCE",
        "DEPARTURE_DELAY",
        "ARRIVAL_DELAY",
        *more,
    )
    return join_origin_airports(join_airlines(base, airlines), airports)


def column_medians(df: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """One row holding the exact, interpolated median of each column's non-null values.

    Spark's exact percentile keeps one counter per distinct value in its
    partial aggregates, so the cost follows the number of distinct values
    (whole minutes, a few thousand airport coordinates), not the row count.
    """
    return df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns])


def approx_column_medians(df: DataFrame, columns=IMPUTED_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """One row of approximate medians: each value's rank lies within n/accuracy of the middle.

    For columns with too many distinct values for the exact median; the sketch
    is a fixed-size mergeable summary per partition.
    """
    return df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    )


def median_values(df: DataFrame, columns=IMPUTED_COLUMNS) -> dict[str, float | None]:
    """The column medians as plain numbers (one aggregate, one small row to the driver)."""
    row = column_medians(df, columns).first()
    return {c: row[c] for c in columns}


def impute_with(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls in each named column with its given median; an absent median leaves nulls."""
    fills = {}
    for c, m in medians.items():
        value = F.col(c).cast("double")
        fills[c] = value if m is None else F.coalesce(value, F.lit(float(m)))
    return df.withColumns(fills)


def impute_median(df: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """Fill missing delays and coordinates with the exact medians of ``df`` itself."""
    return impute_with(df, median_values(df, columns))


def add_season(df: DataFrame) -> DataFrame:
    """Add ``SEASON`` from ``MONTH`` and the (imputed) ``LATITUDE``."""
    return df.withColumn("SEASON", hemisphere_season("MONTH", "LATITUDE"))


def clean_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Completed, enriched, imputed flights with their season, in ``CLEAN_COLUMNS`` order.

    Computing the medians is one aggregate pass; the returned frame is lazy and
    should be persisted or written by the caller when several branches read it.
    """
    enriched = enriched_completed(flights, airlines, airports)
    return add_season(impute_median(enriched)).select(*CLEAN_COLUMNS)
