"""Airport profiles and the summary figures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PROFILE_KEYS = ("ORIGIN_AIRPORT_NAME", "LATITUDE", "LONGITUDE")


def airport_profile(clean: DataFrame) -> DataFrame:
    """Mean departure delay and flight count per known origin airport.

    Airports are keyed by name and (imputed) coordinates, so same-name airports
    at different places stay apart.  ``TOTAL_FLIGHTS`` counts non-null months.
    The aggregate runs partially on each partition first, so a hub holding a
    large share of all flights costs one small partial row per partition.
    """
    return (
        clean.where(F.col("ORIGIN_AIRPORT_NAME").isNotNull())
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.avg("DEPARTURE_DELAY").alias("AVG_DELAY"),
            F.count("MONTH").cast("bigint").alias("TOTAL_FLIGHTS"),
        )
    )


def operational_summary(profile: DataFrame) -> DataFrame:
    """Airports analysed, unweighted mean of airport delays and total flight volume, in one row."""
    return profile.agg(
        F.count(F.lit(1)).cast("bigint").alias("airports"),
        F.avg("AVG_DELAY").alias("global_average_delay"),
        F.coalesce(F.sum("TOTAL_FLIGHTS"), F.lit(0)).cast("bigint").alias("flight_volume"),
    )


def ranked(df: DataFrame, order, limit: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``order``; keep the first ``limit`` when given.

    With a limit Spark plans a top-k (each partition keeps its own best k
    before one small merge), so only ``limit`` rows per partition move.
    Without a limit the numbering runs in one task, so it is meant for
    tables of one row per airline, airport or feature, never for flights.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
        df = df.coalesce(1)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_delayed_airports(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airports with the highest mean departure delay, ranked from worst.

    Ties break by name in code-point order; there is no minimum volume.
    """
    order = [F.desc_nulls_last("AVG_DELAY"), F.asc_nulls_last("ORIGIN_AIRPORT_NAME"),
             F.asc_nulls_last("LATITUDE"), F.asc_nulls_last("LONGITUDE")]
    top = ranked(profile, order, limit=n)
    return top.select(
        "rank",
        F.col("ORIGIN_AIRPORT_NAME").alias("Airport"),
        F.col("AVG_DELAY").alias("Minutes"),
    )


def airport_map_points(profile: DataFrame) -> DataFrame:
    """Name, coordinates, delay (colour) and volume (size) per profiled airport."""
    return profile.select(
        "ORIGIN_AIRPORT_NAME", "LATITUDE", "LONGITUDE", "AVG_DELAY", "TOTAL_FLIGHTS"
    )


def destination_profile(completed: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival-side profile of each known destination airport over completed flights.

    The destination code is compared as text with the airport table's code, as
    the origin join does; flights to unknown codes are left out.  Volume and
    the share of late arrivals are aggregated per code first, partially on each
    partition, so a hub holding a large share of all flights costs one partial
    row per partition; the airport names are attached to the small result.
    ``avg_arrival_delay`` skips missing delays rather than imputing them.
    """
    arrival = F.col("ARRIVAL_DELAY")
    per_code = (
        completed.select(F.col("DESTINATION_AIRPORT").cast("string").alias("code"), arrival)
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.avg(arrival).alias("avg_arrival_delay"),
            F.count(F.when(arrival > 15, 1)).cast("bigint").alias("delayed_arrivals"),
        )
    )
    dim = airports.select(F.col("IATA_CODE").alias("code"), F.col("AIRPORT").alias("DESTINATION_AIRPORT_NAME"))
    return per_code.join(dim, "code").select(
        F.col("code").alias("DESTINATION_AIRPORT"),
        "DESTINATION_AIRPORT_NAME",
        "flights",
        "avg_arrival_delay",
        "delayed_arrivals",
    )
