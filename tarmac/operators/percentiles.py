"""Delay percentiles from stored summaries that can be merged, so that no flight is read twice.

A summary is a KLL sketch: a bounded sample of the delays it saw, weighted so that every rank stays close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.enrich import completed_flights, join_airlines

# Keeps ranks within about 0.25% of the number of flights, in 99 of 100 summaries.
SKETCH_SIZE = 2048
QUANTILES = {"P50": 0.5, "P90": 0.9, "P99": 0.99}


def delay_summaries(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per known airline and month: the number of flights and a sketch of their arrival delays."""
    used = completed_flights(flights).where(F.col("ARRIVAL_DELAY").isNotNull() & F.col("MONTH").between(1, 12))
    used = used.select("FLIGHT_ID", "AIRLINE", "YEAR", "MONTH", "ARRIVAL_DELAY")
    named = join_airlines(used, airlines).where(F.col("AIRLINE_NAME").isNotNull()).dropDuplicates(["FLIGHT_ID"])
    return named.groupBy(F.col("AIRLINE_NAME").alias("Airline"), "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("ARRIVAL_DELAY", F.lit(SKETCH_SIZE)).alias("sketch"))


def year_summaries(months: DataFrame) -> DataFrame:
    """The summaries of whole years, as month 0, merged from those of their months."""
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    return months.groupBy("Airline", "YEAR").agg(F.sum("flights").alias("flights"), merged).select(
        "Airline", "YEAR", F.lit(0).cast("bigint").alias("MONTH"), "flights", "sketch")


def percentiles(summaries: DataFrame) -> DataFrame:
    """Flights and the delay percentiles of each summary."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summaries.select("Airline", "YEAR", "MONTH", "flights", *found)
