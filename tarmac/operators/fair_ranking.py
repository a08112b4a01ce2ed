"""Airlines compared as if all had flown the same flights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.enrich import completed_flights

# Effects beside the airport's: each flight has one value of each.
EFFECTS = ("Airline", "MONTH", "HOUR")


def delay_cells(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights n and minutes late per airline name, origin airport, month and hour of departure.

    Only completed flights with an arrival delay, a month from 1 to 12 and a known airline and airport count; records
    equal in ``FLIGHT_ID`` do so once.
    """
    hour = F.floor(F.col("SCHEDULED_DEPARTURE") / 100)
    used = completed_flights(flights).where(F.col("ARRIVAL_DELAY").isNotNull() & F.col("MONTH").between(1, 12))
    used = used.select("FLIGHT_ID", F.col("AIRLINE").alias("code"), "ORIGIN_AIRPORT", "MONTH", hour.alias("HOUR"), "ARRIVAL_DELAY")
    names = airlines.select(F.col("IATA_CODE").alias("code"), F.col("AIRLINE").alias("Airline"))
    places = airports.select(F.col("IATA_CODE").alias("ORIGIN_AIRPORT"))
    known = used.join(names, "code").join(places, "ORIGIN_AIRPORT", "left_semi").dropDuplicates(["FLIGHT_ID"])
    return known.groupBy("ORIGIN_AIRPORT", *EFFECTS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ARRIVAL_DELAY").alias("late"))


def airline_effects(cells: DataFrame) -> dict[str, float]:
    """The least-squares effect of each airline on delays, beside those of airport, month and hour.

    Airports are many, so their effects are taken out first: what is left of the normal equations has one line for each
    airline, month and hour.  Spark adds these up from the cells; only the few lines come to the driver.
    """
    values = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(name).cast("string").alias("value")) for i, name in enumerate(EFFECTS)))
    each = cells.select("ORIGIN_AIRPORT", "n", "late", values.alias("others")).select("*", F.explode("others").alias("one"))
    both = each.select("one", F.explode("others").alias("two"), F.col("n").cast("double").alias("n"))

    airport = cells.groupBy("ORIGIN_AIRPORT").agg(F.sum("n").alias("size"), F.sum("late").alias("total"))
    at = each.groupBy("ORIGIN_AIRPORT", "one").agg(F.sum("n").alias("n"), F.sum("late").alias("late")).join(airport, "ORIGIN_AIRPORT")
    other = at.select("ORIGIN_AIRPORT", F.col("one").alias("two"), F.col("n").alias("m"))
    shared = at.join(other, "ORIGIN_AIRPORT").select("one", "two", -F.col("n") * F.col("m") / F.col("size"))
    products = both.union(shared).groupBy("one", "two").agg(F.sum("n").alias("sum")).collect()
    sums = at.groupBy("one").agg(
        F.sum(F.col("late") - F.col("n") * F.col("total") / F.col("size")).alias("late"), F.sum("n").alias("n")).collect()

    place = {row.one: i for i, row in enumerate(sums)}
    scale = np.sqrt([row.n for row in sums])
    matrix = np.zeros((len(sums), len(sums)))
    for row in products:
        matrix[place[row.one], place[row.two]] = row.sum
    # Scaled by size, so that a small airline isn't taken for rounding; each kind has one effect too many to be unique.
    effects = np.linalg.lstsq(matrix / np.outer(scale, scale), [row.late for row in sums] / scale, rcond=1e-11)[0] / scale
    return {row.one.value: float(effects[i]) for row, i in zip(sums, place.values(), strict=True) if row.one.kind == 0}


def fair_ranking(cells: DataFrame) -> DataFrame:
    """Airlines by the mean delay to expect if each had flown every flight, worst first, beside their plain mean.

    ``cells`` comes from ``delay_cells``; it is read several times and should be a stored table.
    """
    effects = list(airline_effects(cells).items()) if not cells.isEmpty() else []
    effect = cells.sparkSession.createDataFrame(effects, "Airline string, effect double")
    plain = cells.groupBy("Airline").agg(F.sum("n").alias("flights"), F.sum("late").alias("late")).join(effect, "Airline")
    # One row per airline, so one task may hold them all.
    everyone = Window.partitionBy()
    shift = (F.sum("late").over(everyone) - F.sum(F.col("effect") * F.col("flights")).over(everyone)) / F.sum("flights").over(everyone)
    adjusted = plain.select("Airline", "flights", (F.col("late") / F.col("flights")).alias("Average_Delay"),
                            (F.col("effect") + shift).alias("Adjusted_Delay"))
    rank = F.row_number().over(Window.orderBy(F.desc("Adjusted_Delay"), "Airline")).alias("rank")
    return adjusted.select(rank, "Airline", "flights", "Average_Delay", "Adjusted_Delay")
