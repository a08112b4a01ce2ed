"""Flights in their order: delays that build up at an airport, and runs of late flights of an aircraft.

Both take flight records as delivered; records equal in ``FLIGHT_ID`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import DELAY_THRESHOLD_MINUTES, flight_date, minute_of_day
from tarmac.operators.enrich import completed_flights
from tarmac.session import deal

DAY_MINUTES = 1440


def delay_wave(flights: DataFrame, span: int = 60) -> DataFrame:
    """For each completed flight, how late its airport was running in the ``span`` minutes before it.

    ``earlier`` counts the flights with a known delay that were scheduled from the same airport in that time, not in
    the same minute, and ``WAVE_DELAY`` is their mean delay.  The window runs over one row per airport and minute, cut
    into days; the last ``span`` minutes of a day are also copied to the next.  So neither a hub nor a long history is
    one task, and each flight moves once, to meet its own minute again.
    """
    minute = F.unix_date(flight_date()).cast("long") * DAY_MINUTES + minute_of_day()
    used = completed_flights(flights).select("FLIGHT_ID", "ORIGIN_AIRPORT", "DEPARTURE_DELAY", minute.alias("_MINUTE"))
    used = used.where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("_MINUTE").isNotNull())
    at = ["ORIGIN_AIRPORT", "_MINUTE"]
    once = deal(used, flights.count(), *at).dropDuplicates([*at, "FLIGHT_ID"])

    day = F.floor(F.col("_MINUTE") / DAY_MINUTES)
    days = F.sequence(day, F.floor((F.col("_MINUTE") + span) / DAY_MINUTES))
    minutes = once.groupBy(*at).agg(F.count("DEPARTURE_DELAY").alias("_n"), F.sum("DEPARTURE_DELAY").alias("_sum"))
    before = Window.partitionBy("ORIGIN_AIRPORT", "_DAY").orderBy("_MINUTE").rangeBetween(-span, -1)
    waves = minutes.select("*", F.explode(days).alias("_DAY")).select(
        *at, "_DAY",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("earlier"),
        (F.sum("_sum").over(before) / F.sum("_n").over(before)).alias("WAVE_DELAY"),
    ).where(F.col("_DAY") == day).drop("_DAY")
    return once.join(waves, at).select("FLIGHT_ID", "ORIGIN_AIRPORT", "DEPARTURE_DELAY", "earlier", "WAVE_DELAY")


def late_streaks(flights: DataFrame, threshold: float = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """Each aircraft's flights and its longest run of late arrivals; the earliest of equally long runs counts.

    Every flight on time opens a new run of the late ones behind it.  One shuffle by aircraft serves the removal of
    repeated records, the ordering and both aggregates.
    """
    order = ["YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE", "FLIGHT_ID"]
    used = completed_flights(flights).where(
        F.col("TAIL_NUMBER").isNotNull() & F.col("ARRIVAL_DELAY").isNotNull() & F.col("MONTH").between(1, 12)
    ).select("TAIL_NUMBER", *order, (F.col("ARRIVAL_DELAY") > threshold).alias("_LATE"))
    once = deal(used, flights.count(), "TAIL_NUMBER").dropDuplicates(["TAIL_NUMBER", "FLIGHT_ID"])
    so_far = Window.partitionBy("TAIL_NUMBER").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.when(F.col("_LATE"), F.struct(*order))
    runs = once.select("*", F.count_if(~F.col("_LATE")).over(so_far).alias("_RUN")).groupBy("TAIL_NUMBER", "_RUN").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("_LATE").alias("late"),
        F.min(place).alias("first"), F.max(place).alias("last"),
    )
    longest = F.min_by(F.struct("late", "first", "last"), F.struct(-F.col("late"), F.col("_RUN")))
    best = runs.groupBy("TAIL_NUMBER").agg(F.sum("flights").alias("flights"), longest.alias("run"))
    return best.select(
        "TAIL_NUMBER", "flights", F.col("run.late").alias("longest"),
        F.col("run.first.FLIGHT_ID").alias("first_flight"), F.col("run.last.FLIGHT_ID").alias("last_flight"),
    )
