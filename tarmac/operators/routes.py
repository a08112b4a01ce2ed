"""The network of routes, and which airports matter most in it."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.enrich import completed_flights
from tarmac.session import write_stage

# Moves along the routes between two stored tables of shares.
MOVES = 4


def route_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Completed flights between each two known airports; records equal in ``FLIGHT_ID`` count once."""
    known = airports.select("IATA_CODE")
    used = completed_flights(flights).select(
        "FLIGHT_ID", F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"))
    for end in ("origin", "destination"):
        used = used.join(known, F.col(end) == F.col("IATA_CODE"), "left_semi")
    return used.dropDuplicates(["FLIGHT_ID"]).groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))


def move_shares(places: DataFrame, routes: DataFrame, damping: float, spread: float) -> DataFrame:
    """The shares of all places after one move along the routes; every place also gets ``spread``."""
    leaving = damping * F.col("share") * F.col("flights") / F.col("departures")
    sent = places.join(routes, F.col("IATA_CODE") == F.col("origin")).select("destination", F.lit(0), leaving)
    given = places.select("IATA_CODE", "departures", F.lit(spread).alias("share")).union(sent)
    return given.groupBy("IATA_CODE").agg(F.sum("departures").alias("departures"), F.sum("share").alias("share"))


def centrality(routes: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """Departures, arrivals and CENTRALITY of every airport on the routes (origin, destination, flights).

    CENTRALITY is the share of time that an endless traveller would spend there, who mostly takes a random flight out,
    but starts again at any airport where no flight leaves and once in about seven times elsewhere.  Shares start equal
    and move along the routes until they stand still.  Every few moves they are stored in ``folder`` and made to add up
    to 1 again.  ``routes`` has one row per pair of airports and should be a stored table, as each move reads it.
    """
    ends = routes.select(F.col("origin").alias("IATA_CODE"), F.col("flights").alias("out"), F.lit(0).alias("into"))
    ends = ends.union(routes.select("destination", F.lit(0), "flights")).groupBy("IATA_CODE")
    places = write_stage(ends.agg(F.sum("out").alias("departures"), F.sum("into").alias("arrivals")), f"{folder}/places")
    n, stuck = places.agg(F.count(F.lit(1)), F.count_if(F.col("departures") == 0)).first()
    shares = places.select("IATA_CODE", "departures", F.lit(1 / max(n, 1)).alias("share"))
    idle, change = stuck / max(n, 1), 1.0
    for turn in count():
        if n == 0 or change < tolerance:
            return places.join(shares, "IATA_CODE").select(
                "IATA_CODE", places["departures"], "arrivals", F.col("share").alias("CENTRALITY"))
        moved = shares
        for _ in range(MOVES):
            moved = move_shares(moved, routes, damping, (1 - damping + damping * idle) / n)
        before = shares.select("IATA_CODE", F.col("share").alias("before"))
        moved = write_stage(moved.join(before, "IATA_CODE"), f"{folder}/shares-{turn}")
        total, = moved.agg(F.sum("share")).first()
        shares = moved.select("IATA_CODE", "departures", (F.col("share") / total).alias("share"), "before")
        idle, change = shares.agg(F.coalesce(F.sum(F.when(F.col("departures") == 0, F.col("share"))), F.lit(0.0)),
                                  F.max(F.abs(F.col("share") - F.col("before")))).first()
