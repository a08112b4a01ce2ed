"""Which airports unknown five-digit codes stand for, judged by how far their flights go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
FIVE_DIGITS = r"^[0-9]{5}\z"
ENDS = ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def great_circle_miles(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two points, given in degrees, along the surface of the earth."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def code_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights n per unknown CODE, airport at the other end and DISTANCE, with that airport's place if it has one.

    Records equal in ``FLIGHT_ID`` count once, and so does a flight with the code at both ends.
    """
    start, end = map(F.col, ENDS)
    coded = flights.where(start.rlike(FIVE_DIGITS) | end.rlike(FIVE_DIGITS)).select("FLIGHT_ID", "DISTANCE", *ENDS)
    sides = F.array_distinct(F.array(*(F.struct(one.alias("CODE"), two.alias("other")) for one, two in ((start, end), (end, start)))))
    routes = coded.dropDuplicates(["FLIGHT_ID"]).select("DISTANCE", F.inline(sides)).where(F.col("CODE").rlike(FIVE_DIGITS))
    counted = routes.groupBy("CODE", "other", "DISTANCE").agg(F.count(F.lit(1)).alias("n"))
    unknown = counted.join(airports.select(F.col("IATA_CODE").alias("CODE")), "CODE", "left_anti")
    places = airports.select(F.col("IATA_CODE").alias("other"), F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    return unknown.join(places, "other", "left")


def airports_at_distance(rings: DataFrame, airports: DataFrame, tolerance: float) -> DataFrame:
    """The airports (found) that lie DISTANCE miles, give or take ``tolerance``, from each place (other, lat, lon).

    No airport on such a ring is further north or south than the distance itself, so places and airports meet by whole
    degrees of latitude.
    """
    reach = F.degrees((F.greatest("DISTANCE", F.lit(0)) + tolerance + 1) / EARTH_RADIUS_MILES)
    low, high = (F.floor(F.greatest(F.least(edge, F.lit(90.0)), F.lit(-90.0))) for edge in (F.col("lat") - reach, F.col("lat") + reach))
    near = rings.select("*", F.explode(F.sequence(low, high)).alias("degree"))
    places = airports.select(F.col("IATA_CODE").alias("found"), "LATITUDE", "LONGITUDE", F.floor("LATITUDE").alias("degree"))
    miles = great_circle_miles(F.col("lat"), F.col("lon"), F.col("LATITUDE"), F.col("LONGITUDE"))
    return near.join(places, "degree").where(F.abs(miles - F.col("DISTANCE")) <= tolerance).select("other", "DISTANCE", "found")


def identify_codes(routes: DataFrame, airports: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """One row per CODE of ``code_routes``: its flights, and the airport that fits the distances of most of them.

    An airport is named only if it fits more flights than any other, at least two, and more than half of those that
    have a distance and a known place at the other end.  ``routes`` is read several times and should be a stored table.
    """
    placed = F.col("DISTANCE").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rings = routes.where(placed).select("other", "DISTANCE", "lat", "lon").distinct()
    fitting = routes.where(placed).select("CODE", "other", "DISTANCE", "n").join(
        airports_at_distance(rings, airports, tolerance), ["other", "DISTANCE"])
    fits = fitting.groupBy("CODE", "found").agg(F.sum("n").alias("fits"))
    level = fits.groupBy("CODE", "fits").agg(F.count(F.lit(1)).alias("equals"), F.min("found").alias("found"))
    best = level.groupBy("CODE").agg(F.max(F.struct("fits", "equals", "found")).alias("best"))
    codes = routes.groupBy("CODE").agg(F.sum("n").alias("flights"), F.sum(F.when(placed, F.col("n"))).alias("usable"))
    sure = (F.col("best.equals") == 1) & (F.col("best.fits") >= 2) & (2 * F.col("best.fits") > F.col("usable"))
    named = codes.join(best, "CODE", "left").select(
        "CODE", "flights", F.when(sure, F.col("best.found")).alias("IATA_CODE"), F.when(sure, F.col("best.fits")).alias("fits"))
    return named.join(airports.select("IATA_CODE", "AIRPORT"), "IATA_CODE", "left").select(
        "CODE", "flights", "IATA_CODE", "AIRPORT", "fits")


def replace_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """All flight records, with each CODE that has an IATA_CODE replaced by it at both ends."""
    known = codes.where(F.col("IATA_CODE").isNotNull())
    repaired = flights
    for end in ENDS:
        to = known.select(F.col("CODE").alias("_CODE"), F.col("IATA_CODE").alias("_TO"))
        repaired = repaired.join(to, F.col(end) == F.col("_CODE"), "left").withColumn(
            end, F.coalesce("_TO", end)).drop("_CODE", "_TO")
    return repaired.select(*flights.columns)
