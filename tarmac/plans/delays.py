"""Where and when flights run late: queries over the flights of a data folder, with reference SQL where SQL can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import breakdowns, change_points, fair_ranking, percentiles, routes, sequences
from tarmac.operators.enrich import add_season, enriched_completed, impute_with, median_values
from tarmac.plans.common import with_views
from tarmac.plans.results import stored_result
from tarmac.session import new_run_dir, write_stage
from tarmac.sources.tables import read_airlines, read_airports, read_flights, read_inputs

# Flights that count once, with NaN read as null.
ONCE_SQL = """
once AS (
  SELECT DISTINCT ON (FLIGHT_ID) * REPLACE (
    CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS DEPARTURE_DELAY,
    CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS ARRIVAL_DELAY),
    TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) AS flight_day
  FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0
)"""


def delay_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each departure's airport was running in the hour before it."""
    return sequences.delay_wave(read_flights(spark, data_dir))


DELAY_WAVE_SQL = f"""
WITH {ONCE_SQL.strip()},
timed AS (
  SELECT FLIGHT_ID, ORIGIN_AIRPORT, DEPARTURE_DELAY,
         date_diff('day', DATE '1970-01-01', flight_day) * 1440 + SCHEDULED_DEPARTURE // 100 * 60
           + SCHEDULED_DEPARTURE % 100 AS minute_no
  FROM once
  WHERE ORIGIN_AIRPORT IS NOT NULL AND flight_day IS NOT NULL
    AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60
)
SELECT FLIGHT_ID, ORIGIN_AIRPORT, DEPARTURE_DELAY, count(DEPARTURE_DELAY) OVER hour_before AS earlier,
       avg(DEPARTURE_DELAY) OVER hour_before AS WAVE_DELAY
FROM timed
WINDOW hour_before AS (PARTITION BY ORIGIN_AIRPORT ORDER BY minute_no RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
"""


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's longest run of late arrivals."""
    return sequences.late_streaks(read_flights(spark, data_dir))


LATE_STREAKS_SQL = f"""
WITH {ONCE_SQL.strip()},
placed AS (
  SELECT TAIL_NUMBER, FLIGHT_ID, ARRIVAL_DELAY > 15 AS late, row_number() OVER flown AS place,
         count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) OVER flown AS run
  FROM once
  WHERE TAIL_NUMBER IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL AND MONTH BETWEEN 1 AND 12
  WINDOW flown AS (PARTITION BY TAIL_NUMBER ORDER BY YEAR, MONTH, DAY, SCHEDULED_DEPARTURE, FLIGHT_ID)
),
runs AS (
  SELECT TAIL_NUMBER, count(*) AS late, arg_min(FLIGHT_ID, place) AS first_flight, arg_max(FLIGHT_ID, place) AS last_flight,
         row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY count(*) DESC, min(place)) AS rank
  FROM placed WHERE late GROUP BY TAIL_NUMBER, run
)
SELECT p.TAIL_NUMBER, count(*) AS flights, coalesce(any_value(r.late), 0) AS longest,
       any_value(r.first_flight) AS first_flight, any_value(r.last_flight) AS last_flight
FROM placed p LEFT JOIN runs r ON p.TAIL_NUMBER = r.TAIL_NUMBER AND r.rank = 1
GROUP BY p.TAIL_NUMBER
"""


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delays per airline and month, and per year as month 0.

    The summaries of all months are stored first, and those of the years are merged from them.
    """
    found = percentiles.delay_summaries(read_flights(spark, data_dir), read_airlines(spark, data_dir))
    months = write_stage(found, new_run_dir(spark, "delay-summaries"))
    return percentiles.percentiles(months.union(percentiles.year_summaries(months)))


def route_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each airport matters in the network of completed flights."""
    airports = read_airports(spark, data_dir)

    def rank(folder: str) -> DataFrame:
        counted = write_stage(routes.route_counts(read_flights(spark, data_dir), airports), f"{folder}/routes")
        return routes.centrality(counted, folder).join(airports.select("IATA_CODE", "AIRPORT"), "IATA_CODE").select(
            "IATA_CODE", "AIRPORT", "departures", "arrivals", "CENTRALITY")

    return stored_result(spark, "route-centrality", rank)


def delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady departure delay at each known airport, and how the mean changed between them."""
    return change_points.delay_periods(
        change_points.daily_delays(read_flights(spark, data_dir), read_airports(spark, data_dir)))


def fair_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines by arrival delay, with the airports, months and hours that they fly evened out."""
    i = read_inputs(spark, data_dir)

    def rank(folder: str) -> DataFrame:
        cells = fair_ranking.delay_cells(i.flights, i.airlines, i.airports)
        return fair_ranking.fair_ranking(write_stage(cells, f"{folder}/cells"))

    return stored_result(spark, "fair-ranking", rank)


def _cells(spark: SparkSession, data_dir: str, *traits: str) -> DataFrame:
    """The clean flights counted by traits, stored because each subtotal reads them."""
    i = read_inputs(spark, data_dir)
    found = enriched_completed(i.flights, i.airlines, i.airports, "SCHEDULED_DEPARTURE")
    flights = add_season(impute_with(found, median_values(found)))
    return write_stage(breakdowns.delay_cells(flights, *traits), new_run_dir(spark, "delay-cells"))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late arrivals and mean arrival delay by airline, season and airport, with every subtotal."""
    return breakdowns.delay_rollup(_cells(spark, data_dir, "Airline", "Season", "Airport"))


# Clean flights with the traits that late arrivals are broken down by.
TRAITS_SQL = """
traits AS (
  SELECT c.AIRLINE_NAME AS Airline, c.SEASON AS Season, CASE WHEN ap.IATA_CODE IS NOT NULL THEN f.ORIGIN_AIRPORT END AS Airport,
         f.SCHEDULED_DEPARTURE // 100 AS Hour, c.ARRIVAL_DELAY AS delay
  FROM clean c JOIN (SELECT DISTINCT FLIGHT_ID, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE FROM flights) f USING (FLIGHT_ID)
  LEFT JOIN airports ap ON f.ORIGIN_AIRPORT = ap.IATA_CODE
)"""
DELAY_ROLLUP_SQL = with_views(f"""
, {TRAITS_SQL.strip()}
SELECT grouping(Airline) = 0 AS by_airline, grouping(Season) = 0 AS by_season, grouping(Airport) = 0 AS by_airport,
       Airline, Season, Airport, count(*) AS flights, count(*) FILTER (WHERE delay > 15) AS delayed, avg(delay) AS Average_Delay
FROM traits GROUP BY CUBE (Airline, Season, Airport)
""")


def delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of airline, season, airport and hour with clearly more late arrivals than usual."""
    return breakdowns.delay_patterns(_cells(spark, data_dir, *breakdowns.TRAITS))


DELAY_PATTERNS_SQL = with_views(f"""
, {TRAITS_SQL.strip()},
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE delay > 15) AS late FROM traits),
sums AS (
  SELECT Airline, Season, Airport, Hour, count(*) AS flights, count(*) FILTER (WHERE delay > 15) AS delayed,
         grouping(Airline) + grouping(Season) + grouping(Airport) + grouping(Hour) AS n_open
  FROM traits GROUP BY CUBE (Airline, Season, Airport, Hour)
)
SELECT Airline, Season, Airport, Hour, flights, delayed, delayed / flights / (late / n) AS lift
FROM sums, total
WHERE n_open < 4 AND n_open = (Airline IS NULL)::INT + (Season IS NULL)::INT + (Airport IS NULL)::INT + (Hour IS NULL)::INT
  AND flights * 1000 >= n AND delayed * n * 2 >= flights * late * 3 AND late > 0
""")
