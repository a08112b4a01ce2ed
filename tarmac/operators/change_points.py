"""Days on which an airport's mean departure delay shifts for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import flight_date
from tarmac.operators.enrich import completed_flights
from tarmac.session import deal

PERIODS = "ORIGIN_AIRPORT string, first_day date, last_day date, flights bigint, Average_Delay double, change double"


def daily_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, total delay and total squared delay per known origin airport and day; each flight counts once."""
    used = completed_flights(flights).select(
        "FLIGHT_ID", "ORIGIN_AIRPORT", flight_date().alias("day"), F.col("DEPARTURE_DELAY").alias("delay"))
    used = used.where(F.col("day").isNotNull() & F.col("delay").isNotNull())
    used = used.join(airports, F.col("ORIGIN_AIRPORT") == F.col("IATA_CODE"), "left_semi")
    at = ["ORIGIN_AIRPORT", "day"]
    return deal(used, flights.count(), *at).dropDuplicates([*at, "FLIGHT_ID"]).groupBy(*at).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("total"), F.sum(F.col("delay") ** 2).alias("squares"))


def best_cuts(flights: np.ndarray, total: np.ndarray, squares: np.ndarray, min_days: int, weight: float) -> list[int]:
    """Where to cut a row of days so that squared differences from each period's mean, plus a price per cut, are least.

    The price is ``weight`` times the variance of all delays and the logarithm of the number of flights.  Of equal
    choices, the fewest cuts count, then the earliest.  Exact: every place of the last cut is weighed for every day.
    """
    days = len(flights)
    n, s = (np.r_[0.0, np.cumsum(column)] for column in (flights, total))
    spread = float(squares.sum() - s[-1] ** 2 / n[-1])
    price = weight * spread / n[-1] * np.log(n[-1])
    # The sum of squares is the same for all choices, so only what the means explain counts.
    slack = 1e-9 * max(spread, 1.0)
    cost, cuts = np.full(days + 1, np.inf), [[] for _ in range(days + 1)]
    cost[0] = -price
    for end in range(min_days, days + 1):
        starts = np.r_[0, np.arange(min_days, end - min_days + 1)]
        means = (s[end] - s[starts]) ** 2 / (n[end] - n[starts])
        costs = cost[starts] + price - means
        close = starts[costs <= costs.min() + slack]
        chosen = min(close, key=lambda start: (len(cuts[start]) + (start > 0), [*cuts[start], start]))
        cost[end] = costs[np.searchsorted(starts, chosen)]
        cuts[end] = [*cuts[chosen], int(chosen)] if chosen else []
    return cuts[days]


def delay_periods(daily: DataFrame, min_days: int = 30, weight: float = 3.0) -> DataFrame:
    """Each airport's days cut into periods of steady delay: their days, flights, mean and its change from the last.

    Periods have at least ``min_days`` days with flights; an airport with fewer than two such periods has one.  A group
    holds one row per day, so it grows with the calendar, not with the flights.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        columns = (days[name].to_numpy(float) for name in ("flights", "total", "squares"))
        starts = [0, *best_cuts(*columns, min(min_days, len(days)), weight)]
        sums = days.groupby(np.searchsorted(starts, days.index, side="right")).agg(
            first_day=("day", "first"), last_day=("day", "last"), flights=("flights", "sum"), total=("total", "sum"))
        mean = sums["total"] / sums["flights"]
        sums = sums.assign(ORIGIN_AIRPORT=days["ORIGIN_AIRPORT"].iloc[0], Average_Delay=mean, change=mean.diff())
        return sums.drop(columns="total")

    return daily.groupBy("ORIGIN_AIRPORT").applyInPandas(cut, PERIODS)
