"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by month for the northern hemisphere; the southern hemisphere
# takes the opposite season.  A month outside 1..12 (or missing) is Autumn in
# the north and Spring in the south.
NORTH_SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
}
SOUTH_SEASONS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
}
NORTH_OTHERWISE = "Autumn"
SOUTH_OTHERWISE = "Spring"

# Arrival delay, in minutes, above which a flight counts as delayed.
DELAY_THRESHOLD_MINUTES = 15.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into SQL NULL so aggregates and comparisons skip it."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def flight_date(year: str | Column = "YEAR", month: str | Column = "MONTH", day: str | Column = "DAY") -> Column:
    """The date that three numbers name, or null if they name none."""
    parts = [col_of(c).try_cast("int") for c in (year, month, day)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def minute_of_day(hhmm: str | Column = "SCHEDULED_DEPARTURE") -> Column:
    """Minutes since midnight of a time written as hhmm, or null if it is no time."""
    hhmm = col_of(hhmm)
    return F.when(hhmm.between(0, 2359) & (hhmm % 100 < 60), F.floor(hhmm / 100) * 60 + hhmm % 100)


def _season_chain(month: Column, table: dict, otherwise: str) -> Column:
    expr = None
    for name, months in table.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


def hemisphere_season(month: str | Column, latitude: str | Column) -> Column:
    """Season of a flight from its month and the hemisphere of its airport.

    The equator counts as north; a missing latitude counts as south.
    """
    month, latitude = col_of(month), col_of(latitude)
    north = _season_chain(month, NORTH_SEASONS, NORTH_OTHERWISE)
    south = _season_chain(month, SOUTH_SEASONS, SOUTH_OTHERWISE)
    return F.when(latitude >= 0, north).otherwise(south)


def delay_label(arrival_delay: str | Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1 when the arrival delay is strictly above the threshold, else 0 (null gives 0)."""
    return F.when(col_of(arrival_delay) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _pattern_number(c: Column, pattern: str) -> Column:
    """SQL ``format_number`` with a decimal pattern (half-even rounding, no grouping)."""
    return F.call_function("format_number", c, F.lit(pattern))


def minutes_text(c: str | Column) -> Column:
    """Delay as the dashboard prints it: two decimals, half-even, then ' min'."""
    return F.concat(_pattern_number(col_of(c), "0.00"), F.lit(" min"))


def grouped_count_text(c: str | Column) -> Column:
    """Whole number with dots as thousands separators, e.g. 1.234.567."""
    return F.translate(F.format_number(col_of(c).cast("long"), 0), ",", ".")


def percent_text(c: str | Column) -> Column:
    """Share as a percentage with one decimal, e.g. 0.613 -> '61.3%'."""
    return F.concat(_pattern_number(col_of(c) * F.lit(100.0), "0.0"), F.lit("%"))
