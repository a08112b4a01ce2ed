"""Late arrivals broken down by airline, season, airport and hour, with all subtotals.

Flights are first counted in cells, one per combination that occurs.  There are no more cells than airlines, seasons,
airports and hours allow, however many flights there are, so subtotals are made from the cells.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import delay_label

# What flights are broken down by, as SQL over clean flights; an unknown name is null.
TRAITS = {
    "Airline": "AIRLINE_NAME",
    "Season": "SEASON",
    "Airport": "CASE WHEN ORIGIN_AIRPORT_NAME IS NOT NULL THEN ORIGIN_AIRPORT END",
    "Hour": "SCHEDULED_DEPARTURE DIV 100",
}


def delay_cells(flights: DataFrame, *traits: str) -> DataFrame:
    """Flights, late ones and total minutes late for each combination of traits, over clean flights."""
    return flights.groupBy(*[F.expr(TRAITS[name]).alias(name) for name in traits]).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(delay_label("ARRIVAL_DELAY")).alias("delayed"),
        F.sum("ARRIVAL_DELAY").alias("minutes"),
    )


def delay_rollup(cells: DataFrame) -> DataFrame:
    """Totals for every subset of airline, season and airport; ``by_`` columns tell a subtotal from an unknown name."""
    traits = ("Airline", "Season", "Airport")
    totals = cells.cube(*traits).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name.lower()}") for name in traits],
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        (F.sum("minutes") / F.sum("flights")).alias("Average_Delay"),
    )
    return totals.select(*[f"by_{name.lower()}" for name in traits], *traits, "flights", "delayed", "Average_Delay")


def delay_patterns(cells: DataFrame, min_share: Fraction = Fraction(1, 1000),
                   min_lift: Fraction = Fraction(3, 2)) -> DataFrame:
    """Combinations of one to four traits that hold ``min_share`` of all flights and are ``min_lift`` times as often late.

    Shares are compared as whole numbers, so rounding decides nothing.  ``lift`` is the late share divided by that of
    all flights.
    """
    total, late = cells.agg(F.sum("flights"), F.sum("delayed")).first()
    if not late:
        total, late = 0, 0
    fixed = [F.grouping(name) == 0 for name in TRAITS]
    known = [F.when(one, F.col(name).isNotNull()).otherwise(True) for one, name in zip(fixed, TRAITS, strict=True)]
    sums = cells.cube(*TRAITS).agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.greatest(*fixed).alias("any_fixed"), F.least(*known).alias("all_known"),
    )
    flights, delayed = (F.col(name).cast("decimal(19,0)") for name in ("flights", "delayed"))

    def number(value: int):
        return F.lit(value).cast("decimal(19,0)")

    common = flights * number(min_share.denominator) >= number(total * min_share.numerator)
    often_late = (delayed * number(total * min_lift.denominator) >= flights * number(late * min_lift.numerator))
    lift = (F.col("delayed") / F.col("flights")) / F.lit(late / total if total else 1.0)
    return sums.where(F.col("any_fixed") & F.col("all_known") & common & often_late & F.lit(late > 0)).select(
        *TRAITS, "flights", "delayed", lift.alias("lift"))
