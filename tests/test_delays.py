"""Delay queries against plain Python versions, over flights made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import session
from tarmac.operators import breakdowns, change_points, fair_ranking, percentiles, routes, sequences

AIRPORTS = "IATA_CODE string, AIRPORT string"


def flights(spark, rows, columns):
    """Completed flights with the given columns; the first row is delivered twice."""
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate([*rows])], f"FLIGHT_ID long, {columns}")
    return frame.union(frame.where("FLIGHT_ID = 0")).withColumns({"CANCELLED": F.lit(0), "DIVERTED": F.lit(0)})


def test_a_wave_reaches_over_midnight_but_not_into_its_own_minute(spark):
    rows = [("A", 31, 2359, 10.0), ("A", 31, 2359, 30.0), ("A", 31, 2300, 50.0), ("A", 32, 5, 7.0), ("B", 31, 2358, 1.0),
            ("A", 31, 2261, 9.0)]
    late = flights(spark, [(place, 2025 + day // 32, 1 if day == 32 else 12, day % 32 + day // 32, time, delay)
                           for place, day, time, delay in rows],
                   "ORIGIN_AIRPORT string, YEAR long, MONTH long, DAY long, SCHEDULED_DEPARTURE long, DEPARTURE_DELAY double")
    found = {r.FLIGHT_ID: (r.earlier, r.WAVE_DELAY) for r in sequences.delay_wave(late).collect()}
    assert found == {0: (1, 50.0), 1: (1, 50.0), 2: (0, None), 3: (2, 20.0), 4: (0, None)}


def test_the_earliest_of_equally_long_streaks_counts(spark):
    delays = [20.0, 16.0, 15.0, 99.0, 99.0, 0.0, None, 50.0]
    rows = [("N1", 2025, 1, 1 + i // 3, 100 * i, delay) for i, delay in enumerate(delays)] + [("N2", 2025, 2, 1, 5, -3.0)]
    late = flights(spark, rows, "TAIL_NUMBER string, YEAR long, MONTH long, DAY long, SCHEDULED_DEPARTURE long, "
                                "ARRIVAL_DELAY double")
    assert {tuple(r) for r in sequences.late_streaks(late).collect()} == {("N1", 7, 2, 0, 1), ("N2", 1, 0, None, None)}


@pytest.mark.parametrize("find", [sequences.late_streaks, sequences.delay_wave])
def test_more_flights_take_more_tasks(spark, monkeypatch, find):
    monkeypatch.setattr(session, "ROWS_A_TASK", 5)
    late = flights(spark, [(f"N{i}", f"A{i}", 2025, 1, 1, 900, 20.0, 20.0) for i in range(200)],
                   "TAIL_NUMBER string, ORIGIN_AIRPORT string, YEAR long, MONTH long, DAY long, SCHEDULED_DEPARTURE long, "
                   "ARRIVAL_DELAY double, DEPARTURE_DELAY double")
    tasks = find(late).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in tasks) == 200 and len(tasks) > 20


def test_percentiles_of_years_come_from_those_of_months(spark):
    draw = random.Random(3)
    rows = [("XX", 2025, 1 + i % 12, float(round(draw.gauss(5, 40)))) for i in range(30_000)] + [("ZZ", 2025, 1, 1.0)]
    late = flights(spark, rows, "AIRLINE string, YEAR long, MONTH long, ARRIVAL_DELAY double")
    airlines = spark.createDataFrame([("XX", "Ex Air")], "IATA_CODE string, AIRLINE string")
    months = percentiles.delay_summaries(late, airlines)
    found = percentiles.percentiles(months.union(percentiles.year_summaries(months))).collect()
    assert sorted(r.MONTH for r in found) == list(range(13))
    for row in found:
        delays = np.array([delay for name, _, month, delay in rows if name == "XX" and row.MONTH in (0, month)])
        assert row.flights == len(delays)
        for value, q in ((row.P50, 0.5), (row.P90, 0.9), (row.P99, 0.99)):
            assert value in delays
            assert (delays < value).mean() <= q + 0.005 and (delays <= value).mean() >= q - 0.005


@pytest.mark.parametrize("pairs", ["AB AB BA CA AC CC", "AB BC AC", "AA"])
def test_centrality_solves_its_equation(spark, scratch, pairs):
    """The second network has an airport that no flight leaves; a flight to an unknown airport doesn't count."""
    rows = [*map(tuple, pairs.split()), ("A", "X")]
    names = sorted({*pairs} - {" "})
    known = spark.createDataFrame([(name, name) for name in names], AIRPORTS)
    counted = routes.route_counts(flights(spark, rows, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string"), known)
    found = {r.IATA_CODE: r for r in routes.centrality(counted.cache(), scratch).collect()}
    moves = np.zeros((len(names), len(names)))
    for start, end in rows[:-1]:
        moves[names.index(start), names.index(end)] += 1
    assert [(found[n].departures, found[n].arrivals) for n in names] == list(zip(moves.sum(1), moves.sum(0)))
    moves[moves.sum(1) == 0] = 1
    chance = 0.85 * moves / moves.sum(1, keepdims=True) + 0.15 / len(names)
    share = np.array([found[n].CENTRALITY for n in names])
    assert np.allclose(share @ chance, share, atol=1e-10) and abs(share.sum() - 1) < 1e-10


def test_cuts_cost_least_of_all_choices(spark):
    """Every choice of cuts is tried, for periods of at least three days."""
    draw = random.Random(5)
    for shift in (0, 8, 30):
        days = [[float(draw.randint(0, 9) + shift * (5 <= day < 11)) for _ in range(draw.randint(1, 3))] for day in range(14)]
        every = [delay for day in days for delay in day]
        price = 3 * np.var(every) * np.log(len(every))

        def cost(cuts):
            parts = [sum(days[a:b], []) for a, b in itertools.pairwise([0, *cuts, 14])]
            return sum(np.var(part) * len(part) for part in parts) + price * len(cuts)

        choices = [cuts for n in range(5) for cuts in itertools.combinations(range(3, 12), n)
                   if all(b - a >= 3 for a, b in itertools.pairwise(cuts))]
        columns = (np.array([f(day) for day in days], float) for f in (len, sum, lambda day: sum(d * d for d in day)))
        found = change_points.best_cuts(*columns, 3, 3.0)
        assert cost(found) == pytest.approx(min(map(cost, choices)))
        assert bool(found) == (shift > 0)


def test_a_lasting_shift_starts_a_period(spark):
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(80)]
    rows = [("A", d.year, d.month, d.day, float(i % 3 + 20 * (i >= 40))) for i, d in enumerate(days)]
    rows += [("A", 2025, 2, 30, 999.0), ("X", 2025, 1, 1, 1.0), *(("B", 2025, 1, 1, 5.0),) * 2]
    late = flights(spark, rows, "ORIGIN_AIRPORT string, YEAR long, MONTH long, DAY long, DEPARTURE_DELAY double")
    daily = change_points.daily_delays(late, spark.createDataFrame([("A", "A"), ("B", "B")], AIRPORTS))
    found = sorted(tuple(r) for r in change_points.delay_periods(daily).collect())
    means = [sum(row[4] for row in part) / 40 for part in (rows[:40], rows[40:80])]
    assert [row[:4] for row in found] == [("A", days[0], days[39], 40), ("A", days[40], days[79], 40), ("B", first, first, 2)]
    assert [row[4] for row in found] == pytest.approx([*means, 5.0])
    assert [row[5] for row in found][::2] == [None, None] and found[1][5] == pytest.approx(means[1] - means[0])


def test_no_patterns_without_late_flights(spark):
    columns = "AIRLINE_NAME string, SEASON string, ORIGIN_AIRPORT_NAME string, ORIGIN_AIRPORT string, " \
              "SCHEDULED_DEPARTURE long, ARRIVAL_DELAY double"
    calm = flights(spark, [("Ex Air", "Winter", None, "?", 700, 3.0)] * 4, columns)
    cells = breakdowns.delay_cells(calm, *breakdowns.TRAITS)
    assert breakdowns.delay_patterns(cells).isEmpty()
    late = calm.withColumn("ARRIVAL_DELAY", F.when(F.col("FLIGHT_ID") == 0, 60.0).otherwise(0.0)).withColumn(
        "SCHEDULED_DEPARTURE", F.when(F.col("FLIGHT_ID") == 0, 800).otherwise(700))
    found = breakdowns.delay_patterns(breakdowns.delay_cells(late, *breakdowns.TRAITS)).collect()
    assert {(r.Airline, r.Season, r.Airport, r.Hour) for r in found} == {
        (airline, season, None, 8) for airline in ("Ex Air", None) for season in ("Winter", None)}
    assert {(r.flights, r.delayed, r.lift) for r in found} == {(2, 2, 2.5)}


def test_ranking_matches_least_squares_over_single_flights(spark):
    """Airline Y is as good as X but flies from the bad airport; the only flight of Z is enough to place it."""
    draw = random.Random(8)
    rows = []
    for _ in range(3000):
        code = draw.choice("XXYW")
        place = draw.choice("ABBB" if code == "Y" else "AAAB")
        month, hour = draw.randint(1, 12), draw.randint(5, 23)
        late = {"X": 0, "Y": 0, "W": 9}[code] + 30 * (place == "B") + month + hour + draw.randint(-5, 5)
        rows.append((code, place, month, 100 * hour + 59, float(late)))
    rows += [("Z", "A", 1, 700, 90.0), ("?", "A", 1, 700, 999.0), ("X", "?", 1, 700, 999.0), ("X", "A", 13, 700, 999.0),
             ("X", "A", 1, 700, None)]
    late = flights(spark, rows, "AIRLINE string, ORIGIN_AIRPORT string, MONTH long, SCHEDULED_DEPARTURE long, ARRIVAL_DELAY double")
    airlines = spark.createDataFrame([(c, f"Air {c}") for c in "XYZWV"], "IATA_CODE string, AIRLINE string")
    cells = fair_ranking.delay_cells(late, airlines, spark.createDataFrame([("A", "A"), ("B", "B")], AIRPORTS)).cache()
    found = fair_ranking.fair_ranking(cells).orderBy("rank").collect()

    used = rows[:3001]
    levels = sorted({(i, row[i] // 100 if i == 3 else row[i]) for row in used for i in range(4)}, key=str)
    design = np.array([[(row[i] // 100 if i == 3 else row[i]) == value for i, value in levels] for row in used], float)
    effects = np.linalg.lstsq(design, np.array([row[4] for row in used]), rcond=None)[0]
    wanted = {}
    for code in "XYZW":
        as_if = design.copy()
        for column, (i, value) in enumerate(levels):
            if i == 0:
                as_if[:, column] = value == code
        wanted[f"Air {code}"] = (as_if @ effects).mean()
    assert [row.Airline for row in found] == sorted(wanted, key=wanted.get, reverse=True)
    assert [row.Adjusted_Delay for row in found] == pytest.approx([wanted[row.Airline] for row in found])
    assert [row["rank"] for row in found] == [1, 2, 3, 4]
    assert {row.Airline: row.flights for row in found}["Air Z"] == 1
    assert fair_ranking.fair_ranking(cells.where("n < 0")).isEmpty()
