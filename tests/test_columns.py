"""Season, delay label and report formatting on small rows built here, edge values included."""

from __future__ import annotations

from tarmac.functions.columns import delay_label, grouped_count_text, hemisphere_season, minutes_text, percent_text


def test_hemisphere_season_covers_every_month_both_hemispheres_and_nulls(spark):
    rows = [(m, lat) for m in [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13] for lat in [45.0, 0.0, -33.0, None]]
    df = spark.createDataFrame(rows, "MONTH bigint, LATITUDE double")
    got = {(r.MONTH, r.LATITUDE): r.SEASON for r in df.select("*", hemisphere_season("MONTH", "LATITUDE").alias("SEASON")).collect()}
    north = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
             6: "Summer", 7: "Summer", 8: "Summer"}
    south = {12: "Summer", 1: "Summer", 2: "Summer", 3: "Autumn", 4: "Autumn", 5: "Autumn",
             6: "Winter", 7: "Winter", 8: "Winter"}
    for (m, lat), season in got.items():
        if lat is not None and lat >= 0:
            assert season == north.get(m, "Autumn"), (m, lat)
        else:
            assert season == south.get(m, "Spring"), (m, lat)


def test_delay_label_is_strictly_above_fifteen(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (15.0001,), (None,), (-40.0,)], "d double")
    got = [r[0] for r in df.select(delay_label("d")).collect()]
    assert got == [0, 0, 1, 0, 0]


def test_report_formats_round_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.125, 1234567, 0.6125), (2.675, 0, 0.0), (-3.5, 999, 1.0), (None, 1000, 0.6134)],
                               "avg double, n bigint, share double")
    got = df.select(minutes_text("avg"), grouped_count_text("n"), percent_text("share")).collect()
    assert [tuple(r) for r in got] == [
        ("0.12 min", "1.234.567", "61.3%"),
        ("2.67 min", "0", "0.0%"),
        ("-3.50 min", "999", "100.0%"),
        (None, "1.000", "61.3%"),
    ]
