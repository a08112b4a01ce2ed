"""Dashboard report queries over the stored result tables, plus full-data counterparts.

The season and airline panels read the stored flight sample, as the
dashboard does.  The ``*_full`` variants aggregate every clean flight instead,
which a sample cannot bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import grouped_count_text, minutes_text, nan_to_null, percent_text
from tarmac.operators import enrich
from tarmac.operators import profile as prof
from tarmac.operators import segmentation as seg
from tarmac.plans.common import clean, with_views
from tarmac.plans.model import cells, feature_ranking, scorecard
from tarmac.plans.results import built_store, flights_sample
from tarmac.session import deal, new_run_dir
from tarmac.sources.results import ResultStore, load_tables
from tarmac.sources.tables import read_airlines, read_flights


def season_delays(sample: DataFrame) -> DataFrame:
    """Mean arrival delay per non-null season."""
    return sample.where(F.col("SEASON").isNotNull()).groupBy(F.col("SEASON").alias("Season")).agg(
        F.avg("ARRIVAL_DELAY").alias("Average_Delay")
    )


def airline_delays(sample: DataFrame) -> DataFrame:
    """Mean arrival delay per known airline (exact name)."""
    return sample.where(F.col("AIRLINE_NAME").isNotNull()).groupBy(F.col("AIRLINE_NAME").alias("Airline")).agg(
        F.avg("ARRIVAL_DELAY").alias("Average_Delay")
    )


def airline_order():
    """Worst mean delay first; ties by airline name in code-point order."""
    return [F.desc_nulls_last("Average_Delay"), F.asc_nulls_last("Airline")]


def delay_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per season over the stored flight sample."""
    return season_delays(publish_flights_sample(spark, data_dir))


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per known airline over the stored flight sample."""
    return airline_delays(publish_flights_sample(spark, data_dir))


def airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All known airlines of the stored sample, worst mean arrival delay first."""
    ranking = prof.ranked(delay_by_airline(spark, data_dir), airline_order())
    return ranking.select("rank", "Airline", "Average_Delay")


def delay_by_season_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean imputed arrival delay and flight count per season over every clean flight."""
    return clean(spark, data_dir).groupBy(F.col("SEASON").alias("Season")).agg(
        F.avg("ARRIVAL_DELAY").alias("Average_Delay"), F.count(F.lit(1)).cast("bigint").alias("flights")
    )


DELAY_BY_SEASON_FULL_SQL = with_views("""
SELECT SEASON AS Season, avg(ARRIVAL_DELAY) AS Average_Delay, CAST(count(*) AS BIGINT) AS flights
FROM clean GROUP BY SEASON
""")


def delay_by_airline_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known airlines ranked by mean imputed arrival delay over every clean flight."""
    per_airline = clean(spark, data_dir).where(F.col("AIRLINE_NAME").isNotNull()).groupBy(
        F.col("AIRLINE_NAME").alias("Airline")
    ).agg(F.avg("ARRIVAL_DELAY").alias("Average_Delay"), F.count(F.lit(1)).cast("bigint").alias("flights"))
    return prof.ranked(per_airline, airline_order()).select("rank", "Airline", "Average_Delay", "flights")


DELAY_BY_AIRLINE_FULL_SQL = with_views("""
SELECT CAST(row_number() OVER (ORDER BY avg(ARRIVAL_DELAY) DESC NULLS LAST, AIRLINE_NAME) AS INTEGER) AS rank,
       AIRLINE_NAME AS Airline, avg(ARRIVAL_DELAY) AS Average_Delay, CAST(count(*) AS BIGINT) AS flights
FROM clean WHERE AIRLINE_NAME IS NOT NULL GROUP BY AIRLINE_NAME
""")


def report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh unseeded, exact-size uniform draw of clean flights, four report columns."""
    return flights_sample(spark, data_dir)


def publish_flights_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the report sample, store it as ``flights_sample`` and return the stored rows."""
    store = ResultStore(spark, new_run_dir(spark, "results"))
    store.publish({"flights_sample": flights_sample(spark, data_dir)})
    return store.read("flights_sample")


def format_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary and scorecard figures as the dashboard prints them."""
    return report_values(load_tables(built_store(spark, data_dir)))


def report_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Format the operational summary and the model scorecard of one stored build, in one row."""
    summary = prof.operational_summary(tables["airport_data"])
    # The scorecard is one row of three stored metrics; apply it as literals.
    card = scorecard(tables["model_metrics"]).first()
    return summary.withColumns(
        {m: F.lit(card[m]).cast("double") for m in ("Accuracy", "Precision", "Recall")}
    ).select(
        F.col("airports").cast("string").alias("airports"),
        minutes_text("global_average_delay").alias("global_average_delay"),
        grouped_count_text("flight_volume").alias("flight_volume"),
        percent_text("Accuracy").alias("accuracy"),
        percent_text("Precision").alias("precision"),
        percent_text("Recall").alias("recall"),
    )


def dashboard_panels(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dashboard panel's dataset, from the loaded tables of one build."""
    airports, sample = tables["airport_data"], tables["flights_sample"]
    listing_order = [F.asc_nulls_last("CLUSTER"), F.desc_nulls_last("AVG_DELAY"),
                     F.asc_nulls_last("ORIGIN_AIRPORT_NAME"), F.desc_nulls_last("TOTAL_FLIGHTS")]
    return {
        "operational_summary": prof.operational_summary(airports),
        "airport_map_points": prof.airport_map_points(airports),
        "top_delayed_airports": prof.top_delayed_airports(airports),
        "delay_by_season": season_delays(sample),
        "airline_ranking": prof.ranked(airline_delays(sample), airline_order()),
        "cluster_listing": prof.ranked(airports, listing_order, rank_col="row_order").select(
            "row_order", "CLUSTER", "ORIGIN_AIRPORT_NAME", "TOTAL_FLIGHTS", "AVG_DELAY"),
        "cluster_scatter_points": airports.select(
            F.col("TOTAL_FLIGHTS").alias("Flight_Volume"), F.col("AVG_DELAY").alias("Average_Delay_min"),
            F.col("CLUSTER").alias("Cluster")),
        "cluster_segments": airports.select(*prof.PROFILE_KEYS, "CLUSTER",
                                            seg.segment_name("CLUSTER").alias("SEGMENT")),
        "metric_scorecard": scorecard(tables["model_metrics"]),
        "confusion_cells": cells(tables["confusion_matrix"]),
        "top_features": feature_ranking(tables["feature_importance"]),
    }


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel dataset of one build, each as JSON rows beside its panel name.

    The panels differ in columns, so each row carries its panel and row as JSON;
    a viewer picks its panel and parses the rows it shows.
    """
    panels = dashboard_panels(load_tables(built_store(spark, data_dir)))
    out = None
    for name, df in panels.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Delay causes reported on a flight record, in minutes; set when arrival delay is at least 15.
DELAY_CAUSES = ("AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY")


def delay_causes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay by cause per known airline over completed flights.

    Explains the airline ranking: which share of each carrier's delay is its
    own, the air system's, late aircraft, security or weather.  One partial
    aggregate per partition, so the largest carrier costs no more than the rest.
    """
    flights = read_flights(spark, data_dir)
    causes = [c for c in DELAY_CAUSES if c in flights.columns]
    rows = enrich.join_airlines(
        enrich.completed_flights(flights).select("AIRLINE", *[nan_to_null(c).alias(c) for c in causes]),
        read_airlines(spark, data_dir),
    ).where(F.col("AIRLINE_NAME").isNotNull())
    any_cause = F.lit(False)
    for c in causes:
        any_cause = any_cause | F.col(c).isNotNull()
    per_airline = rows.groupBy(F.col("AIRLINE_NAME").alias("Airline")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.count_if(any_cause).cast("bigint").alias("flights_with_cause"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in causes],
    )
    total = sum((F.col(c) for c in causes), F.lit(0.0))
    return per_airline.withColumn("total_cause_minutes", total)


DELAY_CAUSES_BY_AIRLINE_SQL = """
SELECT al.airline AS Airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE NOT (isnan(f.AIR_SYSTEM_DELAY) OR f.AIR_SYSTEM_DELAY IS NULL)
                              OR NOT (isnan(f.SECURITY_DELAY) OR f.SECURITY_DELAY IS NULL)
                              OR NOT (isnan(f.AIRLINE_DELAY) OR f.AIRLINE_DELAY IS NULL)
                              OR NOT (isnan(f.LATE_AIRCRAFT_DELAY) OR f.LATE_AIRCRAFT_DELAY IS NULL)
                              OR NOT (isnan(f.WEATHER_DELAY) OR f.WEATHER_DELAY IS NULL)) AS BIGINT)
         AS flights_with_cause,
       coalesce(sum(CASE WHEN isnan(f.AIR_SYSTEM_DELAY) THEN NULL ELSE f.AIR_SYSTEM_DELAY END), 0.0) AS AIR_SYSTEM_DELAY,
       coalesce(sum(CASE WHEN isnan(f.SECURITY_DELAY) THEN NULL ELSE f.SECURITY_DELAY END), 0.0) AS SECURITY_DELAY,
       coalesce(sum(CASE WHEN isnan(f.AIRLINE_DELAY) THEN NULL ELSE f.AIRLINE_DELAY END), 0.0) AS AIRLINE_DELAY,
       coalesce(sum(CASE WHEN isnan(f.LATE_AIRCRAFT_DELAY) THEN NULL ELSE f.LATE_AIRCRAFT_DELAY END), 0.0)
         AS LATE_AIRCRAFT_DELAY,
       coalesce(sum(CASE WHEN isnan(f.WEATHER_DELAY) THEN NULL ELSE f.WEATHER_DELAY END), 0.0) AS WEATHER_DELAY,
       coalesce(sum(CASE WHEN isnan(f.AIR_SYSTEM_DELAY) THEN NULL ELSE f.AIR_SYSTEM_DELAY END), 0.0)
       + coalesce(sum(CASE WHEN isnan(f.SECURITY_DELAY) THEN NULL ELSE f.SECURITY_DELAY END), 0.0)
       + coalesce(sum(CASE WHEN isnan(f.AIRLINE_DELAY) THEN NULL ELSE f.AIRLINE_DELAY END), 0.0)
       + coalesce(sum(CASE WHEN isnan(f.LATE_AIRCRAFT_DELAY) THEN NULL ELSE f.LATE_AIRCRAFT_DELAY END), 0.0)
       + coalesce(sum(CASE WHEN isnan(f.WEATHER_DELAY) THEN NULL ELSE f.WEATHER_DELAY END), 0.0) AS total_cause_minutes
FROM flights f JOIN airlines al ON f.AIRLINE = al.iata_code
WHERE f.CANCELLED = 0 AND f.DIVERTED = 0
GROUP BY al.airline
"""


def late_aircraft_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late an aircraft leaves after arriving late, and after arriving on time, per airline.

    Compares each flight with the same aircraft's flight directly before it on
    that day.  One shuffle by aircraft and day serves both the removal of
    repeated records and the ordering of the day's flights.
    """
    day = ("TAIL_NUMBER", "YEAR", "MONTH", "DAY")
    records = read_flights(spark, data_dir)
    flights = enrich.completed_flights(records).where(
        F.col("TAIL_NUMBER").isNotNull() & F.col("MONTH").isNotNull()
    ).select(*day, "FLIGHT_ID", "SCHEDULED_DEPARTURE", "AIRLINE", "DEPARTURE_DELAY", "ARRIVAL_DELAY")
    once = deal(flights, records.count(), *day).dropDuplicates([*day, "FLIGHT_ID"])
    in_order = Window.partitionBy(*day).orderBy("SCHEDULED_DEPARTURE", "FLIGHT_ID")
    pairs = once.withColumn("_EARLIER", F.lag("ARRIVAL_DELAY").over(in_order)).where(
        F.col("_EARLIER").isNotNull() & F.col("DEPARTURE_DELAY").isNotNull())
    late = F.col("_EARLIER") > 15
    named = enrich.join_airlines(pairs, read_airlines(spark, data_dir)).where(F.col("AIRLINE_NAME").isNotNull())
    return named.groupBy(F.col("AIRLINE_NAME").alias("Airline")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(late).alias("after_late"),
        F.avg(F.when(late, F.col("DEPARTURE_DELAY"))).alias("delay_after_late"),
        F.avg(F.when(~late, F.col("DEPARTURE_DELAY"))).alias("delay_after_on_time"),
    )


LATE_AIRCRAFT_KNOCK_ON_SQL = """
WITH once AS (
  SELECT DISTINCT FLIGHT_ID, TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE, AIRLINE,
         CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS leaves_late,
         CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS arrives_late
  FROM flights
  WHERE CANCELLED = 0 AND DIVERTED = 0 AND TAIL_NUMBER IS NOT NULL AND MONTH IS NOT NULL
),
pairs AS (
  SELECT AIRLINE, leaves_late, lag(arrives_late) OVER (
           PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY SCHEDULED_DEPARTURE, FLIGHT_ID) AS earlier
  FROM once
)
SELECT al.airline AS Airline, count(*) AS pairs, count(*) FILTER (WHERE earlier > 15) AS after_late,
       avg(leaves_late) FILTER (WHERE earlier > 15) AS delay_after_late,
       avg(leaves_late) FILTER (WHERE earlier <= 15) AS delay_after_on_time
FROM pairs JOIN airlines al ON pairs.AIRLINE = al.iata_code
WHERE earlier IS NOT NULL AND leaves_late IS NOT NULL
GROUP BY al.airline
"""
