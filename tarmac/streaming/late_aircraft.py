"""Warnings of an aircraft's next flight after it arrived late, while flight records stream in.

Records come in any order, so one that arrives later can belong between two others and correct a warning.  Each batch
therefore looks again at the whole day of every aircraft that it mentions.  The day's records lie in a stored table, in
a folder per day, and a batch reads what earlier ones left in the folders of its own days only: neither memory nor the
work of a batch grows with the feed.  Warnings are a log, in which a flight's newest entry counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import DELAY_THRESHOLD_MINUTES, flight_date
from tarmac.session import deal
from tarmac.sources.tables import FLIGHT_TYPES, conform, read_or_empty
from tarmac.streaming.flights import BATCH, newest_number

DAY = "_DAY"
# Tells whether an earlier batch stored the record too, and so may have warned of the flight.
STORED = "_STORED"
RECORDS = "FLIGHT_ID bigint, TAIL_NUMBER string, SCHEDULED_DEPARTURE bigint, LATE double"
WARNINGS = "FLIGHT_ID bigint, TAIL_NUMBER string, LATE_FLIGHT_ID bigint, ARRIVAL_DELAY double"
MICROS_A_DAY = 86_400_000_000


def timely_records(flights: DataFrame) -> DataFrame:
    """Records that came by the end of the day after the flight, with the minutes of a late arrival, else null."""
    late = (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0) & (F.col("ARRIVAL_DELAY") > DELAY_THRESHOLD_MINUTES)
    found = flights.select(
        "FLIGHT_ID", "TAIL_NUMBER", F.col("SCHEDULED_DEPARTURE").cast("bigint").alias("SCHEDULED_DEPARTURE"),
        F.when(late, F.col("ARRIVAL_DELAY")).alias("LATE"), flight_date().alias(DAY),
        F.floor(F.unix_micros("RECEIVED_AT") / MICROS_A_DAY).alias("received"))
    in_time = F.col("received") <= F.unix_date(DAY) + 1
    return found.where(F.col("TAIL_NUMBER").isNotNull() & in_time).drop("received")


def next_flights(records: DataFrame) -> DataFrame:
    """Every flight with the late flight directly before it by the same aircraft on that day, or nulls."""
    day = ["TAIL_NUMBER", DAY]
    once = records.groupBy(*day, "FLIGHT_ID").agg(
        F.first("SCHEDULED_DEPARTURE").alias("SCHEDULED_DEPARTURE"), F.first("LATE").alias("LATE"), F.max(STORED).alias(STORED))
    in_order = Window.partitionBy(*day).orderBy("SCHEDULED_DEPARTURE", "FLIGHT_ID")
    delay = F.lag("LATE").over(in_order)
    earlier = F.when(delay.isNotNull(), F.lag("FLIGHT_ID").over(in_order))
    return once.select("FLIGHT_ID", "TAIL_NUMBER", earlier.alias("LATE_FLIGHT_ID"), delay.alias("ARRIVAL_DELAY"), STORED)


def start_late_aircraft_alerts(stream: DataFrame, records_path: str, warnings_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the records of each day, and log the warnings that each batch gives, changes or takes back.

    A batch replayed after a stop stores its records again, which count once, and logs the same warnings again.
    """

    def write_batch(new: DataFrame, _: int) -> None:
        spark = new.sparkSession
        new.persist()
        try:
            days = dict(new.groupBy(F.col(DAY).cast("string")).count().collect())
            if not days:
                return
            folders = f"{records_path}/{DAY}={{{','.join(days)}}}"
            earlier = read_or_empty(spark, folders, f"{RECORDS}, {DAY} date", basePath=records_path)
            rows = earlier.count()
            new.hint("rebalance", F.col(DAY)).write.mode("append").partitionBy(DAY).parquet(records_path)
            again = new.withColumn(STORED, F.lit(False))
            if rows:
                touched = new.select("TAIL_NUMBER", DAY).distinct()
                earlier = earlier.join(touched, ["TAIL_NUMBER", DAY], "left_semi")
                again = again.unionByName(earlier.withColumn(STORED, F.lit(True)))
            number = newest_number(spark, warnings_path) + 1
            again = next_flights(deal(again, rows + sum(days.values()), "TAIL_NUMBER", DAY))
            # A flight that is new and follows no late one has no warning to take back.
            entries = again.where(F.col("LATE_FLIGHT_ID").isNotNull() | F.col(STORED)).drop(STORED)
            entries.write.mode("overwrite").parquet(f"{warnings_path}/{BATCH}={number}")
        finally:
            new.unpersist()

    # Cut down to timely records before the batches, so that the stream reads only their columns.
    records = timely_records(conform(stream, FLIGHT_TYPES))
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_warnings(spark: SparkSession, warnings_path: str) -> DataFrame:
    """The flights that follow a late arrival, by all records so far."""
    log = read_or_empty(spark, warnings_path, f"{WARNINGS}, {BATCH} bigint")
    entry = F.struct("TAIL_NUMBER", "LATE_FLIGHT_ID", "ARRIVAL_DELAY")
    newest = deal(log, log.count(), "FLIGHT_ID").groupBy("FLIGHT_ID").agg(F.max_by(entry, BATCH).alias("newest"))
    return newest.select("FLIGHT_ID", "newest.*").where(F.col("LATE_FLIGHT_ID").isNotNull())
