"""Structured Streaming jobs over delivered flight records and CSV files.

Flights arrive as Parquet files in a folder; airlines and airports are static
and joined to the stream by broadcast.  Every job keeps its progress in a
checkpoint folder, so a restart resumes where it stopped:

* the enriched-flight ingest appends to a Parquet sink, whose own commit log
  makes each micro-batch land exactly once;
* the running aggregates keep their state in the state store, with no
  watermark, because a late record must still count however late it is (the
  state holds one row per airport or airline, a dimension-sized bound); each
  micro-batch writes the whole table as a new snapshot, numbered on from the
  newest one stored, so that readers find the latest table even after a stream
  began anew, and a running stream removes its older ones;
* the CSV ingest types whole files per micro-batch with the batch parser and
  skips any file that its ledger, one row per file, says another batch took,
  be it one of this stream or of an earlier one with a checkpoint of its own;
* the table of unique flights is merged per micro-batch, so the stored table
  itself tells which records came before, and no state is kept in memory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import nan_to_null
from tarmac.operators import enrich
from tarmac.session import remove_folder
from tarmac.sources import csv_lines
from tarmac.sources.flight_table import merge_delivery
from tarmac.sources.tables import AIRLINE_TYPES, AIRPORT_TYPES, FLIGHT_TYPES, conform, read_or_empty

BATCH = "_BATCH"
STREAM = "_STREAM"

ENRICHED_STREAM_COLUMNS = ("FLIGHT_ID", "AIRLINE_NAME", "ORIGIN_AIRPORT_NAME", "LATITUDE", "LONGITUDE",
                           "MONTH", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "RECEIVED_AT")


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of the table at ``path``, with the schema of the files already there.

    A table may be a folder of files or a single file; a single file is
    watched through its folder, filtered to its own name.
    """
    existing = spark.read.parquet(path)
    reader = spark.readStream.schema(existing.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = existing.inputFiles()
    bare = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(bare.split("://")[-1]):
        folder, name = bare.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def completed_enriched(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Completed flight records with airline and origin airport attached; no imputation.

    Works on a stream or a static frame: the dimensions join by broadcast and
    the filter is per row.
    """
    flights = conform(flights, FLIGHT_TYPES)
    base = enrich.completed_flights(flights).select(
        "FLIGHT_ID", "AIRLINE", "ORIGIN_AIRPORT", "MONTH", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "RECEIVED_AT"
    )
    joined = enrich.join_origin_airports(
        enrich.join_airlines(base, conform(airlines, AIRLINE_TYPES)), conform(airports, AIRPORT_TYPES)
    )
    return joined.withColumns({
        "LATITUDE": nan_to_null("LATITUDE"), "LONGITUDE": nan_to_null("LONGITUDE"),
    }).select(*ENRICHED_STREAM_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start_flight_ingest(stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append enriched completed flights to a Parquet folder, exactly once per record."""
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", out_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def airport_profile_state(enriched: DataFrame) -> DataFrame:
    """Running mean departure delay and flight count per matched airport (stored coordinates)."""
    return enriched.where(F.col("ORIGIN_AIRPORT_NAME").isNotNull()).groupBy(
        "ORIGIN_AIRPORT_NAME", "LATITUDE", "LONGITUDE"
    ).agg(F.avg("DEPARTURE_DELAY").alias("AVG_DELAY"), F.count("MONTH").cast("bigint").alias("TOTAL_FLIGHTS"))


def airline_delay_state(enriched: DataFrame) -> DataFrame:
    """Running mean arrival delay and completed-flight count per known airline."""
    return enriched.where(F.col("AIRLINE_NAME").isNotNull()).groupBy(F.col("AIRLINE_NAME").alias("Airline")).agg(
        F.avg("ARRIVAL_DELAY").alias("Average_Delay"), F.count(F.lit(1)).cast("bigint").alias("flights")
    )


def start_running_table(state: DataFrame, snapshots_path: str, checkpoint: str,
                        available_now: bool = True, keep: int = 10) -> StreamingQuery:
    """Write the whole running table after each micro-batch as a new snapshot.

    The table has one row per airport or airline, so a full snapshot per batch
    is small.  A batch replayed after a restart adds the same table once more.
    Of the snapshots that this run writes, only the newest ``keep`` stay, so a
    reader finds few folders however long the stream runs.
    """
    written: list[str] = []
    numbers = count(newest_number(state.sparkSession, snapshots_path) + 1)

    def write_batch(batch: DataFrame, _: int) -> None:
        folder = f"{snapshots_path}/{BATCH}={next(numbers)}"
        batch.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > keep:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newest_number(spark: SparkSession, path: str) -> int:
    """The highest number among the folders that batches wrote under ``path``; -1 if there are none."""
    newest = read_or_empty(spark, path, f"{BATCH} bigint").agg(F.max(BATCH)).first()[0]
    return -1 if newest is None else newest


def latest_snapshot(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """The running table as of the newest completed micro-batch."""
    return spark.read.parquet(f"{snapshots_path}/{BATCH}={newest_number(spark, snapshots_path)}")


def start_csv_ingest(lines_stream: DataFrame, out_path: str, ledger_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Type CSV files as they land: good rows and quarantined lines per batch, each file once.

    Files arrive whole, so each micro-batch holds complete files with their
    headers.  The ledger names the files that each batch of each stream took; it
    is written after the rows, so a batch that stops in between is replayed,
    overwrites its own folder and loses nothing.  A stream keeps its id for as
    long as its checkpoint lasts.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        own = f"{STREAM}={stream_id}/{BATCH}={batch_id}"
        ledger = read_or_empty(spark, ledger_path, f"FILE_NAME string, {STREAM} string, {BATCH} bigint")
        elsewhere = (F.col(STREAM) != stream_id) | (F.col(BATCH) != batch_id)
        seen = ledger.where(elsewhere).select("FILE_NAME").distinct()
        new = batch.join(seen, "FILE_NAME", "left_anti")
        classified = csv_lines.classified_lines(new)
        out = classified.select(
            "FILE_NAME", F.col("LINE_NUMBER").cast("bigint").alias("LINE_NUMBER"),
            *[F.when(F.col("REASON").isNull(), csv_lines.typed_value(c)).alias(c) for c in csv_lines.CSV_COLUMNS],
            F.when(F.col("REASON").isNotNull(), F.col("LINE")).alias("LINE"),
            "REASON",
        )
        out.write.mode("overwrite").parquet(f"{out_path}/{own}")
        new.select("FILE_NAME").distinct().write.mode("overwrite").parquet(f"{ledger_path}/{own}")

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_unique_flights(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each flight record to the table at ``out_path`` when it first arrives, however late, and never again.

    A batch reads the ids of its own months from the table, so memory doesn't grow with the feed; one replayed after a
    stop finds what it had written.
    """
    writer = conform(stream, FLIGHT_TYPES).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_delivery(batch, out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
