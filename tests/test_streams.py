"""Streaming jobs reach the batch answer and a restart adds nothing."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tarmac import session
from tarmac.streaming import flights as fs
from tarmac.streaming import late_aircraft
from tarmac.sources.tables import read_table, table_path
from tests.oracle import multiset


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _batch_enriched(spark, small):
    return fs.completed_enriched(read_table(spark, small, "flights"), read_table(spark, small, "airlines"),
                                 read_table(spark, small, "airports"))


def test_ingest_appends_each_record_once_across_restarts(spark, small, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for _ in range(3):
        stream = fs.completed_enriched(fs.file_stream(spark, table_path(small, "flights")),
                                       read_table(spark, small, "airlines"), read_table(spark, small, "airports"))
        fs.run_until_caught_up(fs.start_flight_ingest(stream, out, ck))
    got = spark.read.parquet(out)
    assert multiset(got.collect()) == multiset(_batch_enriched(spark, small).collect())


def test_running_airline_table_equals_the_batch_aggregate(spark, small, scratch):
    updates, ck = f"{scratch}/updates", f"{scratch}/ck"
    for _ in range(2):
        stream = fs.completed_enriched(fs.file_stream(spark, table_path(small, "flights")),
                                       read_table(spark, small, "airlines"), read_table(spark, small, "airports"))
        fs.run_until_caught_up(fs.start_running_table(fs.airline_delay_state(stream), updates, ck))
    got = fs.latest_snapshot(spark, updates)
    want = fs.airline_delay_state(_batch_enriched(spark, small))
    assert multiset(got.collect()) == multiset(want.select(*got.columns).collect())
    assert got.agg(F.sum("flights")).first()[0] == _batch_enriched(spark, small).where(
        F.col("AIRLINE_NAME").isNotNull()).count()


def test_csv_stream_types_each_file_once_across_restarts(spark, small, scratch):
    from tarmac.plans.csv_files import ingest_csv
    from tarmac.sources.csv_lines import CSV_COLUMNS

    out = f"{scratch}/ingested"
    for checkpoint in ("ck", "ck", "ck-new"):  # the last one starts over and takes every file again
        lines = fs.file_stream(spark, table_path(small, "flight_csv_lines"))
        fs.run_until_caught_up(fs.start_csv_ingest(lines, out, f"{scratch}/ledger", f"{scratch}/{checkpoint}"))
    stored = spark.read.parquet(out)
    good = stored.where(F.col("REASON").isNull()).select("FILE_NAME", "LINE_NUMBER", *CSV_COLUMNS)
    bad = stored.where(F.col("REASON").isNotNull()).select("FILE_NAME", "LINE_NUMBER", "LINE", "REASON")
    want_good, want_bad = ingest_csv(read_table(spark, small, "flight_csv_lines"), f"{scratch}/batch")
    assert multiset(good.collect()) == multiset(want_good.collect())
    assert multiset(bad.collect()) == multiset(want_bad.collect())


def _deliver(spark, folder, name, month):
    """Add one two-line CSV file, made up for the test, to the watched folder."""
    rows = [(name, 1, "MONTH,AIRLINE"), (name, 2, f"{month},AA")]
    spark.createDataFrame(rows, "FILE_NAME string, LINE_NUMBER long, LINE string").coalesce(1).write.mode("append").parquet(folder)


def test_csv_stream_survives_a_failed_batch_and_takes_later_files(spark, scratch, monkeypatch):
    def ingest():
        lines = fs.file_stream(spark, f"{scratch}/in")
        fs.run_until_caught_up(fs.start_csv_ingest(lines, f"{scratch}/out", f"{scratch}/ledger", f"{scratch}/ck"))

    _deliver(spark, f"{scratch}/in", "a.csv", 1)
    ingest()
    _deliver(spark, f"{scratch}/in", "b.csv", 2)
    with monkeypatch.context() as broken:
        broken.setattr(fs.csv_lines, "classified_lines", lambda lines: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            ingest()
    ingest()
    _deliver(spark, f"{scratch}/in", "a.csv", 9)
    _deliver(spark, f"{scratch}/in", "c.csv", 3)
    ingest()
    rows = spark.read.parquet(f"{scratch}/out").orderBy("FILE_NAME").collect()
    assert [(row.FILE_NAME, row.MONTH) for row in rows] == [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)]


def test_a_running_table_keeps_only_its_newest_snapshots(spark, scratch):
    for number in range(4):
        spark.range(number + 1).write.mode("append").parquet(f"{scratch}/in")
    files = len(spark.read.parquet(f"{scratch}/in").inputFiles())
    state = fs.file_stream(spark, f"{scratch}/in", files_per_trigger=1).groupBy().count()
    fs.run_until_caught_up(fs.start_running_table(state, f"{scratch}/snapshots", f"{scratch}/ck", keep=2))
    assert fs.latest_snapshot(spark, f"{scratch}/snapshots").first()["count"] == 10
    assert files > 2 and spark.read.parquet(f"{scratch}/snapshots").select(fs.BATCH).distinct().count() == 2


def test_a_new_checkpoint_takes_no_file_twice(spark, scratch):
    """Three files in three batches, then a stream that starts over and takes them all in one."""
    for checkpoint, files in (("ck", 1), ("ck-new", None)):
        for month, name in enumerate(("a.csv", "b.csv", "c.csv"), start=1):
            if files:
                _deliver(spark, f"{scratch}/in", name, month)
        lines = fs.file_stream(spark, f"{scratch}/in", files_per_trigger=files)
        fs.run_until_caught_up(fs.start_csv_ingest(lines, f"{scratch}/out", f"{scratch}/ledger", f"{scratch}/{checkpoint}"))
    rows = spark.read.parquet(f"{scratch}/out").orderBy("FILE_NAME").collect()
    assert [(row.FILE_NAME, row.MONTH) for row in rows] == [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)]


def test_the_newest_running_table_counts_after_a_new_checkpoint(spark, scratch):
    for rows, checkpoint in ((3, "ck"), (5, "ck-new")):
        spark.range(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        state = fs.file_stream(spark, f"{scratch}/in").groupBy().count()
        fs.run_until_caught_up(fs.start_running_table(state, f"{scratch}/snapshots", f"{scratch}/{checkpoint}"))
    assert fs.latest_snapshot(spark, f"{scratch}/snapshots").first()["count"] == 8


def test_more_records_take_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 5)
    made_up = spark.range(200).selectExpr(
        "id AS FLIGHT_ID", "'N' || id DIV 2 AS TAIL_NUMBER", "2025 AS YEAR", "2 AS MONTH", "25 AS DAY", "id AS SCHEDULED_DEPARTURE",
        "0 AS CANCELLED", "0 AS DIVERTED", "20D AS ARRIVAL_DELAY", "timestamp '2025-02-25 12:00:00' AS RECEIVED_AT")
    made_up.coalesce(1).write.parquet(f"{scratch}/in")
    fs.run_until_caught_up(late_aircraft.start_late_aircraft_alerts(
        fs.file_stream(spark, f"{scratch}/in"), f"{scratch}/records", f"{scratch}/warnings", f"{scratch}/late"))
    assert late_aircraft.current_warnings(spark, f"{scratch}/warnings").count() == 100
    assert len(spark.read.parquet(f"{scratch}/warnings").inputFiles()) > 20


def test_a_batch_logs_only_warnings_and_what_may_take_one_back(spark, scratch):
    """Made-up flights of one aircraft on one day: the second batch brings one that belongs between two others."""
    logged = []
    for flights in ([(1, 800, 20.0), (3, 1200, 0.0), (4, 1600, None)], [(2, 1000, 0.0)]):
        made_up = spark.createDataFrame(flights, "FLIGHT_ID bigint, SCHEDULED_DEPARTURE bigint, ARRIVAL_DELAY double")
        made_up.selectExpr("*", "'N1' AS TAIL_NUMBER", "2025 AS YEAR", "2 AS MONTH", "25 AS DAY", "0 AS CANCELLED", "0 AS DIVERTED",
                           "timestamp '2025-02-25 12:00:00' AS RECEIVED_AT").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        fs.run_until_caught_up(late_aircraft.start_late_aircraft_alerts(
            fs.file_stream(spark, f"{scratch}/in"), f"{scratch}/records", f"{scratch}/warnings", f"{scratch}/late"))
        found = late_aircraft.current_warnings(spark, f"{scratch}/warnings").collect()
        logged.append((spark.read.parquet(f"{scratch}/warnings").count(), [tuple(row) for row in found]))
    assert logged == [(1, [(3, "N1", 1, 20.0)]), (5, [(2, "N1", 1, 20.0)])]


def test_streams_of_records_in_any_order_end_alike(spark, scratch):
    """Three aircraft's records, cut into four files by chance; the second stream starts over on what the first left."""
    made_up = spark.range(120).selectExpr(
        "id AS FLIGHT_ID", "'N' || id % 3 AS TAIL_NUMBER", "2025 AS YEAR", "2 AS MONTH", "25 + id % 5 AS DAY",
        "id * 37 % 24 * 100 AS SCHEDULED_DEPARTURE", "0 AS CANCELLED", "0 AS DIVERTED", "id % 4 * 10.0D AS ARRIVAL_DELAY",
        "timestamp_micros((unix_date(date '2025-02-25') + id % 5 + id % 7 DIV 3) * 86400000000) AS RECEIVED_AT")
    some = made_up.union(made_up.where("FLIGHT_ID % 6 = 0")).cache()
    for part in range(4):
        some.where(F.rand(7) * 4 - part < 1).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for checkpoint, files in (("1", 1), ("2", 3)):
        stream = fs.file_stream(spark, f"{scratch}/in", files_per_trigger=files)
        fs.run_until_caught_up(fs.start_unique_flights(stream, f"{scratch}/unique", f"{scratch}/unique-{checkpoint}"))
        fs.run_until_caught_up(late_aircraft.start_late_aircraft_alerts(
            stream, f"{scratch}/records", f"{scratch}/warnings", f"{scratch}/late-{checkpoint}"))
    assert sorted(row.FLIGHT_ID for row in spark.read.parquet(f"{scratch}/unique").collect()) == list(range(120))
    days = {}
    for row in some.distinct().where("DAY < 29 AND FLIGHT_ID % 7 < 6").orderBy("SCHEDULED_DEPARTURE", "FLIGHT_ID").collect():
        days.setdefault((row.TAIL_NUMBER, row.DAY), []).append(row)
    expected = {(after.FLIGHT_ID, after.TAIL_NUMBER, late.FLIGHT_ID, late.ARRIVAL_DELAY)
                for day in days.values() for late, after in pairwise(day) if late.ARRIVAL_DELAY > 15}
    found = late_aircraft.current_warnings(spark, f"{scratch}/warnings").collect()
    assert expected and len(found) == len(expected) and {tuple(row) for row in found} == expected
