"""Builds from CSV files on disk; all files are made up for the test."""

from __future__ import annotations

from tarmac.plans.csv_files import build_from_folder
from tarmac.sources.csv_lines import read_lines
from tarmac.sources.tables import read_csv_table


def test_mixed_headers_and_a_bad_number_build_all_tables(spark, tmp_path):
    (tmp_path / "flights").mkdir()
    places = ["AAA", "BBB", "CCC", "DDD"]
    first = [f"1,XX,{places[i % 4]},{i % 4 * 10},{i % 4 * 10},0,0" for i in range(40)]
    second = [f"0,0,{places[i % 3]},5,5,XX,2" for i in range(30)]
    (tmp_path / "flights/1.csv").write_text("\n".join(
        ["MONTH,AIRLINE,ORIGIN_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,DIVERTED,CANCELLED", *first, "x1,XX,AAA,900,9,0,0"]))
    (tmp_path / "flights/2.csv").write_text("\r\n".join(
        ["\ufeffcancelled,diverted,origin_airport,arrival_delay,departure_delay,airline,month", *second, ""]))
    (tmp_path / "airlines.csv").write_text('airline,iata_code\n"Ex ""X"", Air ",XX\n')
    (tmp_path / "airports.csv").write_text(
        "IATA_CODE,AIRPORT,LATITUDE,LONGITUDE\n" + "\n".join(f"{p},{p} Field,{i},NA" for i, p in enumerate(places)))
    store, quarantine = build_from_folder(spark, f"{tmp_path}/flights", f"{tmp_path}/airlines.csv",
                                          f"{tmp_path}/airports.csv", f"{tmp_path}/results", report_rows=None)
    profile = {r.ORIGIN_AIRPORT_NAME: (r.AVG_DELAY, r.TOTAL_FLIGHTS) for r in store.read("airport_data").collect()}
    assert profile == {"AAA Field": (2.5, 20), "BBB Field": (7.5, 20), "CCC Field": (12.5, 20), "DDD Field": (30.0, 10)}
    assert {r.row_count > 0 for r in store.row_counts().collect()} == {True}
    assert store.read("flights_sample").select("AIRLINE_NAME").distinct().first()[0] == 'Ex "X", Air '
    assert [(r.LINE_NUMBER, r.REASON) for r in quarantine.collect()] == [(42, "bad_value")]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text("".join(f"{name}{i}\n" for i in range(1, 2001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = read_lines(spark, f"{tmp_path}/in", f"{tmp_path}/steps").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.LINE for r in rows) == sorted(f"{n}{i}" for n in "ab" for i in range(1, 2001))
    assert all(int(r.LINE[1:]) == r.LINE_NUMBER for r in rows)


def test_files_of_one_table_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("MONTH,DELAY\n1,900\n")
    (tmp_path / "b.csv").write_text("delay,month,more\n800,2, NA \n")
    table = read_csv_table(spark, str(tmp_path), {"MONTH": "bigint", "DELAY": "double"})
    assert {(r.MONTH, r.DELAY, r.MORE) for r in table.collect()} == {(1, 900.0, None), (2, 800.0, " NA ")}
