"""The stored flight table: a delivery is read once, and each of its records is stored once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.sources.flight_table import merge_delivery


def test_a_merge_reads_its_delivery_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def year(value):
        read.add(1)
        return value

    made_up = spark.range(50).select(F.col("id").alias("FLIGHT_ID"), year(F.lit(2025)).alias("YEAR"), F.lit(2).alias("MONTH"))
    merge_delivery(made_up, f"{scratch}/flights")
    assert spark.read.parquet(f"{scratch}/flights").count() == read.value == 50


def test_copies_and_missing_values_are_stored_once(spark, scratch):
    made_up = spark.createDataFrame(
        [(1, 2025, 1, "AA", 5.0), (1, 2025, 1, "AA", 5.0), (2, 2025, None, None, None), (3, 2025, 13, "", float("nan"))],
        "FLIGHT_ID bigint, YEAR bigint, MONTH bigint, AIRLINE string, ARRIVAL_DELAY double")
    more = spark.createDataFrame([(4, 2025, 1, "AA", 7.0)], made_up.schema)
    for delivery in (made_up, made_up.union(more), made_up):
        merge_delivery(delivery, f"{scratch}/flights")
    stored = spark.read.parquet(f"{scratch}/flights").select(*made_up.columns).orderBy("FLIGHT_ID").collect()
    assert [tuple(row) for row in stored] == [
        (1, 2025, 1, "AA", 5.0), (2, 2025, None, None, None), (3, 2025, 13, "", None), (4, 2025, 1, "AA", 7.0)]
