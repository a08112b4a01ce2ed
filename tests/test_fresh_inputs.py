"""Jobs see the inputs as they are now, and every cluster gets a number."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.segmentation import cluster_airports
from tarmac.plans import common


def test_medians_follow_replaced_flights(spark, data_root, scratch):
    for name in ("flights", "airlines", "airports"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = common.medians(spark, scratch)["DEPARTURE_DELAY"]
    flights = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet")
    later = flights.withColumn("DEPARTURE_DELAY", F.lit(999.0))
    later.write.mode("overwrite").parquet(f"{scratch}/flights.parquet")
    assert common.medians(spark, scratch)["DEPARTURE_DELAY"] == 999.0 != before


def test_more_than_three_clusters_are_all_numbered(spark):
    rows = [(f"airport{i}", 0.0, 0.0, float(i % 5 * 20 + i / 50), 100 * (i % 7) + i) for i in range(40)]
    schema = "ORIGIN_AIRPORT_NAME string, LATITUDE double, LONGITUDE double, AVG_DELAY double, TOTAL_FLIGHTS long"
    numbers = cluster_airports(spark.createDataFrame(rows, schema), k=5, starts=1).select("CLUSTER").distinct()
    assert sorted(row["CLUSTER"] for row in numbers.collect()) == [0, 1, 2, 3, 4]
