"""A stored flight table that grows by delivery and holds each record once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import nan_to_null
from tarmac.sources.tables import read_or_empty

# Names the stored folder of a flight's month.
PERIOD = "_PERIOD"


def merge_delivery(delivery: DataFrame, path: str) -> None:
    """Add the records of ``delivery`` that the table at ``path`` doesn't hold yet.

    Records equal in ``FLIGHT_ID`` are copies, so they lie in one month, and only
    the months of the delivery are read.  New records are appended to their
    months; nothing stored is rewritten, so a merge that fails or runs twice does
    no harm.
    """
    spark = delivery.sparkSession
    doubles = [name for name, dtype in delivery.dtypes if dtype == "double"]
    month = F.concat_ws("-", F.col("YEAR").cast("string"), F.coalesce(F.col("MONTH").cast("string"), F.lit("none")))
    new = delivery.withColumns({name: nan_to_null(name) for name in doubles} | {PERIOD: month})
    # Both steps take the delivery from local disks, so what it comes from is read once and no memory is filled.
    new = new.persist(StorageLevel.DISK_ONLY)
    try:
        months = [row[0] for row in new.select(PERIOD).distinct().collect()]
        stored = read_or_empty(spark, path, new.schema).where(F.col(PERIOD).isin(months)).select("FLIGHT_ID")
        # Any copy of a record will do.  Taken as a whole, it costs half of what dropDuplicates needs for its columns.
        copies = new.join(stored, "FLIGHT_ID", "left_anti").groupBy("FLIGHT_ID")
        missing = copies.agg(F.first(F.struct("*")).alias("record")).select("record.*")
        # Months go to tasks of their own, and Spark splits large ones, so a task doesn't write a file for every month.
        missing.hint("rebalance", F.col(PERIOD)).write.mode("append").partitionBy(PERIOD).parquet(path)
    finally:
        new.unpersist()
