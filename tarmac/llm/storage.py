"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under `spark.checkpoint.dir`, which every executor can reach."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("spark.checkpoint.dir is not set; name a folder that all executors can reach")
    return f"{shared.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Writes a table and reads it back, so that a lost executor costs no recomputation.

    The shuffle files behind the table are no longer needed then, and Spark removes them at once.
    """
    spark = table.sparkSession
    folder = new_folder(spark, purpose)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        table.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(table.schema).parquet(folder)
