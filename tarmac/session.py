"""Session helpers: where shared intermediate data lives."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that a task gets to sort or to group.
ROWS_A_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables there so that lineage is cut and a lost
    executor never forces a recomputation from the raw input.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tarmac-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, on whatever file system it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def job_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new shared folder for one job's intermediate tables, removed when the job ends or fails."""
    folder = new_run_dir(spark, purpose)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring the rows with equal ``keys`` together, in as many tasks as ``rows`` need for each to get few.

    Left to itself, Spark puts partitions together by their compressed size, in which a task's rows can take gigabytes.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))
    return df.repartition(tasks, *keys)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
