"""Column helpers for whole texts, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def doc_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key under which rows meet again after a shuffle: equal for repeated rows only, never null."""
    return F.struct(F.col(doc_id), F.xxhash64(F.col(text)), F.octet_length(F.col(text)))
