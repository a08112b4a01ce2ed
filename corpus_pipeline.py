"""Turns raw documents into a training mix: five stages, each written and read again before the next.

Every stage takes the whole output of the one before. Null texts count as empty, repeated rows as near-duplicates, and
an empty table stays empty. Columns beyond doc_id, text and source pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_cnn, decontamination, mixing, personal_data, simhash
from tarmac.llm.storage import stored
from tarmac.llm.text import doc_key, read_table, words
from tarmac.llm.training import score_column

MIN_QUALITY = 0.3
# Words in a row that a document must share with a benchmark item. Fewer are everyday wording, such as an answer "yes".
MIN_SHARED = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = byte_cnn.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_column(model.score) >= MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest doc_id."""
    groups = simhash.near_duplicates(docs.select(doc_key().alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(doc_key().alias("key"), F.struct("*").alias("doc"))
    return keyed.join(first, "key").dropDuplicates(["key"]).select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold most words of a benchmark item, unless the item has fewer than five words."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), MIN_SHARED)
    leaks = leaks.where(F.col("longest") >= MIN_SHARED).select("key").distinct()
    # Stored, so that Spark sees how few they are and leaves the documents where they are.
    leaks = stored(leaks, "leaks")
    keyed = docs.select(doc_key().alias("key"), F.struct("*").alias("doc"))
    return keyed.join(leaks, "key", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return personal_data.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds how many copies of each document the mix takes, and drops documents that it doesn't take."""
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", size, F.struct("*").alias("doc")))
    others = [F.col("doc")[name].alias(name) for name in docs.columns if name != "copies"]
    return mixed.where("copies > 0").select(*others, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
