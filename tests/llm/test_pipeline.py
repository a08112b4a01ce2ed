"""The stages of the corpus pipeline on small tables that the tests make up."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

LONG = " ".join(f"word{i}" for i in range(40))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, key string"


@pytest.fixture()
def folder(spark, scratch):
    """Labels and a benchmark beside the documents; all texts are made up."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [(1, " ".join(f"question{i}" for i in range(20))), (2, None), (3, "short"), (4, "word1 word2"), (5, "about")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [
        (1, LONG, "a"),
        (2, LONG, "a"),
        (2, LONG, "a"),
        (3, f"write to someone@example.org about {' '.join(f'other{i}' for i in range(30))}", None),
        (4, " ".join(f"question{i}" for i in [*range(10, 20), *range(10)]), "b"),
        (5, None, "b"),
        (None, "", None),
    ]
    docs = [(i, text, None, source, None, "x", "y", "z") for i, text, source in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_every_stage_takes_effect(spark, folder):
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) <= {1, 3} and rows
    assert all(row["size"] == "x" and row["score"] == "y" and row["key"] == "z" for row in rows.values())
    assert all(1 <= row["copies"] <= 3 for row in rows.values())


def test_stages_on_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def ids(frame):
        return sorted((row[0] for row in frame.select("doc_id").collect()), key=str)

    assert ids(corpus_pipeline.keep_good(spark, docs, folder)) == [1, 2, 2, 3, 4, 5, None]
    assert len(ids(corpus_pipeline.keep_one_of_each(spark, docs, folder))) == 4
    assert ids(corpus_pipeline.drop_leaks(spark, docs, folder)) == [1, 2, 2, 3, 5, None]
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder).where("doc_id = 3").first()["text"]
    assert masked.startswith("write to [PRIVATE] about other0")


def test_empty_table_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
