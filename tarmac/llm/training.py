"""Labelled samples to fit text classifiers on, and the scoring of whole columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept for tests; a null id doesn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, 0/1 labels and weights of up to `per_class` documents of each class outside the held-out fold.

    Documents are chosen by a hash of their id. Null or longer texts than `max_bytes` are passed over, which bounds the
    driver's memory. Weights restore the share of each class among all labels. Labels other than 0 and 1 are ignored.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~is_held_out() & F.col("doc_id").isNotNull())
    usable = usable.groupBy("doc_id").agg(F.min(label).alias("label"))
    totals = dict(usable.groupBy("label").count().collect())
    chosen = [usable.where(F.col("label") == c).orderBy(F.xxhash64("doc_id")).limit(per_class) for c in (0, 1)]
    fitting = docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text")
    rows = fitting.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda row: row["doc_id"])
    marks = np.array([row["label"] for row in rows], np.float64)
    weights = np.ones(len(rows))
    for c in (0, 1):
        weights[marks == c] = totals.get(c, 0) / max(1, (marks == c).sum())
    return [row["text"] for row in rows], marks, weights / max(weights.sum(), 1) * len(rows)


def score_column(score: Callable[[list[str]], np.ndarray], text: str = "text") -> Column:
    """The score (0 to 1) of each whole text; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score([text or "" for text in texts]), dtype="float64")

    return of(text)
