"""Exact-size, uniform, seeded draws and splits that never funnel the whole input through one task.

Every row gets a 64-bit pseudo-random score from ``xxhash64`` of a purpose
salt, the seed and a unique row key, so each row is drawn independently.
``seeded_sample`` keys a row by its own values and numbers exact copies, so the
same rows and seed give the same draw whatever files or partitions hold them.
``exact_sample`` takes keys that the rows already have.

Picking the ``k`` lowest scores exactly works in two passes: a partially
aggregated count per score bucket (at most ``2 ** bits`` small rows), which
locates the single bucket that holds the k-th score, and a filter that keeps
every bucket below it plus the first rows of that one bucket.  Only that
boundary bucket (about ``n / 2 ** bits`` rows) is ranked row by row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import ROWS_A_TASK, write_stage

SCORE = "_SCORE"
# The values of a row, and which of its exact copies it is.
RECORD, COPY = "_RECORD", "_COPY"
_BUCKET = "_BUCKET"
_BITS = 20
# A sample is drawn from all rows.  With fewer buckets, a task's counts are far fewer than its rows, and little is shuffled.
_SAMPLE_BITS = 16


def row_score(salt: str, seed: int, *keys: str | Column) -> Column:
    """A uniform pseudo-random 64-bit score of a row, fixed by salt, seed and key."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])


def _bucket(score: str, bits: int) -> Column:
    # An arithmetic shift keeps the order of signed scores, so lower buckets hold lower scores.
    return F.shiftright(F.col(score), 64 - bits)


def flag_lowest(df: DataFrame, k: int, score: str = SCORE, ties: tuple[str, ...] = (),
                flag: str = "_LOW", bits: int = _BITS) -> DataFrame:
    """Add boolean ``flag``: true on exactly the ``min(k, n)`` rows with the lowest ``score``.

    Equal scores break by the ``ties`` columns.  ``df`` is scanned three times
    (counts, then the three bucket ranges), so pass a stored or cached frame.
    """
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    bucketed = df.withColumn(_BUCKET, _bucket(score, bits))
    cut = _boundary(bucketed, k, bits)
    if cut is None:
        # k covers every row.
        return df.withColumn(flag, F.lit(True))
    b, before = cut
    below = bucketed.where(F.col(_BUCKET) < b).withColumn(flag, F.lit(True))
    above = bucketed.where(F.col(_BUCKET) > b).withColumn(flag, F.lit(False))
    order = [F.col(score)] + [F.col(t) for t in ties]
    edge = bucketed.where(F.col(_BUCKET) == b).withColumn(
        flag, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)) <= (k - before)
    )
    return below.unionByName(above).unionByName(edge).drop(_BUCKET)


def _boundary(scored: DataFrame, k: int, bits: int):
    """The score bucket holding the k-th lowest score and the row count below it, or None if k >= n."""
    counts = scored.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket, at most 2 ** bits of them: bounded by the parameter, not the data.
    cum = counts.withColumn("_before", F.sum("_n").over(
        Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))).fillna({"_before": 0})
    row = cum.where((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k)).first()
    return None if row is None else (row[_BUCKET], row["_before"])


def exact_sample(df: DataFrame, k: int | None, seed: int, salt: str,
                 keys: tuple[str, ...], bits: int = _SAMPLE_BITS) -> DataFrame:
    """Exactly ``min(k, n)`` rows of ``df`` drawn uniformly without replacement.

    ``keys`` must tell every row apart, copies included.
    The draw depends only on the rows, ``seed`` and ``salt``.  One aggregate
    pass counts rows per score bucket; one filtered scan then keeps the
    buckets below the cut, and only the roughly ``k`` surviving rows move to
    rank the single boundary bucket.  With ``k=None`` every row is kept.
    """
    if k is None:
        return df
    if k <= 0:
        return df.limit(0)
    scored = df.withColumn(SCORE, row_score(salt, seed, *keys)).withColumn(_BUCKET, _bucket(SCORE, bits))
    cut = _boundary(scored, k, bits)
    if cut is None:
        return df
    b, before = cut
    candidates = scored.where(F.col(_BUCKET) <= b)
    order = [F.col(SCORE)] + [F.col(c) for c in keys]
    rank = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    kept = candidates.withColumn("_rank", rank).where((F.col(_BUCKET) < b) | (F.col("_rank") <= k - before))
    return kept.drop(SCORE, _BUCKET, "_rank")


def seeded_sample(df: DataFrame, k: int | None, seed: int, salt: str, folder: str) -> DataFrame:
    """Exactly ``min(k, n)`` rows of ``df``, the same ones for the same rows and seed.

    The first column tells records apart, null included, and with a hash of the
    others the rows' values.  One shuffle of these keys counts the copies of each
    row; every copy then gets its own score.  Copies are alike, so the drawn ones
    come back from any of them.  Adds ``RECORD`` and ``COPY``, which together
    identify a drawn row.  The key counts and the draw are written to ``folder``.
    """
    first, *others = df.columns
    keyed = df.withColumn(RECORD, F.struct(F.col(first).alias("id"), F.xxhash64(*others).alias("rest")))
    copies = write_stage(keyed.groupBy(RECORD).agg(F.count(F.lit(1)).alias("_n")), f"{folder}/copies")
    numbered = copies.select(RECORD, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias(COPY))
    drawn = write_stage(exact_sample(numbered, k, seed, salt, keys=(RECORD, COPY)), f"{folder}/drawn")
    chosen = drawn.select(RECORD).distinct()
    if k is not None and k <= ROWS_A_TASK:
        # However many rows there are, so few keys go to them; the rows needn't be shuffled to meet the keys.
        chosen = F.broadcast(chosen)
    rows = keyed.join(chosen, RECORD, "left_semi").dropDuplicates([RECORD])
    return rows.join(drawn, RECORD)


def exact_split(df: DataFrame, fraction: float, seed: int, salt: str, keys: tuple[str, ...],
                part: str = "part", first: str = "test", rest: str = "train") -> DataFrame:
    """Label exactly ``ceil(fraction * n)`` uniformly chosen rows ``first`` and the others ``rest``.

    ``keys`` must identify a row.  The choice depends only on the rows, the
    seed and the salt, not on partitioning.
    """
    n = df.count()
    # Exact decimal arithmetic: ceil(0.3 * 10) is 3, not 4 as in binary floating point.
    k = math.ceil(Fraction(str(fraction)) * n)
    scored = df.withColumn(SCORE, row_score(salt, seed, *keys))
    flagged = flag_lowest(scored, k, ties=keys)
    return flagged.withColumn(part, F.when(F.col("_LOW"), F.lit(first)).otherwise(F.lit(rest))).drop(
        "_LOW", SCORE
    )
