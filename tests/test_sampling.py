"""Exact-size draws and splits, checked against brute force on rows built here (copies included)."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

from tarmac.operators import sampling
from tarmac.sources.tables import ROW_KEY, with_row_key


def _rows(spark, n_ids=300, copies=(7, 11, 13)):
    # Ids listed in ``copies`` occur three times, as exact re-deliveries would;
    # the record key, as a Parquet scan gives it, tells the copies apart.
    rows = []
    for i in range(n_ids):
        times = 3 if i in copies else 1
        rows += [(i, f"v{i % 5}", float(i))] * times
    base = spark.createDataFrame(rows, "FLIGHT_ID bigint, TAG string, X double")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    base.coalesce(2).write.parquet(path)
    return with_row_key(spark.read.parquet(path))


def test_flag_lowest_matches_a_full_sort(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "K bigint").withColumn(
        sampling.SCORE, sampling.row_score("t", 1, "K"))
    for k in (0, 1, 37, 499, 500, 900):
        flagged = sampling.flag_lowest(df, k, ties=("K",), bits=4)
        chosen = {r.K for r in flagged.where("_LOW").collect()}
        ordered = sorted(((r[sampling.SCORE], r.K) for r in df.collect()))
        assert chosen == {key for _, key in ordered[:k]}


def test_exact_sample_has_exact_size_and_keeps_copies_apart(spark):
    df = _rows(spark)
    n = df.count()
    for k in (1, 50, n - 1, n, n + 10):
        drawn = sampling.exact_sample(df, k, seed=42, salt="s", keys=(ROW_KEY,))
        got = Counter((r.FLIGHT_ID, r.TAG, r.X) for r in drawn.collect())
        assert sum(got.values()) == min(k, n)
        full = Counter((r.FLIGHT_ID, r.TAG, r.X) for r in df.collect())
        assert not (got - full), "a drawn row must be one of the input's rows"
    whole = sampling.exact_sample(df, n, seed=42, salt="s", keys=(ROW_KEY,))
    assert Counter(r.FLIGHT_ID for r in whole.collect())[7] == 3


def test_exact_sample_ignores_partitioning_and_depends_on_seed(spark):
    df = _rows(spark)
    a = sorted(tuple(r) for r in sampling.exact_sample(df, 40, seed=42, salt="s", keys=(ROW_KEY,)).collect())
    b = sorted(tuple(r) for r in sampling.exact_sample(df.repartition(7), 40, seed=42, salt="s", keys=(ROW_KEY,)).collect())
    assert len({r[3] for r in a}) == 40
    c = sorted(tuple(r) for r in sampling.exact_sample(df, 40, seed=43, salt="s", keys=(ROW_KEY,)).collect())
    assert a == b
    assert a != c


def test_exact_split_sizes_and_disjointness(spark):
    for m in (0, 1, 9, 10, 11, 333):
        df = spark.createDataFrame([(i, 1) for i in range(m)], "K bigint, OCC int")
        split = sampling.exact_split(df, 0.3, seed=42, salt="x", keys=("K", "OCC"))
        parts = Counter(r.part for r in split.collect())
        assert parts["test"] == math.ceil(3 * m / 10)
        assert parts["test"] + parts["train"] == m


def test_seeded_sample_ignores_the_file_layout(spark, scratch):
    """Rows made up for the test, with copies and rows without an id."""
    rows = [(i if i % 50 else None, f"v{i % 5}", float(i)) for i in range(300) for _ in range(1 + 2 * (i % 9 == 0))]
    df = spark.createDataFrame(rows, "FLIGHT_ID bigint, TAG string, X double")
    full = Counter(rows)
    draws = []
    for number, parts in enumerate((1, 7)):
        df.repartition(parts).write.parquet(f"{scratch}/rows{parts}")
        stored = spark.read.parquet(f"{scratch}/rows{parts}")
        drawn = sampling.seeded_sample(stored, 120, 42, "s", f"{scratch}/steps{number}")
        split = sampling.exact_split(drawn, 0.3, 42, "t", keys=(sampling.RECORD, sampling.COPY))
        draws.append(Counter((r.FLIGHT_ID, r.TAG, r.X, r.part) for r in split.collect()))
    assert draws[0] == draws[1] and sum(draws[0].values()) == 120
    assert not Counter((i, t, x) for i, t, x, _ in draws[0].elements()) - full
    whole = sampling.seeded_sample(df, None, 42, "s", f"{scratch}/whole")
    assert Counter((r.FLIGHT_ID, r.TAG, r.X) for r in whole.collect()) == full


def test_the_number_of_buckets_does_not_change_a_draw(spark):
    df = spark.range(2000).withColumnRenamed("id", "K")
    few, many = (sampling.exact_sample(df, 150, seed=42, salt="s", keys=("K",), bits=bits).collect() for bits in (3, 20))
    assert len(few) == 150 and set(few) == set(many)


def test_rows_are_not_shuffled_to_meet_the_few_drawn_keys(spark, scratch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drawn = sampling.seeded_sample(spark.range(500).selectExpr("id", "id % 7 AS v"), 20, 42, "s", scratch)
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert drawn.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [line for line in plan.splitlines() if "LeftSemi" in line and "BroadcastHashJoin" in line]
