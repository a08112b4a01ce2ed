"""Finds documents that hold test questions, in whatever order, by greedy string tiling.

Rolling hashes of five words join documents to benchmark items, by the item's rare ones first: wording that many items
and documents share brings no pair together. Where they meet, the longest match is marked first, then the longest among
the words still free, and so on. The share of an item's words under such tiles decides, so a passage
whose sentences were moved about counts as much as one copied in order. Items too short for that must occur whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.text import doc_key

# Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words. The first range is a quick test.
UNSPACED = (
    r"[\u0E00-\x{3FFFF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3031-\u3035\u3040-\u30FF\u31F0-\u31FF"
    r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]]"
)


def seeds(texts: DataFrame, *lengths: int) -> DataFrame:
    """Every run of so many words of the column text: the other columns, n_words, at and hash.

    Letters and digits form words, in lower case; in scripts without spaces each letter is a word. Texts with fewer words,
    null ones included, have no rows. With several lengths, `at` only numbers the runs.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), UNSPACED, " $0 ")
    worded = texts.withColumn("words", F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")).drop("text")

    def runs(length: int) -> Column:
        run = F.transform("words", lambda word, i: F.xxhash64(word, *[F.get("words", i + j) for j in range(1, length)]))
        return F.slice(run, 1, F.greatest(F.size("words") - (length - 1), F.lit(0)))

    full = F.concat(*map(runs, lengths)) if len(lengths) > 1 else runs(*lengths)
    hashed = worded.select(*texts.drop("text").columns, F.size("words").alias("n_words"), full.alias("runs"))
    # The outer form: for the inner one Spark adds a filter that would compute the hashes a second time.
    return hashed.select("*", F.posexplode_outer("runs").alias("at", "hash")).drop("runs").where("hash is not null")


def tile(places: np.ndarray, found: np.ndarray, item: np.ndarray, length: int) -> list[int]:
    """Lengths of the greedy tiles, longest first, then by their place in the document, then in the item.

    `places` are the ordered places in a document at which runs of `length` words begin that the item has too, `found`
    their hashes, and `item` the hashes of all runs of the item. Memory grows with their lengths, not with their product.
    """
    free = np.ones(len(item), bool)
    tiles = []
    while True:
        longest = last = in_item = 0
        runs, before = np.zeros(len(item) + 1, np.int64), -2
        for at, run in zip(places.tolist(), found, strict=True):
            if at != before + 1:
                runs[:] = 0
            runs[1:] = np.where((item == run) & free, runs[:-1] + 1, 0)
            before, best = at, int(runs.argmax())
            if runs[best] > longest:
                longest, last, in_item = int(runs[best]), at, best - 1
        if not longest:
            return tiles
        size, start, item_start = longest + length - 1, last - longest + 1, in_item - longest + 1
        tiles.append(size)
        apart = (places + length <= start) | (places >= start + size)
        places, found = places[apart], found[apart]
        free[max(0, item_start - length + 1) : item_start + size] = False


def rare_places(counts: np.ndarray, places: np.ndarray, n_words: int, length: int, min_cover: float) -> np.ndarray:
    """Which runs of an item find every document that covers at least `min_cover` of its words.

    The most common runs are left out for as long as they cover less than that together: a document that shares no other
    run with the item can't reach it.
    """
    rare = np.ones(len(places), bool)
    covered = np.zeros(n_words, bool)
    for i in np.lexsort((places, -counts)):
        wider = covered.copy()
        wider[places[i] : places[i] + length] = True
        if wider.sum() / n_words < min_cover:
            covered, rare[i] = wider, False
    return rare


def matching_runs(runs: DataFrame, items: DataFrame, length: int, min_cover: float) -> DataFrame:
    """The runs (key, item, at, hash) that documents share with each item that they may cover well enough.

    `runs` has key, at and hash; `items` has item, n_words, item_at and hash.
    """
    shared = stored(runs.join(items, "hash", "left_semi").select("key", "at", "hash").distinct(), "shared-runs")
    common = shared.groupBy("hash").count()

    @F.pandas_udf("array<boolean>")
    def rare(counts: pd.Series, places: pd.Series, n_words: pd.Series) -> pd.Series:
        rows = zip(counts, places, n_words, strict=True)
        return pd.Series([rare_places(np.asarray(c), np.asarray(p), n, length, min_cover) for c, p, n in rows])

    entries = F.collect_list(F.struct("hash", "count", "item_at")).alias("runs")
    judged = items.join(common, "hash").groupBy("item", "n_words").agg(entries)
    judged = judged.select("item", "runs.hash", rare("runs.count", "runs.item_at", "n_words").alias("rare"))
    judged = judged.select("item", F.explode(F.arrays_zip("hash", "rare")).alias("run"))
    judged = judged.groupBy("item", F.col("run.hash").alias("hash")).agg(F.max("run.rare").alias("rare"))
    judged = stored(judged, "judged-runs")

    first = stored(shared.join(judged.where("rare").drop("rare"), "hash").select("key", "item", "at", "hash"), "rare-runs")
    pairs = first.select("key", "item").distinct()
    others = pairs.join(judged.where("not rare").drop("rare"), "item").join(shared, ["key", "hash"])
    return first.union(others.select("key", "item", "at", "hash"))


def find_short_items(docs: DataFrame, benchmark: DataFrame, min_match: int) -> DataFrame | None:
    """Documents that hold all words of an item of fewer than `min_match` words in order; None without such items."""
    whole = [seeds(benchmark, n).where(F.col("n_words") == n) for n in range(1, min_match)]
    if not whole:
        return None
    items = stored(reduce(DataFrame.union, whole).select("item_id", "n_words", "hash"), "short-items")
    lengths = sorted(row["n_words"] for row in items.select("n_words").distinct().collect())
    if not lengths:
        return None
    found = seeds(docs, *lengths).select("key", "hash").join(items, "hash").select("key", "item_id", "n_words").distinct()
    once = F.lit(1.0).alias("coverage"), F.lit(1).alias("n_tiles"), F.col("n_words").alias("longest")
    return found.select("key", F.col("key.doc_id").alias("doc_id"), "item_id", *once)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_cover: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that cover at least `min_cover` of the words of a benchmark item (item_id, text).

    One row for each document and item: key (see `doc_key`), doc_id, item_id, coverage, n_tiles and longest. Tiles have
    at least `min_match` words; shorter items are found where all of their words stand in order, even a single word.
    Repeated rows give one row; so do repeated items.
    """
    benchmark = benchmark.select("item_id", "text").distinct()
    keyed = docs.select(doc_key().alias("key"), "text")
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    items = stored(seeds(benchmark.select(item, "text"), min_match).withColumnRenamed("at", "item_at"), "benchmark-seeds")
    matches = matching_runs(seeds(keyed, min_match).drop("n_words"), items, min_match, min_cover)
    whole = items.groupBy("item", "n_words").agg(F.sort_array(F.collect_list(F.struct("item_at", "hash"))).alias("item_runs"))
    found = matches.groupBy("key", "item").agg(F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("runs"))
    shared = found.join(whole, "item").where(F.size("runs") * min_match >= F.col("n_words") * min_cover)

    @F.pandas_udf("array<int>")
    def tiles(places: pd.Series, runs: pd.Series, item_runs: pd.Series) -> pd.Series:
        return pd.Series([tile(*map(np.asarray, row), min_match) for row in zip(places, runs, item_runs, strict=True)])

    tiled = shared.select("key", "item", "n_words", tiles("runs.at", "runs.hash", "item_runs.hash").alias("tiles"))
    covered = F.aggregate("tiles", F.lit(0), lambda total, size: total + size)
    found = tiled.select(
        "key",
        F.col("key.doc_id").alias("doc_id"),
        F.col("item.item_id").alias("item_id"),
        (covered / F.col("n_words")).alias("coverage"),
        F.size("tiles").alias("n_tiles"),
        F.get("tiles", F.lit(0)).alias("longest"),
    )
    found = found.where(F.col("coverage") >= min_cover)
    short = find_short_items(keyed, benchmark, min_match)
    return found if short is None else found.union(short)
