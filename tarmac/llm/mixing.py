"""Mixes sources to target weights by entropy balancing.

The mix should stay as close as it can to one copy of every document while each source's words meet a target. The
convex dual of this problem has one multiplier for each source, and tilts the rate of a document exponentially in its
size. Rates are bounded, so no document is repeated too often. Newton steps find all multipliers at once over counts of
equal sizes, and the rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.storage import stored

TOLERANCE = 1e-9
MAX_STEPS = 60
BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """The columns source, source_size and target, from the columns source and size of all documents.

    Sources in code point order, null last, take the weights in turn and share the total size by them. A target stops at
    `limit` times its source's size, and the others share the rest by weight. Windows run over one row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    most = F.col("source_size") * limit
    # Sources reach their limits in this order as the share for each unit of weight rises.
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(onward)
    shared = weighted.withColumn("share", F.when(share * F.col("weight") < most, share))
    level = F.max("share").over(Window.partitionBy())
    target = F.least(most.cast("double"), F.coalesce(level * F.col("weight"), most.cast("double")))
    return shared.select("source", "source_size", target.alias("target"))


def rate(tilt: Column, relative_size: Column, limit: int) -> Column:
    """Copies of a document before rounding: 1 without a tilt, and always between 0 and `limit`."""
    return limit / (1 + (limit - 1) * F.exp(-tilt * relative_size))


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Adds to the targets each source's mean_size and the tilt under which its expected words meet the target.

    Newton steps that leave the interval known to hold the solution are replaced by halving it. A target at its limit
    needs no tilt: it is null, and every document is taken `limit` times.
    """
    counts = stored(sizes.where("size > 0").groupBy("source", "size").count(), "size-counts")
    means = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("count")) / F.sum("count")).alias("mean_size"))
    source = F.col("t.source").eqNullSafe(F.col("c.source"))
    mean_rate = F.col("target") / F.col("source_size")
    state = targets.alias("t").join(means.alias("c"), source).select(
        "t.*",
        "mean_size",
        F.when(mean_rate < limit * (1 - TOLERANCE), -F.log((limit / mean_rate - 1) / (limit - 1))).alias("tilt"),
        F.lit(-1e3).alias("low"),
        F.lit(1e3).alias("high"),
    )
    state = stored(state, "tilts")
    relative = F.col("size") / F.col("mean_size")
    one = rate(F.col("tilt"), relative, limit)
    words = F.col("count") * F.col("size")
    kept = ["source_size", "target", "mean_size", "tilt", "low", "high"]
    for _ in range(MAX_STEPS):
        sums = (
            state.where("tilt is not null").alias("t")
            .join(counts.alias("c"), source)
            .groupBy("t.source")
            .agg(
                *[F.first(name).alias(name) for name in kept],
                (F.sum(words * one) - F.first("target")).alias("excess"),
                F.sum(words * relative * one * (1 - one / limit)).alias("slope"),
            )
        )
        low = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide("excess", "slope")
        moved = sums.withColumns({"low": low, "high": high}).withColumn(
            "tilt", F.when(step.between(F.col("low"), F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        )
        moved = stored(moved, "tilts")
        worst = moved.agg(F.max(F.abs("excess") / F.col("target"))).first()[0]
        fixed = state.where("tilt is null").select("source", *kept)
        state = fixed.union(moved.select("source", *kept))
        if worst is None or worst < TOLERANCE:
            break
    # Rounded, so that sums added up in another order give the same copies.
    return state.select("source", "source_size", "target", "mean_size", F.round("tilt", 6).alias("tilt"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3, size: str = "size"
) -> DataFrame:
    """Adds source_size, target and copies to documents with the columns doc_id, source and a size.

    Each source's copies come within one document of its target. A rate's whole part is taken; of the rest, documents
    are taken once more in the order of a seeded draw divided by their fraction, until the target is met. Draws depend on
    doc_id and size only, so reruns agree however the rows are dealt out. Documents of size 0 get no copies. Other columns
    pass through, but for earlier ones named like the added.
    """
    sizes = docs.select("source", F.col(size).alias("size"))
    targets = stored(source_targets(sizes, weights, limit), "targets")
    tilts = solve_tilts(sizes, targets, limit).alias("t")
    every = targets.alias("a").join(tilts, F.col("a.source").eqNullSafe(F.col("t.source")), "left")
    every = stored(every.select("a.*", "mean_size", "tilt"), "tilts")

    exact = F.when(F.col("size") == 0, 0.0).otherwise(
        F.coalesce(rate(F.col("tilt"), F.col("size") / F.col("mean_size"), limit), F.lit(float(limit)))
    )
    draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 52)) + 1) / float(1 << 52)
    whole_rows = docs.select("doc_id", "source", F.col(size).alias("size"), F.struct("*").alias("_doc"))
    own = whole_rows.alias("d").join(every.alias("a"), F.col("d.source").eqNullSafe(F.col("a.source"))).select(
        "d.*", "source_size", "target", exact.alias("_rate"), draw.alias("_draw")
    )
    whole = F.floor("_rate")
    rest = F.col("_rate") - whole
    turn = F.when(rest > 0, F.col("_draw") / (F.col("_draw") + rest))
    own = own.select("*", whole.alias("_whole"), turn.alias("_turn"), F.floor(turn * BINS).alias("_bin"))

    # Words that each bin of turns would add, and the bin in which the source meets its target.
    bins = own.groupBy("source", "_bin").agg(
        F.max("target").alias("target"),
        F.sum(F.col("size") * F.col("_whole")).alias("taken"),
        F.sum(F.when(F.col("_bin").isNotNull(), F.col("size"))).alias("more"),
    )
    source = Window.partitionBy("source")
    missing = F.col("target") - F.sum("taken").over(source)
    before = F.coalesce(F.sum("more").over(source.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = bins.select("source", "_bin", "more", (missing - before).alias("left")).where("_bin is not null and left > 0")
    # Stored, so that Spark sees how small it is and leaves the documents where they are.
    cut = stored(left.groupBy("source").agg(F.max(F.struct("_bin", "left")).alias("cut")), "cuts")

    placed = own.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")), "left")
    placed = placed.select("d.*", F.col("cut._bin").alias("_cut"), F.col("cut.left").alias("_left"))
    on_cut = F.coalesce(F.col("_bin") == F.col("_cut"), F.lit(False))
    clear = placed.where(~on_cut).withColumn("_more", F.coalesce(F.col("_bin") < F.col("_cut"), F.lit(False)))
    in_turn = Window.partitionBy("source").orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    close = placed.where(on_cut).withColumn("_more", F.sum("size").over(in_turn) - F.col("size") / 2 <= F.col("_left"))
    copies = (F.col("_whole") + F.col("_more").cast("long")).alias("copies")
    added = ["source_size", "target", "copies"]
    others = [F.col("_doc")[name].alias(name) for name in docs.columns if name not in added]
    return clear.union(close).select(*others, "source_size", "target", copies)
