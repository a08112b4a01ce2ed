"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The Manhattan distance of two such points is a
lower bound of the bits that differ, so fingerprints within the distance lie near each other on the grid of points:
with two more bands of segments than the distance, they agree in at least two bands. Rows meet in the cells of each
pair of bands, and all 64 bits decide there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored

SEED = 42
SEGMENTS = 32
CELL_ROWS = 1024


def text_fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if it is set in over half the hashes of the word shingles; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return of(text)


def bands(max_bits: int) -> list[int]:
    """Masks that split the segments into `max_bits + 2` bands."""
    edges = np.linspace(0, SEGMENTS, max_bits + 3).round().astype(int)
    return [(1 << 2 * int(high)) - (1 << 2 * int(low)) for low, high in zip(edges, edges[1:], strict=False)]


def signed(mask: int) -> Column:
    """A 64-bit mask as a long."""
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint under each of its cells: band pair and the bit counts in these bands."""
    bits, pair = F.col("print"), F.shiftrightunsigned("print", 1)
    low = signed(0x5555555555555555)
    counts = bits.bitwiseXOR(pair).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(pair).bitwiseAND(low), 1))
    cells = [
        F.struct(F.lit(i).alias("bands"), F.col("counts").bitwiseAND(signed(one | two)).alias("at"))
        for i, (one, two) in enumerate(combinations(bands(max_bits), 2))
    ]
    return prints.select("print", counts.alias("counts")).select("print", F.explode(F.array(*cells)).alias("cell"))


def split_crowded(cells: DataFrame, max_bits: int) -> DataFrame:
    """The same cells, with each crowded one split by the bits themselves.

    The 64 bits are dealt into one part more than `max_bits`, so two fingerprints within that distance agree in all bits
    of at least one part. They meet there, and each fingerprint has one copy for each part, however crowded its cell.
    """
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select("cell", F.lit(True).alias("crowded"))
    n = max_bits + 1
    masks = [sum(1 << bit for bit in range(part, 64, n)) for part in range(n)]
    parts = [F.struct(F.lit(part).alias("part"), F.col("print").bitwiseAND(signed(mask)).alias("bits")) for part, mask in enumerate(masks)]
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("bits")))
    finer = cells.join(crowded, "cell", "left").select(
        "print", "cell", F.explode(F.when(F.col("crowded"), F.array(*parts)).otherwise(whole)).alias("within"))
    return finer.select("print", F.struct("cell", "within").alias("cell"))


def near_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints within `max_bits` of each other: at most one for each fingerprint."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    label = np.arange(len(prints))
    if near.sum() > len(prints):
        while True:
            least = np.where(near, label[None, :], len(prints)).min(axis=1)
            least = np.minimum(least, least[least])
            if (least == label).all():
                break
            label = least
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (print, other) that connect all distinct fingerprints at most `max_bits` apart.

    A crowded cell is split by parts of the bits. What is crowded even then is dealt out by hash into parts of about
    `CELL_ROWS`, and each two parts meet in a group of their own. So no group grows with the data, no pair is missed, and
    a group returns fewer links than it has rows.
    """
    cells = split_crowded(grid_cells(prints.distinct(), max_bits), max_bits)
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    parts = F.ceil(F.coalesce(F.col("count"), F.lit(1)) / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (
        cells.join(crowded, "cell", "left")
        .select("cell", "print", parts.alias("parts"))
        .select("cell", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    )
    groups = (
        dealt.groupBy("cell", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [near_links(np.asarray(prints, np.int64).view(np.uint64), max_bits) for prints in batch["prints"]]
            if found:
                one, two = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pd.DataFrame({"print": one.view(np.int64), "other": two.view(np.int64)})

    return groups.mapInPandas(link, "print long, other long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The columns doc_id, print and component_id of every document; `docs` has doc_id and text.

    component_id is the smallest doc_id that can be reached over links of at most `max_bits` differing bits. Texts
    without words, null ones included, share the fingerprint 0. Null ids never are the smallest unless all are null.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(prints.select("print"), max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(least, "root").select("print", "component_id")
    return prints.join(component, "print").select("doc_id", "print", "component_id")
