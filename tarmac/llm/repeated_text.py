"""Removes passages that an earlier document holds already: every byte under a repeated window of bytes.

The windows of all documents are sorted by hashes, not by their bytes, and by most significant digits first.
The first digit of a window is the least hash among the short strings inside it. Neighbouring windows mostly share it,
so a whole run of them moves as one row, and a run whose digit occurs in one document only is done. The second pass
sorts the windows of the other runs by a 64-bit hash of all their bytes; groups of equal hashes are the repeated windows,
unless two windows under one digit differ and still share a hash. Digits that
very many runs share are sorted by a further digit, the hash of the single window, so that no task gets all of them.
Copies of whole texts are set aside first, as all of their runs would take part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.storage import stored

WINDOW = 50
DIGIT = 16
# Runs of one digit that are sorted together, and bytes of text whose single windows are compared before they move.
CROWD = 10_000
PORTION = 1 << 22
LAST = (1 << 63) - 1
ONE, TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Any fixed odd factors serve to spread the 256 bytes over 64 bits.
BYTES = (np.arange(1, 257, dtype=np.uint64) * ONE) ^ (np.arange(1, 257, dtype=np.uint64) * TWO >> np.uint64(29))


def joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of strings, from those of their first `gap` bytes and of the rest."""
    right = right[gap:]
    left = left[: len(right)]
    return (left ^ (left >> np.uint64(31))) * ONE + right * TWO


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every DIGIT bytes, and for every WINDOW bytes, their 64-bit hash."""
    one = BYTES[data]
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    eight = joined(four, four, 4)
    sixteen = joined(eight, eight, 8)
    return sixteen, joined(joined(sixteen, sixteen, 16), joined(sixteen, two, 16), 32)


def first_digits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one first digit: their first windows, and the digits."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, reach, wanted = window_hashes(data)[0], 1, WINDOW - DIGIT + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return starts, least[starts].view(np.int64)


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for a null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def spread_parts(digits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Zero for the first and last run of each digit and for digits of one row only; other runs get distinct numbers."""
    order = np.argsort(digits, kind="stable")
    new = np.r_[True, np.diff(digits[order]) != 0][: len(order)]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(order)][: len(begin)] - 1
    several = np.repeat(row[order[begin]] != row[order[end]], end - begin + 1)
    several[begin] = several[end] = False
    parts = np.zeros(len(digits), np.int32)
    parts[order[several]] = order[several] + 1
    return parts


def digit_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of each document: lists of their digits, first windows and parts.

    Where several documents of a batch share a digit, only its runs of the smallest and the largest place have part 0 and
    need to meet those of other batches.
    """
    for batch in batches:
        batch = batch.sort_values("place")
        found = [first_digits(as_bytes(text)) for text in batch["text"]]
        sizes = np.array([len(digits) for digits, _ in found], np.int64)
        digits = np.concatenate([np.zeros(0, np.int64), *[digits for _, digits in found]])
        parts = np.split(spread_parts(digits, np.repeat(np.arange(len(batch)), sizes)), np.cumsum(sizes)[:-1])
        lists = {"digits": [digits for _, digits in found], "starts": [starts for starts, _ in found], "parts": parts[: len(batch)]}
        yield batch[["place", "hash"]].assign(**lists)


def stretches(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that follow each other in one row as one stretch: its row, start and end."""
    first = np.r_[True, (np.diff(at) != 1) | (np.diff(row) != 0)][: len(at)]
    last = np.r_[first[1:], True][: len(at)]
    return row[first], at[first], at[last] + WINDOW


def single_windows(batch: pd.DataFrame, row: np.ndarray, at: np.ndarray, own: np.ndarray) -> pd.DataFrame:
    """Windows of crowded digits, by their own hashes. Rows of the batch come sorted by place.

    Those that a smaller place of the batch holds too are repeated for certain, and move as whole stretches with an end.
    """
    place = batch["place"].to_numpy(np.int64)
    order = np.argsort(own, kind="stable")
    new = np.r_[True, own[order][1:] != own[order][:-1]][: len(order)]
    least = np.empty(len(order), np.int64)
    least[order] = place[row[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
    known = least < place[row]
    rows, starts, ends = stretches(row[known], at[known])
    every = np.r_[row[~known], rows]
    return pd.DataFrame(
        {
            "digit": np.r_[own[~known].view(np.int64), batch["hash"].to_numpy(np.int64)[rows]],
            "place": place[every],
            "hash": batch["hash"].to_numpy(np.int64)[every],
            "start": np.r_[at[~known], starts],
            "end": np.r_[np.zeros(int((~known).sum()), np.int64), ends],
            "bytes": [b""] * len(every),
        }
    )


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows sorted by place, in parts of about PORTION characters, which bounds the windows in memory."""
    for batch in batches:
        batch = batch.sort_values("place")
        for _, part in batch.groupby(batch["text"].str.len().cumsum().to_numpy() // PORTION):
            yield part


def run_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes under all windows of the given runs; crowded runs give single windows without bytes."""
    for batch in portions(batches):
        digits, starts, cut = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        rows, places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        counts = np.zeros(len(batch), np.int64)
        for i, (text, wanted, crowded) in enumerate(zip(batch["text"], batch["starts"], batch["crowded"], strict=True)):
            data = as_bytes(text)
            every, values = first_digits(data)
            ends = np.r_[every[1:], len(data) - WINDOW + 1] + WINDOW - 1
            chosen = np.searchsorted(every, np.sort(wanted))
            raw = data.tobytes()
            cut += [raw[a:b] for a, b in zip(every[chosen].tolist(), ends[chosen].tolist(), strict=True)]
            digits.append(values[chosen])
            starts.append(every[chosen])
            counts[i] = len(chosen)
            if len(crowded):
                inside = np.zeros(len(every), bool)
                inside[np.searchsorted(every, crowded)] = True
                at = np.flatnonzero(np.repeat(inside, ends - WINDOW + 1 - every))
                rows.append(np.full(len(at), i))
                places.append(at)
                hashes.append(window_hashes(data)[1][at])
        document = {name: np.repeat(batch[name].to_numpy(), counts) for name in ("place", "hash")}
        yield pd.DataFrame(
            {"digit": np.concatenate(digits), **document, "start": np.concatenate(starts), "end": 0, "bytes": cut}
        )
        if len(rows) > 1:
            yield single_windows(batch, *map(np.concatenate, (rows, places, hashes)))


def repeated_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches under windows that a smaller place holds too. Rows come sorted by digit and place.

    Only the distinct windows of the digit that a batch ends with are kept for the next batch. A row without bytes is a
    single window whose hash is its digit, or has an end and is a finished stretch.
    """
    seen, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        finished = batch["end"] > 0
        if finished.any():
            yield batch.loc[finished, ["place", "hash", "start", "end"]]
            batch = batch[~finished]
        if batch.empty:
            continue
        digit = batch["digit"].to_numpy(np.int64)
        sizes = batch["bytes"].str.len().to_numpy(np.int64)
        windows = np.where(sizes > 0, sizes - WINDOW + 1, 1)
        row = np.repeat(np.arange(len(batch)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = window_hashes(np.frombuffer(b"".join(batch["bytes"]), np.uint8))[1]
        own = digit.view(np.uint64)[row]
        in_run = sizes[row] > 0
        own[in_run] = hashes[((np.cumsum(sizes) - sizes)[row] + inside)[in_run]]
        place = batch["place"].to_numpy(np.int64)[row]

        every, places = np.r_[seen, own], np.r_[owner, place]
        order = np.argsort(every, kind="stable")
        new = np.r_[True, every[order][1:] != every[order][:-1]]
        least = np.empty_like(places)
        least[order] = np.minimum.reduceat(places[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        least_own = least[len(seen) :]

        last = digit[row] == digit[-1]
        if digit[0] == digit[-1]:
            kept, firsts = every, least
        else:
            kept, firsts = own[last], least_own[last]
        seen, first = np.unique(kept, return_index=True)
        owner = firsts[first]

        hit = np.flatnonzero(least_own < place)
        if len(hit):
            rows, starts, ends = stretches(row[hit], batch["start"].to_numpy(np.int64)[row[hit]] + inside[hit])
            yield batch.iloc[rows][["place", "hash"]].assign(start=starts, end=ends)


def cut_out(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes and stretches removed, and what is left."""
    data = as_bytes(text)
    if starts is None:
        return len(data), 0, 0, data.tobytes()
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change)[:-1] > 0
    return len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()), data[~gone].tobytes()


def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is removed from each document, and the digest of the rest."""
    for batch in batches:
        cuts = [cut_out(*row) for row in zip(batch["text"], batch["starts"], batch["ends"], strict=True)]
        table = pd.DataFrame(cuts, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        table["kept_sha256"] = [hashlib.sha256(kept).hexdigest() for kept in table.pop("kept")]
        yield table.assign(place=batch["place"].to_numpy())[["place", "n_bytes", "n_removed", "n_spans", "kept_sha256"]]


def whole_copies(keyed: DataFrame) -> DataFrame:
    """Texts of at least one window that a smaller place holds as a whole; only their hashes and sizes move."""
    sizes = keyed.select("place", "hash", F.octet_length("text").alias("n_bytes"), F.crc32(F.col("text").cast("binary")).alias("check"))
    first = sizes.groupBy("hash", "n_bytes", "check").agg(F.min("place").alias("first"))
    copies = sizes.join(first, ["hash", "n_bytes", "check"]).where((F.col("first") < F.col("place")) & (F.col("n_bytes") >= WINDOW))
    return copies.select("place", "hash", "n_bytes").distinct()


def with_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Documents (doc_id, text) as place, hash and text, with starts and ends: the stretches of bytes to remove.

    A byte goes if it lies in a string of WINDOW bytes that also starts in a document with a smaller doc_id. Null ids
    come last, and rows with one id don't remove each other's text. Both lists are null where nothing repeats. Digits of
    more than `crowd` runs are sorted by single windows, with the same result.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64("text").alias("hash"), "text")
    copies = stored(whole_copies(keyed), "copies")
    originals = keyed.join(copies, ["place", "hash"], "left_anti")
    lists = "place long, hash long, digits array<long>, starts array<int>, parts array<int>"
    listed = originals.mapInPandas(digit_runs, lists)
    runs = listed.select("place", "hash", F.inline(F.arrays_zip("digits", "starts", "parts")).alias("digit", "start", "part"))
    same = Window.partitionBy("digit", "part")
    bounds = runs.select("*", F.min("place").over(same).alias("low"), F.max("place").over(same).alias("high"))
    shared = stored(bounds.where("part > 0 or low < high").select("place", "hash", "digit", "start"), "shared-runs")
    crowded = shared.groupBy("digit").count().where(F.col("count") > crowd).select("digit", F.lit(True).alias("many"))
    wanted = (
        shared.join(crowded, "digit", "left")
        .groupBy("place", "hash")
        .agg(
            F.collect_set(F.when(F.col("many").isNull(), F.col("start"))).alias("starts"),
            F.collect_set(F.when(F.col("many"), F.col("start"))).alias("crowded"),
        )
    )
    chosen = keyed.join(stored(wanted, "wanted-runs"), ["place", "hash"]).select("place", "hash", "text", "starts", "crowded")
    open_runs = chosen.mapInPandas(run_bytes, "digit long, place long, hash long, start int, end int, bytes binary")
    found = (
        open_runs.repartition("digit")
        .sortWithinPartitions("digit", "place")
        .mapInPandas(repeated_windows, "place long, hash long, start int, end int")
    )
    found = found.union(copies.select("place", "hash", F.lit(0), "n_bytes"))
    cuts = found.groupBy("place", "hash").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return keyed.join(cuts, ["place", "hash"], "left").select("place", "hash", "text", "starts", "ends")


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the bytes that stay."""
    schema = "place long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    summary = with_repeats(docs).mapInPandas(summaries, schema)
    return summary.select(F.nullif("place", F.lit(LAST)).alias("doc_id"), *summary.columns[1:])
