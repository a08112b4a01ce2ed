"""Collocations: word sequences that occur far more often than their parts would by chance.

Counting every phrase of a corpus would move most of it several times, as nearly all phrases occur once. A phrase can't be
frequent, though, if its beginning or its end isn't. So phrases are counted from short to long, and longer ones only where
all shorter ones within them are frequent. These counts go by hashes of phrases, summed over the whole corpus: a word adds at
most one row for each length, however large the corpus is. The hashes of frequent phrases are kept as a bitmap of fixed size.

The words of a frequent phrase are then looked up. Most shards of a large corpus hold most of its frequent phrases, and one
place is enough to name each. So a small part of the texts is searched first, then larger parts for what is still without a
name, and at last all texts. What only shares a bit with a frequent phrase has another hash and falls out. Two phrases would
count as one if all 64 bits of their hashes were equal: among a billion phrases, a million of them frequent, the chance that
this touches any frequent one is about 1 in 20,000.

Texts are counted in shards of some megabytes, so that repeated phrases are summed before they move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

SHARD_BYTES = 10 << 20
# Texts are hashed in chunks of about this size, as each byte takes some 40 while it is.
CHUNK_BYTES = 1 << 20
BITS = 1 << 27
BUCKET = 1 << 15
# Frequent phrases are first looked up in at most this much text, then in parts that grow by a factor.
FIRST_SEARCH_BYTES = 64 << 20
GROWTH = 8

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# An odd multiplier and its inverse, for hashes of 64 bits that wrap around.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of the given ones."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(BASE)
    return hashes


def eighths(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The places of all hashes, an eighth at a time by their highest bits, as sorting needs several times their memory."""
    for part in range(8):
        yield np.flatnonzero(hashes >> np.uint64(61) == part).astype(np.uint32)


def powers(base: int, size: int) -> np.ndarray:
    """The powers of a number from 0 on, modulo 2**64."""
    found = np.full(size, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


@dataclass
class Shard:
    """Words of many texts: their hashes, places in `data`, language, and whether the next word follows in one piece.

    A word has another hash in each language.
    """

    data: list[np.ndarray] = field(default_factory=list)
    parts: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    size: int = 0

    def add(self, chunk: Chunk) -> None:
        """Adds the words of a chunk of texts."""
        data, text_starts, languages = LOWER[chunk.data], chunk.bounds[:-1], chunk.languages
        kind = KINDS[data]
        is_word = np.r_[False, kind == WORD, False]
        first, last = is_word[1:] & ~is_word[:-1], is_word[:-1] & ~is_word[1:]
        inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
        first[inner], last[inner] = is_word[1:][inner], is_word[:-1][inner]
        start, end = np.flatnonzero(first[:-1]), np.flatnonzero(last)
        sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64)]
        text = np.searchsorted(text_starts, start, "right") - 1
        hashes = mixed((sums[end] - sums[start]) * powers(INVERSE, len(data) + 1)[start] + chunk.salts[languages[text]])
        piece = np.cumsum(kind == BREAK)[start]
        follows = np.r_[(np.diff(piece) == 0) & (np.diff(text) == 0), False][: len(start)]
        places = ((start + self.size).astype(np.uint32), (end - start).astype(np.uint32))
        self.parts.append((hashes, *places, languages[text].astype(np.uint16), follows))
        self.data.append(data)
        self.size += len(data)

    def take_words(self) -> tuple[np.ndarray, ...]:
        """All words of the shard, in order, which it then no longer holds."""
        columns = list(zip(*self.parts, strict=True))
        self.parts = []
        return tuple(np.concatenate(columns.pop(0)) for _ in range(len(columns)))


def with_cuts(places: np.ndarray, numbers: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and languages of texts, long ones cut where a piece ends anyway, so that chunks stay small."""
    cuts = []
    for text in np.flatnonzero(np.diff(places) > CHUNK_BYTES):
        breaks = places[text] + np.flatnonzero(KINDS[data[places[text] : places[text + 1]]] == BREAK)
        cuts.append(breaks[np.searchsorted(breaks, np.arange(places[text] + CHUNK_BYTES, breaks[-1:].sum(), CHUNK_BYTES))])
    if not cuts:
        return places, numbers
    cut = np.unique(np.concatenate(cuts))
    texts = np.searchsorted(places, cut, "right")
    return np.insert(places, texts, cut), np.insert(numbers, texts, numbers[texts - 1])


@dataclass
class Chunk:
    """Some texts as bytes, with their bounds and the numbers and hashes of their languages."""

    data: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    salts: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[Chunk]:
    """The texts of a task in chunks of about `CHUNK_BYTES`; adds new languages to `names`."""
    for batch in batches:
        texts, languages = batch.column("text").cast(pa.large_string()), batch.column("lang").to_pylist()
        names.extend(sorted(set(languages) - set(names)))
        number = {name: i for i, name in enumerate(names)}
        numbers, salts = np.array([number[name] for name in languages], np.int64), salts_of(names)
        _, offsets, data = texts.buffers()
        places = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        places, numbers = with_cuts(places, numbers, data)
        begin = 0
        while begin < len(numbers):
            end = max(begin + 1, int(np.searchsorted(places, places[begin] + CHUNK_BYTES, "right")) - 1)
            if places[end] > places[begin]:
                bounds = places[begin : end + 1] - places[begin]
                yield Chunk(data[places[begin] : places[end]].copy(), bounds, numbers[begin:end], salts)
            begin = end


def shards(batches: Iterable[pa.RecordBatch], size: int, names: list[str]) -> Iterator[Shard]:
    """Deals the texts of a task out to shards of about `size` bytes; adds new languages to `names`.

    A small shard sums up little, so what is left at the end is joined to the last or halved.
    """
    waiting: list[Chunk] = []

    def take(least: float) -> Shard:
        shard = Shard()
        while waiting and shard.size < least:
            shard.add(waiting.pop(0))
        return shard

    held = 0
    for chunk in chunks(batches, names):
        waiting.append(chunk)
        held += len(chunk.data)
        if held >= 2 * size:
            yield (shard := take(size))
            held -= shard.size
    if held > 1.5 * size:
        yield take(held / 2)
    if waiting:
        yield take(held)


Choice = Callable[[int, np.ndarray], np.ndarray]


def grow_phrases(words: tuple[np.ndarray, ...], longest: int, choose: Choice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The length, places and hashes of the chosen phrases of a shard, one length after the other.

    `choose` marks the hashes of a length. A phrase is looked at only if the phrases of one word less that begin and end it were chosen.
    """
    word, *_, follows = words
    places, hashes = np.arange(len(word), dtype=np.uint32), word
    for length in range(1, longest + 1):
        chosen = choose(length, hashes)
        places, hashes = places[chosen], hashes[chosen]
        if not len(places):
            return
        yield length, places, hashes
        # The next place must be chosen too, and its word must follow within the piece.
        more = np.r_[np.diff(places) == 1, False] & follows[places + length - 1]
        places = places[more]
        hashes = mixed(hashes[more] * np.uint64(3) + word[places + length])


def salts_of(names: list[str]) -> np.ndarray:
    """A number for each language, the same in all tasks."""
    return np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of the given hashes are set in a bitmap."""
    bit = hashes & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bytes of a bitmap in which the lowest bits of the given hashes are set: `BITS` bits, however many hashes."""
    bit = F.col("hash").bitwiseAND(BITS - 1)
    buckets = hashes.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET).alias("bits")
    )
    found = np.zeros((BITS // BUCKET, BUCKET // 8), np.uint8)
    for row in buckets.toLocalIterator():
        found[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def hash_counts(docs: DataFrame, first: int, last: int, bits: np.ndarray, shard_bytes: int) -> DataFrame:
    """How often phrases of `first` to `last` words occur, by their hashes; `bits` marks the frequent shorter ones."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def choose(length: int, hashes: np.ndarray) -> np.ndarray:
        return is_set(sent.value, hashes) if length < first else np.ones(len(hashes), bool)

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes, []):
            for length, _, hashes in grow_phrases(shard.take_words(), last, choose):
                for part in eighths(hashes) if length >= first else ():
                    columns = [pa.array(column) for column in np.unique(hashes[part], return_counts=True)]
                    yield pa.RecordBatch.from_arrays([column.view(pa.int64()) for column in columns], ["hash", "count"])

    return docs.mapInArrow(count_hashes, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def phrase_names(docs: DataFrame, longest: int, bits: np.ndarray, wanted: np.ndarray, shard_bytes: int) -> DataFrame:
    """The hash, language, length and words of phrases whose bit is set in `wanted`, once for each shard that holds them.

    `bits` marks all frequent phrases. A row of length 0 holds the number of words of a language in a shard.
    """
    sent = docs.sparkSession.sparkContext.broadcast((bits, wanted))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, wanted = sent.value
        names: list[str] = []
        for shard in shards(batches, shard_bytes, names):
            words = shard.take_words()
            _, start, size, language, _ = words
            data = b"".join(shard.data)
            shard.data = []
            numbers, counts = np.unique(language, return_counts=True)
            yield named(np.zeros(len(numbers), np.uint64), [names[i] for i in numbers], 0, [""] * len(numbers), counts)
            for length, places, hashes in grow_phrases(words, longest, lambda _, hashes: is_set(bits, hashes)):
                searched = is_set(wanted, hashes)
                places, hashes = places[searched], hashes[searched]
                for part in eighths(hashes):
                    found, first, counts = np.unique(hashes[part], return_index=True, return_counts=True)
                    at = places[part[first]]
                    each = [[data[s : s + n] for s, n in zip(start[at + i].tolist(), size[at + i].tolist())] for i in range(length)]
                    phrases = [b" ".join(phrase).decode() for phrase in zip(*each)]
                    yield named(found, [names[i] for i in language[at]], length, phrases, counts)

    return docs.mapInArrow(name, "hash long, lang string, length int, phrase string, count long")


def named(hashes: np.ndarray, languages: list[str], length: int, phrases: list[str], counts: np.ndarray) -> pa.RecordBatch:
    """Rows of phrases with their hashes and their counts in one shard."""
    columns = [pa.array(hashes).view(pa.int64()), pa.array(languages, pa.string()), pa.array(np.full(len(phrases), length, np.int32)),
               pa.array(phrases, pa.string()), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["hash", "lang", "length", "phrase", "count"])


def frequent_phrases(docs: DataFrame, support: int, longest: int = 5, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The columns lang, length, phrase and count of all phrases that occur at least `support` times in a language.

    `docs` has lang and text without nulls. A row of length 0 for each language holds the number of all its words.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Small partitions are put together, as a small shard sums up little.
    whole = docs.coalesce(max(1, -(-total // shard_bytes)))

    bits, frequent = np.zeros(BITS // 8, np.uint8), []
    # Frequent phrases of three words are few enough that all longer ones fit into one more pass.
    for first, last in ((1, 2), (3, 3), (4, longest)):
        if first <= longest:
            sums = hash_counts(whole, first, min(last, longest), bits, shard_bytes)
            frequent.append(stored(sums.where(F.col("count") >= support), "phrase-hashes"))
            bits = bits | bitmap_of(frequent[-1])

    counts = unnamed = reduce(DataFrame.union, frequent)
    parts, wanted, found = 1, bits, []
    while total > parts * FIRST_SEARCH_BYTES:
        parts *= GROWTH
    while parts > 1:
        some = docs.sample(1 / parts, seed=parts).repartition(max(1, -(-total // (parts * shard_bytes))))
        names = phrase_names(some, longest, bits, wanted, shard_bytes).where("length > 0").drop("count").distinct()
        found.append(stored(names.join(unnamed.select("hash"), "hash"), "phrase-names"))
        unnamed = stored(unnamed.join(found[-1], "hash", "left_anti"), "phrase-hashes")
        wanted = bitmap_of(unnamed)
        parts //= GROWTH
    # All texts are searched for the rest, so no frequent phrase stays without its name.
    rest = phrase_names(whole, longest, bits, wanted, shard_bytes).groupBy("hash", "lang", "length", "phrase")
    rest = stored(rest.agg(F.sum("count").alias("count")), "phrase-names")
    found.append(rest.where("length > 0").drop("count").join(unnamed.select("hash"), "hash"))
    columns = ["lang", "length", "phrase", "count"]
    return reduce(DataFrame.union, found).join(counts, "hash").select(columns).union(rest.where("length = 0").select(columns))


def find_collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    `docs` has lang (null: `und`) and text (null: empty). A to Z count as lower case, blanks and tabs part words, and
    punctuation and line ends end a piece of text; phrases of 2 to `longest` words lie within one. Of the n words of a
    language, a phrase was found `a` times. Cut in two after any of its words, its parts were found l and r times, and
    1000 * a * n / (l * r), rounded down, tells how much more often they meet than by chance; the lowest such score counts,
    and the first of equal ones. A phrase that never occurs outside one longer frequent phrase is left out. Repeated rows
    count each time, and an empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(frequent_phrases(texts, support, longest, shard_bytes), "phrase-counts")
    totals = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    parts = counts.where("length > 0").select("lang", "phrase", "count")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    def run(begin: str, size: str) -> Column:
        return F.expr(f"array_join(slice(words, {begin}, {size}), ' ')")

    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run("1", "k").alias("head"), run("k + 1", "size(words)").alias("tail"))
    heads, tails = (parts.withColumnsRenamed({"phrase": part, "count": name}) for part, name in (("head", "l"), ("tail", "r")))
    # Products of counts may pass 64 bits, so they are decimals; div rounds down exactly.
    score = F.expr("(CAST(1000 * a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("length > 2").select(
        "lang", "a", "words", "length", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("begin"))
    held = inner.groupBy("lang", run("begin", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    free = lowest.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
