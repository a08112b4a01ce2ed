"""Collocations against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tarmac.llm import collocations

WORDS = ["The", "red", "fox", "runs", "é", "\xa0x", "A.b", "over;", "hills\n", "of", "\t"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a name that most of them hold, null and empty ones, and one of many pieces."""
    draw = random.Random(1)

    def text(i):
        return " ".join(draw.choices(WORDS, range(1, 12), k=draw.randint(0, 40))) + (" new york city" if i % 3 else "")

    made_up = [(draw.choice(["en", "de", None]), text(i) if i % 50 else None, i) for i in range(500)]
    return [*made_up, ("en", "", 1), ("en", " ".join(text(i) for i in range(50)), 1)]


def found_by_hand(rows, support, top):
    times, n = Counter(), Counter()
    for lang, text, _ in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            times.update((lang, tuple(words[i : i + size])) for size in range(1, 6) for i in range(len(words) - size + 1))
    often = {key: a for key, a in times.items() if a >= support and len(key[1]) > 1}
    inner = {
        (lang, words[i : i + size])
        for (lang, words), a in often.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if times[lang, words[i : i + size]] <= a
    }
    ranked = {}
    for (lang, words), a in often.items():
        if (lang, words) not in inner:
            parts = [(times[lang, words[:k]], times[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, every in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(every)[:top], 1)
    }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_collocations_match_brute_force(spark, rows, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 700)
    docs = spark.createDataFrame(rows, "lang string, text string, count int").repartition(5)
    found = [tuple(row) for row in collocations.find_collocations(docs, 20, top=50, shard_bytes=shard_bytes).collect()]
    assert len(found) == len(set(found)) and set(found) == found_by_hand(rows, 20, 50)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_small_shards_mark_only_phrases_that_are_frequent_in_all(spark, monkeypatch):
    """In made-up texts of twelve words drawn by chance, all pairs are frequent, but no phrase of three words is."""
    draw = random.Random(2)
    texts = [("en", " ".join(draw.choices("abcdefghijkl", k=60))) for _ in range(100)]
    marked = []

    def bitmap_of(hashes, make=collocations.bitmap_of):
        marked.append(hashes.select("hash").distinct().count())
        return make(hashes)

    monkeypatch.setattr(collocations, "bitmap_of", bitmap_of)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 200)
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(4)
    found = collocations.frequent_phrases(docs, 20, shard_bytes=500).groupBy("length").count().collect()
    assert dict(map(tuple, found)) == {0: 1, 1: 12, 2: 144}
    assert sum(marked) == 12 + 144


def test_phrases_are_named_from_few_texts(spark, rows, monkeypatch):
    """Most shards hold most frequent phrases, but only some of them name a phrase; all phrases get their names."""
    searches = []

    def phrase_names(*args, find=collocations.phrase_names):
        searches.append(find(*args))
        return searches[-1]

    monkeypatch.setattr(collocations, "phrase_names", phrase_names)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 200)
    docs = spark.createDataFrame(rows, "lang string, text string, count int").repartition(40)
    once = collocations.frequent_phrases(docs.na.fill({"lang": "und", "text": ""}), 20, shard_bytes=500)
    expected, (single,) = set(map(tuple, once.collect())), searches
    monkeypatch.setattr(collocations, "FIRST_SEARCH_BYTES", 1000)
    searches.clear()
    found = collocations.frequent_phrases(docs.na.fill({"lang": "und", "text": ""}), 20, shard_bytes=500)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)
    assert len(searches) == 3
    assert sum(search.where("length > 0").count() for search in searches) < single.where("length > 0").count() / 2
    monkeypatch.undo()
    monkeypatch.setattr(collocations, "FIRST_SEARCH_BYTES", 1000)
    ranked = [tuple(row) for row in collocations.find_collocations(docs, 20, top=50).collect()]
    assert len(ranked) == len(set(ranked)) and set(ranked) == found_by_hand(rows, 20, 50)


def test_like_words_of_languages_with_like_names_are_told_apart(spark):
    """Made-up texts: the words differ by one letter's place in the alphabet, as the names of the languages do."""
    rows = [*[("it", "a cat", 1)] * 30, *[("ht", "b cat", 1)] * 15, *[("x" * 70 + end, "a cat", 1) for end in "yz" for _ in range(15)]]
    docs = spark.createDataFrame(rows, "lang string, text string, count int")
    assert {tuple(row) for row in collocations.find_collocations(docs, 20).collect()} == found_by_hand(rows, 20, 2000)
