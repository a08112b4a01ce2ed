"""The text operators against plain Python versions, on small texts that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_cnn,
    decontamination,
    license_scan,
    mixing,
    personal_data,
    quality_rules,
    repeated_text,
    simhash,
    toxicity,
    warc,
)
from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored

DRAW = random.Random(1)
PROSE = " ".join(DRAW.choice(["the", "red", "fox", "runs", "over", "hills", "é"]) for _ in range(400))
TEXTS = [
    (1, PROSE),
    (2, PROSE[:300] + " something else " + PROSE[600:900]),
    (3, PROSE),
    (3, PROSE),
    (4, None),
    (5, ""),
    (6, "line\nline\n \nline *** $5"),
    (None, PROSE[100:160]),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def test_rules_measure_whole_texts(docs):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(repeated)

    found = quality_rules.ledger(docs)
    rows = [(r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in found.collect()]
    assert Counter(rows) == Counter((i, *measure(text)) for i, text in TEXTS)
    assert found.where("doc_id = 6").first()["n_dup_lines"] == 1
    costs = {r["rule"]: r["n_failed"] for r in quality_rules.ablation(found, quality_rules.STRICT_POLICY).collect()}
    assert costs["few_words"] == sum(measure(text)[0] < 50 for _, text in TEXTS)


def removed_by_hand(texts):
    """Counts of (doc_id, bytes removed, digest of the rest)."""
    owners: dict[bytes, int] = {}
    ordered = sorted(((repeated_text.LAST if i is None else i, (text or "").encode()) for i, text in texts))
    expected = Counter()
    for place, data in ordered:
        gone = set()
        for at in range(len(data) - 49):
            if owners.setdefault(data[at : at + 50], place) < place:
                gone.update(range(at, at + 50))
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        expected[None if place == repeated_text.LAST else place, len(gone), hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_repeated_windows_match_brute_force(docs):
    rows = repeated_text.summarize_repeats(docs).select("doc_id", "n_removed", "kept_sha256").collect()
    assert Counter(map(tuple, rows)) == removed_by_hand(TEXTS)


def test_no_task_gets_all_runs_of_a_crowded_digit(spark, monkeypatch):
    """A phrase with other text around it in every document, and a passage that every third one repeats."""
    draw = random.Random(2)
    phrase, passage = "in the middle of every text we say this", PROSE[:120]

    def noise():
        return "".join(draw.choices("abcdefghij ", k=60))

    texts = [(i // 2, f"{noise()}{phrase}{noise()}{passage if i % 3 == 0 else ''}{noise()}") for i in range(240)]
    sent = []

    def spy(table, purpose):
        sent.append((purpose, stored(table, purpose)))
        return sent[-1][1]

    monkeypatch.setattr(repeated_text, "stored", spy)
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    cut = repeated_text.with_repeats(frame, crowd=20).mapInPandas(
        repeated_text.summaries, "place long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    rows = cut.select("place", "n_removed", "kept_sha256").collect()
    assert Counter(map(tuple, rows)) == removed_by_hand(texts)
    wanted = dict(sent)["wanted-runs"].join(frame.select(F.xxhash64("text").alias("hash"), "text"), "hash")
    moved = pd.concat(repeated_text.run_bytes(iter([wanted.toPandas()])))
    assert moved.groupby("digit").size().max() <= 20


def test_personal_data_is_confirmed_and_masked(spark):
    text = "pay 4111 1111 1111 1111 or 4111 1111 1111 1112, a@b.org, 10.0.0.256, call +49 30 1234567, DE89370400440532013000"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("doc_id = 1").first()
    assert [len(found[kind.name]) for kind in personal_data.KINDS] == [1, 0, 1, 1, 1]
    assert text[found["card"][0]["start"] : found["card"][0]["end"]] == "4111 1111 1111 1111"
    masked = {row["doc_id"]: row["text"] for row in personal_data.redact(docs).collect()}
    assert masked[1].count("[PRIVATE]") == 4 and "1112" in masked[1] and masked[2] is None


def test_many_matches_keep_their_places(spark):
    """Made-up addresses, more than fit a block, against plain regular expressions."""
    draw = random.Random(3)
    kinds = ("é", "10.1.2.{}", "+1 555 01{:03}", "user{}@example.org", "word", "300.1.2.{}")
    text = " ".join(draw.choice(kinds).format(i % 256) for i in range(3000))
    docs = spark.createDataFrame([(1, text), (2, "no match")], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).where("doc_id = 1").first()
    emails = [match.span() for match in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert len(emails) > 256 and [(span["start"], span["end"]) for span in row["email"]] == emails
    hosts = [m.span() for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if max(map(int, m[0].split("."))) < 256]
    assert [(span["start"], span["end"]) for span in row["ip"]] == hosts
    places = sorted((span["start"], span["end"]) for kind in personal_data.KINDS for span in row[kind.name])
    parts, at = [], 0
    for start, end in places:
        if start >= at:
            parts.append(text[at:start])
        at = max(at, end)
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert masked == {1: "[PRIVATE]".join([*parts, text[at:]]), 2: "no match"}


def test_account_numbers_end_before_the_next_word(spark):
    """Example numbers from public descriptions of the format, with other groups behind them."""
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    rows = [(i, f"to {number} {after}") for i, number in enumerate(numbers) for after in ("BIC CAIXESBB", "2024", "", "EUR 100")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[row["text"][span["start"] : span["end"]] for span in row["iban"]] for row in found] == [[numbers[i]] for i, _ in rows]


def test_licenses_survive_a_changed_word(spark):
    changed = "Redistribution and use in source and binary forms, with or without any modification, are permitted"
    texts = [(1, "Under the MIT License. mit\nlicense"), (2, changed), (3, None), (4, "the general license")]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = {row["doc_id"]: (row["n_base"], row["first_word"], row["last_word"], row["labels"]) for row in rows}
    assert found == {1: (2, 2, 4, "mit"), 2: (0, None, None, "bsd"), 3: (0, None, None, ""), 4: (0, None, None, "")}


def test_long_licenses_and_warranty_clauses_are_found(spark):
    """A made-up license of 300 words, copied with one more word in it, and a clause without the rest of its license."""
    terms = [f"term{i % 170}" for i in range(300)]
    clause = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
    clause += " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    texts = [(1, " ".join(["see", *terms[:150], "new", *terms[150:]])), (2, " ".join(terms[:150])), (3, clause)]
    notices = [*license_scan.NOTICES, license_scan.Template("long", " ".join(terms))]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), notices=notices).collect()
    assert {row["doc_id"]: row["labels"] for row in rows} == {1: "long", 2: "", 3: "mit"}


def test_fingerprint_links_match_all_pairs(spark):
    draw = np.random.default_rng(0)
    centres = draw.integers(-(2**63), 2**63 - 1, 40)
    prints = {int(c) for c in centres} | {int(c ^ (1 << int(b))) for c in centres for b in draw.integers(0, 62, 5)}
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    roots = {row["node"]: row["root"] for row in connected_components(links).collect()}
    group = {p: roots.get(p, p) for p in prints}
    for one in prints:
        for other in prints:
            if ((one ^ other) & (2**64 - 1)).bit_count() <= 4:
                assert group[one] == group[other]
    assert len(set(group.values())) == 40


@pytest.mark.parametrize("most", [1024, 8])
def test_crowded_cells_lose_no_near_fingerprints(spark, monkeypatch, most):
    """All counts are alike: each two-bit segment holds one bit, so every fingerprint lies in the same cells."""
    monkeypatch.setattr(simhash, "CELL_ROWS", most)
    draw = np.random.default_rng(6)
    flips = [draw.integers(0, 2, 32) for _ in range(150)]
    for one in flips[:50]:
        other = one.copy()
        other[draw.choice(32, 2, replace=False)] ^= 1
        flips.append(other)
    unsigned = {sum(1 << (2 * i + int(bit)) for i, bit in enumerate(flip)) for flip in flips}
    prints = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in unsigned], "print long")
    roots = {row["node"]: row["root"] for row in connected_components(simhash.link_fingerprints(prints, 4)).collect()}
    group = {p: roots.get(signed, signed) for p in unsigned for signed in [p - (1 << 64) if p >> 63 else p]}
    near = [(one, other) for one in unsigned for other in unsigned if one < other and (one ^ other).bit_count() <= 4]
    assert len(near) >= 50 and all(group[one] == group[other] for one, other in near)
    cells = simhash.grid_cells(prints, 4)
    assert simhash.split_crowded(cells, 4).count() == cells.count() * (5 if most == 8 else 1)


def test_reordered_questions_are_found(spark):
    words = [f"w{i}" for i in range(20)]
    moved = " ".join([*words[12:], "and", *words[:12]])
    docs = spark.createDataFrame([(1, moved), (2, " ".join(words[:8])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None)], "item_id long, text string")
    rows = decontamination.find_leaks(docs, items).drop("key").collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"], r["longest"]) for r in rows] == [(1, 7, 1.0, 2, 12)]


def tiles_by_hand(doc, item, length):
    """Greedy string tiling, word by word."""
    doc_free, item_free, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (length - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and doc_free[i + n] and item_free[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < length:
            return tiles
        tiles.append(n)
        doc_free[i : i + n] = item_free[j : j + n] = [False] * n


def test_tiles_match_brute_force(spark):
    """Random texts of few words, so that they repeat themselves and each other."""
    draw = random.Random(4)
    passages = [[draw.choice("abc") for _ in range(draw.randint(4, 9))] for _ in range(12)]

    def text(parts):
        return [word for _ in range(parts) for word in draw.choice(passages)]

    documents = [text(5) for _ in range(40)] + [["a"] * 60, []]
    questions = [text(3) for _ in range(25)] + [["a"] * 20]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(documents)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(questions)], "item_id long, text string")
    expected = {}
    for i, document in enumerate(documents):
        for j, question in enumerate(questions):
            tiles = tiles_by_hand(document, question, 5)
            if sum(tiles) >= 0.5 * len(question):
                expected[i, j] = (sum(tiles) / len(question), len(tiles), tiles[0])
    rows = decontamination.find_leaks(docs, items).drop("key").collect()
    assert {(r["doc_id"], r["item_id"]): (r["coverage"], r["n_tiles"], r["longest"]) for r in rows} == expected
    assert len(rows) == len(expected) > 50


def test_a_common_opening_brings_no_pairs_together(spark):
    """Made-up documents and items that all begin alike; one document goes on like an item."""
    opening = "please answer the following question about"

    def of(kind):
        rest = f"array_join(transform(sequence(1, 12), i -> concat('{kind}', id, 'x', i)), ' ')"
        return spark.range(300).selectExpr("id AS item", f"concat('{opening} ', {rest}) AS text")

    texts = of("doc").select(F.col("item").alias("key"), "text").union(of("item").where("item = 7").select(F.lit(1000), "text"))
    runs = decontamination.seeds(texts, 5).drop("n_words")
    items = decontamination.seeds(of("item").select("item", "text"), 5).withColumnRenamed("at", "item_at")
    found = decontamination.matching_runs(runs, items, 5, 0.5)
    assert {(r["key"], r["item"]) for r in found.collect()} == {(1000, 7)} and found.count() == 14


def test_short_and_unspaced_questions_are_found(spark):
    """Made-up questions, copied into other text."""
    questions = [(1, "Who wrote it?"), (2, "Why?"), (3, "这座桥是哪一年建成的"), (4, "最も高い山はどこですか。"), (5, "a b c d")]
    texts = [(1, "He asked who wrote it, and left"), (2, "他问这座桥是哪一年建成的吗"), (3, "山田さん、最も高い山はどこですか"), (4, "it wrote who; a b c"), (5, "a b c d, a b c d")]
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string")
    rows = decontamination.find_leaks(docs, spark.createDataFrame(questions, "item_id long, text string")).collect()
    found = sorted((r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"], r["longest"]) for r in rows)
    assert found == [(1, 1, 1.0, 1, 3), (2, 3, 1.0, 1, 10), (3, 4, 1.0, 1, 11), (5, 5, 1.0, 1, 4)]


def test_mix_meets_its_targets(spark):
    rows = [(i, "abcd"[i % 4] if i % 9 else None, i % 50) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    sums = mixed.groupBy("source").agg(taken, F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(row["taken"] - row["target"]) <= 50 and row["most"] <= 3 for row in sums)
    assert abs(sum(row["target"] for row in sums) - sum(size for _, _, size in rows)) < 1e-3


def test_a_mix_keeps_other_columns(spark):
    """Columns named like those that the mix adds or works with."""
    docs = spark.range(40).selectExpr("id AS doc_id", "'s' || id % 2 AS source", "id AS size", "7 AS target", "8 AS tilt", "9 AS _bin")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "size", "tilt", "_bin", "source_size", "target", "copies"]
    assert {(row.tilt, row._bin) for row in mixed.collect()} == {(8, 9)} and mixed.count() == 40


def test_archives_are_found_where_spark_writes_them():
    assert warc.file_system("/dbfs/a") == warc.file_system("dbfs:/a") and warc.file_system("file:///a/b")[1] == "/a/b"
    store, path = warc.file_system("s3a://made-up-bucket/a?region=us-east-1")
    assert (store.type_name, path) == ("s3", "made-up-bucket/a")
    with pytest.raises(ValueError, match="can't be read from odd://a"):
        warc.file_system("odd://a")


def test_archives_come_back_whole(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é\r\n\r\nWARC/1.1"), (2, None, None), (3, "x", "<p>é\r\n\r\nWARC/1.1"), (None, "y", "z")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    records = warc.read_archives(spark, f"{scratch}/archives")
    bodies = {row["record_id"]: bytes(row["payload"]) for row in records.where("record_type = 'response'").collect()}
    assert bodies == {"<urn:page:3>": pages[0][2].encode(), "<urn:page:2>": b"", "<urn:page:none>": b"z"}
    revisit = records.where("record_type = 'revisit'").first()
    digest = base64.b32encode(hashlib.sha1(pages[0][2].encode()).digest()).decode()
    assert (revisit["refers_to"], revisit["payload_digest"]) == ("<urn:page:3>", f"sha1:{digest}")


def test_classifiers_learn_made_up_labels():
    clean = [f"a calm note on topic {i} by some women" for i in range(60)]
    bad = [f"you fool {i} ### ### and more" for i in range(60)]
    labels = np.repeat([0.0, 1.0], 60)
    for model in (byte_cnn.train(clean + bad, labels, np.ones(120)), toxicity.train(clean + bad, labels, np.ones(120))):
        assert ((model.score(clean + bad) >= 0.5) == labels).mean() > 0.95
        assert 0 <= model.score([""])[0] <= 1
    weights = toxicity.train(clean + bad, labels, np.ones(120)).weights
    assert abs(weights.get(b"women", 0) - weights.get(b"men", 0)) < 0.3


def test_naming_a_group_changes_no_score():
    """Made-up labels under which one group is named in toxic texts only."""
    clean = [f"a calm note on topic {i} by some neighbours" for i in range(60)]
    bad = [f"{'you fool' if i % 2 else 'a calm note'} {i} on immigrants" for i in range(60)]
    model = toxicity.train(clean + bad, np.repeat([0.0, 1.0], 60), np.ones(120))
    for start in ("a calm note on topic 7 by some", "you fool"):
        named = [f"{start} {name}" for name in ("", "immigrants", "Immigrant", "muslims", "transgender", "women")]
        assert len(set(model.score(named).tolist())) == 1


def test_the_swap_penalty_spares_calm_mentions():
    """Made-up labels: toxic texts name a group more often, and other words share the stems of names."""
    groups = ("immigrants", "muslims", "women")
    clean = [f"a note {i} on {groups[i % 3] if i % 5 == 0 else 'transport'}" for i in range(200)]
    bad = [f"a note {i} on {groups[i % 3] if i % 5 else 'transport'}{' you fool' if i % 4 else ''}" for i in range(200)]
    labels = np.repeat([0.0, 1.0], 200)
    plain, fair = (toxicity.train(clean + bad, labels, np.ones(400), swap_penalty=penalty) for penalty in (0.0, 10.0))

    def change(model):
        scores = model.score([f"they wrote on {name}" for name in ("", *groups, "transgender", "refugees")])
        return scores.max() - scores.min()

    assert change(fair) < 0.03 and change(plain) > 0.2
    assert [score >= 0.5 for score in fair.score(clean + bad)] == ["fool" in text for text in clean + bad]
