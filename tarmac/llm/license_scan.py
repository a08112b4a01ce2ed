"""License notices found by diagonal voting.

Every rolling pair of words in a text is joined to the same pair in the license templates. A pair at text position p
and template position t votes for the diagonal p - t: a notice copied whole puts all its votes on one diagonal, and an
inserted or dropped word only shifts the rest to a neighbouring one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.text import doc_key

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice and its label. An exact phrase must stand word for word; other notices may differ a little."""

    label: str
    notice: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)

# Opening sentences and warranty clauses of common licenses, and the short names that pages give instead of them.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("apache", "you may not use this file except in compliance with the License"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template(
        "mit",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the "
        "warranties of merchantability, fitness for a particular purpose and noninfringement",
    ),
    Template("apache", "distributed on an as is basis, without warranties or conditions of any kind, either express or implied"),
    Template(
        "gpl",
        "distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of "
        "merchantability or fitness for a particular purpose. See the GNU General Public License for more details",
    ),
    Template(
        "bsd",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, "
        "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed",
    ),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("cc-by", "licensed under CC BY 4.0", exact=True),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", exact=True),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", exact=True),
)


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row for each pair of neighbouring words in each template."""
    rows = []
    for i, template in enumerate(templates):
        found = [word for word in re.split(NOT_WORD, template.notice.lower()) if word]
        if len(found) < 2:
            raise ValueError(f"a template needs at least 2 words: {template.notice!r}")
        pairs = zip(found, found[1:], strict=False)
        rows += [(i, at, len(found), template.exact, template.label, *pair) for at, pair in enumerate(pairs)]
    schema = "template int, at int, length int, exact boolean, label string, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("first", "second"))


def license_words(text: str) -> Column:
    """ASCII letters and digits, and all characters beyond ASCII, form words; letters are lower-cased.

    The Kelvin sign is kept apart first, as lower-casing would turn it into an ASCII k.
    """
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def find_notices(docs: DataFrame, templates: Sequence[Template], min_share: float = 0.8) -> DataFrame:
    """Verified places of the templates: key, template, label, exact, start, length and share of matching pairs.

    `docs` has doc_id and text. Repeated rows share one key and one set of places. An inexact notice counts where one
    diagonal and its neighbours hold at least `min_share` of its pairs; it is reported at its fullest diagonal.
    """
    pairs = template_pairs(docs.sparkSession, templates)
    keyed = docs.select(doc_key().alias("key"), license_words("text").alias("words"))
    hashed = keyed.select(
        "*", F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))).alias("pairs")
    )
    # The outer form: for the inner one Spark adds a filter that would compute the pairs a second time.
    rolling = hashed.select("key", "words", F.posexplode_outer("pairs").alias("position", "pair"))
    same_words = (F.get("words", F.col("position")) == F.col("first")) & (
        F.get("words", F.col("position") + 1) == F.col("second")
    )
    votes = (
        rolling.join(F.broadcast(pairs), "pair")
        .where(same_words)
        .groupBy("key", "template", (F.col("position") - F.col("at")).alias("start"), "length", "exact", "label")
        .agg(F.collect_set("at").alias("seen"))
    )
    near = Window.partitionBy("key", "template").orderBy("start")
    merged = votes.withColumns(
        {
            "own": F.size("seen"),
            "all": F.when(F.col("exact"), F.size("seen")).otherwise(
                F.size(F.array_distinct(F.flatten(F.collect_list("seen").over(near.rangeBetween(-2, 2)))))
            ),
            "fullest": F.max(F.struct(F.size("seen"), -F.col("start"))).over(near.rangeBetween(-2, 2)),
        }
    )
    share = F.col("all") / (F.col("length") - 1)
    whole = F.when(F.col("exact"), share == 1).otherwise(
        (share >= min_share) & (F.col("fullest") == F.struct(F.col("own"), -F.col("start")))
    )
    return merged.where(whole).select("key", "template", "label", "exact", "start", "length", share.alias("share"))


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """One row for each document: its words, the places of the phrases, and the labels of all notices.

    Documents without a notice have zero places, null first and last words, empty labels and score 0; a null text is
    an empty one. The score is the best share of a notice's word pairs that was found.
    """
    found = find_notices(docs, [*phrases, *notices])
    phrase = F.col("template") < len(phrases)

    def labels(chosen: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(chosen)), ",")

    summary = found.groupBy("key").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = docs.select("doc_id", doc_key().alias("key"), F.size(license_words("text")).cast("long").alias("n_words"))
    return (
        sizes.join(summary, sizes["key"].eqNullSafe(summary["key"]), "left")
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
