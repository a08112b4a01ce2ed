"""Quality rules as a ledger: every rule is evaluated once, and policies are applied to the stored bits.

A ledger row holds the measurements of one document and one bit for each rule that it fails. Policies are named sets
of rules, so a new policy version, or the question what one rule costs, needs no second pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import words

WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that marks a bad document."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Policy:
    """A version of the keep decision: a document goes if it fails any of these rules."""

    version: str
    rules: tuple[str, ...]


def standard_rules() -> list[Rule]:
    """The rules in the order of their bits; new rules go to the end so that stored ledgers stay readable."""
    c = F.col
    return [
        Rule("few_words", c("n_words") < 50),
        Rule("repeated_words", 100 * c("n_repeat_words") > 50 * c("n_words")),
        Rule("symbols", 100 * c("n_symbols") > 10 * c("word_chars")),
        Rule("repeated_lines", 100 * c("n_dup_lines") > 50 * c("n_lines")),
        Rule("capitals", 100 * c("n_capitals") > 50 * c("word_chars")),
        Rule("long_words", c("word_chars") > 25 * c("n_words")),
    ]


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
STRICT_POLICY = Policy(
    "strict", ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words")
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements of every whole text, and drops the text.

    A null or empty text measures 0 everywhere. Equal windows are found by 64-bit hashes within one document.
    Measurements replace input columns of the same name.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count_ascii(chars: str) -> Column:
        return (F.octet_length(whole) - F.octet_length(F.regexp_replace(whole, chars, ""))).cast("long")

    counted = docs.withColumns(
        {
            "_words": words(F.col(text)),
            "_lines": lines,
            "n_symbols": count_ascii(r"[#*$%&|<>]+"),
            "n_capitals": count_ascii("[A-Z]+"),
        }
    ).drop(text)
    hashed = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.slice(
                F.transform(
                    "_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
                ),
                1,
                F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)),
            ),
        }
    ).drop("_words", "_lines")
    ordered = hashed.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ),
    ).drop("_windows")

    def same(one: Column, i: Column) -> Column:
        return F.coalesce(one["window"] == F.get("_ordered", i)["window"], F.lit(False))

    starts = ordered.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter("_ordered", lambda one, i: same(one, i - 1) | same(one, i + 1)),
                lambda one: one["at"],
            )
        ),
    ).drop("_ordered")
    fresh = F.transform(
        "_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))
    )
    return starts.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
    ).drop("_starts")


def ledger(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """The measurements of each document and `failed_rules`, with bit i set if it fails rule i."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules or standard_rules()):
        bits = bits.bitwiseOR(F.when(rule.fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, text).withColumn("failed_rules", bits)


def mask(policy: Policy, rules: list[Rule] | None = None) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in rules or standard_rules()]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy, rules: list[Rule] | None = None) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(stored: DataFrame, policy: Policy, rules: list[Rule] | None = None) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only this rule removes.

    Counts rows for each distinct set of bits first, so only these sets are looked at rule by rule.
    """
    rules = rules or standard_rules()
    chosen = [(i, rule.name) for i, rule in enumerate(rules) if rule.name in policy.rules]
    sets = stored.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy, rules))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(1 << i).cast("long").alias("bit"), F.lit(n).alias("rule")) for i, n in chosen]))
    hits = sets.select("bits", "count", each.alias("r")).select("bits", "count", "r.*")
    return hits.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )
