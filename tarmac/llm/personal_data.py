"""Personal data in texts: patterns propose spans, checksums confirm them and nearby words adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `hint` is a cheap test that every text with a match passes. Patterns start at the beginning of a run of their
    first characters, or where the last match ended (\\G), and use possessive repeats, so that their time stays linear
    in very long runs. `score` is that of a confirmed match; a context word shortly before it adds 0.2.
    """

    name: str
    hint: str
    pattern: str
    score: float
    context: str


BASE_KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "mail|contact|write",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++", 0.7, "card|visa|pay|credit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
)
# Characters of an account number, by the country it begins with.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def iban_pattern() -> str:
    """Account numbers as long as their country's are, so that a word or number behind one isn't taken for its end."""

    def of(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        end = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}"

    every = "|".join(of(length, countries) for length, countries in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{every})(?![A-Za-z0-9])"


IBAN = Kind(
    "iban",
    "[A-Z]{2}[0-9]{2}",
    iban_pattern(),
    0.8,
    "iban|bank|account|konto",
)
KINDS = (*BASE_KINDS, IBAN)


def mod97(iban: Column) -> Column:
    """The remainder that is 1 for a valid account number: country and check digits last, letters as 10 to 35."""
    moved = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))
    return F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed match of a kind passes its checks."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    if kind == "iban":
        return mod97(F.replace(match, F.lit(" "))) == 1
    return F.lit(True)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def block_starts(items: Column) -> Column:
    """The places, from 1, at which blocks of an array begin; at least one."""
    return F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))


def collected(items: Column, kept: str, add: Callable[[Column, Column], Column]) -> Column:
    """The array, of type `kept`, of what `add` keeps of the items in turn.

    `add` takes a state (at, kept) and an item, and returns the next state; `at` begins at 0. Appending copies an array,
    so each `BLOCK` items fill one of their own, and time stays linear in the number of items.
    """

    def state(at: Column, array: Column) -> Column:
        return F.struct(at.alias("at"), array.alias("kept"))

    def every(items: Column) -> Column:
        def add_block(before: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(items, first, F.lit(BLOCK)), state(before["at"], F.array().cast(kept)), add)
            return once(block, lambda after: state(after["at"], F.array_append(before["kept"], after["kept"])))

        nothing = state(F.lit(0), F.array().cast(f"array<{kept}>"))
        return F.aggregate(block_starts(items), nothing, add_block, lambda last: F.flatten(last["kept"]))

    return once(items, every)


def spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in a text, in order: kind, start, end (exclusive, in characters) and score.

    Splitting at a pattern yields the stretches between its matches, and their lengths give the places.
    """
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit")
    )
    kept = "array<struct<start:int,end:int,score:double>>"

    def add(state: Column, piece: Column) -> Column:
        gap, hit = piece["gap"], piece["hit"]
        start = state["at"] + F.char_length(gap)
        end = start + F.coalesce(F.char_length(hit), F.lit(0))
        near = F.lower(F.right(gap, F.lit(CONTEXT))).rlike(kind.context)
        span = F.struct(start.alias("start"), end.alias("end"), F.when(near, kind.score + 0.2).otherwise(kind.score).alias("score"))
        return F.struct(
            end.alias("at"),
            F.when(hit.isNotNull() & confirmed(kind.name, hit), F.array_append(state["kept"], span))
            .otherwise(state["kept"])
            .alias("kept"),
        )

    return F.when(text.rlike(kind.hint), collected(pieces, kept, add)).otherwise(F.array().cast(kept))


def cut_out(text: Column, places: Column) -> Column:
    """The stretches of a text at ordered places (start, end).

    A substring is counted out from the start of its text, so each block of places reads from a stretch of its own.
    """

    def of_block(block: Column) -> Column:
        start = F.get(block, F.lit(0))["start"]
        stretch = F.substring(text, start + 1, F.try_element_at(block, F.lit(-1))["end"] - start)
        piece = F.struct(start.alias("start"), stretch.alias("text"))
        return once(
            piece,
            lambda own: F.transform(
                block, lambda at: F.substring(own["text"], at["start"] - own["start"] + 1, at["end"] - at["start"])
            ),
        )

    return F.flatten(F.transform(block_starts(places), lambda first: once(F.slice(places, first, F.lit(BLOCK)), of_block)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds one column of spans for each kind, named after it; a null text has none.

    Spans of different kinds may overlap. Columns of the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({kind.name: spans(whole, kind) for kind in KINDS})


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces personal data in the text column by [PRIVATE]; overlapping spans become one.

    Rows without any, null texts included, stay as they are.
    """
    names = [kind.name for kind in KINDS]
    found = find_personal_data(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")), "_text")
    every = F.sort_array(F.concat(*names))
    sorted_spans = found.select("_doc", "_text", every.alias("_spans"))
    cuts = "array<struct<start:int,end:int>>"

    def keep_before(state: Column, span: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), span["start"].alias("end"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.array_append(state["kept"], gap)).otherwise(state["kept"]).alias("kept"),
        )

    gaps = sorted_spans.withColumn("_gaps", collected(F.col("_spans"), cuts, keep_before))
    pieces = cut_out(F.col("_text"), F.col("_gaps"))
    last = F.coalesce(F.array_max(F.transform("_spans", lambda span: span["end"])), F.lit(0))
    rest = F.substring(F.col("_text"), last + 1, F.char_length("_text"))
    masked = F.array_join(F.array_append(pieces, rest), "[PRIVATE]")
    columns = [F.col("_doc")[name].alias(name) for name in docs.columns if name != text]
    changed = F.when(F.size("_spans") > 0, masked).otherwise(F.col("_text")).alias(text)
    return gaps.select(*columns, changed).select(*docs.columns)
