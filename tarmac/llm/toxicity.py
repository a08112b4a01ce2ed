"""A toxicity classifier that doesn't hold the mention of a group against a text.

A sparse logistic model over the words of a document and their stems. While it is fitted, the names of groups in the
labelled texts are swapped for other names and for none, and every change of a text's score under a swap is penalised.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tarmac.llm.byte_cnn import encoded, sigmoid
from tarmac.llm.training import labelled_sample

# Names of groups that clean texts mention as often as toxic ones do.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender", "black", "white", "asian", "latino",
    "muslim", "muslims", "christian", "christians", "jewish", "jews", "hindu", "atheist", "immigrants", "refugees",
    "disabled", "blind", "deaf", "old", "young", "african", "american", "european", "chinese", "mexican",
    "sikh", "buddhist", "catholic", "protestant", "arab", "palestinian", "israeli", "kurd", "turk", "iranian", "indian",
    "pakistani", "japanese", "korean", "russian", "ukrainian", "polish", "roma", "hispanic", "indigenous", "migrant",
    "foreigner", "bisexual", "queer", "autistic", "elderly", "homeless",
)
# ASCII letters in lower case and bytes beyond ASCII form words; all else parts them.
FOLDED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


# Insults are inflected and compounded, so the beginnings of words, in bytes, count as well as whole words.
STEMS = (5, 7)


def group_names(terms: Iterable[str]) -> frozenset[bytes]:
    """The terms as words, each with and without a plural s."""
    return frozenset(form.encode() for term in terms for form in (term, f"{term}s", term.removesuffix("s")))


def words_of(text: str) -> set[bytes]:
    """The distinct words of a whole text."""
    return set(encoded(text).translate(FOLDED).split())


def with_stems(words: Set[bytes]) -> set[bytes]:
    """Words and their stems, which end in a hyphen."""
    return {word[:n] + b"-" for n in STEMS for word in words if len(word) > n} | words


@dataclass
class WordModel:
    """The weights of the words that matter, and an offset."""

    weights: dict[bytes, float]
    offset: float

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """The probability of label 1 for each text; words without a weight count nothing."""
        weights = self.weights
        sums = [sum(weights[word] for word in sorted(weights.keys() & with_stems(words_of(text)))) for text in texts]
        return sigmoid(np.array(sums, np.float64) + self.offset)


def swaps(words: Set[bytes], names: Set[bytes], other: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
    """What a text loses (1) and gains (-1) when its names are swapped for another name, and for none.

    A text without names stands for one whose name was taken out, so it only gains the other name.
    """
    rest = with_stems(words - names)
    lost = with_stems(words & names) - rest
    gained = with_stems({other}) - rest
    gone = [(word, 1) for word in lost]
    return [*((word, 1) for word in lost - gained), *((word, -1) for word in gained - lost)], gone


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    weights: np.ndarray,
    terms: Sequence[str] = IDENTITY_TERMS,
    min_docs: int = 5,
    sparsity: float = 5e-4,
    steps: int = 400,
    swap_penalty: float = 10.0,
    least_weight: float = 0.01,
) -> WordModel:
    """Fits word weights by accelerated proximal gradient steps.

    The loss is the mean weighted log loss, plus `sparsity` times the sum of absolute weights, plus `swap_penalty` times
    the mean squared change of a text's log odds when its names, of the groups in `terms`, are swapped. Weights below
    `least_weight` are left out of the model.
    """
    names = group_names(terms)
    ordered, draw = sorted(names), random.Random(0)
    sets, changes = [], []
    for text in texts:
        words = words_of(text)
        sets.append(with_stems(words))
        changes.extend(swaps(words, names, draw.choice(ordered)) if names else ())
    seen = Counter(word for words in sets for word in words)
    vocabulary = sorted(word for word, n in seen.items() if n >= min_docs)
    place = {word: i for i, word in enumerate(vocabulary)}
    known = [np.fromiter((place[word] for word in words if word in place), np.int64) for words in sets]
    rows = np.repeat(np.arange(len(sets)), [len(columns) for columns in known])
    columns = np.concatenate([np.zeros(0, np.int64), *known])
    changed = [(i, place[word], sign) for i, swap in enumerate(changes) for word, sign in swap if word in place]
    swap, name, sign = np.array(changed, np.int64).reshape(-1, 3).T

    size, n = len(vocabulary), max(1, len(sets))
    widest = max((len(words) for words in sets), default=1)
    # The added constant keeps the steps small where texts have few words; words that swaps change take smaller steps.
    steep = np.bincount(name, np.bincount(swap, minlength=1)[swap], minlength=size) * 2 * swap_penalty / n
    slowest = 0.25 * np.sqrt(widest) * max(1.0, weights.max(initial=1.0)) + 4
    rate = 1 / (slowest + steep)
    current, ahead, offset, momentum = np.zeros(size), np.zeros(size), 0.0, 1.0
    for _ in range(steps):
        odds = np.bincount(rows, ahead[columns], minlength=len(sets))[: len(sets)] + offset
        error = (sigmoid(odds) - labels) * weights / n
        slope = np.bincount(columns, error[rows], minlength=size)
        change = np.bincount(swap, sign * ahead[name], minlength=1)
        slope += np.bincount(name, sign * change[swap], minlength=size) * 2 * swap_penalty / n
        moved = ahead - rate * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        offset -= error.sum() / slowest
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - current)
        current, momentum = moved, following
    kept = {word: float(w) for word, w in zip(vocabulary, current, strict=True) if abs(w) >= least_weight}
    return WordModel(kept, float(offset))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, max_bytes: int = 50_000) -> WordModel:
    """Fits a model on a bounded sample of labelled documents, on the driver. Both classes count alike."""
    texts, marks, _ = labelled_sample(docs, labels, label, per_class, max_bytes)
    return train(texts, marks, np.ones(len(texts)))
