"""Toxicity scores from a weighted lexicon.

Texts are folded first: full-width and other variant forms made plain, lower case,
letters of other scripts that look like Latin ones replaced by these, digits and
signs inside words read as the letters they stand for. An Aho-Corasick automaton
then finds all lexicon terms in one pass; a second pass, without accents, finds terms
that accents were added to. A term counts where a word begins with it, unless it lies
in an exception phrase; terms of few letters count as whole words only. The weighted
matches, plain and per length, give the score.

The lexicon is learned from labelled texts. Its terms are whole short words and beginnings
of longer ones, so inflected forms share one, and its weights are log odds. Terms are picked one at
a time; texts that already hold picked terms count for less, so words that only
accompany the telling ones stay out.

Fitting reads a bounded sample of the labelled rows (``MAX_TOXIC`` and
``MAX_CLEAN``); scoring reads every text whole. Null and empty texts match
nothing and get the score of a text without matches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from typing import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read

#: Labelled texts of each class that fitting reads at most.
MAX_TOXIC = 1_000
MAX_CLEAN = 2_500
#: From this many letters on, a term stands for all words that begin with it.
STEM_LETTERS = 4
#: Longer words are known by their first letters, this many.
LONGEST_STEM = 12
#: Toxic texts that must hold a term, and least log odds for it to be picked.
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.5
#: Harmless phrases that contain words often used as insults.
EXCEPTIONS = ("clown fish", "dumb bell", "idiot proof", "trash bag", "trash bin", "trash can")

#: What may follow an exception phrase: an ending, and then no more of a word ("trash can't").
_PHRASE_END = re.compile(r"(?:e?s|ed|ing|['’]s)?(?!['’]?[^\W_])")

#: Greek and Cyrillic letters and the Latin letters they look like; some do as capitals only.
_CAPITALS = str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕЅІЈКМНОРСТУХҮԚԜӀ", "abezhikmnoptyxabesijkmhopctyxyqwl")
_LOOKALIKES = str.maketrans("αβγεηικμνορστυχωавеіјкмнорсутхѕԁһүԛԝӏѵ",
                            "abyenikunopotuxwabeijkmhopcytxsdhyqwlv")
#: Digits and signs and the letters they stand for inside words.
_STAND_INS = str.maketrans("013457@$!", "oieastasi")
_INSIDE_WORD = re.compile(r"(?<=[^\W\d_])[013457@$!]+(?=[^\W\d_])|(?<![\w@$!])[0-57@$](?=[^\W\d_])")
#: Accents of their own, which belong to no letter that has them.
_MARKS = re.compile("[\u0300-\u036f]+")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """``text`` in lower case and single spaces, with look-alikes and stand-ins replaced."""
    plain = " ".join((text or "").split())
    if not plain.isascii():
        plain = _MARKS.sub("", normalize("NFKC", plain))
        plain = plain.translate(_CAPITALS).lower().translate(_LOOKALIKES)
    return _INSIDE_WORD.sub(lambda m: m[0].translate(_STAND_INS), plain.lower())


class _Bare(dict):
    """Letters without their accents, by code point."""

    def __missing__(self, letter: int) -> str:
        base, *marks = normalize("NFD", chr(letter))
        self[letter] = base if _MARKS.fullmatch("".join(marks)) else chr(letter)
        return self[letter]


_BARE = _Bare()


@dataclass
class Lexicon:
    """Terms with weights, exception phrases and the scale of the score."""
    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: list[float] = field(default_factory=lambda: [-3.0, 1.0, 1.0])

    def matcher(self):
        """A function from a text to its two features: evidence, and evidence per length."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            automaton.add_word(term, (len(term), (term, weight)))
        if len(automaton):
            automaton.make_automaton()

        def features(text: str | None) -> tuple[float, float]:
            plain = fold(text)
            if not len(automaton) or not plain:
                return 0.0, 0.0
            hits = set(automaton.iter(plain))
            if not plain.isascii():  # a term also counts where a text adds accents to it
                hits.update(automaton.iter(plain.translate(_BARE)))
            found, spared = [], []
            for end, (size, entry) in hits:
                start = end - size + 1
                if start and plain[start - 1].isalpha():
                    continue
                if size < STEM_LETTERS and plain[end + 1:end + 2].isalpha():
                    continue
                if entry is None:
                    if _PHRASE_END.match(plain, end + 1):
                        spared.append((start, end))
                else:
                    found.append((start, end, entry))
            counts: Counter = Counter()
            for start, end, entry in found:
                if not any(a <= start and end <= b for a, b in spared):
                    counts[entry] += 1
            distinct = sum(weight for _, weight in counts)
            total = sum(weight * n for (_, weight), n in counts.items())
            return math.log1p(distinct), math.log1p(1000 * total / (len(plain) + 500))

        return features


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Coefficients, intercept first, by Newton's method; classes weigh the same."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (share * (y - p)) - ridge * beta
        hessian = (x.T * (share * p * (1 - p))) @ x + ridge * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return beta


def _longer(ranked: list[str], at: int) -> range:
    """The places of all terms that begin with the one at ``at``, itself included, in sorted ``ranked``."""
    return range(at, bisect_left(ranked, ranked[at] + chr(0x10FFFF), at))


def learn(texts: list[str | None], toxic: list[int]) -> Lexicon:
    """A lexicon from labelled texts. Without texts of both classes it has no terms."""
    y = np.array(toxic, dtype=int)
    if not (y == 1).any() or not (y == 0).any():
        return Lexicon({})

    def beginnings(text) -> set[str]:
        words = set(_WORD.findall(fold(text)))
        return {w[:n] for w in words for n in range(min(STEM_LETTERS, len(w)), min(LONGEST_STEM, len(w)) + 1)}

    # Terms of single texts are worked out again where needed, as all of them together are large.
    bad = [t for t, label in zip(texts, toxic) if label == 1]
    n_toxic, n_clean = len(bad), int((y == 0).sum())
    support: Counter = Counter()
    for text in bad:
        support.update(beginnings(text))
    support = {t: n for t, n in support.items() if n >= min(LEAST_TEXTS, n_toxic)}
    clean: Counter = Counter()
    for text, label in zip(texts, toxic):
        if label == 0:
            clean.update(support.keys() & beginnings(text))
    odds = {t: math.log((n + 0.5) / (n_toxic + 1)) - math.log((clean[t] + 0.5) / (n_clean + 1))
            for t, n in support.items()}
    ranked = sorted(t for t in odds if odds[t] >= LEAST_WEIGHT)  # terms that begin alike are neighbours
    place = {t: i for i, t in enumerate(ranked)}
    pairs = np.array([(place[t], d) for d, text in enumerate(bad)
                      for t in place.keys() & beginnings(text)], dtype=np.int64).reshape(-1, 2)
    weight = np.array([odds[t] for t in ranked])
    left = np.ones(n_toxic)
    terms: dict[str, float] = {}
    while len(pairs):
        gain = np.bincount(pairs[:, 0], left[pairs[:, 1]], len(ranked))
        value = np.where(gain >= 1.0, gain * weight, 0)
        best = int(np.argmax(value))
        if not value[best]:
            break
        # The longest form that says nearly as much: "pathetic" rather than "path".
        best = max((i for i in _longer(ranked, best) if gain[i] * weight[i] >= 0.9 * value[best]),
                   key=lambda i: len(ranked[i]))
        term = ranked[best]
        terms[term] = float(weight[best])
        left[pairs[pairs[:, 0] == best, 1]] *= 0.5
        related = np.zeros(len(ranked), bool)
        related[_longer(ranked, best)] = True
        related[[place[term[:n]] for n in range(1, len(term)) if term[:n] in place]] = True
        pairs = pairs[~related[pairs[:, 0]]]
    lexicon = Lexicon(terms)
    features = lexicon.matcher()
    lexicon.scale = _logistic(np.array([features(t) for t in texts]), y).tolist()
    return lexicon


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> Lexicon:
    """Learn a lexicon from ``texts`` joined to ``labels``.

    At most ``MAX_TOXIC`` and ``MAX_CLEAN`` rows are read, in the order of a hash of
    the key, so the sample is the same in every run.
    """
    def some(value: int, most: int) -> DataFrame:
        return (labels.filter(F.col(label) == value).select(key, label)
                .orderBy(F.xxhash64(key), key).limit(most))

    chosen = some(1, MAX_TOXIC).unionByName(some(0, MAX_CLEAN))
    rows = (texts.select(key, text).join(F.broadcast(chosen), key)
            .orderBy(F.xxhash64(key), key).select(text, label).toPandas())
    return learn(rows[text].tolist(), rows[label].tolist())


def score(text: Column, lexicon: Lexicon) -> Column:
    """The toxicity of a text, from 0 to 1."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = lexicon.matcher()
        scale = np.array(lexicon.scale)
        for batch in batches:
            x = np.array([features(t) for t in batch]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-(scale[0] + x @ scale[1:]))))

    return scores(text)


def held_out(key: Column) -> Column:
    """Whether a labelled row is kept out of fitting: one in five, by checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def fitted(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return fit(read(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the rows kept out of fitting marked."""
    lexicon = fitted(spark, tables_dir)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return (docs.withColumn("score", score(F.col("text"), lexicon))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
