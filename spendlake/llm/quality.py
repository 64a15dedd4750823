"""Text quality from weak labels.

Several simple heuristics vote on every text: good, bad or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how far
each heuristic can be trusted, without any hand-made labels, and gives each
pattern a probability of being good. These probabilities train a linear scorer
over hashed character patterns, which then judges every text, also those on which
the heuristics have no opinion.

The vote patterns of all texts are counted; only the scorer is fitted on a
bounded sample (``TRAIN_TEXTS``). A null or empty text has no votes and scores 0.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read
from spendlake.session import stage

#: Texts that fit the scorer, at most, half of them probably bad.
TRAIN_TEXTS = 6_000
#: At this length a text's own features and the presumption that it is good weigh the same.
SHORT_CHARS = 60
#: Bins of the hashed features.
BINS = 2_048
#: Each heuristic looks for one fault, and calls at most this share of good texts bad.
FALSE_ALARMS = 0.005
ABSTAIN, BAD, GOOD = 0, 1, 2
LABELLERS = ("signs", "capitals", "repeated_neighbours", "distinct_words", "separators",
             "sentence_ends", "digits", "word_length")
#: Added to the votes on a text without words to measure: its missing votes say nothing about it.
WORDLESS = 3 ** len(LABELLERS)
_OF_WORDS = [i for i, name in enumerate(LABELLERS) if name not in ("signs", "digits")]

#: Letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]+")
#: From this share of such letters on, a text has no words to measure.
UNSPACED_SHARE = 0.3

#: Character classes: 0 space, 1 small letter, 2 capital, 3 digit, 4 sentence end, 5 comma and
#: quotes, 6 line break, 7 bar, 8 other sign. Characters beyond ASCII count as small letters.
_CLASS = np.full(256, 8, np.uint8)
_CLASS[[9, 11, 12, 32]] = 0
_CLASS[128:] = 1
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[[ord(c) for c in ".?"]] = 4
_CLASS[[ord(c) for c in ",;:'\"()-"]] = 5
_CLASS[[10, 13]] = 6
_CLASS[ord("|")] = 7


def _measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The character classes of a text, and one figure for each labeller.

    Figures about words are missing (NaN) for texts in scripts written without spaces.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    classes = _CLASS[data if text.isascii() else data[data & 0xC0 != 0x80]]  # one for each character
    n = np.bincount(classes, minlength=9)
    written = max(1, n.sum() - n[0] - n[6])
    words = text.split()
    count = max(1, len(words))
    capitals = sum(map(str.isupper, words)) if n[2] > 0.2 * written else 0
    figures = np.array([
        n[8] / written,
        capitals / count,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        len(set(words)) / count ** 0.9,
        n[7] / count,
        n[4] / count,
        n[3] / written,
        written / count,
    ])
    if not text.isascii() and sum(map(len, _UNSPACED.findall(text))) > UNSPACED_SHARE * written:
        figures[_OF_WORDS] = np.nan
    return classes, figures


#: For each labeller: a text is bad beyond these bounds and good within the inner ones.
_BAD_BELOW = np.array([-1, -1, -1, 0.15, -1, -1, -1, 2.0])
_BAD_ABOVE = np.array([0.10, 0.40, 0.25, 9, 0.20, 0.9, 0.40, 16.0])
_GOOD_FROM = np.array([0, 0, 0, 0.45, 0, 0.02, 0, 3.0])
_GOOD_TO = np.array([0.03, 0.10, 0.05, 9, 0.02, 0.4, 0.10, 12.0])


def _votes(figures: np.ndarray) -> int:
    """All votes on a text as one number in base 3."""
    bad = (figures < _BAD_BELOW) | (figures > _BAD_ABOVE)
    good = (figures >= _GOOD_FROM) & (figures <= _GOOD_TO)
    votes = np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))
    return int(votes @ 3 ** np.arange(len(votes))) + WORDLESS * int(np.isnan(figures).any())


def _features(text: str | None) -> np.ndarray:
    """Hashed features: square roots of the shares of character-class patterns, and binned figures."""
    row = np.zeros(BINS)
    if not text:
        return row
    classes, figures = _measures(text)
    code = classes.astype(np.int64)
    if len(code) > 2:
        seen = np.bincount(code[:-2] * 81 + code[1:-1] * 9 + code[2:], minlength=729)
        row[:729] = np.sqrt(seen / seen.sum())
    known = np.flatnonzero(~np.isnan(figures))
    binned = np.minimum(np.sqrt(np.maximum(figures[known], 0)) * 8, 31).astype(np.int64)
    keys = known * 64 + binned
    row[729 + keys * 2_654_435_761 % (BINS - 729)] += 0.5
    return row


def votes(text: Column) -> Column:
    """The heuristics' votes on a text, as one number; 0 for null and empty texts."""

    @F.pandas_udf("int")
    def cast(texts: pd.Series) -> pd.Series:
        return pd.Series([_votes(_measures(t)[1]) if t else 0 for t in texts], dtype="int32")

    return cast(text)


def pattern_quality(counts: dict[int, int], rounds: int = 200) -> tuple[dict[int, float], np.ndarray]:
    """Probability of good for each vote pattern, and each labeller's vote rates by class.

    ``counts`` says how many texts have each pattern. Class 0 holds good texts; as
    bad texts have one fault or another, each labeller has a class of its own,
    1 and up, which starts from the texts that it calls bad. Rates have the shape
    (labeller, class, vote).
    """
    patterns = np.array(sorted(counts), dtype=np.int64)
    number = np.array([counts[int(p)] for p in patterns], dtype=float)
    each = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    cast = np.eye(3)[each]
    cast[np.ix_(patterns >= WORDLESS, _OF_WORDS)] = 0
    blamed = (each == BAD).astype(float) + 0.01
    clear = ~(each == BAD).any(axis=1)
    belongs = np.column_stack([np.where(clear, 9.0, 0.1), blamed])
    belongs /= belongs.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = belongs * number[:, None]
        rates = np.einsum("pc,plv->lcv", weight, cast) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        rare = np.minimum(rates[:, 0, BAD], FALSE_ALARMS)
        rates[:, 0] *= ((1 - rare) / (1 - rates[:, 0, BAD]))[:, None]
        rates[:, 0, BAD] = rare
        share = (weight.sum(axis=0) + 0.1) / (number.sum() + 0.1 * weight.shape[1])
        logs = np.log(share) + np.einsum("plv,lcv->pc", cast, np.log(rates))
        after = np.exp(logs - logs.max(axis=1, keepdims=True))
        after /= after.sum(axis=1, keepdims=True)
        moved = np.abs(after - belongs).max(initial=0)
        belongs = after
        if moved < 1e-6:
            break
    return dict(zip(patterns.tolist(), belongs[:, 0].tolist())), rates


def train(texts: list[str], good: list[float], rounds: int = 300) -> np.ndarray:
    """Weights of the linear scorer (last: intercept) for texts with their probability of good."""
    x = np.ones((len(texts), BINS + 1), np.float32)  # 50 MB at most
    for row, text in zip(x, texts):
        row[:-1] = _features(text)
    used = np.flatnonzero(x.any(axis=0))
    x, y = x[:, used], np.array(good)
    balance = np.where(y >= 0.5, 0.5 / max(1e-9, (y >= 0.5).mean()), 0.5 / max(1e-9, (y < 0.5).mean()))
    beta, speed = np.zeros(len(used)), np.zeros(len(used))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (balance * (p - y)) / len(y) + 1e-4 * beta
        speed = 0.9 * speed + gradient
        beta = beta - 1.0 * speed
    weights = np.zeros(BINS + 1)
    weights[used] = beta
    return weights


def fit(df: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Fit the scorer on ``df``: vote patterns of all texts, then a bounded sample of texts.

    Rows without a key count for the patterns, but are never in the sample. The votes are stored, as
    the labellers take longer than all the rest.
    """
    voted = stage(df.select(key, (F.length(text) > 0).alias("__written"), votes(F.col(text)).alias("__votes")))
    known = voted.filter("__written")
    counts = {r["__votes"]: r["n"] for r in known.groupBy("__votes").agg(F.count("*").alias("n"))
              .collect()}  # 2 * 3 ^ labellers at most
    quality, _ = pattern_quality(counts)
    bad = [p for p, good in quality.items() if good < 0.5]
    order = [F.xxhash64(key), F.col(key)]
    is_bad = F.col("__votes").isin(bad)
    share = TRAIN_TEXTS // 2
    # Keys alone are ranked; the chosen texts are fetched afterwards.
    chosen = (known.filter(is_bad).orderBy(*order).limit(share).select(key, "__votes")
              .unionByName(known.filter(~is_bad).orderBy(*order).limit(share).select(key, "__votes")))
    rows = df.select(key, text).join(F.broadcast(chosen), key).select(text, "__votes").toPandas()
    if rows.empty:
        return np.zeros(BINS + 1)
    return train(rows[text].tolist(), [quality[v] for v in rows["__votes"]])


def _judged(text: str | None, weights: np.ndarray) -> float:
    """The scorer's figure; the shorter a text, the more it has the benefit of the doubt."""
    if not text:
        return 0.0
    known = len(text) / (len(text) + SHORT_CHARS)
    found = _features(text) @ weights[:-1] + weights[-1]
    return float(1 / (1 + np.exp(-(known * found + (1 - known) * 2))))


def score(text: Column, weights: np.ndarray) -> Column:
    """The quality of a text, from 0 (bad) to 1 (good); 0 for null and empty texts."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_judged(t, weights) for t in batch], dtype="float64")

    return scores(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, and whether to keep it (a score of 0.5 or more)."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit(docs)
    return (docs.withColumn("score", score(F.col("text"), weights))
            .select("doc_id", "score", (F.col("score") >= 0.5).alias("kept")))
