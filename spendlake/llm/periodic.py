"""Periodic runs of words: stretches that repeat one passage at least three times in a row.

A run is a stretch of words with smallest period ``q`` that no neighbouring word extends, at least
24 words and three periods long. They are found at dyadic scales. A run with a period from ``B`` up to
``2 B`` holds a whole block of ``B`` words, at a multiple of ``B``, that occurs again one period later.
So, per scale:

1. blocks are kept whose every word occurs again within the longest period of the scale;
2. a convolution gives the sum of squared differences between each block and every place of the window
   that follows it; where the sum is zero, the block occurs, and the distance may be a period;
3. each distance seeds a stretch that is extended both ways as far as words one distance apart agree.

Extension compares hashes and halves the distance each time; what it finds is then compared word by
word. All texts of a batch are searched as one row of words, with a mark of its own after each. Time and
memory grow with the number of words, whatever repeats.

Words are separated by the ASCII white space. Null, empty and short texts have no runs.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.ntt import PRIME, convolve, powers

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The smallest scale finds all periods below 16.
FIRST_BLOCK = 8
#: Places that are convolved at once.
SLAB = 1 << 20
#: Words that are searched together; a longer text is searched alone.
BATCH_WORDS = 1 << 20
HASH_BASE = 1_000_003
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _again(words: np.ndarray) -> np.ndarray:
    """How far each word is from its next occurrence; words that don't occur again get a long way."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    out = np.full(len(words), len(words) + 1)
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def _distances(words: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int, least: int,
               places: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) wherever a block occurs again, from ``least`` on in a window of ``places``."""
    found = []
    step = max(1, SLAB // places)
    for at in range(0, len(blocks), step):
        starts = blocks[at:at + step]
        turned = np.zeros((len(starts), places), np.uint64)
        turned[:, -np.arange(size) % places] = words[starts[:, None] + np.arange(size)]
        window = words[starts[:, None] + least + np.arange(places)]
        products = convolve(turned, window)[:, :places - size + 1]
        lags = starts[:, None] + least + np.arange(places - size + 1)
        sums = (squares[starts + size] - squares[starts])[:, None] + squares[lags + size] - squares[lags]
        row, lag = np.nonzero((sums + np.uint64(2) * (PRIME - products)) % PRIME == 0)
        found.append((starts[row], lag + least))
    return tuple(map(np.concatenate, zip(*found)))


def _agree(hashes: np.ndarray, scale: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the ``n`` words from ``a`` and from ``b``, further on, have the same hash."""
    first = (hashes[a + n] + PRIME - hashes[a]) % PRIME
    return first * scale[b - a] % PRIME == (hashes[b + n] + PRIME - hashes[b]) % PRIME


def _extend(hashes: np.ndarray, scale: np.ndarray, starts: np.ndarray, distance: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """How far the words before and from each start on agree with those one distance further."""
    most = len(hashes) - 1
    back, ahead = np.zeros_like(starts), np.zeros_like(starts)
    step = 1 << most.bit_length()
    while step := step // 2:
        there = np.flatnonzero(starts + ahead + step + distance <= most)
        a = (starts + ahead)[there]
        ahead[there] += step * _agree(hashes, scale, a, a + distance[there], step)
        there = np.flatnonzero(starts - back >= step)
        a = (starts - back - step)[there]
        back[there] += step * _agree(hashes, scale, a, a + distance[there], step)
    return back, ahead


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a row of numbers, by start and then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    again = _again(words)
    seeds, size = [], FIRST_BLOCK
    padded = squares = None
    while size == FIRST_BLOCK or LEAST_PERIODS * size <= n:
        whole = n // size
        blocks = np.flatnonzero(again[:whole * size].reshape(whole, size).max(axis=1) < 2 * size) * size
        if len(blocks):
            if padded is None:
                padded = np.append(words, np.full(n + 64, words.max() + 1)).astype(np.uint64) % PRIME
                squares = np.append(np.uint64(0), np.cumsum(padded * padded % PRIME, dtype=np.uint64))
            first = size == FIRST_BLOCK
            start, distance = _distances(padded, squares, blocks, size, 1 if first else size,
                                         4 * size if first else 2 * size)
            # Neighbouring blocks with the same distance belong to one stretch.
            order = np.lexsort((start, distance))
            start, distance = start[order], distance[order]
            head = np.ones(len(start), bool)
            head[1:] = (np.diff(start) != size) | (np.diff(distance) != 0)
            seeds.append((start[head], distance[head]))
        size *= 2
    if not seeds:
        return []
    start, distance = map(np.concatenate, zip(*seeds))
    inside = start + distance < n
    start, distance = start[inside], distance[inside]

    scale = powers(HASH_BASE, n + 1)
    hashes = np.append(np.uint64(0), np.cumsum((words.astype(np.uint64) + np.uint64(1)) % PRIME * scale[:n] % PRIME,
                                               dtype=np.uint64)) % PRIME
    back, ahead = _extend(hashes, scale, start, distance)
    stretches: dict[tuple[int, int], int] = {}
    length = back + ahead + distance
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
    periods: dict[tuple[int, int], set[int]] = {}
    for s, k, q in zip((start - back)[long].tolist(), length[long].tolist(), distance[long].tolist()):
        periods.setdefault((s, k), set()).add(q)
    for (s, k), found in periods.items():
        for q in sorted(found):
            # Equal hashes may hide a difference, which then ends the stretch.
            cuts = np.flatnonzero(words[s:s + k - q] != words[s + q:s + k])
            for a, b in zip([s, *(s + cuts + 1).tolist()], [*(s + cuts + q).tolist(), s + k]):
                if b - a >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    stretches[a, b] = min(q, stretches.get((a, b), q))
            if not len(cuts):
                break  # the others are multiples
    return sorted((a, b - a, q) for (a, b), q in stretches.items())


def _batches(texts: Iterator[str]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups that are searched together."""
    group, held = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if group and held + len(words) > BATCH_WORDS:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def text_runs(texts: Iterator[str]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """For each text its words and its runs."""
    for group in _batches(texts):
        numbers: dict[bytes, int] = {}
        row = []
        for words in group:
            row += [numbers.setdefault(word, len(numbers)) for word in words]
            row.append(-1)
        row = np.array(row)
        marks = np.flatnonzero(row < 0)
        row[marks] = len(numbers) + np.arange(len(marks))
        found: list[list] = [[] for _ in group]
        first = np.append(0, marks + 1).tolist()
        for start, length, period in find_runs(row):
            text = int(np.searchsorted(marks, start))
            found[text].append((start - first[text], length, period))
        yield from zip(group, found)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with each run cut down to its first period, words joined by a space."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_words, runs, collapsed) of every row.

    ``runs`` are in order of start and period; ``collapsed`` is the text without what they repeat.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(words), runs, without_repeats(words, runs)) for words, runs in text_runs(batch["text"])]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"]).assign(
                key=pd.array(batch["key"], "string"))

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    found = rows.mapInPandas(search, f"key string, n_words bigint, runs {RUNS}, collapsed string")
    return found.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words", "runs", "collapsed")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, the run with most periods, and digests of runs and text.

    Of runs with equally many periods, the one that starts first counts, then the shorter period.
    """
    more = "x.length * best.period > best.length * x.period"
    best = F.expr(f"aggregate(runs, runs[0], (best, x) -> if({more}, x, best))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (periodic_runs(docs, key, text).withColumn("best", F.when(F.size("runs") > 0, best))
            .select(key, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
