"""Periodic runs against a search by definition, and odd rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from spendlake.llm import ntt, periodic


def by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_convolution_is_exact():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, int(ntt.PRIME), (3, 16), dtype=np.uint64) for _ in range(2))
    expected = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % int(ntt.PRIME) for k in range(16)]
                for x, y in zip(a, b)]
    assert ntt.convolve(a, b).tolist() == expected


def test_runs_equal_the_definition():
    rng = random.Random(7)
    for case in range(300):
        row = []
        while len(row) < rng.choice([10, 60, 300]):
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 40))]
            row += part * rng.choice([1, 1, 2, 3, 5, 12])
            row = row[:len(row) - rng.randint(0, 3)]
        assert periodic.find_runs(np.array(row, np.int64)) == by_definition(row), (case, row)


def test_texts_are_searched_apart_and_whatever_their_length():
    texts = ["a b c " * 9, None, "a b c " * 8, "", "x", "w " * 5_000]
    found = list(periodic.text_runs(iter(texts)))
    assert [runs for _, runs in found] == [[(0, 27, 3)], [], [(0, 24, 3)], [], [], [(0, 5_000, 1)]]
    assert periodic.without_repeats(*found[0]) == "a b c"


def test_report(spark):
    rows = [(1, "start " + "no end  \n" * 13, 5), (None, None, 5), (2, "", 5), (2, "", 5),
            (3, "y " * 24 + "p q " * 12, 5), (4, "one two", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    got = {(r.doc_id, r.n_runs): r for r in periodic.run_report(docs).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    one = got[1, 1]
    assert (one.start, one.length, one.period, one.exponent_milli) == (1, 26, 2, 13_000)
    assert one.runs_sha256 == hashlib.sha256(b"1,26,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256("start no end ".encode()).hexdigest()
    two = got[3, 2]
    assert (two.start, two.length, two.period) == (0, 24, 1)
    assert two.runs_sha256 == hashlib.sha256(b"0,24,1\n24,24,2\n").hexdigest()
    for key in (None, 2):
        assert tuple(got[key, 0])[2:] == (None, None, None, None, nothing, nothing)
    assert got[4, 0].collapsed_sha256 == hashlib.sha256(b"one two").hexdigest()
    assert periodic.run_report(docs).count() == 6
    assert periodic.run_report(docs.filter(F.lit(False))).count() == 0
