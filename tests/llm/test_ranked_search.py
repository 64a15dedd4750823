"""Ranked search against scores computed one by one, and odd rows."""

import math
import random
import re

import numpy as np

from spendlake.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def one_by_one(docs: list, items: list, k: int = 20) -> list[tuple]:
    """(item, rank, doc, score) by the definition of the score."""
    texts = [(doc, [t.translate(UPPER) for t in TERM.findall(text or "")]) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    out = []
    for item, text in items:
        scores = []
        for doc, terms in texts:
            score = 0
            for term in (t.translate(UPPER) for t in TERM.findall(text or "")):
                tf, df = terms.count(term), sum(1 for _, t in texts if term in t)
                if tf:
                    length = 75 + 25 * len(terms) * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * length))
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, i, None if no_id else doc, -score)
                for i, (score, no_id, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms():
    text = "Ünder_score A1-b2\x7fÇa É x퟿ 中文。z"
    assert [t.decode() for t in rs.terms_of(text)] == [t.translate(UPPER) for t in TERM.findall(text)]


def test_graph_sums_what_items_hold():
    rng = random.Random(5)
    rs_items = [[rng.randrange(40) for _ in range(rng.choice([0, 1, 5, 30, 200]))] for _ in range(60)]
    leaves = np.random.default_rng(1).integers(0, 1000, (40, 7))
    graph = rs.Graph(rs_items, 40)
    assert graph.parts
    assert (graph.scores(leaves) == [leaves[terms].sum(axis=0) for terms in rs_items]).all()


def test_equals_scores_one_by_one(spark, monkeypatch):
    rng = random.Random(11)
    words = ["the", "The", "of", "näh", "x1", "tax", "中文", "rare", "a-b", "fee"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40])))) for i in range(150)]
    docs += [(500 + i, "the same text, tax") for i in range(30)] + [(None, "the same text, tax"), (900, None), (901, " -- ")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [(50, None), (51, "?"), (52, "unseen")]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id bigint, text string, item string")
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    expected = one_by_one(docs, items)
    assert sorted(map(tuple, rs.search(table, asked).collect())) == expected
    monkeypatch.setattr(rs, "GROUP_CHARACTERS", 100)  # several groups of items
    monkeypatch.setattr(rs, "HELD_SCORES", 500)  # several blocks of documents
    assert sorted(map(tuple, rs.search(table, asked).collect())) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert rs.search(docs.filter("false"), items).count() == 0
    assert rs.search(docs, items.filter("false")).count() == 0
    assert rs.search(docs.union(docs), items).count() == 2
