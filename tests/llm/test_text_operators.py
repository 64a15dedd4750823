"""Quality, toxicity, personal data, fingerprints and web pages on small and odd rows.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import fingerprint, html_text, pii, quality, revisits, toxicity

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (3, " \n", "x"), (4, "word " * 30_000, "x")]


def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with a column that operators use inside."""
    return spark.createDataFrame(ODD, "doc_id bigint, text string, score string")


def test_spans_and_redaction(spark):
    text = ("é Mail ann@mail.example.com, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, call +1 (202) 555-0143, IBAN GB82 WEST 1234 5698 7654 32.")
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in pii.find(docs).collect()}
    found = [(s.kind, text[s.start:s.end]) for s in rows[1].pii_spans]
    assert found == [("email", "ann@mail.example.com"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[2].pii_spans == []
    near = {s.kind: s.score for s in rows[1].pii_spans}
    assert near["phone"] == pytest.approx(0.8)  # "call" stands before it
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert "[email], host [ip] not 10.0.0.256, card [card] not 4111" in clean[1]
    assert clean[2] is None


def test_long_runs_do_not_stall_patterns(spark):
    docs = spark.createDataFrame([(1, "a" * 200_000), (2, "1" * 200_000), (3, "1 " * 50_000)],
                                 "doc_id bigint, text string")
    assert all(r.pii_spans == [] for r in pii.find(docs).collect())


def test_operators_take_odd_rows(spark):
    docs = odd_docs(spark)
    weights = quality.fit(docs)
    lexicon = toxicity.learn([None, "a nasty word", "nice"], [0, 1, 0])
    out = (pii.find(docs).withColumn("good", quality.score(F.col("text"), weights))
           .withColumn("toxic", toxicity.score(F.col("text"), lexicon))
           .withColumn("sketch", fingerprint.sketch(F.col("text"))).collect())
    assert len(out) == len(ODD) and all(r.score == "x" for r in out)
    assert all(r.sketch == [] and r.good <= 1 for r in out if r.doc_id < 4)
    assert [len(r.sketch) for r in out if r.doc_id == 4] == [1]
    assert not quality.fit(docs.filter("false")).any()
    assert pii.redact(docs.filter("false")).count() == 0


def test_sketches_estimate_resemblance_and_merge(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in random.integers(0, 10_000, 3_000)]
    a, b = " ".join(words[:2_000]), " ".join(words[1_000:])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprint.sketch(F.col("a")).alias("a"), fingerprint.sketch(F.col("b")).alias("b"))
    out = row.select(fingerprint.resemblance(F.col("a"), F.col("b")).alias("near"),
                     fingerprint.containment(F.col("a"), F.col("b")).alias("inside"),
                     fingerprint.distinct_shingles(F.col("a")).alias("n"),
                     fingerprint.merged(F.col("a"), F.col("b")).alias("both")).first()
    assert abs(out.near - 1 / 3) < 0.15 and abs(out.inside - 0.5) < 0.2 and abs(out.n - 1_996) < 500
    parts = row.select(F.lit("k").alias("k"), F.explode(F.array("a", "b")).alias("s"))
    assert fingerprint.merge_groups(parts, ["k"], "s").first().s == out.both


def test_each_row_meets_its_successor(spark):
    ids = [5, 9_000, 9_001, 70_000, -3]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    found = {r.doc_id: r.next_text for r in fingerprint.with_next(docs, "doc_id", ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert found == {i: str(down[(k + 1) % len(down)]) for k, i in enumerate(down)}
    assert fingerprint.with_next(docs.filter("doc_id = 5"), "doc_id", ["text"]).first().next_text == "5"


def test_weak_labels_find_each_fault():
    place = {name: 3 ** i for i, name in enumerate(quality.LABELLERS)}
    fine = sum(quality.GOOD * p for p in place.values())
    loud = fine - place["capitals"]
    signs = fine - place["signs"]
    good, rates = quality.pattern_quality({fine: 900, loud: 50, signs: 50})
    assert good[fine] > 0.9 and good[loud] < 0.1 and good[signs] < 0.1
    assert rates.shape == (len(quality.LABELLERS), len(quality.LABELLERS) + 1, 3)


def test_folding_terms_and_exceptions():
    assert toxicity.fold("ІDI0T $tupid 100 mоrоn") == "idiot stupid 100 moron"  # Cyrillic letters inside
    bad, fine = ["you idiot, go"] * 20, ["the weather is fine"] * 40
    lexicon = toxicity.learn(bad + fine, [1] * 20 + [0] * 40)
    features = lexicon.matcher()
    assert features("An 1DIOT!")[0] > 0 and features("idiot proof lock") == (0.0, 0.0)
    assert features("ridiots") == (0.0, 0.0) and features(None) == (0.0, 0.0)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; short", "plain & short"),
    ("<nav><a href=x>Home</a></nav><article><h1>A  title</h1><p>One&nbsp;<b>line</b><br>more.</article>"
     "<div class='comments'><p>I was first and this is the best of all the comments here.</div>",
     "A title\nOne line more."),
    ("<script>var t='</p>'</script><form><p>Sign up</form><p>" + "the word is of a kind " * 6 +
     "<aside>By the way, this is in the sidebar of the page.</aside><!-- <p>gone",
     ("the word is of a kind " * 6).strip()),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day):
        return dt.datetime(2024, 1, day)
    rows = [
        (1, "http://www.Site.example/a?b=1&a=2", at(1), 200, {"ETag": '"x"', "Content-Length": "3"}, b"old"),
        (2, "https://site.example/a/?a=2&b=1&utm_source=q#t", at(3), 200, {"ETag": '"y"'}, b"new"),
        (3, "http://site.example/a?a=2&b=1", at(2), 304, {"etag": 'W/"x"', "content-length": "0", "Age": "5"}, None),
        (4, "http://site.example/a?a=2&b=1", at(4), 304, {"etag": '"x"'}, None),
        (5, "http://site.example/b", at(4), 304, None, None),
        (6, None, at(4), 304, {}, None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, "
                                          "headers map<string,string>, body binary")
    out = {r.record_id: r for r in revisits.resolve(records).collect()}
    assert {i: r.outcome for i, r in out.items()} == {3: "resolved", 4: "changed", 5: "missing", 6: "missing"}
    assert bytes(out[3].body) == b"old" and out[3].refers_to == 1
    assert out[3].headers == {"etag": 'W/"x"', "content-length": "3", "age": "5"}
    assert out[4].body is None and out[4].headers is None
    assert revisits.resolve(records.filter("false")).count() == 0


def test_repeated_and_nameless_records_keep_their_number(spark):
    day = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    rows = [
        (1, "http://a.example/", day, 200, {"ETag": "x", "Last-Modified": "m"}, b"one"),
        (1, "http://a.example/", day, 200, {"ETag": "x", "Last-Modified": "m"}, b"one"),
        (2, "http://a.example/", day + hour, 304, {"ETag": "x"}, None),
        (2, "http://a.example/", day + hour, 304, {"ETag": "x"}, None),
        (None, "http://a.example/", day + hour, 304, {"Last-Modified": "m", "Age": "1"}, None),
        (None, "http://b.example/", day, 200, {"Last-Modified": "m"}, b"two"),
        (None, "http://c.example/", day, 200, {}, b"three"),
        (5, "http://b.example/", day + hour, 304, {"ETag": "y", "Last-Modified": "m"}, None),
        (6, "http://b.example/", day + hour, 304, {"ETag": "y", "Last-Modified": "n"}, None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, "
                                          "headers map<string,string>, body binary")
    out = sorted((r.record_id or 0, r.outcome, bytes(r.body or b"")) for r in revisits.resolve(records).collect())
    assert out == [(0, "resolved", b"one"), (2, "resolved", b"one"), (2, "resolved", b"one"),
                   (5, "resolved", b"two"), (6, "changed", b"")]
