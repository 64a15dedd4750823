"""Near duplicates, tokens and packing against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from spendlake.llm import byte_bpe, components, near_text, near_vectors, packing, word_tokens
from spendlake.session import stage


def brute_groups(sets: dict, linked) -> dict:
    """The smallest key that links reach from each key, by comparing all pairs."""
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and linked(sets[a], sets[b]):
                    group[a], changed = group[b], True
    return group


def test_near_text_equals_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(4_000)}" for _ in range(n)] for n in (60, 100, 240)]
    texts = {1: None, 2: "", 3: " \t", 4: "One two", 5: "one TWO", 6: "one"}
    for i in range(7, 90):
        words = list(base[i % 3])
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, n bigint")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = brute_groups(sets, lambda a, b: bool(a | b) and 100 * len(a & b) >= 80 * len(a | b))
    out = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {
        i: (len(sets[i]), expected[i]) for i in texts}
    assert near_text.near_duplicates(docs.filter("false")).count() == 0


def test_documents_without_or_with_repeated_keys_stay_once(spark, scratch):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (7, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = near_text.document_components(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.n_shingles) for r in found) == [
        (0, 0), (0, 36), (0, 36), (0, 36), (1, 36), (1, 36), (2, 36), (7, 36)]
    assert sum(r.component_id == 1 for r in found) == 4 and len({r.component_id for r in found}) == 4
    kept = corpus_pipeline.one_per_group(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, two), (1, one), (7, three)]


def test_texts_of_kept_documents_are_not_shuffled(spark, scratch):
    texts = [" ".join(f"t{i // 2 if i < 20 else i}w{j}" for j in range(30)) for i in range(300)]
    docs = stage(spark.createDataFrame(list(enumerate(texts))[::-1], "doc_id bigint, text string").coalesce(1))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r.doc_id for r in corpus_pipeline.one_per_group(spark, docs, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert kept == [i for i in reversed(range(300)) if i >= 20 or i % 2 == 0]  # still in stored order


def test_packing_keeps_large_keys_beside_null_ones(spark):
    large = 2 ** 62 + 1
    pieces = stage(spark.createDataFrame([(large, 5), (None, 7)], "doc_id bigint, length int").coalesce(1))
    assert {(r.doc_id, r.length) for r in packing.pack(pieces).collect()} == {(large, 5), (None, 7)}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 32))
    rows = [(i, (centres[i % 6] + 0.12 * rng.standard_normal(32)).tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, rows[0][1], None),
             (304, rows[0][1], 0), (305, [1.0], 0), (306, [None] * 32, 0), (307, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")

    def usable(v):
        return bool(v) and None not in v and np.isfinite(v).all() and any(v)

    def linked(a, b):
        (v, x), (w, y) = a, b
        if x is None or x != y or not usable(v) or not usable(w) or len(v) != len(w):
            return False
        v, w = np.float32(v).astype(float), np.float32(w).astype(float)
        return v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98

    sets = {i: (v, label) for i, v, label in rows}
    expected = brute_groups(sets, linked)
    out = {r.vec_id: r for r in near_vectors.near_duplicates(vectors).collect()}
    assert {i: r.n_links for i, r in out.items()} == {
        a: sum(linked(sets[a], sets[b]) for b in sets if a != b) for a in sets}
    assert {i: r.component_id for i, r in out.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in out.items())


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 50), (61, 60), (60, 61)]
    out = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in out} == {**{i: 0 for i in range(41)}, 60: 60, 61: 60}


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.rank_file()


def test_tokens_equal_those_of_the_public_library(ranks):
    import tiktoken

    vocabulary = byte_bpe.load(ranks)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["'", "s", "re", "'ll", "'s", " ", "  ", "\n", "\r\n", "\t", "a", "Z", "9", "é", "!", "漢", "😀", "''"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3_000)]
    texts += ["", "x" * 3_000, "ab" * 2_000 + "'s", " " * 3_000, "\n \n"]
    for text, (ids, ends) in zip(texts, vocabulary.encode(texts)):
        assert ids.tolist() == public.encode_ordinary(text)
        assert vocabulary.decode(ids, ends) == text.encode()


def test_search_empties_a_sequence_that_best_fit_opens():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    packing_ = packing.Packing(lengths, 10)
    packing_.search()
    sequence, offset = packing_.places()
    fill = np.bincount(sequence, lengths)
    assert fill.max() <= 10 and (fill > 0).sum() == 3
    for b in set(sequence):
        spans = sorted((offset[i], offset[i] + lengths[i]) for i in range(7) if sequence[i] == b)
        assert spans[0][0] == 0 and all(x[1] == y[0] for x, y in zip(spans, spans[1:]))


def test_packing_places_every_piece(spark, ranks):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 5_000), (4, "two words")],
                                 "doc_id bigint, text string")
    rows = packing.pack_documents(docs, packing.tokenizer_file()).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [
        (1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 2048), (3, 1, 2048, 2048), (3, 2, 4096, 905), (4, 0, 0, 3)]
    assert len({r.sequence_id for r in rows}) == 3
    assert packing.pack(stage(docs.filter("false").selectExpr("doc_id", "1L as length"))).count() == 0


def test_pieces_have_the_tokenizer_s_ids():
    # Made-up odd text: other scripts, composed and decomposed letters, marks, special strings.
    parts = ["Don't", "WORD,", "é", "é.", "İs", "ΟΔΟΣ!", "क़", "한", "x1y2;", "<|endoftext|>", "?!", ",", "",
             "\x85", "\u3000", "\n\n", "ﬁn", "😀.", "</w>", "a" * 300]
    rng = random.Random(5)
    words = word_tokens.Words(word_tokens.tokenizer_file())
    for _ in range(2_000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(9)))
        packed = b"".join(words[word] for word in text.replace("\n", " ").split(" "))
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == expected, text


def test_copies_on_either_side_of_the_limit(spark):
    """Variants of one text: many are near each other, and many are near none or few."""
    rng = random.Random(29)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(260):
        changed = list(words)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4, 5, 6])):
            changed[at] = rng.choice([f"x{rng.randrange(3)}", f"y{i}"])
        rows.append((i, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for _, t in rows]
    first = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    assert 5 < len(set(first)) < 200
    got = near_text.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == first


def test_shingles_within_one_component_are_not_looked_up_again(spark):
    placed = spark.createDataFrame(
        [(1, 10, 10, 2), (1, 11, 10, 2), (2, 10, 10, 2), (2, 12, 12, 1)], "shingle bigint, doc bigint, own bigint, size bigint")
    found = near_text._aimed(placed, 0, "own").select("shingle", "doc", "target").collect()
    assert {tuple(r) for r in found} == {(2, 10, None), (2, 12, 10)}
