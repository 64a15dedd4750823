"""Packed token ids: round trips, reading a stretch, and odd rows."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlake.llm import token_files as tf
from spendlake.llm import word_tokens


@pytest.mark.parametrize("most", [1, 2, 60_000, 2**32])
@pytest.mark.parametrize("n", [1, 1_023, 1_024, 200_000])
def test_blocks_round_trip(most, n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, most, n, dtype=np.uint64)
    ids[::97] = rng.integers(0, 2**32, len(ids[::97]), dtype=np.uint64)  # exceptions
    file = tf.TokenFile(tf.encode_file([5, None], [n // 2, n], ids.astype("<u4"), 3, 4) + b"\n")
    assert (file.part, file.number, file.keys, file.n_ids) == (3, 4, [5, None], n)
    assert (file.ids(0, n) == ids).all()
    low, high = sorted(rng.integers(0, n, 2).tolist())
    assert (file.ids(low, high + 1) == ids[low:high + 1]).all()


def test_outliers_do_not_widen_a_block():
    ids = np.full(1_024, 7, "<u4")
    ids[3] = 2**32 - 1
    assert len(tf.encode_file([1], [1_024], ids)) < 300


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        tf.TokenFile(b"something else".ljust(200))


def test_documents_are_stored_in_order(spark, scratch, monkeypatch):
    rows = [(7, "The End."), (None, "no key"), (2, None), (-3, ""), (7, "The End."), (2**53 + 1, "ñ 中文 <|endoftext|>\n x"),
            (9, "word " * 3_000), (None, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, part int").repartition(3)
    definition = word_tokens.tokenizer_file()
    tf.write_token_files(docs, f"{scratch}/ids", definition)
    got = tf.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, -3, 2, 7, 7, 9, 2**53 + 1]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    expected = sorted(((k or 0), plain.encode(t or "", add_special_tokens=False).ids + [1]) for k, t in rows)
    assert sorted(((r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected


def test_report_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(1, "a b"), (4, "c")], "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = tf.stored_documents(spark, scratch, output=f"{scratch}/ids").orderBy("doc_id").collect()
    ids = np.frombuffer(word_tokens.token_ids(word_tokens.tokenizer_file())("c"), "<u4")
    assert got[1] == (4, 3, 2, zlib.crc32(np.append(ids, 1).astype("<u4").tobytes()))
    tf.write_token_files(docs.filter("false"), f"{scratch}/none", word_tokens.tokenizer_file())
    assert tf.read_token_files(spark, f"{scratch}/none").count() == 0
