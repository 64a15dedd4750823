"""Pack tokenised documents into as few training sequences as possible.

Documents become token ids, ended by one id 0. Only documents longer than a
sequence are cut. The pieces are dealt evenly into groups, and each group is packed
by best fit, longest piece first. Local search then works on the sequences that are
not full: it moves a piece, or exchanges one or two for another, whenever this raises
the sum of squared fills, so that full sequences get fuller until nearly empty ones
are empty. It ends when a group needs no more sequences than its tokens fill, or when
no exchange helps.

Only lengths and keys are grouped and packed, not texts or ids. Null and empty texts
are documents of one token.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import read
from spendlake.llm.word_tokens import token_ids, tokenizer_file
from spendlake.session import stage

CAPACITY = 2_048
END_ID = 0
#: Pieces packed together. Each group wastes less than one sequence against a joint packing.
GROUP_PIECES = 10_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,crc32:bigint>>"


class Packing:
    """Sequences of one group: which items each holds, and how full it is."""

    def __init__(self, lengths: list[int], capacity: int = CAPACITY):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        room: list[tuple[int, int]] = []  # (free, bin), ascending
        for item in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            size = self.lengths[item]
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, bin_ = room.pop(at)
            else:
                free, bin_ = self.capacity, len(self.bins)
                self.bins.append([])
                self.free.append(0)
            self.bins[bin_].append(item)
            self.free[bin_] = free - size
            if free > size:
                insort(room, (free - size, bin_))

    def _exchange(self, a: int, out: tuple[int, ...], b: int, back: tuple[int, ...]) -> None:
        """Give the items ``out`` of bin ``a`` to bin ``b`` for its items ``back``."""
        change = sum(self.lengths[i] for i in out) - sum(self.lengths[i] for i in back)
        self.bins[a] = [i for i in self.bins[a] if i not in out] + list(back)
        self.bins[b] = [i for i in self.bins[b] if i not in back] + list(out)
        self.free[a] += change
        self.free[b] -= change

    def _improve(self, a: int, b: int) -> bool:
        """Fill ``b``, at least as full as ``a``, from ``a`` as far as one exchange can."""
        size, free = self.lengths, self.free[b]
        best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())
        theirs = sorted((size[i], i) for i in self.bins[b])
        for x in self.bins[a]:
            if best[0] < size[x] <= free:
                best = (size[x], (x,), ())
            # One for one: the smallest of theirs that makes room for x.
            at = bisect_left(theirs, (size[x] - free, -1))
            if at < len(theirs) and best[0] < size[x] - theirs[at][0]:
                best = (size[x] - theirs[at][0], (x,), (theirs[at][1],))
            # Two of theirs for x.
            for k, (one, i) in enumerate(theirs):
                at = bisect_left(theirs, (size[x] - free - one, -1), k + 1)
                if at < len(theirs) and best[0] < size[x] - one - theirs[at][0]:
                    best = (size[x] - one - theirs[at][0], (x,), (i, theirs[at][1]))
        # Two of ours for one of theirs.
        ours = sorted((size[i], i) for i in self.bins[a])
        for k, (one, i) in enumerate(ours):
            for other, j in ours[k + 1:]:
                at = bisect_left(theirs, (one + other - free, -1))
                if at < len(theirs) and best[0] < one + other - theirs[at][0]:
                    best = (one + other - theirs[at][0], (i, j), (theirs[at][1],))
        if best[0]:
            self._exchange(a, best[1], b, best[2])
        return best[0] > 0

    def search(self) -> None:
        """Exchange items between bins that are not full until no more bins can be emptied."""
        needed = -(-sum(self.lengths) // self.capacity)
        used = sum(1 for items in self.bins if items)
        open_bins = sorted((b for b in range(len(self.bins)) if self.free[b]),
                           key=lambda b: (self.free[b], b))
        while used > needed and len(open_bins) > 1:
            least = open_bins.pop()
            for b in open_bins:
                # Every step adds to b's fill, so this ends.
                while self.bins[least] and self.free[b] and self._improve(least, b):
                    pass
                if not self.bins[least]:
                    used -= 1
                    break
            open_bins = sorted((b for b in open_bins if self.free[b]),
                               key=lambda b: (self.free[b], b))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each item its sequence and its offset there."""
        sequence = np.zeros(len(self.lengths), np.int64)
        offset = np.zeros(len(self.lengths), np.int64)
        for b, items in enumerate(self.bins):
            at = 0
            for item in items:
                sequence[item], offset[item] = b, at
                at += self.lengths[item]
        return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces, none longer than ``capacity``.

    The table is read twice: to count its rows, and to pack them.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    names = pieces.columns

    def packed(key: tuple, group: pa.Table) -> pa.Table:
        # Arrow keeps large keys exact beside null ones, where pandas turns them into floats.
        packing = Packing(group[length].to_pylist(), capacity)
        packing.search()
        sequence, offset = packing.places()
        return (group.select(names).append_column("sequence_id", pa.array(key[0].as_py() * (1 << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    deal = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    return pieces.groupBy(deal.alias("group")).applyInArrow(packed, schema)


def cut(text: Column, definition: str, capacity: int = CAPACITY) -> Column:
    """A text's pieces: number, first token, length and checksum of the ids."""

    @F.pandas_udf(PIECES)
    def pieces(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = token_ids(definition)
        end = np.array([END_ID], "<u4").tobytes()
        for texts in series:
            rows = []
            for text in texts.fillna(""):
                ids = encode(text) + end
                rows.append([
                    {"piece": i, "start": i * capacity, "length": len(part) // 4,
                     "crc32": zlib.crc32(part)}
                    for i, part in enumerate(ids[at:at + 4 * capacity]
                                             for at in range(0, len(ids), 4 * capacity))])
            yield pd.Series(rows)

    return pieces(text)


def pack_documents(docs: DataFrame, definition: str, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its place."""
    pieces = docs.select(key, F.explode(cut(F.col(text), definition)).alias("piece"))
    return pack(stage(pieces.select(
        key, "piece.piece", "piece.start", "piece.length", F.col("piece.crc32").alias("ids_crc32"))))


def document_sequences(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's tokens in training sequences of at most 2,048."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir))
