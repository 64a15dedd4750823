"""Byte-level BPE encoding and decoding, vectorised over whole batches of texts.

The split into pieces (contractions; runs of letters, digits or other signs, each
with one space before it; white space) is a small automaton over character
classes. Each character's transition is a function from states to states, and
composing such functions is associative. So a batch's characters are cut into
equal strips, all strips are run at once from every state, the strips' functions
are chained, and a second pass marks where pieces begin. No regular expression is
involved, and neither very long texts nor very long pieces cost more per character.

Pieces are merged pair by pair in the order of their ranks; results are cached, as
most words recur. Each token keeps the byte offset at which it ends, which decoding
uses to put all bytes in place at once.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENS = "struct<ids:array<int>,ends:array<int>>"
#: Distinct pieces whose tokens a worker remembers.
CACHED_PIECES = 400_000
#: Pieces of more bytes are merged with a queue and not cached.
LONG_PIECE = 200
#: Rows that leave a worker together.
ROWS_OUT = 250
#: Characters worked on at once, and per strip.
BATCH_CHARS = 250_000
STRIP = 128

# What a character is to the automaton.
(LETTER, DIGIT, SIGN, QUOTE, SPACE, BLANK, ONE, TWO, END) = range(9)
# ONE: a letter that completes a contraction; TWO: the first of two that do; END: between texts.

# States, by what the last character was.
(FRESH, IN_LETTERS, IN_DIGITS, IN_SIGNS, AFTER_SPACE, IN_BLANKS, AFTER_QUOTE, IN_CONTRACTION) = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins, for each (character, state)."""
    after = {LETTER: IN_LETTERS, ONE: IN_LETTERS, TWO: IN_LETTERS, DIGIT: IN_DIGITS,
             SIGN: IN_SIGNS, QUOTE: IN_SIGNS, SPACE: AFTER_SPACE, BLANK: IN_BLANKS, END: FRESH}
    go = np.repeat(np.array([after[c] for c in range(9)], np.uint8)[:, None], 8, axis=1)
    begins = np.ones((9, 8), bool)
    for run, kinds in ((IN_LETTERS, (LETTER, ONE, TWO)), (IN_DIGITS, (DIGIT,)),
                       (IN_SIGNS, (SIGN, QUOTE)), (AFTER_QUOTE, (SIGN, QUOTE))):
        begins[list(kinds), run] = False
    # A space before a word, number or sign belongs to it; white space goes on.
    begins[:, AFTER_SPACE] = False
    begins[[SPACE, BLANK], IN_BLANKS] = False
    # A quote that begins a piece may open a contraction.
    go[QUOTE, [FRESH, IN_LETTERS, IN_DIGITS, IN_BLANKS]] = AFTER_QUOTE
    go[ONE, AFTER_QUOTE], begins[ONE, AFTER_QUOTE] = FRESH, False
    go[TWO, AFTER_QUOTE], begins[TWO, AFTER_QUOTE] = IN_CONTRACTION, False
    letters = [LETTER, ONE, TWO]
    go[letters, IN_CONTRACTION], begins[letters, IN_CONTRACTION] = FRESH, False
    return go, begins


_GO, _BEGINS = _automaton()
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
          0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)],
                     np.uint8)
    table[_WHITE] = BLANK
    table[0x20], table[ord("'")] = SPACE, QUOTE
    return table


def boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin in the texts joined by one character each, and the joined code points.

    The joining characters are marked as beginnings too.
    """
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    joints = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = _classes()[points]
    follows = np.append(points[1:], 0)
    kind[np.isin(points, [ord(c) for c in "stmd"])] = ONE
    for first, second in ("re", "ve", "ll"):
        kind[(points == ord(first)) & (follows == ord(second))] = TWO
    kind[joints] = END

    strips = -(-len(kind) // STRIP)
    padded = np.full(strips * STRIP, END, np.uint8)
    padded[:len(kind)] = kind
    columns = np.ascontiguousarray(padded.reshape(strips, STRIP).T)
    # First pass: each strip as a function of the state it starts in.
    ends = np.repeat(np.arange(8, dtype=np.uint8)[:, None], strips, axis=1)
    for column in columns:
        ends = _GO.take(column * 8 + ends)
    state = np.zeros(strips, np.uint8)
    for i in range(1, strips):
        state[i] = ends[state[i - 1], i - 1]
    # Second pass: the states themselves.
    starts = np.empty((STRIP, strips), bool)
    for i, column in enumerate(columns):
        at = column * 8 + state
        starts[i] = _BEGINS.take(at)
        state = _GO.take(at)
    starts = starts.T.reshape(-1)[:len(kind)]
    # White space before anything else gives up its last character.
    white = (kind == SPACE) | (kind == BLANK)
    starts |= white & ~np.append(white[1:], False) & (np.append(kind[1:], END) != END)
    starts[joints] = True
    return starts, points


class _Cache(dict):
    """Packed token ids by piece; pieces not met before are merged."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: bytes) -> bytes:
        packed = np.array(self.merge(piece), np.int32).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= LONG_PIECE:
            self[piece] = packed
        return packed


class Vocabulary:
    """Ranks by byte string, and pair merging with a cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = _Cache(self.merge)
        size = max(ranks.values(), default=-1) + 1
        ordered = [b""] * size
        for token, rank in ranks.items():
            ordered[rank] = token
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        none = len(ranks)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a queue of pairs, so that time grows little faster than the piece."""
        ranks = self.ranks
        n = len(piece)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        end = after[:]  # of the part that starts here; 0 once it is merged into another
        queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            j = after[i]
            if not end[i] or j >= n or end[j] != stop:
                continue
            end[i], end[j], after[i] = stop, 0, after[j]
            if after[i] < n:
                before[after[i]] = i
                longer = piece[i:end[after[i]]]
                if longer in ranks:
                    heapq.heappush(queue, (ranks[longer], i, end[after[i]]))
            if before[i] >= 0:
                longer = piece[before[i]:stop]
                if longer in ranks:
                    heapq.heappush(queue, (ranks[longer], before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:end[i]]])
            i = after[i]
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids, and the byte offset at which each token ends."""
        starts, points = boundaries(texts)
        widths = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int8) + (points >= 0x10000)
        at = (np.cumsum(widths) - widths)[starts]
        content = "\0".join([*texts, ""]).encode("utf-8", "surrogatepass")
        joints = np.searchsorted(np.flatnonzero(starts), np.cumsum([len(t) + 1 for t in texts]) - 1)
        cuts, first, packed = at.tolist(), 0, self.packed
        for joint in joints.tolist():
            marks = cuts[first:joint + 1]
            ids = np.frombuffer(b"".join([packed[content[a:b]] for a, b in zip(marks, marks[1:])]),
                                np.int32)
            yield ids, np.cumsum(self.lengths[ids]).astype(np.int32)
            first = joint + 1

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of tokens with their end offsets."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.begins[ids] - (ends - lengths), lengths)
        return self.bytes[source + np.arange(int(ends[-1]))].tobytes()


@lru_cache(maxsize=2)
def load(content: bytes) -> Vocabulary:
    """The vocabulary in a rank file's lines, each a token in base 64 and its rank.

    A worker keeps it, with its cache, for its next tasks.
    """
    pairs = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``BATCH_CHARS`` together; a longer text is alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    if batch:
        yield batch


def rank_file(folder: str | None = None) -> bytes:
    """The rank file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """The tokens of a text: their ids, and the byte offset at which each ends."""

    @F.pandas_udf(TOKENS)
    def tokens(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = load(ranks)
        for texts in series:
            found = [pair for batch in _batches(texts.fillna("").tolist())
                     for pair in vocabulary.encode(batch)]
            yield pd.DataFrame({"ids": [ids for ids, _ in found], "ends": [ends for _, ends in found]})

    return tokens(text)


def decode(tokens: Column, ranks: bytes) -> Column:
    """The bytes that encoded tokens stand for; null tokens give no bytes."""

    @F.pandas_udf("binary")
    def content(frames: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        vocabulary = load(ranks)
        for frame in frames:
            yield pd.Series([b"" if ids is None else vocabulary.decode(ids, ends)
                             for ids, ends in zip(frame["ids"], frame["ends"])], dtype=object)

    return content(tokens)


def round_trip(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ids, decoded): every text's token ids, and the bytes that they decode to.

    Tokens take more room than text, so they leave the worker in parts of ``ROWS_OUT`` rows.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load(ranks)
        for frame in frames:
            for start in range(0, len(frame), ROWS_OUT):
                part = frame.iloc[start:start + ROWS_OUT]
                found = [pair for batch in _batches(part[text].fillna("").tolist())
                         for pair in vocabulary.encode(batch)]
                yield pd.DataFrame({key: part[key].to_numpy(), "ids": [ids for ids, _ in found],
                                    "decoded": [vocabulary.decode(*pair) for pair in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(rows, f"{key} {kind}, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and bytes."""
    ranks = rank_file(tokenizer_dir)
    return (round_trip(read(spark, tables_dir, "documents"), ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
