"""Token ids of documents in compact binary files, and their way back.

Documents become token ids, each document ended by one id, and are stored one after another in
ascending order of their key. A folder holds many files, and each can be read alone. Blocks of 1,024
ids are packed by patched frame of reference: the block's smallest id is subtracted, the rest is
packed at the width that one of a few percentiles needs, whichever gives the smallest block, and the
high bits of larger ids follow in a list of exceptions. A file is laid out as:

1. 128 bytes of text: a name, the file's place in the folder (part, number), and its numbers of
   documents, ids and blocks;
2. per document its key and whether it has one, and where its ids end, as 64-bit integers;
3. per block where it starts, so that any stretch of ids is read without the blocks before it;
4. the blocks, each with its smallest id, number of exceptions and width; and a line break.

Numbers are little-endian. Null and empty texts are documents of the end id alone. Documents without
a key come first, and rows that share a key each keep their own ids. Spark writes and reads the files,
so a folder may lie wherever Spark can write, and a lost executor's files are written anew.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.common import read
from spendlake.llm.word_tokens import token_ids, tokenizer_file
from spendlake.session import new_run_dir

END_ID = 1
NAME = "token-ids-1"
HEADER_BYTES = 128
BLOCK_IDS = 1_024
#: A block's ids are packed in so many lanes side by side.
LANES = 32
#: Shares of a block's ids of which the largest may set its width, in 1,024ths.
PERCENTILES = (768, 922, 973, 1_014, 1_024)
#: A file is closed once it holds so many ids; with common vocabularies it has some 30 MB then.
FILE_IDS = 1 << 24
#: Ids handed to Spark at once when files are read.
BATCH_IDS = 1 << 20
#: Blocks packed at once.
SLAB = 128
_BLOCK = np.dtype([("low", "<u4"), ("exceptions", "<u2"), ("width", "<u2")])


def _bits(values: np.ndarray) -> np.ndarray:
    """The width of each number in bits."""
    return np.frexp(values.astype(np.float64))[1]


def _places(width: int) -> Iterator[tuple[int, int, np.uint32]]:
    """Where the 32 numbers of a lane go: word, number, and how far it is shifted there."""
    for i in range(LANES):
        yield i * width // 32, i, np.uint32(i * width % 32)


def _pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of ids; ``ids`` has a row for each."""
    low = ids.min(axis=1)
    above = ids - low[:, None]
    ordered = np.sort(above, axis=1)
    widths = np.stack([_bits(ordered[:, p - 1]) for p in PERCENTILES])
    limits = (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)
    exceptions = np.stack([np.count_nonzero(above > most.astype("u4")[:, None], axis=1) for most in limits])
    best = np.argmin(widths * (BLOCK_IDS // 8) + exceptions * 6, axis=0)
    rows = np.arange(len(ids))
    width, exceptions, most = widths[best, rows], exceptions[best, rows], limits[best, rows].astype("u4")

    packed: list[bytes] = [b""] * len(ids)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        lanes = (above[same] & most[same[0]]).reshape(-1, LANES, LANES)
        words = np.zeros((len(same), w + 1, LANES), "<u4")
        for word, i, shift in _places(w):
            words[:, word] |= lanes[:, i] << shift
            if shift + w > 32:
                words[:, word + 1] |= lanes[:, i] >> (np.uint32(32) - shift)
        for i, body in zip(same, words[:, :w]):
            packed[i] = body.tobytes()
    heads = np.zeros(len(ids), _BLOCK)
    heads["low"], heads["exceptions"], heads["width"] = low, exceptions, width
    for i in np.flatnonzero(exceptions):
        at = np.flatnonzero(above[i] > most[i])
        packed[i] += at.astype("<u2").tobytes() + (above[i][at] >> np.uint32(width[i])).astype("<u4").tobytes()
    return [head.tobytes() + body for head, body in zip(heads, packed)]


def _unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts``, a row for each."""
    heads = data[starts[:, None] + np.arange(_BLOCK.itemsize)].view(_BLOCK)[:, 0]
    ids = np.zeros((len(starts), LANES, LANES), "<u4")
    for w in np.unique(heads["width"][heads["width"] > 0]).tolist():
        same = np.flatnonzero(heads["width"] == w)
        words = np.stack([data[at:at + w * BLOCK_IDS // 8] for at in (starts[same] + _BLOCK.itemsize).tolist()])
        words = words.view("<u4").reshape(-1, w, LANES)
        lanes = np.empty((len(same), LANES, LANES), "<u4")
        for word, i, shift in _places(w):
            lanes[:, i] = words[:, word] >> shift
            if shift + w > 32:
                lanes[:, i] |= words[:, word + 1] << (np.uint32(32) - shift)
        ids[same] = lanes & np.uint32((1 << w) - 1)
    ids = ids.reshape(-1, BLOCK_IDS)
    for i in np.flatnonzero(heads["exceptions"]):
        width, n = int(heads["width"][i]), int(heads["exceptions"][i])
        at = starts[i] + _BLOCK.itemsize + width * BLOCK_IDS // 8
        high = data[at + 2 * n:at + 6 * n].view("<u4")
        ids[i, data[at:at + 2 * n].view("<u2")] |= high << np.uint32(width)
    return ids + heads["low"][:, None]


def encode_file(keys: list[int | None], ends: list[int], ids: np.ndarray, part: int = 0,
                number: int = 0) -> bytes:
    """A file's bytes, without the line break; ``ends`` says where each document's ids end."""
    blocks: list[bytes] = []
    for at in range(0, len(ids), SLAB * BLOCK_IDS):
        slab = ids[at:at + SLAB * BLOCK_IDS]
        missing = -len(slab) % BLOCK_IDS
        blocks += _pack(np.append(slab, np.full(missing, slab[-1], slab.dtype)).reshape(-1, BLOCK_IDS))
    header = f"{NAME} {part} {number} {len(keys)} {len(ids)} {len(blocks)}".encode().ljust(HEADER_BYTES)
    starts = np.cumsum([0, *map(len, blocks)], dtype="<i8")
    return b"".join([header, np.array([k or 0 for k in keys], "<i8").tobytes(),
                     np.array([k is not None for k in keys], "<i8").tobytes(),
                     np.array(ends, "<i8").tobytes(), starts.tobytes(), *blocks])


class TokenFile:
    """One file's content."""

    def __init__(self, data: bytes):
        name, *numbers = data[:HEADER_BYTES].split()
        if name.decode(errors="replace") != NAME:
            raise ValueError("not a file of token ids")
        self.part, self.number, documents, self.n_ids, blocks = map(int, numbers)
        table = np.frombuffer(data, "<i8", 3 * documents + blocks + 1, HEADER_BYTES)
        keys, known, self.ends, self._starts = np.split(table, [documents, 2 * documents, 3 * documents])
        self.keys = [int(k) if there else None for k, there in zip(keys, known)]
        self._blocks = np.frombuffer(data, np.uint8, offset=HEADER_BYTES + table.nbytes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from the blocks that hold them."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        ids = _unpack(self._blocks, self._starts[first:last]).ravel()
        return ids[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[list[int], np.ndarray]]:
        """Stretches of the file: the places of some documents, and all their ids."""
        at = 0
        while at < len(self.keys):
            start = int(self.ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(self.ends, start + BATCH_IDS, "right")))
            yield list(range(at, to)), self.ids(start, int(self.ends[to - 1]))
            at = to


def _files(definition: str, end_id: int):
    """Sorted documents to files."""
    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = token_ids(definition), np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        keys, ends, ids = [], [], bytearray()

        def file() -> pd.DataFrame:
            return pd.DataFrame({"data": [encode_file(keys, ends, np.frombuffer(bytes(ids), "<u4"), part, number)]})

        for batch in batches:
            for known, key, text in zip(batch["known"], batch["key"], batch["text"]):
                ids += encode(text or "") + end
                keys.append(key if known else None)
                ends.append(len(ids) // 4)
                if ends[-1] >= FILE_IDS:
                    yield file()
                    keys, ends, ids, number = [], [], bytearray(), number + 1
        if keys:
            yield file()
    return files


def write_token_files(docs: DataFrame, path: str, definition: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Store the ids of ``docs`` in a new folder, in ascending order of ``key``, an integer.

    Documents are dealt out by ranges of the key and of their place in the input, so rows without a
    key, or with the same, are spread as well.
    """
    known = F.col(key).isNotNull()
    rows = docs.select(known.alias("known"), F.coalesce(key, F.lit(0)).cast("bigint").alias("key"),
                       F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["known", "key", "row"]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInPandas(_files(definition, end_id), "data binary")
     .select(F.col("data").cast("string"))  # the bytes stay as they are
     .write.option("maxRecordsPerFile", 1).text(path))


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files to documents with their ids."""
    for batch in batches:
        for content in batch["content"]:
            file = TokenFile(content)
            for places, ids in file.documents():
                start = int(file.ends[places[0] - 1]) if places[0] else 0
                cuts = [start, *file.ends[places].tolist()]
                yield pd.DataFrame({
                    "part": file.part, "number": file.number,
                    "key": pd.array([file.keys[i] for i in places], "Int64"), "place": cuts[:-1],
                    "ids": [ids[a - start:b - start].tobytes() for a, b in zip(cuts, cuts[1:])]})


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a folder: its key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian 32-bit numbers)."""
    files = spark.read.format("binaryFile").load(path).select("content")
    header = F.split(F.substring("content", 1, HEADER_BYTES).cast("string"), " +")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select(header[1].cast("int").alias("part"), header[2].cast("int").alias("number"),
                           header[4].cast("bigint").alias("n"))
              .select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    documents = files.mapInPandas(_documents, "part int, number int, key bigint, place bigint, ids binary")
    return (documents.join(F.broadcast(starts), ["part", "number"])  # a row for each file
            .select(F.col("key").alias(key), (F.col("before") + F.col("place")).alias("start"),
                    F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids"))


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Store all documents' token ids in ``output``, a new folder, and say what its files hold."""
    path = output or new_run_dir(spark, "token-ids")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_file(tokenizer_dir))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
