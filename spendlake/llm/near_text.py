"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets share at least 80 % of their union. A set of
``n`` shingles must share ``o = ceil(0.8 n)`` of them with any partner. In one order of all
shingles, rare ones first, partners therefore share one of their first ``n - o + 1``
shingles, and ``m`` of their first ``n - o + m``. Each document picks the ``m`` for which the
estimated cost is least: a longer prefix has more entries to look up, but partners must then share
more of them before they are compared. A pair must share the smaller ``m`` of the two.

Groups of near copies can be very large, and only their components are wanted. So:

1. equal sets become one class, represented by its smallest document;
2. each class is compared with one document of the largest component that it shares most
   prefix shingles with, and, after a few such turns, with all of that component and all others that
   ask it; this settles most of a group with one question per document and turn;
3. classes still apart from a component with which they share enough prefix shingles are compared
   with all of its members, in blocks, and the smaller component asks the larger, unless the two met
   in the last turn. This leaves no link between different sets out.

Once all documents with a shingle are in one component, it can't lead to another one, so every turn goes on
with fewer shingles.

The order only decides speed. It puts shingles last that are frequent in some part of
the documents; at most ``MOST_FREQUENT`` of them are sent to the tasks. Null, blank
and empty texts have no shingles and link with nothing. Documents without a key get one of
their own and take part like all others.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.ids import dense_ids
from spendlake.llm.common import read
from spendlake.llm.components import components
from spendlake.llm.shingles import scramble, shingle_set
from spendlake.session import stage

#: Documents link at this percentage of their union.
PERCENT = 80
#: Frequent shingles sent to all tasks, at most, and their least estimated number of documents.
MOST_FREQUENT = 1_000_000
LEAST_FREQUENT = 8
#: Shingles counted together within a part of the documents.
COUNTED = 2_000_000
#: Turns of one question per document; in the last one, components are searched whole.
TURNS = 3
#: The most prefix shingles that a pair may have to share.
MOST_MATCHES = 12
#: Cost of comparing two sets, in looked-up prefix entries.
COMPARISON = 40.0
#: Size of the table that sorts out texts before they are shuffled: at most 4 MB in 64-bit words.
SIEVE_BITS = 1 << 24
#: Members and asking documents that meet in one block.
BLOCK_MEMBERS = 256
BLOCK_ASKING = 2_048


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (doc, size, two checksums) per document, and (shingle, count) for locally frequent ones.

    Rows of shingles are marked as ``counted``.
    """
    waiting: list[np.ndarray] = []
    held = 0

    def frequent() -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(waiting), return_counts=True)
        often = counts >= 3
        return pd.DataFrame({"doc": 0, "n": counts[often], "x": values[often].view(np.int64), "y": 0,
                             "counted": True})

    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"]):
            found = shingle_set(text)
            x, y = scramble(found).sum(dtype=np.uint64), scramble(~found).sum(dtype=np.uint64)
            rows.append((doc, len(found), int(x.view(np.int64)), int(y.view(np.int64))))
            waiting.append(found)
            held += len(found)
            if held > COUNTED:
                yield frequent()
                waiting, held = [], 0
        yield pd.DataFrame(rows, columns=["doc", "n", "x", "y"]).assign(counted=False)
    if waiting:
        yield frequent()


def _prefix(found: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a shingle set, and how many of its shingles a partner must share."""
    n = len(found)
    at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
    weight = (np.where(frequent[at] == found, counts[at], 1) if len(frequent)
              else np.ones(n, np.int64))
    order = np.lexsort((found, weight))
    least = -(-PERCENT * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    entries = np.cumsum(weight[order])[n - least + matches - 1]
    cost = entries + COMPARISON * entries / matches ** 2
    best = int(matches[np.argmin(cost)])
    return found[order[:n - least + best]], best


def _prefixes(frequent):
    """The prefix of each document that has shingles, and how many of it a partner must share."""
    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, counts = frequent.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                found = shingle_set(text)
                if len(found):
                    prefix, matches = _prefix(found, values, counts)
                    rows.append((doc, len(found), matches, prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "n", "m", "prefix"])
    return prefixes


def sieved(rows: DataFrame, docs: DataFrame, key: str = "doc") -> DataFrame:
    """``rows`` with ``among``, which is false only for rows of other documents than ``docs``.

    This takes no shuffle of the rows: the documents set bits of a table of fixed size, which all
    tasks get. ``among`` is also true for a few others, and for more of them with very many ``docs``.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(SIEVE_BITS))
    bits = (docs.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (rows.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(bits), "word", "left")
            .withColumn("among", F.coalesce(F.getbit("bits", place.bitwiseAND(63).cast("int")) == 1, F.lit(False)))
            .drop("word", "bits"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links from asking documents to the members of the block they are sorted with.

    Of members that are linked already, by earlier documents of the block, one is enough.
    """
    key, members, index = None, [], None
    for batch in batches:
        links = []
        keys = zip(batch["target"], batch["block"], batch["part"])
        for now, asks, doc, text in zip(keys, batch["asks"], batch["doc"], batch["text"]):
            if now != key:
                key, members, index = now, [], None
            found = shingle_set(text)
            if not asks:
                members.append((doc, found))
                continue
            if index is None:
                sizes = np.array([len(s) for _, s in members])
                values = np.concatenate([s for _, s in members])
                order = np.argsort(values, kind="stable")
                index = values[order], np.repeat(np.arange(len(members)), sizes)[order], sizes, np.arange(len(members))
            values, owners, sizes, linked = index
            low, high = np.searchsorted(values, found), np.searchsorted(values, found, "right")
            runs = high - low
            places = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            shared = np.bincount(owners[places], minlength=len(members))
            near = np.flatnonzero(100 * shared >= PERCENT * (sizes + len(found) - shared))
            if len(near):
                groups, first = np.unique(linked[near], return_index=True)
                links += [(doc, members[i][0]) for i in near[first]]
                if len(groups) > 1:
                    linked[np.isin(linked, groups)] = groups[0]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(asking: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare documents with all members of their target, and link what is near, directly or not.

    ``asking`` has (doc, target), ``members`` (target, doc). Large targets are split into blocks
    of members, and many asking documents into parts.
    """
    wanted = asking.groupBy("target").agg(F.ceil(F.count("*") / BLOCK_ASKING).cast("int").alias("parts"))
    sizes = (members.join(wanted, "target").groupBy("target")
             .agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"),
                  F.first("parts").alias("parts")))

    def spread(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def dealt(count: str):
        return F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")

    there = members.join(sizes, "target").select(
        "target", "doc", dealt("blocks").alias("block"), spread("parts").alias("part"),
        F.lit(0).alias("asks"))
    here = asking.join(sizes, "target").select(
        "target", "doc", spread("blocks").alias("block"), dealt("parts").alias("part"),
        F.lit(1).alias("asks"))
    involved = asking.select("doc").unionByName(there.select("doc")).distinct()
    rows = there.unionByName(here).join(sieved(texts, involved).filter("among"), "doc")
    keys = ["target", "block", "part"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys, "asks")
            .select(*keys, "asks", "doc", "text").mapInPandas(_compare, "a bigint, b bigint"))


def keyed(docs: DataFrame, key: str = "doc_id", to: str = "key") -> tuple[DataFrame, int]:
    """``docs`` with ``to``, and the largest ``key``.

    ``to`` is the row's ``key``, or a number of its own above all keys where that is null.
    """
    last, missing = docs.agg(F.max(key), F.count_if(F.col(key).isNull())).first()
    last = last or 0
    known = docs.filter(F.col(key).isNotNull()).withColumn(to, F.col(key))
    if missing:
        known = known.unionByName(dense_ids(docs.filter(F.col(key).isNull()), last, to))
    return known, last


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) for every document; ``key`` is an integer, never null.

    The component is the smallest key that links reach, the document's own included.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    survey = stage(texts.mapInPandas(_survey, "doc bigint, n bigint, x bigint, y bigint, counted boolean"))

    sets = survey.filter("not counted")
    classes = sets.filter("n > 0").groupBy("n", "x", "y").agg(F.min("doc").alias("class"))
    frequent = (survey.filter("counted").groupBy("x").agg(F.sum("n").alias("count"))
                .filter(F.col("count") >= LEAST_FREQUENT)
                .orderBy(F.desc("count"), "x").limit(MOST_FREQUENT).toPandas())
    values = frequent["x"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    sent = spark.sparkContext.broadcast((values[order], frequent["count"].to_numpy(np.int64)[order]))

    def prefixes(rows: DataFrame) -> DataFrame:
        return rows.select("doc", "text").mapInPandas(_prefixes(sent), "doc bigint, n int, m int, prefix array<bigint>")

    # Only prefixes of documents that may stand behind another of their class are shuffled to find out.
    firsts = classes.select(F.col("class").alias("doc"))
    sifted = sieved(texts, sets.filter("n > 0").join(firsts, "doc", "left_anti"))
    entries = (prefixes(sifted.filter("not among"))
               .unionByName(prefixes(sifted.filter("among")).join(firsts, "doc", "left_semi"))
               .select(F.explode("prefix").alias("shingle"), "doc", "n", "m"))
    # Columns that follow from others are added after the shuffle.
    placed = entries.repartition("shingle").withColumn("own", F.col("doc")).withColumn("size", F.lit(1))

    near = spark.range(0).selectExpr("id as a", "id as b")
    for turn in range(TURNS):
        whole = turn == TURNS - 1
        entries = stage(_aimed(placed, turn, "own" if whole else "doc"))
        asking = stage(_votes(entries))
        members = asking.select("target", F.col("target").alias("doc")).distinct()
        if whole:  # those that ask the same component meet each other as well
            members = (entries.select(F.col("own").alias("target"), "doc").distinct()
                       .unionByName(asking.select("target", "doc")))
            met = asking.select("doc", F.col("target").alias("met"))
        near = near.unionByName(stage(_links(asking, members, texts)))
        groups = stage(components(near))
        placed = _placed(entries, groups)

    # What is still apart asks the larger component.
    entries = entries.join(met, "doc", "left").withColumn("met", F.coalesce("met", "own"))
    entries = stage(_open(_placed(entries, groups, "met"), "own"))
    members = entries.select(F.col("own").alias("target"), "doc").distinct()
    rest = stage(_links(stage(_apart(entries)), members, texts))
    found = components(near.unionByName(rest))

    return (sets.join(classes, ["n", "x", "y"], "left")
            .join(found, F.col("class") == F.col("node"), "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class", "doc").alias("component_id")))


def _open(entries: DataFrame, by: str) -> DataFrame:
    """Entries whose shingle occurs with several values of ``by``."""
    same = Window.partitionBy("shingle")
    return (entries.withColumn("low", F.min(by).over(same)).withColumn("high", F.max(by).over(same))
            .filter("low < high").drop("low", "high"))


def _placed(entries: DataFrame, groups: DataFrame, *more: str) -> DataFrame:
    """Entries with their document's component so far (``own``) and its ``size``."""
    size = groups.groupBy("component").agg(F.count("*").alias("size"))
    known = (groups.join(size, "component")
             .select(F.col("node").alias("doc"), F.col("component").alias("own"), "size"))
    return (entries.select("shingle", "doc", "n", "m", *more).join(known, "doc", "left")
            .withColumn("own", F.coalesce("own", "doc")).withColumn("size", F.coalesce("size", F.lit(1))))


def _aimed(placed: DataFrame, turn: int, what: str) -> DataFrame:
    """Entries whose shingle occurs in several components, with its head as ``target`` if that is in another one.

    A shingle's head is in the largest component that has it; which member, changes by turn. The
    target is the head itself (``what`` is "doc") or its component ("own").
    """
    head = F.max(F.struct("size", F.xxhash64("doc", F.lit(turn)).alias("rank"), "doc", "own"))
    return (_open(placed.withColumn("head", head.over(Window.partitionBy("shingle"))), "own")
            .withColumn("target", F.when(F.col("own") != F.col("head.own"), F.col(f"head.{what}"))).drop("head"))


def _votes(aimed: DataFrame) -> DataFrame:
    """(doc, target): for each document the target of most of its shingles."""
    return (aimed.filter("target is not null").groupBy("doc", "m", "target").agg(F.count("*").alias("votes"))
            .filter("votes >= m").groupBy("doc").agg(F.max_by("target", F.struct("votes", "target")).alias("target")))


def _apart(placed: DataFrame) -> DataFrame:
    """(doc, target): documents and other components with which they share enough of their prefixes.

    Documents with the same ``met`` have been compared.
    """
    there = placed.groupBy("shingle", F.col("own").alias("target"), F.col("size").alias("target_size")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("m").alias("matches"),
        F.min("met").alias("met_low"), F.max("met").alias("met_high"))
    larger = F.struct("target_size", "target") > F.struct("size", "own")
    new = (F.col("met") != F.col("met_low")) | (F.col("met") != F.col("met_high"))
    fits = ((F.col("n") * 100 >= F.col("least") * PERCENT)
            & (F.col("most") * 100 >= F.col("n") * PERCENT))
    return (placed.join(there, "shingle").filter(larger & new & fits)
            .groupBy("doc", "target").agg(F.count("*").alias("shared"), F.min("matches").alias("matches"),
                                          F.min("m").alias("m"))
            .filter(F.col("shared") >= F.least("m", "matches")).select("doc", "target"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of distinct shingles and its group of near duplicates.

    A group in which no document has a doc_id is named by a number above all doc_ids.
    """
    docs, last = keyed(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return near_duplicates(docs, "key").select(
        F.when(F.col("key") <= last, F.col("key")).alias("doc_id"), "n_shingles", "component_id")
