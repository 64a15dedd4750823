"""Ranked search for many items at once, sharing the work on terms that items have in common.

Each item is a text whose terms score the documents, rarer terms and shorter documents higher:

1. one pass over the documents counts each document's terms and how often it has each term
   of the items; the counts are stored, and the terms' weights follow from them;
2. pairs of terms that many items share are merged, again and again, into a graph: a node is a set of
   terms, made of two smaller nodes;
3. per block of documents, the score of every node is computed once, from its two parts, and an item's
   score is the sum over its few remaining nodes; each task keeps the best documents of each item.

Scores are whole numbers, so neither the graph nor the order of sums changes them. Only items, their
terms and their graph go to all tasks: a group of items that is bounded by the length of their
texts, one group after another. A term is a run of letters and digits and characters beyond ASCII, with A to Z in lower
case. Null and empty items and documents match nothing. Repeated rows of items count once, and texts that
share an item's id are one item. A document without an id ranks last among equal scores, and rows that
share an id are ranked each.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import read
from spendlake.session import stage

BEST = 20
#: Total length of the items that are searched for together.
GROUP_CHARACTERS = 1_000_000
#: Long items are searched for shared pairs within parts of so many terms.
PAIRED_TERMS = 64
#: Scores held at once for a block of documents, in all nodes together.
HELD_SCORES = 1 << 22
#: Stands for a missing document id, which so ranks last.
NO_ID = (1 << 63) - 1

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class Graph:
    """How items' scores are put together from their terms' scores.

    Nodes below ``leaves`` are terms; node ``leaves + i`` is the sum of the two nodes ``parts[i]``; an
    item is the sum of the nodes in ``items``, repeats included.
    """

    def __init__(self, items: list[list[int]], leaves: int):
        self.leaves = leaves
        self.parts: list[tuple[int, int]] = []
        often = Counter(term for terms in items for term in set(terms))
        sections: list[set[int]] = []
        owned: list[tuple[int, int]] = []
        for terms in items:
            shared = sorted((t for t in set(terms) if often[t] > 1), key=lambda t: (-often[t], t))
            first = len(sections)
            sections += [set(shared[i:i + PAIRED_TERMS]) for i in range(0, len(shared), PAIRED_TERMS)]
            owned.append((first, len(sections)))
        self._merge(sections)
        self.items: list[list[int]] = []
        for terms, (first, end) in zip(items, owned):
            # Terms of its own, and repetitions, are added one by one.
            rest = Counter(terms) - Counter({t for t in terms if often[t] > 1})
            self.items.append([*(node for nodes in sections[first:end] for node in sorted(nodes)),
                               *sorted(rest.elements())])

    def _merge(self, sections: list[set[int]]) -> None:
        """Replace the pair of nodes that most sections share by a node of its own, while any is shared."""
        holders: dict[tuple[int, int], set[int]] = {}
        for i, nodes in enumerate(sections):
            ordered = sorted(nodes)
            for k, a in enumerate(ordered):
                for b in ordered[k + 1:]:
                    holders.setdefault((a, b), set()).add(i)
        waiting = [(-len(held), pair) for pair, held in holders.items() if len(held) > 1]
        heapq.heapify(waiting)
        while waiting:
            count, pair = heapq.heappop(waiting)
            held = holders.get(pair, set())
            if len(held) != -count:
                if len(held) > 1:
                    heapq.heappush(waiting, (-len(held), pair))
                continue
            node = self.leaves + len(self.parts)
            self.parts.append(pair)
            del holders[pair]
            for i in held:
                sections[i] -= set(pair)
                for other in sections[i]:
                    for part in pair:
                        holders[min(part, other), max(part, other)].discard(i)
                    holders.setdefault((other, node), set()).add(i)
                sections[i].add(node)
            for other in {n for i in held for n in sections[i]} - {node}:
                if len(holders[other, node]) > 1:
                    heapq.heappush(waiting, (-len(holders[other, node]), (other, node)))

    def scores(self, leaves: np.ndarray) -> np.ndarray:
        """A row of scores for each item, from one for each term."""
        nodes = np.empty((self.leaves + len(self.parts), leaves.shape[1]), np.int64)
        nodes[:self.leaves] = leaves
        for i, (a, b) in enumerate(self.parts, self.leaves):
            np.add(nodes[a], nodes[b], out=nodes[i])
        return np.stack([nodes[item].sum(axis=0) for item in self.items])


def _counts(sent):
    """Documents to their number of terms and their counts of the items' terms."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = sent.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                terms = terms_of(text)
                found = np.array([numbers[t] for t in terms if t in numbers], np.int32)
                rows.append((doc, len(terms), *np.unique(found, return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc", "n", "terms", "counts"])
    return counts


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.zeros(items, np.int64)  # documents below it can't be among the best
        self.item, self.doc, self.score = np.empty((3, 0), np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] > self.k:
            self.least = np.maximum(self.least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        item, at = np.nonzero((scores >= self.least[:, None]) & (scores > 0))
        item, doc, score = (np.append(self.item, item), np.append(self.doc, docs[at]),
                            np.append(self.score, scores[item, at]))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.item, self.doc, self.score = item[rank < self.k], doc[kept], score[kept]
        last = np.flatnonzero(rank == self.k - 1)
        self.least[item[last]] = score[order[last]]


def _search(sent, k: int):
    """Stored counts to the best documents of each item within a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = sent.value
        best = _Best(len(graph.items), k)
        step = max(1, HELD_SCORES // (graph.leaves + len(graph.parts) + len(graph.items)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                docs, length = (part[c].to_numpy() for c in ("doc", "length"))
                terms = part["terms"].flatten().to_numpy()
                counts = part["counts"].flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(docs)), part["terms"].value_lengths().to_numpy())
                leaves = np.zeros((graph.leaves, len(docs)), np.int64)
                leaves[terms, owner] = weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 12 * length[owner]))
                best.add(docs, graph.scores(leaves))
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)],
                                         ["item", "doc", "score"])
    return search


def _group(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """(number, doc, score): each item's ``k`` best documents, and more; ``items`` has their terms."""
    context = docs.sparkSession.sparkContext
    numbers = {term: i for i, term in enumerate(sorted({t for terms in items for t in terms}))}
    counted = stage(docs.mapInPandas(_counts(context.broadcast(numbers)),
                                     "doc bigint, n bigint, terms array<int>, counts array<int>"))
    total_n, total_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total_n + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    graph = Graph([[numbers[t] for t in terms] for terms in items], len(numbers))
    # A decimal, as 64 bits may be too few for the product over a large corpus.
    part_of_mean = F.lit(25 * total_n).cast("decimal(38,0)") * F.col("n")
    length = F.lit(100 - 25) + F.call_function("div", part_of_mean, F.lit(max(1, total_terms)).cast("decimal(20,0)"))
    return (counted.filter("size(terms) > 0").select("doc", length.alias("length"), "terms", "counts")
            .mapInArrow(_search(context.broadcast((graph, weights)), k), "number bigint, doc bigint, score bigint"))


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", k: int = BEST) -> DataFrame:
    """(``item``, rank, ``key``, score): the ``k`` best documents of each item; ``key`` is an integer."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(key), F.lit(NO_ID)).cast("bigint").alias("doc"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    groups = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARACTERS)
    names = T.StructType([T.StructField("number", T.LongType()), T.StructField("item", items.schema[item].dataType)])
    found = spark.createDataFrame([], names).selectExpr("item", "0L as doc", "0L as score")
    for group in range(groups):
        terms: dict = {}
        for row in asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect():
            terms.setdefault(row["item"], []).extend(terms_of(row["text"]))
        if any(terms.values()):
            named = spark.createDataFrame(list(enumerate(terms)), names)
            found = found.unionByName(stage(_group(rows, list(terms.values()), k)).join(named, "number").drop("number"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.when(F.col("doc") < NO_ID, F.col("doc")).alias(key), "score"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
