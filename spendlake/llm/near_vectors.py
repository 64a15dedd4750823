"""Near-duplicate embeddings, found through spherical-cap filters.

A filter is a direction; a vector passes it when their cosine exceeds a bound, that is,
when the vector lies in the cap around it. Vectors that are nearly parallel share most of their
caps. The directions form a product code: each half of the space has a random code of its
own, and every pair of codewords is a direction. So thousands of filters need only two
short lists of products per vector, and those that it passes are decoded from the lists without
trying them all. Vectors that share a filter and a label are then compared exactly.

The number of filters grows with the table, which keeps the caps' populations level. Equal vectors
are compared once. Crowded caps are split into blocks that meet in pairs, and a pair of vectors counts
in the first filter they share. Vectors that are null, zero or hold null or non-finite components, and
vectors without label, link with nothing; nor do vectors of different lengths.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import read
from spendlake.llm.components import components
from spendlake.session import stage

COSINE = 0.98
#: Filters that a vector passes on average.
PASSED = 16
#: A vector's best filters count as passed in any case; vectors between all caps need them.
LEAST_PASSED = 16
#: Filters for small tables; larger ones have one per vector.
LEAST_FILTERS = 4_096
#: Vectors of a cap that are compared at once.
BLOCK = 1_024


@lru_cache(maxsize=8)
def _code(length: int, words: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Two random codes for the halves of vectors of ``length``, and the bound of the caps."""
    random = np.random.default_rng(length)
    halves = []
    for size in (length - length // 2, length // 2):
        code = random.standard_normal((words, size))
        halves.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-9) / 2 ** 0.5)
    bound = NormalDist().inv_cdf(1 - min(0.5, PASSED / words ** 2)) / length ** 0.5
    return halves[0], halves[1], bound


def _unit(vectors: list) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def passed(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """The filters that each unit vector passes, and always its best ``LEAST_PASSED``."""
    length = vectors.shape[1]
    first, second, bound = _code(length, words)
    left = vectors[:, :len(first[0])] @ first.T
    right = vectors[:, len(first[0]):] @ second.T
    # The best few sums are among those of each half's best few products.
    few = min(LEAST_PASSED, words)
    best = (np.partition(left, -few)[:, -few:, None] + np.partition(right, -few)[:, None, -few:])
    best = np.partition(best.reshape(len(vectors), -1), -few)[:, -few]
    least = np.minimum(bound, best - 1e-12)
    # Only codewords that can reach the bound with the best of the other half matter.
    rows, i = np.nonzero(left >= (least - right.max(axis=1))[:, None])
    sums = left[rows, i][:, None] + right[rows]
    at, j = np.nonzero(sums >= least[rows][:, None])
    order = np.argsort(rows[at], kind="stable")
    found = (i[at] * words + j)[order]
    return np.split(found, np.searchsorted(rows[at][order], np.arange(1, len(vectors))))


def _filters(words: int):
    """Add the sorted list of passed filters to each vector."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(same), 1_000):
                    part = same.iloc[start:start + 1_000]
                    yield part.assign(filters=[np.sort(f) for f in passed(_unit(part["vector"].tolist()), words)])
    return listed


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Consecutive rows with equal keys, also where batches cut them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist(), len(batch)]
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield batch.iloc[a:b]
        rest = batch.iloc[edges[-2]:]
    if rest is not None and len(rest):
        yield rest


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each vector of a block or pair of blocks: its new links, and a vector they lead to."""
    waiting, rows = [], 0
    for run in _runs(batches, ["bucket", "low", "high"]):
        if len(run) < 2:
            continue
        x = _unit(run["vector"].tolist())
        near = x @ x.T >= COSINE
        np.fill_diagonal(near, False)
        if run["low"].iat[0] != run["high"].iat[0]:
            own = run["own"].to_numpy()
            near &= own[:, None] != own[None, :]
        if not near.any():
            continue
        # Pairs that share an earlier filter have been counted there.
        lists = run["filters"].tolist()
        owner = np.repeat(np.arange(len(run)), [len(f) for f in lists])
        flat = np.concatenate(lists)
        earlier = flat < run["filter"].iat[0]
        names, place = np.unique(flat[earlier], return_inverse=True)
        passes = np.zeros((len(run), len(names)), np.float32)
        passes[owner[earlier], place] = 1
        near &= passes @ passes.T == 0
        some = near.any(axis=1)
        if not some.any():
            continue
        ids, copies = run["vec"].to_numpy(), run["copies"].to_numpy()
        root = ids.copy()
        while True:  # the smallest id spreads along links
            least = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        waiting.append(pd.DataFrame({"vec": ids[some], "links": (near @ copies)[some], "root": root[some]}))
        rows += int(some.sum())
        if rows > 10_000:
            yield pd.concat(waiting)
            waiting, rows = [], 0
    if waiting:
        yield pd.concat(waiting)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """(``key``, n_links, component_id, kept) for every vector; ``key`` is a unique integer."""
    every = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.exists("vector", lambda v: v != 0)
             & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    usable = every.filter(F.coalesce(sound, F.lit(False)))
    # Equal vectors become one row; its smallest id stands for them.
    content = F.xxhash64("vector"), F.hash("vector")
    hashed = usable.withColumn("x", content[0]).withColumn("y", content[1])
    classes = stage(hashed.groupBy("label", "x", "y").agg(
        F.min("id").alias("vec"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("vector")))
    words = int(np.ceil(max(LEAST_FILTERS, classes.count()) ** 0.5))

    distinct = classes.select("vec", "copies", "label", "vector")
    schema = T.StructType([*distinct.schema.fields, T.StructField("filters", T.ArrayType(T.LongType()))])
    listed = stage(distinct.mapInPandas(_filters(words), schema))
    bucket = F.xxhash64("label", F.size("vector"), "filter")
    entries = listed.select("vec", "label", "vector", F.explode("filters").alias("filter")).select(
        "vec", "filter", bucket.alias("bucket"))
    crowds = (entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
              .select("bucket", F.ceil(F.col("crowd") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    placed = (entries.join(crowds, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("vec", "filter", "bucket", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    keys = ["bucket", "low", "high"]
    found = stage(placed.join(listed.select("vec", "copies", "vector", "filters"), "vec")
                  .repartition(*keys).sortWithinPartitions(*keys)
                  .mapInPandas(_compare, "vec bigint, links bigint, root bigint"))

    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    known = (classes.select("label", "x", "y", "vec", "copies").join(links, "vec", "left")
             .join(groups, F.col("vec") == F.col("node"), "left")
             .select("label", "x", "y", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component")))
    members = hashed.select("id", "label", "x", "y").join(known, ["label", "x", "y"])
    alone = every.filter(~F.coalesce(sound, F.lit(False))).select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return (members.select("id", "n_links", "component").unionByName(alone)
            .select(F.col("id").alias(key), "n_links", F.col("component").alias("component_id"),
                    (F.col("id") == F.col("component")).alias("kept")))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return near_duplicates(read(spark, tables_dir, "embeddings"))
