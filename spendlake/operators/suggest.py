"""Category suggestions learned from the ledger itself.

A multinomial naive Bayes model over the words of ``vendor`` and
``description`` is fitted with plain aggregations: one row per word holding
its count in every category (columns bounded by the vocabulary's size).
Scoring joins each row's words to those counts, one output row per word, and
sums log-probabilities per row in a single aggregation. The word counts
are staged once in the shared folder and reused; nothing is collected but one number per
category and the number of distinct words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.vocabulary import Vocabulary
from spendlake.session import stage

HOLD_OUT_EVERY = 10
_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def words(vendor: Column, description: Column) -> Column:
    """Distinct lower-case words of vendor and description."""
    text = F.lower(F.concat_ws(" ", vendor, description))
    return F.array_distinct(F.filter(F.split(text, _WORD_SPLIT), lambda w: w != ""))


def category_suggest(tx: DataFrame, vocabulary: Vocabulary,
                     hold_out_every: int = HOLD_OUT_EVERY) -> DataFrame:
    """Suggest a vocabulary category for rows whose category is missing or unknown.

    Labelled rows (category exactly in the vocabulary) train the model,
    except every ``hold_out_every``-th id, which is held out and scored too so
    that accuracy can be measured. Returns ``(id, held_out, suggested)``.
    """
    labelled = vocabulary.contains(F.col("category"))
    held_out = labelled & (F.col("id") % hold_out_every == 0)
    rows = tx.select("id", "category", labelled.alias("_labelled"), held_out.alias("held_out"),
                     words(F.col("vendor"), F.col("description")).alias("_words"))
    train = rows.filter(F.col("_labelled") & ~F.col("held_out"))
    targets = rows.filter(~F.col("_labelled") | F.col("held_out")).select("id", "held_out", "_words")

    classes = list(vocabulary.categories)
    # One row per word with its count in every class (columns bounded by the vocabulary).
    word_counts = stage(
        train.select("category", F.explode("_words").alias("word")).groupBy("word")
        .agg(*[F.count(F.when(F.col("category") == c, 1)).alias(f"n{i}")
               for i, c in enumerate(classes)]))
    stats = word_counts.agg(F.count(F.lit(1)).alias("n_words"),
                            *[F.sum(f"n{i}").alias(f"w{i}") for i in range(len(classes))]).first()
    per_class_words = {c: stats[f"w{i}"] or 0 for i, c in enumerate(classes)}
    per_class_docs = {r.category: r.docs for r in
                      tx.filter(vocabulary.contains(F.col("category"))
                                & (F.col("id") % hold_out_every != 0))
                      .groupBy("category").agg(F.count(F.lit(1)).alias("docs")).collect()}
    n_words = stats["n_words"]
    n_docs = sum(per_class_docs.values())
    prior = {c: math.log((per_class_docs.get(c, 0) + 1) / (n_docs + len(classes)))
             for c in classes}
    denom = {c: math.log(per_class_words.get(c, 0) + n_words + 1) for c in classes}

    weights = word_counts.select(F.col("word").alias("_known"),
                                 *[F.log1p(f"n{i}").alias(f"_w{i}") for i in range(len(classes))])
    per_word = (targets.select("id", "held_out", F.explode_outer("_words").alias("word"))
                .join(weights, F.col("word") == F.col("_known"), "left"))
    per_row = per_word.groupBy("id", "held_out").agg(
        F.count("_known").alias("_k"),
        *[F.sum(f"_w{i}").alias(f"_s{i}") for i in range(len(classes))])
    k = F.col("_k")
    scores = [F.struct((F.lit(prior[c]) - k * F.lit(denom[c])
                        + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("score"),
                       F.lit(-i).alias("rank"), F.lit(c).alias("category"))
              for i, c in enumerate(classes)]
    return per_row.select("id", "held_out", F.greatest(*scores)["category"].alias("suggested"))
