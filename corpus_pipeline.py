"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables folder). Every stage gets the rows that
the one before it kept, stored as Parquet, so a lost executor costs part of one stage only.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import near_text, packing, pii, quality, toxicity
from spendlake.llm.common import read, small_batches
from spendlake.session import stage


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, fitted on these documents, accepts."""
    small_batches(spark)
    weights = quality.fit(docs)
    return docs.filter(quality.score(F.col("text"), weights) >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the lexicon comes from the labelled ones."""
    labels = read(spark, sf_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    lexicon = toxicity.fit(docs, labels)
    return docs.filter(toxicity.score(F.col("text"), lexicon) < 0.5)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, as one row.

    Documents without a doc_id are told apart by row; rows that share a doc_id are one document.
    """
    small_batches(spark)
    columns = docs.columns
    docs, _ = near_text.keyed(docs)
    groups = stage(near_text.near_duplicates(docs, "key").groupBy("key")
                   .agg(F.count("*").alias("copies"), F.bool_or(F.expr("key = component_id")).alias("first")))
    # Most documents are kept as they are; only the others' texts, and a few more, are shuffled.
    sifted = near_text.sieved(docs, groups.filter("copies > 1 or not first"), "key")
    checked = (sifted.filter("among").join(groups.filter("first"), "key", "left_semi")
               .dropDuplicates(["key"]))
    return sifted.filter("not among").unionByName(checked).select(columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_per_group),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
