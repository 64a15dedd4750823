"""Document fingerprints: bottom-k sketches of five-word shingles.

A sketch is the sorted array of a text's ``k`` smallest distinct 64-bit shingle
hashes. Sketches of parts merge into the sketch of the whole, and two sketches
estimate resemblance, containment and distinct shingle counts (each within
about ``1 / sqrt(k)``) without the texts. Everything here is column
expressions, so sketching happens in the scan, before any shuffle.

Words are runs of anything but spaces and line breaks, in lower case. A text of
fewer than five words is one shingle; a null or empty text has the empty
sketch. Equal texts have equal sketches, and two empty sketches resemble each
other fully.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.common import read

#: Hashes kept per sketch.
K = 128
SHINGLE_WORDS = 5
#: Documents are compared with their successors in at most this many ranges of ids.
MOST_RANGES = 131_072
#: Ids per range at least, as a power of two.
LEAST_RANGE_BITS = 11
_HASH_SPACE = 2.0 ** 64


def sketch(text: Column, k: int = K, words: int = SHINGLE_WORDS) -> Column:
    """The bottom-``k`` sketch of a text column."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"),
                      lambda w: w != "")
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))

    def shingles(one: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(one) - words)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(one, i + j) for j in range(words)]))

    # A one-element array binds the word hashes once for all uses below.
    per_text = F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= words, shingles(h))
                           .when(F.size(h) > 0, F.array(F.xxhash64(h)))
                           .otherwise(F.array().cast("array<bigint>")))
    return F.slice(F.array_distinct(F.sort_array(per_text[0])), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(df: DataFrame, keys: list[str], sketches: str, k: int = K) -> DataFrame:
    """One sketch per group of ``keys``, over any number of parts.

    Only hashes ranked among a group's ``k`` smallest take part in the shuffle
    (the rank limit runs before it), so a group with very many parts stays small.
    Null sketches count as empty; a group of empty sketches has the empty sketch.
    """
    each = df.select(*keys, F.explode_outer(sketches).alias("hash"))
    ranked = each.withColumn("rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(
        F.col("hash").asc_nulls_last()))).filter(F.col("rank") <= k)
    return (ranked.groupBy(*keys)
            .agg(F.sort_array(F.collect_set("hash")).alias(sketches)))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the texts behind two sketches, 0 to 1."""
    lowest = merged(a, b, k)
    both = F.size(F.array_intersect(lowest, F.array_intersect(a, b)))
    return F.when(F.size(lowest) == 0, 1.0).otherwise(both / F.size(lowest)).cast("double")


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th hash."""
    share = (F.element_at(a, k).cast("double") + _HASH_SPACE / 2) / _HASH_SPACE
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that also occur in ``b``; 1 for an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def printed(a: Column) -> Column:
    """A sketch as text: its hashes as big-endian bytes in base 64."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.base64(F.unhex(digits))


def with_next(df: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each carried column: its value in the next row by ``key``, descending.

    The row after the last is the first; a single row is its own successor. Rows
    are dealt out by ranges of ``key`` (an integer that repeats rarely), and the
    first row of each range is copied to the range before it, so no task sees
    more than its range. Rows without a key come last.
    """
    spread = df.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    low, high = spread["low"] or 0, spread["high"] or 0
    bits = max(LEAST_RANGE_BITS, ((high - low) // MOST_RANGES).bit_length())
    keyed = F.coalesce(F.shiftright(key, bits), F.lit((low >> bits) - 1))
    # Ranges count upwards as keys go down. There are at most MOST_RANGES + 3 of them.
    ranged = df.withColumn("__range", -keyed)
    in_order = Window.orderBy("__range")
    firsts = (ranged.groupBy("__range").agg(F.max(key).alias("__first"))
              .select("__first", F.coalesce(
                  F.lag("__range").over(in_order),
                  F.max("__range").over(in_order.rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing))
              ).alias("__before")))
    places = F.array_compact(F.array(
        F.struct(F.col("__range").alias("range"), F.lit(0).alias("copy")),
        F.when(F.col("__before").isNotNull(),
               F.struct(F.col("__before").alias("range"), F.lit(1).alias("copy")))))
    placed = (ranged.join(F.broadcast(firsts), ranged[key].eqNullSafe(firsts["__first"]), "left")
              .drop("__first").withColumn("__place", F.explode(places)))
    order = (Window.partitionBy("__place.range")
             .orderBy("__place.copy", F.col(key).desc_nulls_last()))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in carried]
    return (placed.select("*", *following).filter("__place.copy = 0")
            .drop("__place", "__before", "__range"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy has its second half replaced by the beginning of the next
    document, in descending order of id. ``near_edited`` and ``near_next`` say how
    alike the document's fingerprint is to the edited copy's and to the next document's.
    """
    docs = (read(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("sketch", sketch(F.col("text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    return (with_next(docs, "doc_id", ["text", "sketch"])
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", edited)
            .withColumn("edited_sketch", sketch(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    printed(F.col("sketch")).alias("fingerprint"),
                    printed(F.col("edited_sketch")).alias("edited_fingerprint"),
                    resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
