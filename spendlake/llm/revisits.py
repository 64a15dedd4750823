"""Give web-archive records of unmodified pages their content back.

A crawler that is told "304 Not Modified" stores a revisit record without a body.
Each revisit is joined, as of its time, to the latest earlier full response of the
same canonical URL. The revisit's validators must agree with that response (its entity
tag if both have one, else its modification date if both have that); the response's headers are then updated
with those of the revisit, except the ones that describe the stored body or the
connection.

One URL may have a large share of all records. So records are range-partitioned by URL
and time, each range finds its own latest responses, and only the last response of each
URL and range is carried on to later ranges. Bodies take no part in this: they join at
the end, by record id.

Records: ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
``body``. Revisits without URL or time stay unresolved. Of responses at the same time the
one with the larger id counts as later; a response at a revisit's own time and with a smaller id
counts as earlier. A revisit given twice is answered twice; of responses with the same id one is used, and
those without an id are told apart by URL and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.session import stage

#: Headers of a revisit that never replace those of the response (lower case).
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade")
#: Query parameters that do not change a page.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|sessionid|jsessionid|phpsessid)(=|$)"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash.

    Host names are lower case and query parameters sorted.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(bare, "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^([^/?]*)", 1)),
                            r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                          lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    query = F.array_join(F.array_sort(parameters), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def _as_of(slim: DataFrame) -> DataFrame:
    """Add ``source``, the latest earlier full response, to every row with a URL and a time."""
    ordered = stage(slim.repartitionByRange("site", "captured_at", "record_id")
                    .withColumn("range", F.spark_partition_id()))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "etag", "modified", "key"))
    own = (Window.partitionBy("site", "range").orderBy("captured_at", "record_id")
           .rowsBetween(Window.unboundedPreceding, -1))
    within = ordered.withColumn("own", F.last(full, ignorenulls=True).over(own))
    earlier = (Window.partitionBy("site").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (ordered.groupBy("site", "range").agg(F.max(full).alias("latest"))
               .select("site", "range", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
               .filter(F.col("carried").isNotNull()))
    return (within.join(carried, ["site", "range"], "left")
            .withColumn("source", F.coalesce("own", "carried")).drop("own", "carried", "range"))


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit (status 304), with what it stands for.

    ``outcome`` is ``resolved``, ``changed`` (the validators disagree) or ``missing`` (no earlier
    response). Only resolved revisits have ``refers_to``, merged ``headers`` and a ``body``.
    """
    headers = _lower_keys(F.col("headers"))
    site = canonical_url(F.col("url"))
    key = F.coalesce(F.col("record_id").cast("string"), F.concat_ws(" ", F.lit("no id"), site, F.col("captured_at")))
    slim = records.filter(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", site.alias("site"), key.alias("key"),
        F.regexp_replace(headers["etag"], "^W/", "").alias("etag"),
        headers["last-modified"].alias("modified"),
        F.when(F.col("status") == 304, F.map_filter(headers, lambda name, _: ~name.isin(*KEPT_HEADERS))).alias("news"))
    timed = F.col("site").isNotNull() & F.col("captured_at").isNotNull()
    found = _as_of(slim.filter(timed)).filter("status = 304")
    agrees = F.coalesce(F.col("etag") == F.col("source.etag"), F.col("modified") == F.col("source.modified"), F.lit(True))
    outcome = (F.when(F.col("source").isNull(), "missing").when(agrees, "resolved")
               .otherwise("changed"))
    judged = found.select("record_id", "url", "captured_at", outcome.alias("outcome"), "news",
                          F.when(outcome == "resolved", F.col("source.record_id")).alias("refers_to"),
                          F.when(outcome == "resolved", F.col("source.key")).alias("key"))
    lost = slim.filter(~timed & (F.col("status") == 304)).select(
        "record_id", "url", "captured_at", F.lit("missing").alias("outcome"), "news",
        F.lit(None).cast(slim.schema["record_id"].dataType).alias("refers_to"), F.lit(None).cast("string").alias("key"))

    stored = records.filter("status = 200").select(key.alias("key"), headers.alias("stored"), "body")
    repeated = stage(slim.filter("status = 200").groupBy("key").count().filter("count > 1").select("key"))
    if not repeated.isEmpty():
        stored = (stored.join(repeated, "key", "left_anti")
                  .unionByName(stored.join(repeated, "key", "left_semi").dropDuplicates(["key"])))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(
        F.map_keys("news"), name)), F.col("news"))
    return (judged.unionByName(lost).join(stored, "key", "left")
            .select("record_id", "url", "captured_at", "outcome", "refers_to",
                    F.when(F.col("stored").isNotNull(), merged).alias("headers"), "body"))


def resolved_summary(records: DataFrame) -> DataFrame:
    """Every revisit with its outcome, merged headers and the size and digest of its content."""
    return resolve(records).select(
        "record_id", "url", "captured_at", "outcome", "refers_to", "headers",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"))
