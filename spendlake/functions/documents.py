"""JSON document expressions, evaluated by Spark's own JSON and variant code.

Model answers often wrap JSON in a Markdown fence. The fence is handled by a
fixed rule: after trimming, a leading lower-case ```` ```json ```` drops
the first seven and the last three characters, a bare ```` ``` ```` drops the
first and last three, whether or not the text really ends with a fence.

Strictness: ``try_parse_json`` rejects single quotes, duplicate keys, NaN and
truncation but accepts trailing text. Wrapping the text in ``[`` ``]`` and
requiring exactly one element rejects trailing text too, so a document is
accepted only when it is one JSON value with nothing else but white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FENCE = "```"
_WS = r"[ \t\n\r\f\u000B]"

# Variant type names that denote JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def trim_ws(text: Column) -> Column:
    """Trim leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def strip_fence(trimmed: Column) -> Column:
    """Remove an opening fence and the last three characters from already trimmed text."""
    n = F.length(trimmed)
    return (F.when(trimmed.startswith(FENCE + "json"), trimmed.substr(F.lit(8), n - 10))
            .when(trimmed.startswith(FENCE), trimmed.substr(F.lit(4), n - 6))
            .otherwise(trimmed))


def with_unfenced(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: ``text`` trimmed, with an opening fence and the last three characters
    removed. The trimmed text is its own projection, so the trimming regex runs once
    per row rather than once per branch of the fence test."""
    trimmed = f"_{out}_trimmed"
    return (df.withColumn(trimmed, trim_ws(F.col(text)))
            .withColumn(out, strip_fence(F.col(trimmed))).drop(trimmed))


def with_document(df: DataFrame, text: Column, name: str, min_keys: int) -> DataFrame:
    """Parse ``text`` once and add ``<name>_ok`` and ``<name>_doc`` columns.

    ``<name>_ok`` is true when the text is exactly one strict JSON object with
    at least ``min_keys`` keys; ``<name>_doc`` is that object as a variant (null
    otherwise). Each step is its own projection, so Catalyst keeps the parsed
    value in a column instead of re-parsing it for every field read later.

    The parser ignores what follows the first complete value, so the text is
    parsed inside an array and once more inside an object: no text can close
    both early.
    """
    wrapped, keys = f"_{name}_wrapped", f"_{name}_keys"
    df = df.withColumn(wrapped, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    df = df.withColumn(keys, F.size(F.try_variant_get(F.col(wrapped), "$[0]",
                                                      "map<string,variant>")))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    ok = (text.isNotNull() & F.col(wrapped).isNotNull() & inside.isNotNull()
          & F.try_variant_get(F.col(wrapped), "$[1]", "variant").isNull()
          & (F.col(keys) >= min_keys))
    df = df.withColumn(f"{name}_ok", F.coalesce(ok, F.lit(False)))
    return (df.withColumn(f"{name}_doc", F.when(F.col(f"{name}_ok"),
                                                F.try_variant_get(F.col(wrapped), "$[0]",
                                                                  "variant")))
            .drop(wrapped, keys))


def field(doc: Column, path: str) -> Column:
    """A value inside a document as a variant (null when absent)."""
    return F.try_variant_get(doc, path, "variant")


def is_number(v: Column) -> Column:
    """True when the variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.lit(False))


def variant_text(v: Column) -> Column:
    """A variant as text: strings unquoted, JSON null as null, anything else as JSON."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def number_or_zero(v: Column, decimal_type: str) -> Column:
    """A JSON number rounded half up into ``decimal_type``; any other value gives 0."""
    return F.when(is_number(v), F.try_variant_get(v, "$", decimal_type)).otherwise(
        F.lit(0).cast(decimal_type))


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on the result of a parse without parsing twice.

    Catalyst pushes a filter below the projections it reads from and puts the
    projected expressions into the filter, so a filter on a parse result would
    run the whole parse once in the filter and again in the projection. A
    column holding the task's partition id is not deterministic, so a filter
    that also reads it stays above the projection that computes it.
    """
    guarded = df.withColumn("_guard", F.spark_partition_id())
    return guarded.filter(condition & (F.col("_guard") >= 0)).drop("_guard")
