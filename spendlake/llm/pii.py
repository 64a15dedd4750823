"""Find and redact personal data with patterns, checksums and context words.

Regular expressions propose spans, validators confirm them (address parts up
to 255, digit counts, the Luhn sum of card numbers, the mod-97 remainder of
bank account numbers), and words shortly before a span raise its score. All of
it is column expressions: the text never leaves the JVM and nothing is
shuffled.

A pattern's matches and the text between them come from two passes of the same
expression (``regexp_extract_all`` and ``split``), so offsets are running sums
of lengths. Repetitions are possessive and begin only at the start of a run,
which keeps matching linear on texts with very long runs.

Null texts count as empty and have no spans. A kind's spans never overlap each
other; spans of different kinds may.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_FOUND = "array<struct<start:int,end:int,match:string,before:string>>"
#: Code points before a span in which context words count. Other matches of its kind, and the marks between
#: those of a list, are left out, so that one word serves a list of any length.
CONTEXT_CHARS = 40
LIST_MARKS = r"^[\s,;|/&]*$"
#: What a context word adds to a span's score.
CONTEXT_BONUS = 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _address(match: Column) -> Column:
    """Every dotted part is at most 255; leading zeros do not count."""
    def small(part):
        bare = F.regexp_replace(part, "^0+", "")
        return (F.length(bare) < 3) | ((F.length(bare) == 3) & (bare <= "255"))
    return F.forall(F.split(match, r"\."), small)


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose sum, every second one from the right doubled, ends in 0."""
    digits = F.reverse(_digits(match))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total, place):
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return (F.length(digits).between(16, 19)
            & (F.aggregate(places, F.lit(0), add) % 10 == 0))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _mod97(match: Column) -> Column:
    """A bank account number: first four characters last, letters from 10, remainder 1."""
    bare = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))
    places = F.sequence(F.lit(1), F.length(turned))

    def add(rest, place):
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        value = F.when(code >= 65, code - 55).otherwise(code - 48)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return (F.length(bare).between(15, 34)
            & (F.aggregate(places, F.lit(0), add) == 1))


#: Lengths of bank account numbers by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _iban() -> str:
    """Account numbers of their country's length, in groups of four; any length for other countries."""
    def grouped(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"

    known = [grouped(length, countries) for length, countries in IBAN_LENGTHS.items()]
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = (f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: pattern, validator, context words and scores.

    Spans scoring below ``least`` are dropped.
    """
    name: str
    pattern: str
    valid: Callable[[Column], Column] | None
    context: str
    score: float
    least: float = 0.0


#: Kinds in the order in which their spans are listed.
KINDS = (
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, r"\b(e-?mail|contact|write|reach)\b", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address,
         r"\b(ip|address|host|server|login)\b", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _luhn,
         r"\b(card|visa|mastercard|credit|debit|pay)\b", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone,
         r"\b(phone|tel|call|mobile|fax|whatsapp)\b", 0.6),
    Kind("iban", _iban(), _mod97, r"\b(iban|account|bank|konto)\b", 0.7),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None,
         r"\b(ssn|social security)\b", 0.4, least=0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _pieces(df: DataFrame, text: str, kind: Kind, to: str) -> DataFrame:
    """Add ``to``: the text as (gap, match, before) triples; the last one has a null match.

    ``before`` is the text in which the match's context words count.
    """
    matches, gaps = f"{to}_m", f"{to}_g"

    def before(state, gap):
        last = F.when(gap.rlike(LIST_MARKS), state["last"]).otherwise(
            F.right(F.concat(state["last"], F.lit(" "), F.right(gap, F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS)))
        return F.struct(last.alias("last"), F.concat(state["all"], F.array(last)).alias("all"))

    first = F.struct(F.lit("").alias("last"), F.array().cast("array<string>").alias("all"))
    pattern = F.lit(kind.pattern)
    return (df.withColumn(matches, F.regexp_extract_all(text, pattern, F.lit(0)))
            .withColumn(gaps, F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1)))
            .withColumn(to, F.arrays_zip(F.col(gaps).alias("gap"), F.col(matches).alias("match"),
                                         F.aggregate(gaps, first, before, lambda s: s["all"]).alias("before")))
            .drop(matches, gaps))


def _kind_spans(pieces: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, by start."""
    pairs = F.filter(pieces, lambda p: p["match"].isNotNull())
    first = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("out"))

    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                         pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    found = F.aggregate(pairs, first, step, lambda state: state["out"])
    if kind.valid:
        found = F.filter(found, lambda s: kind.valid(s["match"]))
    scored = F.transform(found, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (F.lit(kind.score) + F.when(F.lower(s["before"]).rlike(kind.context), CONTEXT_BONUS)
         .otherwise(0.0)).alias("score")))
    if kind.least:
        scored = F.filter(scored, lambda s: s["score"] >= kind.least)
    return F.when(F.size(pieces) > 0, scored).otherwise(F.array().cast(SPANS))


def find(df: DataFrame, text: str = "text", to: str = "pii_spans") -> DataFrame:
    """Add ``to``: every span as (kind, start, end, score), by kind as in ``KINDS``, then start.

    Offsets count code points, the end is exclusive.
    """
    source = "__pii_text"
    found = df.withColumn(source, F.coalesce(F.col(text), F.lit("")))
    names = [f"__pii_{kind.name}" for kind in KINDS]
    for kind, name in zip(KINDS, names):
        found = _pieces(found, source, kind, name)
    spans = F.concat(*[_kind_spans(F.col(name), kind) for kind, name in zip(KINDS, names)])
    return found.withColumn(to, spans).drop(source, *names)


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each confirmed span in ``text`` by its kind in brackets, such as ``[email]``.

    Kinds are replaced one after the other, as listed in ``KINDS``. Null texts
    stay null.
    """
    name = "__pii_pieces"
    for kind in KINDS:
        df = (_pieces(df, text, kind, name)
              .withColumn(text, F.when(F.size(name) > 0, _rewritten(F.col(name), kind))
                          .otherwise(F.col(text)))
              .drop(name))
    return df


def _rewritten(pieces: Column, kind: Kind) -> Column:
    """The text put together again, with confirmed matches of ``kind`` replaced."""
    def written(pair):
        kept = kind.valid(pair["match"]) if kind.valid else F.lit(True)
        if kind.least:
            kept = kept & F.lower(pair["before"]).rlike(kind.context)
        return F.concat(pair["gap"], F.when(pair["match"].isNull(), "")
                        .when(kept, f"[{kind.name}]").otherwise(pair["match"]))

    return F.array_join(F.transform(pieces, written), "")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, a digest of the base kinds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find(docs).drop("text")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("pii_spans")).alias("spans"),
                        F.transform("pii_spans", lambda s: s["score"]).alias("scores"))
