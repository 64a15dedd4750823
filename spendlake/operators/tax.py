"""Template-driven tax returns.

A user's template is a JSON object with a ``PersonalInformation`` section and
two open-keyed amount sections, ``IncomeDetails`` and ``Deduction``. The demo
mapping fills ``IncomeDetails.Salary`` with the user's all-time spending in
Other and ``Deduction.80D`` with spending in Healthcare, each only when its
section exists. This is a demonstration mapping, not tax law. Templates are
read with Spark's variant type, so unknown sections and keys survive
unchanged into the exported return.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.documents import (filter_parsed, is_number, number_or_zero, trim_ws,
                                           variant_text, with_document, with_unfenced)
from spendlake.functions.ids import dense_ids
from spendlake.functions.money import exact_sum
from spendlake.schemas import MONEY_SUM
from spendlake.session import ship_with_tasks, stage

SUM_TYPE = MONEY_SUM.simpleString()
PERSONAL, INCOME, DEDUCTION = "PersonalInformation", "IncomeDetails", "Deduction"
SECTIONS = (PERSONAL, INCOME, DEDUCTION)
SALARY_KEY, DEDUCTION_80D_KEY = "Salary", "80D"


@dataclass(frozen=True)
class TaxRule:
    """Report a user's all-time spending in ``category`` as ``section.key`` of the return."""

    category: str
    section: str
    key: str
    column: str


# The demonstration mapping: spending in Other is reported as salary and spending in
# Healthcare as the 80D deduction. It is a demo of the template filling, not tax law.
DEMO_RULES = (TaxRule("Other", INCOME, SALARY_KEY, "salary"),
              TaxRule("Healthcare", DEDUCTION, DEDUCTION_80D_KEY, "deduction_80d"))
PERSONAL_FIELDS = [("name", "Name"), ("pan", "PAN"), ("date_of_birth", "DateOfBirth"),
                   ("address", "Address")]

# Printed return: placeholders shown for missing personal details, in line order.
PERSONAL_PLACEHOLDERS = ["John Doe", "ABCDE1234F", "1990-01-01", "123, Sample Street, City"]
# Printed return: (section, label, key) of the amount lines 5 to 9.
AMOUNT_LINES = [("Income Details", "Salary", INCOME, "Salary"),
                ("Income Details", "Other Income", INCOME, "OtherIncome"),
                ("Deductions", "80C", DEDUCTION, "80C"),
                ("Deductions", "80D", DEDUCTION, "80D"),
                ("Deductions", "Other", DEDUCTION, "Other")]
SUMMARY_LINES = [("Summary", "Total Income", "total_income"),
                 ("Summary", "Total Deductions", "total_deductions"),
                 ("Summary", "Taxable Income", "taxable_income")]
PERSONAL_LABELS = ["Name", "PAN", "Date of Birth", "Address"]


def with_template(df: DataFrame, text: str = "template") -> DataFrame:
    """Parse each template once: add ``valid`` and the document ``_doc`` (a variant)."""
    parsed = with_document(df, F.col(text), "_tmpl", min_keys=0)
    return parsed.withColumnRenamed("_tmpl_ok", "valid").withColumnRenamed("_tmpl_doc", "_doc")


def _section(doc: Column, name: str) -> Column:
    """A top-level section as ``map<string, variant>``; null when absent or not an object."""
    return F.try_variant_get(doc, f"$.{name}", "map<string,variant>")


def _amounts(section: Column) -> Column:
    """Section values as money: JSON numbers rounded half up, anything else 0."""
    return F.transform_values(section, lambda _, x: number_or_zero(x, SUM_TYPE))


def return_sections(doc: Column) -> tuple[Column, Column]:
    """``(income, deductions)`` amount maps of a parsed return document."""
    return _amounts(_section(doc, INCOME)), _amounts(_section(doc, DEDUCTION))


def return_fields(doc: Column) -> list[Column]:
    """Personal fields, amount maps and other top-level keys of a parsed return document."""
    top = F.try_variant_get(doc, "$", "map<string,variant>")
    personal = _section(doc, PERSONAL)
    fields = [variant_text(personal[key]).alias(col) for col, key in PERSONAL_FIELDS]
    others = F.sort_array(F.filter(F.map_keys(top), lambda k: ~k.isin(*SECTIONS)))
    income, deductions = return_sections(doc)
    return [*fields, income.alias("income"), deductions.alias("deductions"),
            others.alias("other_sections")]


def tax_template_scan(templates: DataFrame) -> DataFrame:
    """Every template: whether it is a JSON object, its personal fields and amount sections."""
    return with_template(templates).select("user_id", "valid", *return_fields(F.col("_doc")))


def tax_rule_amounts(tx: DataFrame, rules: tuple[TaxRule, ...] = DEMO_RULES) -> DataFrame:
    """Per user with ledger rows: the all-time spending each rule maps into the return.

    With the demo rules the columns are ``salary`` (spending in Other) and
    ``deduction_80d`` (spending in Healthcare); categories compare exactly.
    """
    return (tx.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(*[exact_sum(F.when(F.col("category") == r.category, F.col("amount")))
                   .alias(r.column) for r in rules]))


def _set_key(section: Column, key: str, value: Column) -> Column:
    """``section`` with ``key`` replaced or added; a null section stays null."""
    return F.when(section.isNotNull(),
                  F.map_concat(F.map_filter(section, lambda k, _: k != key),
                               F.create_map(F.lit(key), value)))


SECTION_COLUMNS = {INCOME: "income", DEDUCTION: "deductions"}


def fill_returns(templates: DataFrame, amounts: DataFrame,
                 rules: tuple[TaxRule, ...] = DEMO_RULES) -> DataFrame:
    """Filled returns of users with ledger rows and a valid template.

    Each rule's key is replaced or added in its section when the section is an
    object; absent sections stay absent. Carries the template text and its
    parsed document (``_doc``) for export alongside the filled ``income`` and
    ``deductions`` maps.
    """
    parsed = filter_parsed(with_template(templates), F.col("valid")).select(
        "user_id", "template", "_doc", *return_fields(F.col("_doc")))
    filled = parsed.join(amounts, "user_id")
    for rule in rules:
        section = SECTION_COLUMNS[rule.section]
        filled = filled.withColumn(section, _set_key(F.col(section), rule.key, F.col(rule.column)))
    return filled


def _total(section: Column) -> Column:
    zero = F.lit(0).cast(SUM_TYPE)
    return F.coalesce(F.aggregate(F.map_values(section), zero,
                                  lambda acc, x: (acc + x).cast(SUM_TYPE)), zero)


def with_totals(returns: DataFrame) -> DataFrame:
    """Add total income, total deductions and taxable income (never below 0)."""
    return (returns
            .withColumn("total_income", _total(F.col("income")))
            .withColumn("total_deductions", _total(F.col("deductions")))
            .withColumn("taxable_income",
                        F.greatest(F.col("total_income") - F.col("total_deductions"),
                                   F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)))


FILLED_COLUMNS = ["user_id", "name", "pan", "date_of_birth", "address", "income", "deductions"]
SUMMARY_COLUMNS = ["user_id", "total_income", "total_deductions", "taxable_income"]


def tax_template_fill(templates: DataFrame, tx: DataFrame) -> DataFrame:
    return fill_returns(templates, tax_rule_amounts(tx)).select(*FILLED_COLUMNS)


def tax_summary(templates: DataFrame, tx: DataFrame) -> DataFrame:
    return with_totals(fill_returns(templates, tax_rule_amounts(tx))).select(*SUMMARY_COLUMNS)


def statement_lines(returns: DataFrame) -> DataFrame:
    """The printed return as twelve ``(line_no, section, label, text, amount)`` rows per user."""
    no_amount = F.lit(None).cast(SUM_TYPE)
    no_text = F.lit(None).cast("string")
    lines = []
    for i, ((col, _), label, default) in enumerate(
            zip(PERSONAL_FIELDS, PERSONAL_LABELS, PERSONAL_PLACEHOLDERS), start=1):
        lines.append(F.struct(F.lit(i).alias("line_no"), F.lit("Personal Information").alias("section"),
                              F.lit(label).alias("label"),
                              F.coalesce(F.col(col), F.lit(default)).alias("text"),
                              no_amount.alias("amount")))
    maps = {INCOME: F.col("income"), DEDUCTION: F.col("deductions")}
    for i, (section, label, which, key) in enumerate(AMOUNT_LINES, start=5):
        value = F.coalesce(F.try_element_at(maps[which], F.lit(key)), F.lit(0).cast(SUM_TYPE))
        lines.append(F.struct(F.lit(i).alias("line_no"), F.lit(section).alias("section"),
                              F.lit(label).alias("label"), no_text.alias("text"),
                              value.cast(SUM_TYPE).alias("amount")))
    for i, (section, label, col) in enumerate(SUMMARY_LINES, start=10):
        lines.append(F.struct(F.lit(i).alias("line_no"), F.lit(section).alias("section"),
                              F.lit(label).alias("label"), no_text.alias("text"),
                              F.col(col).cast(SUM_TYPE).alias("amount")))
    return returns.select("user_id", F.inline(F.array(*lines)))


def tax_statement_lines(templates: DataFrame, tx: DataFrame) -> DataFrame:
    return statement_lines(with_totals(fill_returns(templates, tax_rule_amounts(tx))))


def return_json(doc: Column, rules: tuple[TaxRule, ...] = DEMO_RULES) -> Column:
    """A parsed template as compact JSON with each rule's key set in sections that exist.

    Every other section and key passes through unchanged. Rule amounts are
    read from the columns named by the rules.
    """
    top = F.try_variant_get(doc, "$", "map<string,variant>")
    sections = {name: _section(doc, name) for name in SECTION_COLUMNS}
    filled = dict(sections)
    for rule in rules:
        filled[rule.section] = _set_key(filled[rule.section], rule.key,
                                        F.col(rule.column).cast("variant"))

    def rebuild(k, v):
        out = F.when(F.lit(False), v)
        for name, section in sections.items():
            out = out.when((k == name) & section.isNotNull(), F.to_variant_object(filled[name]))
        return out.otherwise(v)

    return F.to_json(F.to_variant_object(F.transform_values(top, rebuild)))


def tax_return_export(templates: DataFrame, tx: DataFrame) -> DataFrame:
    """Each filled return as one compact JSON document, every template section kept."""
    filled = fill_returns(templates, tax_rule_amounts(tx))
    return filled.select("user_id", return_json(F.col("_doc")).alias("return_json"))


def generated_returns(templates: DataFrame, tx: DataFrame) -> DataFrame:
    """Filled returns with what was written into them and their totals."""
    returns = with_totals(fill_returns(templates, tax_rule_amounts(tx)))
    return returns.select(
        "user_id", "template", "_doc", "name", "pan", "date_of_birth", "address", "income", "deductions",
        "salary", "deduction_80d",
        F.col("income")[SALARY_KEY].alias("salary_set"),
        F.col("deductions")[DEDUCTION_80D_KEY].alias("deduction_80d_set"),
        "total_income", "total_deductions", "taxable_income")


def users_without_return(templates: DataFrame, tx: DataFrame) -> DataFrame:
    """Users with ledger rows but no valid template, with the reason."""
    parsed = with_template(templates).select("user_id", "valid")
    users = tx.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (users.join(parsed, "user_id", "left").filter(~F.coalesce("valid", F.lit(False)))
            .select("user_id", F.when(F.col("valid").isNull(), F.lit("no template"))
                    .otherwise(F.lit("template is not a JSON object")).alias("reason")))


# Model-mapped returns ---------------------------------------------------

@dataclass(frozen=True)
class Mapper:
    """An external model that fills returns, asked twice; both callables return JSON text.

    ``assign(template, transactions)`` says which of the given ledger rows count for which amount of the
    return: a list of objects with ``id``, ``section`` and ``key``. ``fill(template, amounts)`` gets the
    user's totals, a list of objects with ``section``, ``key``, ``amount`` and ``transactions`` (how many
    rows), and returns the filled return.
    """

    assign: Callable[[str, str], str]
    fill: Callable[[str, str], str]


#: Ledger rows that one call of ``assign`` gets, at most.
PAGE_ROWS = 500
#: Answers that a task holds before it passes them on.
ASKED_TOGETHER = 16
ASSIGNED = "array<struct<id:bigint,section:string,key:string>>"


def transaction_pages(tx: DataFrame, rows: int) -> DataFrame:
    """``(user_id, page, transactions)``: users' ledger rows as JSON lists of at most ``rows``.

    Rows are numbered across all users by user and date, and pages are stretches of these numbers, so no
    task needs a user's whole history.
    """
    numbered = dense_ids(tx.filter(F.col("user_id").isNotNull()), 0, "_at",
                         ["user_id", "transaction_date", "id"])
    row = F.struct(*[c for c in tx.columns if c != "user_id"])
    return (numbered.groupBy("user_id", F.expr(f"_at div {int(rows)}").alias("page"))
            .agg(F.sort_array(F.collect_list(F.struct("_at", row.alias("row")))).alias("_rows"))
            .select("user_id", "page", F.to_json(F.col("_rows.row")).alias("transactions")))


def answers(batches: Iterator[pa.RecordBatch], call: Callable[[str, str], str], about: str,
            kept: list[str]) -> Iterator[pa.RecordBatch]:
    """``kept`` columns with the answer or error to each row's ``template`` and ``about``.

    Pages are long, so few are taken out of a batch at a time, and their answers passed on.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ASKED_TOGETHER):
            part = batch.slice(start, ASKED_TOGETHER)
            responses, errors = [], []
            for template, given in zip(part["template"], part[about]):
                try:
                    text = call(template.as_py(), given.as_py())
                    if text is None:
                        raise ValueError("mapper returned no text")
                    responses.append(str(text))
                    errors.append(None)
                except Exception as err:  # a failed call is recorded, never fatal
                    responses.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pa.RecordBatch.from_arrays(
                [*(part[name] for name in kept), pa.array(responses, pa.string()), pa.array(errors, pa.string())],
                names=[*kept, "response", "error"])


def _ask(inputs: DataFrame, call: Callable[[str, str], str], about: str) -> DataFrame:
    """Call once per row with ``template`` and ``about``; keep the answer or error and the other columns."""
    kept = [f for f in inputs.schema.fields if f.name not in ("template", about)]
    schema = T.StructType([*kept, T.StructField("response", T.StringType()), T.StructField("error", T.StringType())])
    names = [f.name for f in kept]
    return stage(inputs.mapInArrow(lambda batches: answers(batches, call, about, names), schema))


def tax_model_map(templates: DataFrame, tx: DataFrame, mapper: Mapper) -> DataFrame:
    """Ask ``mapper`` for each user's filled return: ``(user_id, response, error)``.

    It first sees all ledger rows, at most ``PAGE_ROWS`` in a call, and assigns them to amounts of the
    return. Spark adds these up, and one last call per user fills the return from the totals, so the
    number of pages changes nothing. A row counts once for an amount; ids that aren't the user's are
    ignored. Answers are stored, never asked for again; a failed or unreadable one gives its user an ``error``.
    """
    ship_with_tasks(sys.modules["spendlake"])
    forms = templates.select("user_id", "template")
    pages = transaction_pages(tx, PAGE_ROWS)
    # Each page gets its own copy of the template, so a busy user's pages stay where they are.
    keys = pages.select("user_id", "page").join(forms, "user_id")
    answers = _ask(pages.join(keys, ["user_id", "page"]), mapper.assign, "transactions")
    read = with_unfenced(answers, "response", "_body").withColumn("_lines", F.from_json("_body", ASSIGNED))
    bad = F.coalesce("error", F.when(F.col("_lines").isNull(), F.lit("the answer is not a JSON list")))
    users = read.groupBy("user_id").agg(F.min_by(bad, F.when(bad.isNotNull(), F.col("page"))).alias("error"))

    lines = read.select("user_id", F.explode("_lines").alias("_line")).select("user_id", "_line.*").distinct()
    totals = (lines.join(tx.select("id", "user_id", "amount"), ["id", "user_id"])
              .groupBy("user_id", "section", "key")
              .agg(exact_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("transactions"))
              .groupBy("user_id").agg(F.to_json(F.sort_array(F.collect_list(
                  F.struct("section", "key", "amount", "transactions")))).alias("amounts")))
    ready = (users.filter("error is null").join(forms, "user_id").join(totals, "user_id", "left")
             .select("user_id", "template", F.coalesce("amounts", F.lit("[]")).alias("amounts")))
    failed = users.filter("error is not null").select("user_id", F.lit(None).cast("string").alias("response"), "error")
    return _ask(ready, mapper.fill, "amounts").unionByName(failed)


def model_documents(responses: DataFrame) -> DataFrame:
    """Per user, the model's return when it is a non-empty JSON object (else nulls).

    The fence is removed and the answer parsed once; ``model_json`` is the
    document's text and ``model_doc`` the parsed document.
    """
    body = with_unfenced(responses.select("user_id", "response"), "response", "_body")
    parsed = with_document(body, F.col("_body"), "model", min_keys=1)
    return parsed.select("user_id", F.when(F.col("model_ok"), trim_ws(F.col("_body")))
                         .alias("model_json"), "model_doc")


def tax_return_resolve(templates: DataFrame, tx: DataFrame, responses: DataFrame) -> DataFrame:
    """Per user, the model's return when usable, else the rule-based one, with totals.

    A whole document is chosen; fields are never merged.
    """
    rules = fill_returns(templates, tax_rule_amounts(tx))
    chosen = rules.join(model_documents(responses), "user_id", "left")
    use_model = F.col("model_json").isNotNull()
    model_income, model_deductions = return_sections(F.col("model_doc"))
    picked = chosen.select(
        "user_id",
        F.when(use_model, F.lit("model")).otherwise(F.lit("rules")).alias("source"),
        F.when(use_model, model_income).otherwise(F.col("income")).alias("income"),
        F.when(use_model, model_deductions).otherwise(F.col("deductions")).alias("deductions"),
        F.when(use_model, F.col("model_json"))
        .otherwise(return_json(F.col("_doc"))).alias("return_json"))
    return with_totals(picked)


RESOLVE_COLUMNS = ["user_id", "source", "total_income", "total_deductions", "taxable_income"]


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER')"

_FILLED_SQL = f"""
WITH amounts AS (
  SELECT user_id,
         CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Other'), 0) AS DECIMAL(20,2)) AS salary,
         CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Healthcare'), 0) AS DECIMAL(20,2))
           AS deduction_80d
  FROM expenses WHERE user_id IS NOT NULL GROUP BY user_id
), v AS (
  SELECT user_id, template FROM tax_templates
  WHERE json_valid(template) AND json_type(template) = 'OBJECT'
), t AS (
  SELECT a.user_id, v.template AS j, a.salary, a.deduction_80d,
         COALESCE(json_type(v.template, '$.IncomeDetails') = 'OBJECT', FALSE) AS has_income,
         COALESCE(json_type(v.template, '$.Deduction') = 'OBJECT', FALSE) AS has_ded
  FROM amounts a JOIN v ON a.user_id = v.user_id
), kv AS (
  SELECT user_id, 'IncomeDetails' AS sec, unnest(json_keys(j, '$.IncomeDetails')) AS k, j
  FROM t WHERE has_income
  UNION ALL
  SELECT user_id, 'Deduction' AS sec, unnest(json_keys(j, '$.Deduction')) AS k, j
  FROM t WHERE has_ded
), vals AS (
  SELECT user_id, sec, k,
         CASE WHEN json_type(j, '$.' || sec || '."' || k || '"') IN {_NUMBER_TYPES}
              THEN TRY_CAST(json_extract(j, '$.' || sec || '."' || k || '"')::VARCHAR AS DECIMAL(20,2))
              ELSE CAST(0 AS DECIMAL(20,2)) END AS v
  FROM kv
), filled AS (
  SELECT user_id, sec, k, v FROM vals
  WHERE NOT ((sec = 'IncomeDetails' AND k = 'Salary') OR (sec = 'Deduction' AND k = '80D'))
  UNION ALL SELECT user_id, 'IncomeDetails', 'Salary', salary FROM t WHERE has_income
  UNION ALL SELECT user_id, 'Deduction', '80D', deduction_80d FROM t WHERE has_ded
), tot AS (
  SELECT t.user_id, t.j, t.has_income, t.has_ded, t.salary, t.deduction_80d,
         CAST(COALESCE((SELECT SUM(f.v) FROM filled f
                        WHERE f.user_id = t.user_id AND f.sec = 'IncomeDetails'), 0) AS DECIMAL(20,2))
           AS total_income,
         CAST(COALESCE((SELECT SUM(f.v) FROM filled f
                        WHERE f.user_id = t.user_id AND f.sec = 'Deduction'), 0) AS DECIMAL(20,2))
           AS total_deductions
  FROM t
)
"""

TAX_RULE_AMOUNTS_SQL = """
SELECT user_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Other'), 0) AS DECIMAL(20,2)) AS salary,
       CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Healthcare'), 0) AS DECIMAL(20,2))
         AS deduction_80d
FROM expenses WHERE user_id IS NOT NULL GROUP BY user_id
"""

TAX_SUMMARY_SQL = _FILLED_SQL + """
SELECT user_id, total_income, total_deductions,
       CAST(GREATEST(total_income - total_deductions, 0) AS DECIMAL(20,2)) AS taxable_income
FROM tot
"""

TAX_RETURN_GENERATE_SQL = _FILLED_SQL + """
SELECT user_id,
       CASE WHEN has_income THEN salary END AS salary_set,
       CASE WHEN has_ded THEN deduction_80d END AS deduction_80d_set,
       total_income, total_deductions,
       CAST(GREATEST(total_income - total_deductions, 0) AS DECIMAL(20,2)) AS taxable_income
FROM tot
"""

TAX_STATEMENT_LINES_SQL = _FILLED_SQL + """
, personal AS (
  SELECT user_id, j,
         CASE WHEN COALESCE(json_type(j, '$.PersonalInformation') = 'OBJECT', FALSE)
              THEN j END AS pj
  FROM tot
), lines AS (
  SELECT user_id, 1 AS line_no, 'Personal Information' AS section, 'Name' AS label,
         COALESCE(json_extract_string(pj, '$.PersonalInformation.Name'), 'John Doe') AS text,
         CAST(NULL AS DECIMAL(20,2)) AS amount FROM personal
  UNION ALL SELECT user_id, 2, 'Personal Information', 'PAN',
         COALESCE(json_extract_string(pj, '$.PersonalInformation.PAN'), 'ABCDE1234F'), NULL FROM personal
  UNION ALL SELECT user_id, 3, 'Personal Information', 'Date of Birth',
         COALESCE(json_extract_string(pj, '$.PersonalInformation.DateOfBirth'), '1990-01-01'), NULL
         FROM personal
  UNION ALL SELECT user_id, 4, 'Personal Information', 'Address',
         COALESCE(json_extract_string(pj, '$.PersonalInformation.Address'), '123, Sample Street, City'),
         NULL FROM personal
  UNION ALL SELECT t.user_id, 5, 'Income Details', 'Salary', NULL,
         COALESCE((SELECT v FROM filled f WHERE f.user_id = t.user_id AND sec = 'IncomeDetails'
                   AND k = 'Salary'), 0) FROM tot t
  UNION ALL SELECT t.user_id, 6, 'Income Details', 'Other Income', NULL,
         COALESCE((SELECT v FROM filled f WHERE f.user_id = t.user_id AND sec = 'IncomeDetails'
                   AND k = 'OtherIncome'), 0) FROM tot t
  UNION ALL SELECT t.user_id, 7, 'Deductions', '80C', NULL,
         COALESCE((SELECT v FROM filled f WHERE f.user_id = t.user_id AND sec = 'Deduction'
                   AND k = '80C'), 0) FROM tot t
  UNION ALL SELECT t.user_id, 8, 'Deductions', '80D', NULL,
         COALESCE((SELECT v FROM filled f WHERE f.user_id = t.user_id AND sec = 'Deduction'
                   AND k = '80D'), 0) FROM tot t
  UNION ALL SELECT t.user_id, 9, 'Deductions', 'Other', NULL,
         COALESCE((SELECT v FROM filled f WHERE f.user_id = t.user_id AND sec = 'Deduction'
                   AND k = 'Other'), 0) FROM tot t
  UNION ALL SELECT user_id, 10, 'Summary', 'Total Income', NULL, total_income FROM tot
  UNION ALL SELECT user_id, 11, 'Summary', 'Total Deductions', NULL, total_deductions FROM tot
  UNION ALL SELECT user_id, 12, 'Summary', 'Taxable Income', NULL,
         GREATEST(total_income - total_deductions, 0) FROM tot
)
SELECT user_id, CAST(line_no AS INTEGER) AS line_no, section, label, text,
       CAST(amount AS DECIMAL(20,2)) AS amount
FROM lines
"""

_MODEL_TRIMMED = r"regexp_replace(response, '^\s+|\s+$', '', 'g')"
_MODEL_BODY = f"""CASE WHEN starts_with({_MODEL_TRIMMED}, '```json')
               THEN CASE WHEN length({_MODEL_TRIMMED}) > 10
                         THEN substr({_MODEL_TRIMMED}, 8, length({_MODEL_TRIMMED}) - 10) ELSE '' END
             WHEN starts_with({_MODEL_TRIMMED}, '```')
               THEN CASE WHEN length({_MODEL_TRIMMED}) > 6
                         THEN substr({_MODEL_TRIMMED}, 4, length({_MODEL_TRIMMED}) - 6) ELSE '' END
             ELSE {_MODEL_TRIMMED} END"""

TAX_RETURN_RESOLVE_SQL = _FILLED_SQL + f"""
, mb AS (SELECT user_id, {_MODEL_BODY} AS body FROM tax_model_responses WHERE response IS NOT NULL),
m AS (
  SELECT user_id, body AS mj FROM mb
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
), mkv AS (
  SELECT user_id, 'IncomeDetails' AS sec, unnest(json_keys(mj, '$.IncomeDetails')) AS k, mj FROM m
  WHERE COALESCE(json_type(mj, '$.IncomeDetails') = 'OBJECT', FALSE)
  UNION ALL
  SELECT user_id, 'Deduction' AS sec, unnest(json_keys(mj, '$.Deduction')) AS k, mj FROM m
  WHERE COALESCE(json_type(mj, '$.Deduction') = 'OBJECT', FALSE)
), mvals AS (
  SELECT user_id, sec,
         CASE WHEN json_type(mj, '$.' || sec || '."' || k || '"') IN {_NUMBER_TYPES}
              THEN TRY_CAST(json_extract(mj, '$.' || sec || '."' || k || '"')::VARCHAR AS DECIMAL(20,2))
              ELSE CAST(0 AS DECIMAL(20,2)) END AS v
  FROM mkv
), mt AS (
  SELECT m.user_id,
         CAST(COALESCE((SELECT SUM(v) FROM mvals x WHERE x.user_id = m.user_id
                        AND x.sec = 'IncomeDetails'), 0) AS DECIMAL(20,2)) AS ti,
         CAST(COALESCE((SELECT SUM(v) FROM mvals x WHERE x.user_id = m.user_id
                        AND x.sec = 'Deduction'), 0) AS DECIMAL(20,2)) AS td
  FROM m
), r AS (
  SELECT tot.user_id, CASE WHEN mt.user_id IS NOT NULL THEN 'model' ELSE 'rules' END AS source,
         CASE WHEN mt.user_id IS NOT NULL THEN mt.ti ELSE tot.total_income END AS total_income,
         CASE WHEN mt.user_id IS NOT NULL THEN mt.td ELSE tot.total_deductions END AS total_deductions
  FROM tot LEFT JOIN mt ON tot.user_id = mt.user_id
)
SELECT user_id, source, total_income, total_deductions,
       CAST(GREATEST(total_income - total_deductions, 0) AS DECIMAL(20,2)) AS taxable_income
FROM r
"""
