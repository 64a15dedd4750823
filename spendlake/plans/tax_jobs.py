"""Tax jobs: templates, rule-based returns, exports and model-mapped returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import tax
from spendlake.plans.common import out_dir, tables, write_and_read
from spendlake.session import stage


def tax_template_scan(spark: SparkSession, tables_dir: str,
                      report_dir: str | None = None) -> DataFrame:
    """Parse every template; users with ledger rows but no valid template are
    written to an error report beside the scan instead of getting an empty return."""
    t = tables(spark, tables_dir)
    root = out_dir(spark, "tax_template_scan", report_dir)
    tax.users_without_return(t.tax_templates, t.expenses).write.parquet(f"{root}/missing")
    return tax.tax_template_scan(t.tax_templates)


def tax_rule_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the demo mapping's salary and 80D amounts."""
    return tax.tax_rule_amounts(tables(spark, tables_dir).expenses)


def tax_template_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's template with Salary and 80D set where their sections exist."""
    t = tables(spark, tables_dir)
    return tax.tax_template_fill(t.tax_templates, t.expenses)


def tax_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total income, total deductions and taxable income of each filled return."""
    t = tables(spark, tables_dir)
    return tax.tax_summary(t.tax_templates, t.expenses)


def tax_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filled return as its twelve printed lines."""
    t = tables(spark, tables_dir)
    return tax.tax_statement_lines(t.tax_templates, t.expenses)


def tax_return_export(spark: SparkSession, tables_dir: str,
                      output: str | None = None) -> DataFrame:
    """Write one JSON return per line (text files) and return ``(user_id, return_json)``."""
    t = tables(spark, tables_dir)
    returns = stage(tax.tax_return_export(t.tax_templates, t.expenses))
    path = out_dir(spark, "tax_return_export", output)
    returns.select("return_json").write.text(f"{path}/returns")
    returns.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def tax_return_generate(spark: SparkSession, tables_dir: str,
                        output: str | None = None) -> DataFrame:
    """Produce every rule-based return: JSON documents, statement lines, totals and a
    report of users with ledger rows but no valid template."""
    t = tables(spark, tables_dir)
    path = out_dir(spark, "tax_return_generate", output)
    returns = stage(tax.generated_returns(t.tax_templates, t.expenses))
    tax.users_without_return(t.tax_templates, t.expenses).write.parquet(f"{path}/missing")
    (returns.select(tax.return_json(F.col("_doc")))
     .write.text(f"{path}/returns"))
    tax.statement_lines(returns).write.parquet(f"{path}/statement_lines")
    summary = returns.select("user_id", "salary_set", "deduction_80d_set", "total_income",
                             "total_deductions", "taxable_income")
    return write_and_read(summary, f"{path}/summary")


def tax_model_map(spark: SparkSession, tables_dir: str, mapper: tax.Mapper,
                  output: str | None = None) -> DataFrame:
    """Ask ``mapper`` once per user for a filled return; store and return the answers."""
    t = tables(spark, tables_dir)
    answers = tax.tax_model_map(t.tax_templates, t.expenses, mapper)
    return write_and_read(answers, out_dir(spark, "tax_model_map", output))


def tax_return_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, totals of the model's return when usable, else the rule-based one."""
    t = tables(spark, tables_dir)
    resolved = tax.tax_return_resolve(t.tax_templates, t.expenses, t.tax_model_responses)
    return resolved.select(*tax.RESOLVE_COLUMNS)


def tax_return_with_model(spark: SparkSession, tables_dir: str, mapper: tax.Mapper,
                          output: str | None = None) -> DataFrame:
    """Map every return through ``mapper``, falling back to the rule-based return."""
    t = tables(spark, tables_dir)
    path = out_dir(spark, "tax_return_with_model", output)
    answers = write_and_read(tax.tax_model_map(t.tax_templates, t.expenses, mapper),
                             f"{path}/answers")
    resolved = tax.tax_return_resolve(t.tax_templates, t.expenses, answers)
    return write_and_read(resolved.select(*tax.RESOLVE_COLUMNS, "return_json"),
                          f"{path}/returns")
