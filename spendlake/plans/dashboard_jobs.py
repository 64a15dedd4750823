"""The dashboard page as data, and category suggestions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import budgets, spending, suggest
from spendlake.plans.common import DEFAULT_AS_OF, DEFAULT_VOCABULARY, tables


def dashboard(tx: DataFrame, budget_table: DataFrame, as_of: dt.date,
              recent: int = 10) -> DataFrame:
    """One row per user with every panel of the dashboard page.

    Each panel is its own query — headline metrics, category shares, recent
    transactions and budget bars for ``as_of``'s month — and the panels meet
    in joins on ``user_id``. Panel lists are bounded per user: categories the
    user spent in, ``recent`` rows, and the user's budgets. Rows without a user
    are one group, which has no budgets.
    """
    kpis = spending.dashboard_kpis(tx, ["user_id"])
    shares = (spending.spend_by_category(tx, ["user_id"])
              .groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct("category", "total", "share")))
                   .alias("categories")))
    latest = (spending.recent_transactions(tx, recent)
              .groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "position", "vendor", "amount_text", "category", "transaction_date",
                  "source_type", "label"))).alias("recent")))
    bars = (budgets.budget_status_report(budget_table.filter(F.col("user_id").isNotNull()),
                                         tx, as_of)
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                "category", "monthly_limit", "spent", "percentage", "status", "progress")))
                 .alias("budgets")))
    view = _beside(_beside(kpis, shares, "left"), latest, "left")
    return _beside(view, bars, "full_outer")


def _beside(panels: DataFrame, panel: DataFrame, how: str) -> DataFrame:
    """Join one more panel by user, where no user equals no user."""
    other = panel.withColumnRenamed("user_id", "_user")
    joined = panels.join(other, panels["user_id"].eqNullSafe(other["_user"]), how)
    return joined.withColumn("user_id", F.coalesce("user_id", "_user")).drop("_user")


def dashboard_view(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   recent: int = 10) -> DataFrame:
    """One row per user with headline metrics, category shares, recent rows and budget bars."""
    t = tables(spark, tables_dir)
    return dashboard(t.expenses, t.budgets, as_of, recent)


def category_suggest(spark: SparkSession, tables_dir: str,
                     vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Suggested vocabulary categories for rows with a missing or unknown category."""
    t = tables(spark, tables_dir)
    return suggest.category_suggest(t.expenses, load_vocabulary(t.categories, vocabulary))
