"""Which budgets will probably be exceeded by the month's end, judged in mid-month.

The month's total is expected to be what is spent so far plus what the budget's category usually adds in
the rest of a month. How often budgets with such an expectation were exceeded in earlier months is
the chance. Everything is taken as it was known on the day of the forecast: an earlier month counts once
two months have passed, with the rows and budgets recorded by then. So later rows never change a forecast.

Spending is summed per user, category and month first; the rest works on a row per budget and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.schemas import MONEY_SUM

KEYS = ["user_id", "category"]
DAY = 15
#: Months before the first forecast that are learned from, and months that tell what is usual.
LEARNED_MONTHS = 12
USUAL_MONTHS = 6
#: Months after which an earlier month counts.
SETTLED_AFTER = 2
#: Steps in which an expectation is compared, as shares of the limit, and where they end.
STEP, LAST_STEP = 0.05, 60


def known_until(month: Column, day: int, later: int = 0) -> Column:
    """The end of the given day of a month, or of one so many months later."""
    return F.date_add(F.add_months(month, later), day).cast("timestamp_ntz")


def monthly_spending(tx: DataFrame, day: int) -> DataFrame:
    """Per user, category and month: all spending, what was known that day, and once the month counts."""
    month = F.trunc("transaction_date", "month")
    rows = tx.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull() & month.isNotNull())

    def known(later: int) -> Column:
        return F.sum(F.when(F.col("created_at") < known_until(F.col("month"), day, later), F.col("amount")))

    return (rows.select(*KEYS, month.alias("month"), "amount", "created_at").groupBy(*KEYS, "month")
            .agg(F.sum("amount").alias("spent"), known(0).alias("spent_so_far"), known(SETTLED_AFTER).alias("settled")))


def budget_overrun_forecast(budgets: DataFrame, tx: DataFrame, first_month: dt.date, last_month: dt.date,
                            day: int = DAY) -> DataFrame:
    """One row per budget and month with spending so far, the final figures, and the ``chance`` of an overrun."""
    months = F.sequence(F.add_months(F.lit(first_month), -LEARNED_MONTHS), F.lit(last_month), F.expr("interval 1 month"))
    limits = budgets.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull() & F.col("monthly_limit").isNotNull())
    rows = (limits.select(F.col("id").alias("budget_id"), *KEYS, "monthly_limit", F.col("created_at").alias("since"),
                          F.explode(months).alias("month"))
            .join(monthly_spending(tx, day), [*KEYS, "month"], "left"))
    rows = rows.select("budget_id", *KEYS, "monthly_limit", "since", "month",
                       *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("spent", "spent_so_far", "settled")])

    usual = (Window.partitionBy("budget_id").orderBy("month")
             .rowsBetween(1 - SETTLED_AFTER - USUAL_MONTHS, -SETTLED_AFTER))
    limit, so_far = F.col("monthly_limit"), F.col("spent_so_far")
    expected = so_far + F.coalesce(F.avg(F.col("settled") - so_far).over(usual), F.lit(0))
    over = so_far > limit
    rows = rows.withColumn("_like", F.when(over, LAST_STEP + 1).when(limit <= 0, -1).otherwise(
        F.greatest(F.least(F.floor(expected / limit / STEP), F.lit(LAST_STEP)), F.lit(0))))

    number = F.year("month") * 12 + F.month("month")
    counts = F.col("since") < known_until(F.col("month"), day, SETTLED_AFTER)
    past = Window.partitionBy("_like").orderBy("_number").rangeBetween(Window.unboundedPreceding, -SETTLED_AFTER)
    learned = (rows.groupBy("_like", "month", number.alias("_number"))
               .agg(F.count_if(counts).alias("n"), F.count_if(counts & (F.col("settled") > limit)).alias("exceeded"))
               .select("_like", "month", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("_n"),
                       F.coalesce(F.sum("exceeded").over(past), F.lit(0)).alias("_exceeded")))
    # Where little is known yet, a budget is exceeded if it is so already.
    chance = (F.col("_exceeded") + 2 * over.cast("int")) / (F.col("_n") + 2)
    return (rows.filter(F.col("month") >= F.lit(first_month)).join(learned, ["_like", "month"])
            .select("budget_id", "month", *KEYS, "monthly_limit", "spent_so_far", "spent",
                    (F.col("spent") > limit).alias("exceeded"), chance.alias("chance")))
