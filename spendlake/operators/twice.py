"""Purchases that a user both typed in and scanned, so that spending isn't counted twice.

A typed and a scanned row of one user can pair if their dates and amounts are close. Pairs of the same
vendor come first, then those fewer days apart, then those with the smaller difference in amount, then
by ids; a pair counts if neither of its rows is in an earlier one. That order needs no single task: a pair that
is the best one left for both of its rows can be taken at once, and so can all such pairs in every turn.

Rows that agree in all that counts are one group, taken in order of their ids, so a purchase entered a
thousand times is one candidate and not a million pairs. Candidates meet by user, week and band of amounts,
which spreads a busy user over many tasks. Most purchases are recorded once; rows without any of the other
kind nearby are left out before all that.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.ids import dense_ids
from spendlake.functions.vendors import vendor_key
from spendlake.schemas import MONEY
from spendlake.session import stage

TYPED, SCANNED = "manual_entry", "receipt_scan"
MAX_DAYS = 3
MAX_DIFFERENCE = 0.01


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows numbered by group and id (``at``)."""
    return stage(dense_ids(rows.select(*keys, "id"), 0, "at", [*keys, "id"]))


def _cells(side: str, max_days: int, max_difference: float, scale: int = 1) -> Column:
    """Cells of days and amounts: that of a typed row ("t"), or all those within reach of a scanned one ("s")."""
    step = scale * max(2 * max_difference, 0.001)
    width = scale * (2 * max_days + 1)
    day, amount = F.unix_date("transaction_date"), F.col("amount").cast("double")

    def band(value: Column, slack: float) -> Column:
        return F.floor(F.log(F.greatest(value, F.lit(0.005))) / step + slack)

    if side == "t":
        return F.array(F.struct(F.floor(day / width).alias("week"), band(amount, 0).alias("band")))
    weeks = F.array_distinct(F.array(F.floor((day - max_days) / width), F.floor((day + max_days) / width)))
    bands = F.sequence(band(amount * (1 - max_difference), -1e-6), band(amount * (1 + max_difference), 1e-6))
    return F.flatten(F.transform(weeks, lambda week: F.transform(
        bands, lambda b: F.struct(week.alias("week"), b.alias("band")))))


def near_other_kind(rows: DataFrame, max_days: int, max_difference: float) -> DataFrame:
    """Typed and scanned rows that share a cell with one of the other kind; no other row can pair.

    The cells are larger than those in which candidates meet, so that fewer copies of rows are shuffled.
    """
    cells = (F.when(F.col("source_type") == TYPED, _cells("t", max_days, max_difference, 2))
             .otherwise(_cells("s", max_days, max_difference, 2)))
    cell = Window.partitionBy("user_id", "cell")
    return (rows.withColumn("row", F.monotonically_increasing_id()).withColumn("cell", F.explode(cells))
            .withColumn("low", F.min("source_type").over(cell)).withColumn("high", F.max("source_type").over(cell))
            .filter("low < high").dropDuplicates(["row"]).select(rows.columns))


def _candidates(typed: DataFrame, scanned: DataFrame, same: list[str], max_days: int, max_difference: float) -> DataFrame:
    """Pairs of groups that are close enough, with their first rows and numbers of rows."""
    def groups(rows: DataFrame, side: str) -> DataFrame:
        found = rows.groupBy(*same, "transaction_date", "amount").agg(F.min("at").alias("at"), F.count("*").alias("left"))
        return found.select(*same, F.explode(_cells(side, max_days, max_difference)).alias("cell"), F.col("transaction_date").alias(f"{side}_date"),
                            F.col("amount").alias(f"{side}_amount"), F.col("at").alias(side), F.col("at").alias(f"{side}_at"),
                            F.col("left").alias(f"{side}_left"))

    days = F.abs(F.datediff("t_date", "s_date"))
    apart = F.abs(F.col("t_amount") - F.col("s_amount"))
    return (groups(typed, "t").join(groups(scanned, "s"), [*same, "cell"])
            .filter((days <= max_days) & (apart <= F.col("s_amount") * F.lit(Decimal(str(max_difference)))))
            .select("t", "t_at", "t_left", "s", "s_at", "s_left", days.alias("days"), apart.alias("apart")))


def _match(typed: DataFrame, scanned: DataFrame, same: list[str], max_days: int, max_difference: float) -> DataFrame:
    """(typed_id, scanned_id) of the pairs that count, among rows that agree in ``same``."""
    keys = [*same, "transaction_date", "amount"]
    typed, scanned = _numbered(typed, keys), _numbered(scanned, keys)
    ids = {"t": typed.select(F.col("at").alias("t_at"), F.col("id").alias("t_id")),
           "s": scanned.select(F.col("at").alias("s_at"), F.col("id").alias("s_id"))}
    open_ = stage(_candidates(typed, scanned, same, max_days, max_difference))
    taken = typed.sparkSession.createDataFrame([], "t bigint, s bigint, t_at bigint, s_at bigint, n bigint")
    while not open_.isEmpty():
        ranked = open_.join(ids["t"], "t_at").join(ids["s"], "s_at")
        best, tied = F.lit(True), F.lit(False)
        for side in ("t", "s"):
            order = Window.partitionBy(side).orderBy("days", "apart", "t_id", "s_id")
            follows = F.lead(F.struct("days", "apart")).over(order)
            ranked = (ranked.withColumn(f"{side}_place", F.row_number().over(order))
                      .withColumn(f"{side}_tied", F.coalesce(follows == F.struct("days", "apart"), F.lit(False))))
            best, tied = best & (F.col(f"{side}_place") == 1), tied | F.col(f"{side}_tied")
        # Groups without an equally good partner pair off as far as they go.
        n = F.when(tied, F.lit(1).cast("bigint")).otherwise(F.least("t_left", "s_left"))
        turn = stage(ranked.filter(best).select("t", "s", "t_at", "s_at", n.alias("n")))
        taken = taken.unionByName(turn)
        for side in ("t", "s"):
            used = F.coalesce("n", F.lit(0))
            open_ = (open_.join(turn.select(side, "n"), side, "left")
                     .withColumn(f"{side}_at", F.col(f"{side}_at") + used)
                     .withColumn(f"{side}_left", F.col(f"{side}_left") - used).drop("n"))
        open_ = stage(open_.filter("t_left > 0 and s_left > 0"))
    each = taken.select("t_at", "s_at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("i"))
    return (each.select((F.col("t_at") + F.col("i")).alias("t_at"), (F.col("s_at") + F.col("i")).alias("s_at"))
            .join(ids["t"], "t_at").join(ids["s"], "s_at")
            .select(F.col("t_id").alias("typed_id"), F.col("s_id").alias("scanned_id")))


def purchases_recorded_twice(tx: DataFrame, max_days: int = MAX_DAYS, max_difference: float = MAX_DIFFERENCE) -> DataFrame:
    """One row per typed entry with the receipt of the same purchase.

    Pairs are at most ``max_days`` apart, and their amounts differ by at most ``max_difference`` times the scanned one.
    Rows without user or date, or with an amount of 0 or less, take no part.
    """
    rows = (tx.filter(F.col("source_type").isin(TYPED, SCANNED) & F.col("user_id").isNotNull()
                      & F.col("transaction_date").isNotNull() & (F.col("amount") > 0))
            .select("id", "user_id", "amount", "transaction_date", "source_type",
                    F.coalesce(vendor_key(F.col("vendor")), F.lit("")).alias("vendor")))
    rows = stage(near_other_kind(rows, max_days, max_difference))
    typed, scanned = (rows.filter(F.col("source_type") == kind) for kind in (TYPED, SCANNED))
    named = stage(_match(typed.filter("vendor <> ''"), scanned.filter("vendor <> ''"), ["user_id", "vendor"],
                         max_days, max_difference))
    # What is left has no partner of the same vendor, so vendors count no more.
    others = _match(typed.join(named, typed["id"] == named["typed_id"], "left_anti"),
                    scanned.join(named, scanned["id"] == named["scanned_id"], "left_anti"), ["user_id"],
                    max_days, max_difference)
    pairs = named.withColumn("same_vendor", F.lit(True)).unionByName(others.withColumn("same_vendor", F.lit(False)))
    first = typed.select(F.col("id").alias("typed_id"), "user_id", F.col("amount").cast(MONEY).alias("typed_amount"),
                         F.col("transaction_date").alias("typed_on"))
    second = scanned.select(F.col("id").alias("scanned_id"), F.col("amount").cast(MONEY).alias("scanned_amount"),
                            F.col("transaction_date").alias("scanned_on"))
    return (pairs.join(first, "typed_id").join(second, "scanned_id")
            .select("typed_id", "scanned_id", "user_id", "typed_amount", "scanned_amount",
                    F.abs(F.datediff("typed_on", "scanned_on")).alias("days_apart"), "same_vendor"))
