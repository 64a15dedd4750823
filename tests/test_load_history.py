"""New loads leave the files of earlier ones alone, unless keys or ids may meet."""

import datetime as dt

from spendlake import schemas
from spendlake.functions.ids import KEY_BLOCK, key_ranges
from spendlake.sources.ledger_store import LedgerStore
from spendlake.streaming.receipts_stream import without_repeats


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def entries(spark, *ids):
    return spark.createDataFrame([(i, 1, "Shop") for i in ids], "entry_id bigint, user_id bigint, vendor string").selectExpr(
        "*", "cast(1 as decimal(10,2)) as amount", "'Food' as category", "date'2025-01-01' as transaction_date",
        "'' as description", "false as is_recurring", "'manual_entry' as source_type", "cast(null as string) as raw_data")


def test_ranges_hold_every_key(spark):
    far = 50 * KEY_BLOCK
    keys = spark.createDataFrame([(k,) for k in (3, 5, far + 1, -1, None, 9 * far)], "k bigint")
    assert key_ranges(keys, "k") == [(-KEY_BLOCK, KEY_BLOCK - 1), (far, far + KEY_BLOCK - 1),
                                     (9 * far, 9 * far + KEY_BLOCK - 1)]
    assert key_ranges(keys, "k", 2) == [(-KEY_BLOCK, far + KEY_BLOCK - 1), (9 * far, 9 * far + KEY_BLOCK - 1)]
    assert key_ranges(keys.filter("false"), "k") == []


def test_loads_look_only_where_keys_may_be(spark, scratch):
    base = spark.createDataFrame([], schemas.EXPENSES)
    store = LedgerStore(spark, base, f"{scratch}/loads", f"{scratch}/rejects")
    at = dt.datetime(2025, 1, 1)
    first = store.append(entries(spark, 1, 2, 3), "entry_id", at)
    assert sorted(r.id for r in first.collect()) == [1, 2, 3]
    fresh = store.undecided(entries(spark, 3, 4, 10**9), "entry_id")
    assert sorted(r.entry_id for r in fresh.collect()) == [4, 10**9]
    assert "GreaterThanOrEqual(entry_id" in plan(fresh)
    second = store.append(entries(spark, 3, 4, 10**9), "entry_id", at)
    assert sorted(r.id for r in second.collect()) == [4, 5]
    assert store.high_water() == 5


def test_new_images_are_not_shuffled(spark, scratch):
    images = spark.range(100).selectExpr("id as receipt_id", "cast(repeat('x', 1000) as binary) as content")
    images.write.parquet(f"{scratch}/images")
    done = spark.range(95, 200).withColumnRenamed("id", "receipt_id")
    fresh = without_repeats(spark.read.parquet(f"{scratch}/images"), done)
    text = plan(fresh)
    assert "BroadcastHashJoin LeftAnti" in text and "hashpartitioning" not in text
    assert fresh.count() == 95
