import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import alerts, budgets, receipts
from spendlake.operators.spending import dashboard_kpis
from spendlake.streaming import (alerts_stream, budgets_stream, ledger_stream, metrics_stream,
                                 receipts_stream)
from tests import fixtures as fx
from tests.streams import write_part
from tests.test_ledger import entries
from tests.test_receipts import AT, CASES, OK


def tables_dir(spark, tmp_path):
    root = str(tmp_path / "tables")
    fx.ledger(spark).write.parquet(f"{root}/expenses.parquet")
    fx.budgets(spark).write.parquet(f"{root}/budgets.parquet")
    fx.categories(spark).write.parquet(f"{root}/categories.parquet")
    spark.createDataFrame([], schemas.RECEIPT_CORRECTIONS).write.parquet(
        f"{root}/receipt_corrections.parquet")
    return root


def split(rows, parts):
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_alerts_stream_matches_batch_across_restart(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    chunks = split(fx.ledger_rows(), 3)
    for i, rows in enumerate(chunks[:2]):
        write_part(src, f"p{i}", schemas.EXPENSES, rows, i)
    first = alerts_stream.budget_alerts_stream(spark, tables, work, src, 1)
    assert {r.id for r in first.collect()} == {3, 4, 5, 6}
    write_part(src, "p2", schemas.EXPENSES, chunks[2], 2)
    final = alerts_stream.budget_alerts_stream(spark, tables, work, src, 1)
    expected = alerts.budget_alerts(fx.ledger(spark), fx.budgets(spark))
    assert sorted(final.collect()) == sorted(expected.collect())


def test_ledger_stream_drops_late_redeliveries(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    rows = [tuple(r) for r in entries(spark).collect()]
    late = (1, None, "Cafe", 12.5, "Food", None, None, dt.datetime(2024, 4, 1))
    for i, part in enumerate(split(rows, 2)):
        write_part(src, f"p{i}", schemas.EXPENSE_ENTRIES, part, i)
    first = ledger_stream.ledger_ingest_stream(spark, tables, work_dir=work, source=src,
                                               max_files_per_trigger=1)
    write_part(src, "p9", schemas.EXPENSE_ENTRIES, [late], 9)
    final = ledger_stream.ledger_ingest_stream(spark, tables, work_dir=work, source=src,
                                               max_files_per_trigger=1)
    got = final.collect()
    assert sorted(r.entry_id for r in got) == [1, 2, 12, 13]
    assert len({r.id for r in got}) == 4 and min(r.id for r in got) > 9
    assert first.count() == 4
    one = [r for r in got if r.entry_id == 1][0]
    assert one.transaction_date == dt.date(2024, 3, 10)


def test_budget_stream_ignores_older_late_changes(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    later = fx.T0 + dt.timedelta(days=1)
    parts = [[(2, 1, "Food", D("120.00"), later), (3, 1, "Other", D("10.00"), later)],
             [(1, 1, "Food", D("150.00"), fx.T0), (4, 1, "Other", D("11.00"), fx.T0),
              (5, 1, "Food", D("-1.00"), later + dt.timedelta(days=1))]]
    for i, rows in enumerate(parts):
        write_part(src, f"p{i}", schemas.BUDGET_CHANGES, rows, i)
    final = budgets_stream.budget_upsert_stream(spark, tables, work, src, 1)
    changes = spark.createDataFrame(parts[0] + parts[1], schemas.BUDGET_CHANGES)
    expected = budgets.budget_upsert(fx.budgets(spark), changes)
    def key(r):
        return (r.user_id, r.category, r.monthly_limit, r.created_at, r.is_new)

    assert sorted(map(key, final.collect())) == sorted(map(key, expected.collect()))
    again = budgets_stream.budget_upsert_stream(spark, tables, work, src, 1)
    assert sorted(again.collect()) == sorted(final.collect())


def test_metric_streams_match_batch(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src = str(tmp_path / "in")
    chunks = split(fx.ledger_rows(), 3)
    for i, rows in enumerate(chunks[:2]):
        write_part(src, f"p{i}", schemas.EXPENSES, rows, i)
    kpi_work, month_work = str(tmp_path / "k"), str(tmp_path / "m")
    metrics_stream.dashboard_kpis_stream(spark, tables, kpi_work, src, 1)
    metrics_stream.monthly_spend_stream(spark, tables, month_work, src, 1)
    write_part(src, "p2", schemas.EXPENSES, chunks[2], 2)
    kpis = metrics_stream.dashboard_kpis_stream(spark, tables, kpi_work, src, 1)
    assert sorted(kpis.collect()) == sorted(dashboard_kpis(fx.ledger(spark), ["user_id"]).collect())
    monthly = {(r.category, r.month): (r.spent, r.n_rows) for r in
               metrics_stream.monthly_spend_stream(spark, tables, month_work, src, 1).collect()}
    assert monthly[("Food", dt.date(2024, 3, 1))] == (D("80.00"), 2)
    assert len(monthly) == 7


def test_receipts_stream_decides_each_receipt_once(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    rows = [(rid, 1, 1, text, None, AT) for rid, text in CASES.items()]
    first = rows + [(71, 1, 1, None, "timeout", AT), (72, 1, 1, "oops", None, AT)]
    second = [(71, 1, 2, OK, None, AT), (72, 1, 2, OK, None, AT), (1, 1, 2, "{}", None, AT)]
    write_part(src, "p0", schemas.RECEIPT_RESPONSES, first, 0)
    receipts_stream.receipts_ingest_stream(spark, tables, work_dir=work, source=src,
                                           max_files_per_trigger=1)
    write_part(src, "p1", schemas.RECEIPT_RESPONSES, second, 1)
    final = receipts_stream.receipts_ingest_stream(spark, tables, work_dir=work, source=src,
                                                   max_files_per_trigger=1)
    vocab = load_vocabulary(fx.categories(spark), "personal")
    everything = spark.createDataFrame(first + second, schemas.RECEIPT_RESPONSES)
    expected = (receipts.classify_receipts(everything, spark.createDataFrame(
        [], schemas.RECEIPT_CORRECTIONS), vocab).filter(F.col("status") == "accepted"))
    assert sorted(r.receipt_id for r in final.collect()) == sorted(
        r.receipt_id for r in expected.collect())
    ids = [r.id for r in final.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 9


def test_extract_stream_sends_each_file_once(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    # Made-up image bytes.
    images = [(i, 1, f"u1/r{i}.jpg", AT, 3, b"img") for i in range(1, 5)]
    write_part(src, "p0", schemas.RECEIPT_IMAGES, images[:2], 0)
    def extract(content, categories):
        return f"{len(content)} {categories[6]}"

    receipts_stream.receipt_extract_stream(spark, tables, extract, work_dir=work, source=src,
                                           max_files_per_trigger=1)
    write_part(src, "p1", schemas.RECEIPT_IMAGES, images[1:], 1)
    final = receipts_stream.receipt_extract_stream(spark, tables, extract, work_dir=work,
                                                   source=src, max_files_per_trigger=1)
    got = final.collect()
    assert sorted(r.receipt_id for r in got) == [1, 2, 3, 4]
    assert all(r.response == "3 Other" for r in got)


def test_continuous_stream_can_be_started_and_stopped(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    write_part(src, "p0", schemas.EXPENSES, fx.ledger_rows(), 0)
    query = metrics_stream.start_monthly_spend_stream(spark, tables, work, src, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    current = metrics_stream.current_monthly_spend(spark, work)
    assert current.count() == 7


def test_stream_starts_on_an_empty_folder(spark, tmp_path):
    tables = tables_dir(spark, tmp_path)
    src, work = tmp_path / "in", str(tmp_path / "work")
    src.mkdir()
    empty = metrics_stream.monthly_spend_stream(spark, tables, work, str(src), 1)
    assert empty.count() == 0
    write_part(str(src), "p0", schemas.EXPENSES, fx.ledger_rows(), 0)
    assert metrics_stream.monthly_spend_stream(spark, tables, work, str(src), 1).count() == 7


def test_change_log_snapshots_keep_results_exact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metrics_stream, "COMPACT_EVERY", 2)
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i, rows in enumerate(split(fx.ledger_rows(), 5)):
        write_part(src, f"p{i}", schemas.EXPENSES, rows, i)
    got = metrics_stream.dashboard_kpis_stream(spark, tables, work, src, 1)
    assert sorted(got.collect()) == sorted(dashboard_kpis(fx.ledger(spark), ["user_id"]).collect())
    assert (tmp_path / "work" / "changes_snapshots").exists()


def test_budget_stream_with_snapshots_matches_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(budgets_stream, "COMPACT_EVERY", 1)
    tables = tables_dir(spark, tmp_path)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    at = [fx.T0 + dt.timedelta(hours=h) for h in range(6)]
    parts = [[(1, 1, "Food", D("120.00"), at[3]), (2, 2, "Food", D("5.00"), at[1])],
             [(3, 1, "Food", D("150.00"), at[0]), (4, 2, "Food", D("6.00"), at[2]),
              (5, 3, "Other", D("7.00"), at[1])],
             [(6, 2, "Food", D("4.00"), at[2]), (7, 3, "Other", D("8.00"), at[0]),
              (8, 1, "Shopping", D("50.00"), at[5])]]
    for i, rows in enumerate(parts):
        write_part(src, f"p{i}", schemas.BUDGET_CHANGES, rows, i)
    final = budgets_stream.budget_upsert_stream(spark, tables, work, src, 1)
    changes = spark.createDataFrame([r for p in parts for r in p], schemas.BUDGET_CHANGES)
    expected = budgets.budget_upsert(fx.budgets(spark), changes)

    def key(r):
        return (r.user_id, r.category, r.monthly_limit, r.created_at, r.is_new)

    assert sorted(map(key, final.collect())) == sorted(map(key, expected.collect()))
    ids = [r.id for r in final.collect()]
    assert len(ids) == len(set(ids)) and max(ids) == 7
