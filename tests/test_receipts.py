import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import receipts as r
from tests import fixtures as fx

AT = dt.datetime(2024, 3, 15, 10, 0, 0)
FENCE = "`" * 3
OK = '{"vendor":"Cafe","date":"2024-03-01","total_amount":12.5,"category":"Food","items":[]}'


def doc(vendor='"Cafe"', date='"2024-03-01"', amount="12.5", category='"Food"'):
    fields = []
    for key, value in (("vendor", vendor), ("date", date), ("total_amount", amount),
                       ("category", category)):
        if value is not None:
            fields.append(f'"{key}":{value}')
    return "{" + ",".join(fields + ['"items":[]']) + "}"


# Made-up extractor answers covering fences, prose, bad JSON and odd field values.
CASES = {
    1: OK, 2: f"{FENCE}json\n{OK}\n{FENCE}", 3: f"{FENCE}\n{OK}\n{FENCE}", 4: f"  \n\t{OK}\n ",
    10: f"{FENCE}json {OK}", 11: f"{FENCE}JSON {OK} {FENCE}", 12: f"Here: {OK}", 13: f"{OK} thanks",
    14: "{}", 15: "[]", 16: "null", 17: f"[{OK}]", 18: OK.replace('"', "'"), 19: "", 20: OK[:-5],
    21: '{"vendor":"Cafe","vendor":"Cafe","total_amount":1}',
    30: doc(amount='"12.5"'), 31: doc(amount='" 12.5 "'), 32: doc(amount=None),
    33: doc(amount="null"), 34: doc(amount='""'), 35: doc(amount='"1,234.50"'),
    36: doc(amount='"₹12"'), 37: doc(amount="-5"), 38: doc(amount="12.345"),
    39: doc(amount="true"),
    40: doc(category='"food"'), 41: doc(category='"Fuel"'), 42: doc(category=None),
    50: doc(date='"2024-1-5"'), 51: doc(date='"2024-02-30"'), 52: doc(date='"05/01/2024"'),
    53: doc(date='"2024-01-05T10:00"'), 54: doc(date=None),
    60: doc(vendor=None), 61: doc(vendor="null"), 62: doc(vendor='""'), 63: doc(vendor='" "'),
}


def responses(spark, extra=()):
    rows = [(rid, 1, 1, text, None, AT) for rid, text in CASES.items()]
    rows += list(extra)
    return spark.createDataFrame(rows, schemas.RECEIPT_RESPONSES)


def no_corrections(spark):
    return spark.createDataFrame([], schemas.RECEIPT_CORRECTIONS)


def test_parse_cases(spark):
    got = {row.receipt_id: row for row in r.responses_parse(responses(spark)).collect()}
    assert {k for k, v in got.items() if v.parsed} == set(CASES) - set(range(10, 22))
    assert got[2].json_text == OK and got[4].json_text == OK


def test_normalize_fields(spark):
    got = {row.receipt_id: row for row in r.receipts_normalize(responses(spark)).collect()}
    assert (got[1].vendor, got[1].amount, got[1].category, got[1].transaction_date,
            got[1].description) == ("Cafe", D("12.50"), "Food", dt.date(2024, 3, 1),
                                    "Receipt from Cafe")
    assert got[30].amount == D("12.50") and got[31].amount == D("12.50")
    assert all(got[k].amount == D("0.00") for k in (32, 33, 34, 35, 36, 39))
    assert got[37].amount == D("-5.00") and got[38].amount == D("12.35")
    assert got[50].transaction_date == dt.date(2024, 1, 5)
    assert all(got[k].transaction_date == AT.date() for k in (51, 52, 53, 54))
    assert got[60].vendor == "" and got[61].vendor == "" and got[63].vendor == " "
    assert got[42].category is None and got[40].category == "food"


def test_category_resolve(spark):
    vocab = load_vocabulary(fx.categories(spark), "personal")
    tx = fx.ledger(spark).withColumn("category", F.when(F.col("id") == 1, "food ")
                                     .otherwise(F.col("category")))
    got = {row.id: row.category_resolved for row in r.category_resolve(tx, vocab).collect()}
    assert got[1] == "Other" and got[9] == "Other" and got[3] == "Transportation"
    business = load_vocabulary(fx.categories(spark), "business")
    got = {row.id: row.category_resolved for row in r.category_resolve(tx, business).collect()}
    assert got[3] == "Logistics" and got[5] == "Utilities"


def test_classification_and_statuses(spark):
    vocab = load_vocabulary(fx.categories(spark), "personal")
    extra = [(70, 1, 1, None, "timeout", AT), (70, 1, 2, None, "timeout", AT),
             (71, 1, 1, None, "timeout", AT), (71, 1, 2, OK, None, AT),
             (72, 1, 1, "oops", None, AT), (72, 1, 2, OK, None, AT)]
    got = {row.receipt_id: row for row in
           r.classify_receipts(responses(spark, extra), no_corrections(spark), vocab).collect()}
    status = {k: v.status for k, v in got.items()}
    assert status[70] == "failed" and status[71] == "accepted" and status[72] == "parse_reject"
    for k in (1, 2, 3, 4, 30, 31, 38, 40, 41, 42, 50, 51, 63):
        assert status[k] == "accepted", k
    for k in range(10, 22):
        assert status[k] == "parse_reject", k
    for k in (32, 33, 34, 35, 36, 37, 60, 61, 62):
        assert status[k] == "validation_reject", k
    assert got[40].category == "Other" and got[41].category == "Other"
    assert got[1].raw_data == OK
    summary = r.receipt_reject_summary(
        r.classify_receipts(responses(spark, extra), no_corrections(spark), vocab)).collect()
    [row] = summary
    assert row.n_receipts == len(CASES) + 3
    assert row.n_failed + row.n_parse_rejects + row.n_validation_rejects + row.n_accepted == row.n_receipts


def test_business_fallback(spark):
    vocab = load_vocabulary(fx.categories(spark), "business")
    got = {row.receipt_id: row for row in
           r.classify_receipts(responses(spark), no_corrections(spark), vocab).collect()}
    assert got[41].category == "Logistics" and got[1].category == "Logistics"


def test_corrections_latest_non_null_per_field(spark):
    rows = [(1, 5, "Old", None, None, None, AT), (2, 5, "New", None, "food", None,
                                                 AT + dt.timedelta(hours=1)),
            (3, 5, None, D("9.99"), None, dt.date(2024, 2, 1), AT),
            (4, 5, "Tie", None, None, None, AT + dt.timedelta(hours=1))]
    corrections = spark.createDataFrame(rows, schemas.RECEIPT_CORRECTIONS)
    [row] = r.receipt_corrections_latest(corrections).collect()
    assert (row.vendor, row.amount, row.category, row.transaction_date, row.n_corrections) == (
        "Tie", D("9.99"), "food", dt.date(2024, 2, 1), 4)
    vocab = load_vocabulary(fx.categories(spark), "personal")
    answers = spark.createDataFrame([(5, 1, 1, doc(amount="-1"), None, AT)], schemas.RECEIPT_RESPONSES)
    [fixed] = r.classify_receipts(answers, corrections, vocab).collect()
    assert fixed.status == "accepted" and fixed.amount == D("9.99")
    assert fixed.vendor == "Tie" and fixed.category == "Other"
    assert fixed.description == "Receipt from Cafe"


def test_extract_keeps_failures(spark):
    # Made-up image bytes; the extractor fails on empty files.
    rows = [(1, 1, "a/r1.JPG", AT, 3, b"abc"), (2, 1, "a/r2.png", AT, 0, b""),
            (3, 1, "a/r3.pdf", AT, 3, b"abc"), (4, 1, "a.b/r4", AT, 3, b"abc")]
    images = spark.createDataFrame(rows, schemas.RECEIPT_IMAGES)

    def extractor(content, categories):
        if not content:
            raise ValueError("empty")
        return f"{len(content)}:{categories[0]}"

    got = {row.receipt_id: row for row in r.receipt_extract(images, extractor, ["Food"]).collect()}
    assert set(got) == {1, 2}
    assert got[1].response == "3:Food" and got[1].error is None
    assert got[2].response is None and "empty" in got[2].error


@pytest.mark.parametrize("text", ['{"a":1}]', '{"a":1}] junk', '{"a":1}} junk', '{"a":1},{"b":2}'])
def test_text_after_a_document_is_rejected(spark, text):
    from spendlake.functions.documents import with_document
    df = spark.createDataFrame([(text,)], "t string")
    assert not with_document(df, F.col("t"), "d", 0).first().d_ok


def test_refresh_and_reruns_give_the_same_rows(spark, sf_dir, tmp_path):
    from spendlake.plans import ledger_jobs, receipt_jobs
    folder = str(tmp_path / "ledger")
    first = sorted(map(tuple, receipt_jobs.ledger_refresh(spark, sf_dir, ledger_dir=folder).collect()), key=str)
    failed = spark.read.parquet(f"{folder}/failed_receipts").count()
    again = sorted(map(tuple, receipt_jobs.ledger_refresh(spark, sf_dir, ledger_dir=folder).collect()), key=str)
    assert first == again and spark.read.parquet(f"{folder}/failed_receipts").count() == failed
    entries = ledger_jobs.ledger_batch_ingest(spark, sf_dir, ledger_dir=folder)
    answers = receipt_jobs.receipts_ingest(spark, sf_dir, ledger_dir=folder)
    assert entries.count() == sum(r[2] for r in first) > 0 and answers.count() == sum(r[3] for r in first) > 0
    ids = [r.id for r in spark.read.parquet(f"{folder}/appended", f"{sf_dir}/expenses.parquet").select("id").collect()]
    assert len(ids) == len(set(ids)) == sum(r[1] for r in first)
