"""The tax mapper sees every transaction, in pages. All rows and templates are made up for the test."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from spendlake.operators import tax

TEMPLATE = {"IncomeDetails": {"OtherIncome": 500, "Note": "x"}, "Deduction": {"80D": 7}, "Year": 2025}


def assign(template: str, transactions: str) -> str:
    """The clinic's rows are deductions; one row is named twice, and one belongs to somebody else."""
    rows = json.loads(transactions)
    if any(r["vendor"] == "Broken" for r in rows):
        raise ValueError("no")
    if any(r["vendor"] == "Chatty" for r in rows):
        return "I would rather not."
    lines = [{"id": r["id"], "section": "Deduction", "key": "80D"} for r in rows if r["vendor"] == "Clinic"]
    return "```json\n" + json.dumps(lines * 2 + [{"id": 1, "section": "Deduction", "key": "80D"}]) + "\n```"


def capped(template: str, amounts: str) -> str:
    """At most 2,500 can be deducted in a year."""
    doc = json.loads(template)
    doc["Deduction"]["80D"] = min(2_500, sum(a["amount"] for a in json.loads(amounts)))
    return json.dumps(doc)


def ledger(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "id bigint, user_id bigint, vendor string, amount double").selectExpr(
        "id", "user_id", "vendor", "cast(amount as decimal(10,2)) amount", "date'2025-01-01' transaction_date")


def templates(spark, users):
    return spark.createDataFrame([(u, json.dumps(TEMPLATE)) for u in users], "user_id bigint, template string")


@pytest.mark.parametrize("page", [1, 3, 500])
def test_pages_change_nothing(spark, monkeypatch, page):
    monkeypatch.setattr(tax, "PAGE_ROWS", page)
    rows = [(1, 9, "Shop", 1.0)]
    rows += [(100 + i, 1, "Clinic", 300.0) for i in range(10)]  # 3,000 in few rows
    rows += [(200 + i, 2, "Clinic", 100.0) for i in range(30)]  # and in many
    rows += [(300 + i, 3, "Clinic" if i % 2 else "Shop", 10.25) for i in range(7)]
    rows += [(400, 4, "Shop", 5.0), (None, None, "Clinic", 5.0)]
    found = {r.user_id: r for r in tax.tax_model_map(
        templates(spark, [1, 2, 3, 4, 5]), ledger(spark, rows), tax.Mapper(assign, capped)).collect()}
    assert all(r.error is None for r in found.values())
    assert {u: json.loads(r.response) for u, r in found.items()} == {
        u: TEMPLATE | {"Deduction": {"80D": amount}} for u, amount in {1: 2_500, 2: 2_500, 3: 30.75, 4: 0}.items()}


def test_failures_belong_to_their_user(spark, monkeypatch):
    monkeypatch.setattr(tax, "PAGE_ROWS", 1)
    tx = ledger(spark, [(2, 1, "Clinic", 1.0), (3, 2, "Broken", 1.0), (4, 3, "Chatty", 1.0)])
    silent = tax.Mapper(assign, lambda template, amounts: None)
    found = tax.tax_model_map(templates(spark, [1, 2, 3]), tx, silent).collect()
    assert {r.user_id: (r.response, r.error) for r in found} == {
        1: (None, "ValueError: mapper returned no text"), 2: (None, "ValueError: no"),
        3: (None, "the answer is not a JSON list")}


def test_answers_leave_a_large_batch_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"user_id": list(range(100)), "template": ["{}"] * 100, "amounts": ["[]"] * 100})
    asked = []
    parts = tax.answers(iter([batch]), lambda template, amounts: asked.append(amounts) or template, "amounts", ["user_id"])
    assert next(parts).num_rows == len(asked) == tax.ASKED_TOGETHER < 100
    assert sum(part.num_rows for part in parts) + tax.ASKED_TOGETHER == len(asked) == 100
