import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import tax
from tests import fixtures as fx

FULL = {"PersonalInformation": {"Name": "Test Filer"},
        "IncomeDetails": {"Salary": 1, "OtherIncome": 100, "Interest": 25},
        "Deduction": {"80C": 150, "Other": 0}}


def variants():
    no_ded = {k: v for k, v in FULL.items() if k != "Deduction"}
    empty_ded = dict(FULL, Deduction={})
    big_80c = dict(FULL, Deduction={"80C": 1000, "Other": 0})
    extra = dict(FULL, Verification={"Place": "Home"}, IncomeDetails={
        "Salary": 1, "OtherIncome": 100, "Interest": 25, "Note": "text"})
    return {1: FULL, 2: no_ded, 3: empty_ded, 4: big_80c, 5: extra}


def templates(spark, broken=()):
    rows = [(uid, json.dumps(doc), fx.T0) for uid, doc in variants().items()]
    rows += [(uid, text, fx.T0) for uid, text in broken]
    return spark.createDataFrame(rows, schemas.TAX_TEMPLATES)


def ledger(spark, users=(1, 2, 3, 4, 5, 6)):
    rows = []
    for uid in users:
        for row in fx.ledger_rows():
            rows.append((row[0] + 100 * uid, uid, *row[2:]))
    return spark.createDataFrame(rows, schemas.EXPENSES)


def test_rule_amounts(spark):
    got = {r.user_id: (r.salary, r.deduction_80d) for r in tax.tax_rule_amounts(ledger(spark)).collect()}
    assert got[1] == (D("500.00"), D("40.00"))


def test_summary_cases(spark):
    got = {r.user_id: (r.total_income, r.total_deductions, r.taxable_income)
           for r in tax.tax_summary(templates(spark), ledger(spark)).collect()}
    assert got[1] == (D("625.00"), D("190.00"), D("435.00"))
    assert got[2] == (D("625.00"), D("0.00"), D("625.00"))
    assert got[3] == (D("625.00"), D("40.00"), D("585.00"))
    assert got[4] == (D("625.00"), D("1040.00"), D("0.00"))
    assert got[5] == (D("625.00"), D("190.00"), D("435.00"))


def test_fill_sets_only_existing_sections(spark):
    got = {r.user_id: r for r in tax.tax_template_fill(templates(spark), ledger(spark)).collect()}
    assert got[1].income["Salary"] == D("500.00") and got[1].deductions["80D"] == D("40.00")
    assert got[2].deductions is None
    assert got[3].deductions == {"80D": D("40.00")}
    assert got[5].income["Note"] == D("0.00")
    assert got[1].name == "Test Filer" and got[1].pan is None


def test_statement_lines(spark):
    lines = tax.tax_statement_lines(templates(spark), ledger(spark)).filter("user_id = 2")
    got = {r.line_no: r for r in lines.collect()}
    assert len(got) == 12
    assert got[1].text == "Test Filer" and got[2].text == "ABCDE1234F" and got[1].amount is None
    assert got[4].text == "123, Sample Street, City"
    assert got[5].amount == D("500.00") and got[6].amount == D("100.00")
    assert got[8].amount == D("0.00") and got[8].label == "80D"
    assert got[10].amount == D("625.00") and got[12].section == "Summary"
    assert got[5].text is None


def test_export_keeps_every_section(spark):
    got = {r.user_id: json.loads(r.return_json)
           for r in tax.tax_return_export(templates(spark), ledger(spark)).collect()}
    expected = json.loads(json.dumps(variants()[5]))
    expected["IncomeDetails"]["Salary"] = 500.0
    expected["Deduction"]["80D"] = 40.0
    assert got[5] == expected
    assert "Deduction" not in got[2]


def test_invalid_and_missing_templates(spark):
    broken = [(6, '{"IncomeDetails": {"Salary": 1}')]
    scan = {r.user_id: r for r in tax.tax_template_scan(templates(spark, broken)).collect()}
    assert scan[6].valid is False and scan[6].income is None
    assert scan[5].other_sections == ["Verification"]
    missing = {r.user_id: r.reason for r in tax.users_without_return(
        templates(spark, broken), ledger(spark, users=(1, 6, 7))).collect()}
    assert missing == {6: "template is not a JSON object", 7: "no template"}
    summary = {r.user_id for r in tax.tax_summary(templates(spark, broken), ledger(spark)).collect()}
    assert 6 not in summary


def test_resolve_takes_whole_documents(spark):
    model_doc = {"IncomeDetails": {"Salary": 1000, "Bonus": "x"}, "Deduction": {"80C": 10}}
    rows = [(1, "`" * 3 + "json\n" + json.dumps(model_doc) + "\n" + "`" * 3, None),
            (2, "{}", None), (3, None, "quota"), (4, "Sure! " + json.dumps(model_doc), None)]
    responses = spark.createDataFrame(rows, schemas.TAX_MODEL_RESPONSES)
    got = {r.user_id: r for r in tax.tax_return_resolve(templates(spark), ledger(spark),
                                                        responses).collect()}
    assert got[1].source == "model" and got[1].total_income == D("1000.00")
    assert got[1].total_deductions == D("10.00") and got[1].taxable_income == D("990.00")
    assert all(got[u].source == "rules" for u in (2, 3, 4, 5))
    assert got[2].total_income == D("625.00")


def test_template_files_reader(spark, tmp_path):
    from spendlake.sources.files import template_files
    folder = tmp_path / "templates"
    folder.mkdir()
    (folder / "7.json").write_text(json.dumps(FULL), encoding="utf-8")
    (folder / "notes.txt").write_text("not a template", encoding="utf-8")
    rows = template_files(spark, str(folder)).collect()
    assert [(r.user_id, json.loads(r.template)) for r in rows] == [(7, FULL)]
    scan = tax.tax_template_scan(template_files(spark, str(folder))).collect()
    assert scan[0].valid and scan[0].name == "Test Filer"


def test_receipt_files_reader(spark, tmp_path):
    from spendlake.sources.files import receipt_files
    folder = tmp_path / "uploads" / "u1"
    folder.mkdir(parents=True)
    # Made-up bytes behind image signatures.
    (folder / "a.JPG").write_bytes(b"\xff\xd8\xff" + b"0" * 10)
    (folder / "b.png").write_bytes(b"\x89PNG" + b"0" * 10)
    (folder / "c.pdf").write_bytes(b"%PDF")
    names = sorted(r.path.rsplit("/", 1)[-1] for r in receipt_files(spark, str(tmp_path / "uploads")).collect())
    assert names == ["a.JPG", "b.png"]


def test_custom_rules_fill_their_sections(spark):
    rules = (tax.TaxRule("Food", tax.INCOME, "Bonus", "food_bonus"),
             tax.TaxRule("Shopping", tax.DEDUCTION, "80G", "gift"))
    amounts = tax.tax_rule_amounts(ledger(spark), rules)
    filled = {r.user_id: r for r in tax.fill_returns(templates(spark), amounts, rules).collect()}
    assert filled[1].income["Bonus"] == D("1079.00") and filled[1].income["Salary"] == D("1.00")
    assert filled[1].deductions["80G"] == D("100.01")
    assert filled[2].deductions is None
    docs = {r.user_id: json.loads(r.j) for r in tax.fill_returns(templates(spark), amounts, rules)
            .select("user_id", tax.return_json(F.col("_doc"), rules).alias("j")).collect()}
    assert docs[1]["IncomeDetails"]["Bonus"] == 1079.0 and docs[1]["Deduction"]["80G"] == 100.01
