import datetime as dt

import pytest

from spendlake.__main__ import find_job, main
from spendlake.plans import budget_jobs
from tests import fixtures as fx


def test_find_job_by_name():
    assert find_job("budget_status_report") is budget_jobs.budget_status_report
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_run_a_job_to_parquet(spark, tmp_path):
    tables = tmp_path / "tables"
    fx.ledger(spark).write.parquet(str(tables / "expenses.parquet"))
    fx.budgets(spark).write.parquet(str(tables / "budgets.parquet"))
    out = str(tmp_path / "out")
    main(["budget_status_report", str(tables), "--as-of", fx.AS_OF.isoformat(),
          "--output", out])
    rows = {r.category: r.status for r in spark.read.parquet(out).collect()}
    assert rows["Shopping"] == "Over Budget" and len(rows) == 5
    with pytest.raises(SystemExit):
        main(["receipt_extract", str(tables)])
    with pytest.raises(SystemExit):
        main(["ledger_quick_stats", str(tables), "--as-of", dt.date(2024, 1, 1).isoformat()])
