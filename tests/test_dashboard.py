from decimal import Decimal as D

from spendlake.operators import budgets, spending
from spendlake.plans.dashboard_jobs import dashboard
from tests import fixtures as fx


def test_dashboard_panels_match_their_queries(spark):
    tx, budget_table = fx.ledger(spark), fx.budgets(spark)
    [page] = dashboard(tx, budget_table, fx.AS_OF, recent=3).collect()
    [kpis] = spending.dashboard_kpis(tx, ["user_id"]).collect()
    assert (page.total_spent, page.mean_amount, page.n_transactions, page.n_categories) == (
        kpis.total_spent, kpis.mean_amount, kpis.n_transactions, kpis.n_categories)
    shares = {r.category: r.total for r in spending.spend_by_category(tx, ["user_id"]).collect()}
    assert {c.category: c.total for c in page.categories} == shares
    assert [r.position for r in page.recent] == [1, 2, 3]
    assert page.recent[0].label == "Kiosk: ₹10.00"
    status = {r.category: r.status for r in
              budgets.budget_status_report(budget_table, tx, fx.AS_OF).collect()}
    assert {b.category: b.status for b in page.budgets} == status
    assert {b.category: b.spent for b in page.budgets}["Food"] == D("80.00")
