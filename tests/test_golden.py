"""A 17-row export with hand-worked results for the ledger, the reports and the budget."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from kassa import jobs

from fixtures import CREDITS_ARE_INCOME, GOLDEN, export_rows, write_tables


@pytest.fixture(scope="module")
def golden(spark, scratch_dir):
    # Refunds of these two categories keep them; any other credit is income.
    kept = [(k, "raw_category", "equals", c, c) for k, c in enumerate(["travel", "utilities"])]
    return write_tables(spark, os.path.join(scratch_dir, "golden"), export_rows(GOLDEN), rules=kept + CREDITS_ARE_INCOME)


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys) if len(keys) > 1 else getattr(r, keys[0]): r for r in rows}


def test_ledger_rows_ids_and_categories(spark, golden):
    ledger = jobs.build_ledger(spark, golden).orderBy("id").collect()
    expected = [
        (1, Decimal("-50"), "expense", "groceries", "needs"),
        (2, Decimal("3000"), "income", "income", "unknown"),
        (3, Decimal("-1000"), "expense", "rent", "needs"),
        (4, Decimal("-200"), "expense", "restaurants", "wants"),
        (5, Decimal("-10"), "expense", "leisure", "wants"),
        (6, Decimal("-9"), "expense", "shopping", "wants"),
        (7, Decimal("-100"), "expense", "investments", "savings"),
        (8, Decimal("-31"), "expense", "education", "unknown"),
        (9, Decimal("80"), "income", "travel", "wants"),
        (10, Decimal("20"), "income", "income", "unknown"),
        (11, Decimal("10"), "income", "utilities", "needs"),
        (12, Decimal("0"), "income", "other", "wants"),
        (13, Decimal("1000"), "income", "income", "unknown"),
        (14, Decimal("-930"), "expense", "rent", "needs"),
        (15, Decimal("-70"), "expense", "savings", "savings"),
        (16, Decimal("-5"), "expense", None, "unknown"),
    ]
    got = [(r.id, r.amount, r.transaction_type, r.category, r.parent_category) for r in ledger]
    assert got == expected
    assert [r.amount_cents for r in ledger][:3] == [-5000, 300000, -100000]


def test_spend_panel(spark, golden):
    rows = _by(jobs.month_spend_panel(spark, golden).collect(), "month", "parent_category")
    assert rows[("January", "needs")].total == Decimal("1050")
    assert rows[("January", "needs")].relative == "75%"
    assert rows[("January", "wants")].relative_amount == pytest.approx(15.642857, abs=1e-6)
    assert rows[("January", "wants")].relative == "16%"
    assert rows[("January", "savings")].relative == "8%"
    assert rows[("January", "unknown")].relative == "3%"
    assert rows[("February", "savings")].relative == "8%"  # 7.000000000000001 rounds up
    assert rows[("March", "unknown")].relative == "100%"
    assert rows[("January", "needs")].total_text == "1.050,00 €"
    assert [rows[("January", g)].position for g in ("needs", "wants", "savings", "unknown")] == [1, 2, 3, 4]
    assert len(rows) == 7


def test_monthly_budget(spark, golden):
    rows = _by(jobs.monthly_budget(spark, golden).collect(), "month")
    assert len(rows) == 12
    jan, feb, mar, apr = rows["January"], rows["February"], rows["March"], rows["April"]
    assert (jan.total_income, jan.total_expense, jan.needs) == (Decimal("3110"), Decimal("1400"), Decimal("1050"))
    assert (jan.limit_need, jan.limit_want, jan.limit_savings) == pytest.approx((1555, 933, 622))
    assert (jan.headroom, jan.surplus) == pytest.approx((505, 505))
    assert (feb.headroom, feb.surplus) == pytest.approx((-430, 430))
    assert (mar.total_expense, mar.limit_need, mar.surplus) == (Decimal("5"), 0, 0)
    assert (apr.total_income, apr.total_expense, apr.surplus) == (Decimal("0"), Decimal("0"), 0)


def test_budget_allocation(spark, golden):
    rows = _by(jobs.budget_allocation(spark, golden).collect(), "month", "parent_category")
    assert rows[("January", "savings")].total == pytest.approx(605)
    assert rows[("January", "needs")].relative == pytest.approx(0.551181, abs=1e-6)
    assert rows[("February", "savings")].relative == pytest.approx(0.349650, abs=1e-6)
    assert rows[("March", "savings")].total == 0 and rows[("March", "savings")].relative == 0
    assert rows[("March", "unknown")].relative == 1
    assert rows[("April", "savings")].total == 0 and rows[("April", "savings")].relative is None
    assert sum(1 for k in rows if k[0] == "December") == 1


def test_drilldown_and_selection(spark, golden):
    total = jobs.selection_total(spark, golden).first()
    mean = jobs.selection_mean(spark, golden).first()
    assert (total.category, total.total) == ("rent", Decimal("-1930"))
    assert mean.mean == pytest.approx(-965)
    assert jobs.expenses_by_category(spark, golden).count() == 2
    grid = _by(jobs.category_drilldown(spark, golden).collect(), "category", "selected_group")
    assert grid[("rent", "wants")].n_rows == 0
    assert grid[("rent", "wants")].total == 0 and grid[("rent", "wants")].mean is None
    assert grid[("rent", "")].n_rows == 2
    assert grid[(None, "")].n_rows == 0


def test_needs_and_checks(spark, golden):
    by_month = _by(jobs.needs_by_month(spark, golden).collect(), "month")
    assert by_month["January"].total == Decimal("-1040")
    assert by_month["February"].total == Decimal("-930")
    assert _by(jobs.needs_month_total(spark, golden).collect(), "month")["January"].total == Decimal("1040")
    assert jobs.check_unique(spark, golden).count() == 0
    assert jobs.check_not_null(spark, golden).count() == 0
    assert [(r.category, r.n) for r in jobs.check_accepted_values(spark, golden).collect()] == [("education", 1)]
    summary = _by(jobs.validated_build(spark, golden).collect(), "check")
    assert summary["category_accepted"].failures == 1 and not summary["category_accepted"].passed
    assert summary["id_unique"].passed and summary["id_not_null"].passed and summary["amount_not_null"].passed


def test_january_split_in_display_order(spark, golden):
    rows = jobs.january_spend_split(spark, golden).collect()
    assert [r.parent_category for r in rows] == ["needs", "wants", "savings", "unknown"]
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert sum(r.relative_amount for r in rows) == pytest.approx(100)


def test_recurring_payments(spark, scratch_dir):
    def booking(date, who, amount):
        return ("Personal Account", date, date, who, None, "Transfer", "Payment", "Transfers", amount)

    bookings = [
        booking("2024-01-01", "Landlord Ltd", "-900,00"),
        booking("2024-02-01", "landlord ltd ", "-900,00"),  # same counterparty, other spelling
        booking("2024-03-02", "Landlord Ltd", "-950,00"),
        booking("2024-01-05", "Kiosk", "-5,00"),  # three months but twice in one month
        booking("2024-01-20", "Kiosk", "-5,00"),
        booking("2024-02-05", "Kiosk", "-5,00"),
        booking("2024-03-05", "Kiosk", "-5,00"),
        booking("2024-01-09", "Gym", "-30,00"),  # amounts vary too much
        booking("2024-02-09", "Gym", "-45,00"),
        booking("2024-03-09", "Gym", "-30,00"),
    ]
    folder = write_tables(spark, os.path.join(scratch_dir, "recurring"), export_rows(bookings))
    rows = jobs.recurring_payments(spark, folder).collect()
    assert [(r.counterparty, r.months, r.first_month, r.last_month, r.total) for r in rows] == [
        ("landlord ltd", 3, "2024-01", "2024-03", Decimal("2750"))
    ]
