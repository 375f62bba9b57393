"""Customer activity on a busy account (all rows are made up for the tests)."""

from __future__ import annotations

from ledgerlens.operators import customers as cu
from tests.helpers import account, customer, entry, rows, table


def test_newest_entries_come_from_all_accounts(spark):
    busy = [entry("A1", f"2024-10-{d:02d}", -float(d), "busy") for d in range(1, 31)] * 2
    quiet = [entry("A2", "2024-10-30", -99.0, "quiet"), entry("A2", "2024-01-01", -1.0, "old"), entry(None, "2024-12-01", -5.0)]
    accounts = [account("A1", "C1", "Current Account", 1.0), account("A2", "C1", "Savings", 2.0), account("A3", "C2", "Savings", 3.0)]
    got = rows(cu.customer_activity(table(spark, "customers", [customer("C1"), customer("C2")]),
                                    table(spark, "accounts", accounts), table(spark, "ledger_entries", busy + quiet), k=4))
    first = sorted((r["rank"], r["account_id"], float(r["amount"])) for r in got if r["customer_id"] == "C1")
    assert first == [(1, "A2", -99.0), (2, "A1", -30.0), (3, "A1", -30.0), (4, "A1", -29.0)]
    assert [(r["account_id"], r["entry_date"]) for r in got if r["customer_id"] == "C2"] == [("A3", None)]
