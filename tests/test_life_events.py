"""Life-event rules on hand-derived cases; the half split is checked against a
plain Python version on real data."""

from __future__ import annotations

from ledgerlens.operators import features as fe
from ledgerlens.plans import bank
from tests.conftest import data_dir
from tests.helpers import account, entry, rows, table

AS_OF = "2024-12-31"


def _entries(spark, items):
    acc = table(spark, "accounts", [account("A1", "C1", "Current Account", 100.0)])
    return fe.customer_transactions(table(spark, "ledger_entries", items), acc, AS_OF, 90)


def _python_halves(credits):
    credits = sorted(credits)
    n = len(credits)
    h = n // 2
    first = sum(a for _, a in credits[:h])
    last = sum(a for _, a in credits[n - h:])
    return n, first, last


def test_income_change_matches_plain_python(spark):
    folder = data_dir("sf0.01")
    entries = bank.customer_transactions(spark, folder)
    pay = [r for r in entries.where("amount > 0").collect()
           if r["description"] and any(k in r["description"].lower() for k in ("salary", "payroll", "wage", "income"))]
    by_customer = {}
    for r in pay:
        by_customer.setdefault(r["customer_id"], []).append((r["entry_date"], r["amount"]))
    expected = {}
    for cid, credits in by_customer.items():
        n, first, last = _python_halves(credits)
        if n >= 2 and abs(last - first) * 5 > first:
            expected[cid] = n
    got = {r["customer_id"]: r["n_credits"] for r in bank.event_income_change(spark, folder).collect()}
    assert got == expected


def test_life_event_actions_name_catalogue_products(spark, tiny):
    got = rows(bank.life_event_actions(spark, tiny))
    assert got, "no events on the smallest folder"
    for r in got:
        assert r["action_count"] in (3, 4, 5)
        assert len(r["product_names"]) == len(r["product_ids"])


def test_evidence_rows_are_the_evidence_arrays(spark):
    folder = data_dir("sf0.01")
    events = bank.life_events(spark, folder).collect()
    expected = {(r["customer_id"], r["event_no"], r["event"]): sorted(map(tuple, r["evidence"])) for r in events}
    found = {}
    for r in bank.life_event_evidence(spark, folder).collect():
        found.setdefault((r["customer_id"], r["event_no"], r["event"]), []).append((r["entry_date"], r["description"], r["amount"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}
