"""Reasons for recommendations, what changed between two reviews, and one view of every session."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerlens.operators import customers as cu
from ledgerlens.operators import recommend as rc
from ledgerlens.operators import telemetry as tm
from ledgerlens.plans import bank, review, telemetry
from ledgerlens.sources.tables import Tables
from tests.helpers import rows, table


def test_reasons_of_known_customers(spark):
    # Made-up customers before the eligibility gates, and products of every type.
    types = {"P1": ("current_account", "Premier Account"), "P2": ("current_account", "Student Account"), "P3": ("current_account", "Everyday"),
             **{f"Q{i}": (t, t) for i, t in enumerate(["cash_isa", "stocks_isa", "lifetime_isa", "junior_isa", "fixed_bond", "easy_access_savings",
                                                       "regular_saver", "mortgage", "help_to_save", "insurance", "unheard_of"])}}
    schema = ("customer_id string, product_id string, product_type string, product_name string, refusal string, rec_life_stage string, held boolean, "
              "age long, income_band string, premier_qualified boolean, holdings array<string>, has_mortgage boolean, has_current boolean, "
              "has_childcare boolean, annual_income decimal(18,2), total_assets decimal(18,2), min_balance double")
    people = {"rich": (rc.ESTABLISHED, False, 37, "75k_plus", True, ["current account"], True, True, True, 76000, 150000),
              "young": (rc.STUDENT, False, 20, "under_25k", False, [], False, False, False, 9000, 100)}
    given = [(c, p, t, n, None, *v[:9], *map(Decimal, v[9:]), 500.0) for c, v in people.items() for p, (t, n) in types.items()]
    pairs = spark.createDataFrame(given, schema)
    found = defaultdict(dict)
    for r in rows(rc.recommendation_reasons(pairs)):
        found[r["customer_id"]][r["product_id"]] = r["reasons"]
    assert found["rich"] == {
        "P1": ["premier_income"], "Q0": ["tax_free", "higher_rate", "accumulation"],
        "Q1": ["long_horizon", "wealth_building"], "Q2": ["state_bonus", "closing_soon"], "Q3": ["child_savings", "child_allowance"],
        "Q4": ["excess_cash", "fixed_rate"], "Q5": ["emergency_fund"], "Q6": ["high_rate", "saving_habit"], "Q9": ["homeowner_cover", "home_emergency"]}
    assert found["young"] == {
        "P2": ["student_perks"], "P3": ["no_fee"], "Q0": ["tax_free"], "Q1": ["long_horizon"], "Q2": ["state_bonus", "first_home"],
        "Q5": ["emergency_fund", "variable_income"], "Q7": ["available"], "Q8": ["state_bonus"], "Q9": ["contents_cover"]}


def test_every_score_above_zero_has_reasons(spark, tiny):
    scored = {(r.customer_id, r.product_id) for r in bank.product_scores(spark, tiny).where("score > 0").collect()}
    found = {(r.customer_id, r.product_id): r.reasons for r in bank.recommendation_reasons(spark, tiny).collect()}
    assert set(found) == scored and all(found.values())


def test_review_diff(spark, tiny, tmp_path):
    diff = lambda a, b, name: {r["customer_id"]: r for r in rows(review.customer_review_diff(spark, tiny, a, b, str(tmp_path / name)))}
    there, back = diff("2024-11-30", "2024-12-31", "there"), diff("2024-12-31", "2024-11-30", "back")
    assert not diff("2024-12-31", "2024-12-31", "same")
    full = {day: {r["customer_id"]: r for r in rows(review.full_review(spark, tiny, day, str(tmp_path / day)))} for day in ("2024-11-30", "2024-12-31")}
    fields = ["events", "rating", "top_products"]
    expected = {}
    for customer, before in full["2024-11-30"].items():
        after = full["2024-12-31"][customer]
        if changed := [f for f in fields if before[f] != after[f]]:
            expected[customer] = {"customer_id": customer, "changed": changed, **{f"{f}_before": before[f] for f in fields}, **{f"{f}_after": after[f] for f in fields}}
    assert there == expected and len(there) > 3
    assert set(back) == set(there)
    for customer, row in there.items():
        assert back[customer]["changed"] == row["changed"]
        assert all(back[customer][f"{f}_before"] == row[f"{f}_after"] for f in fields)


def test_session_report(spark):
    at = lambda minute: dt.datetime(2024, 12, 1, 10, minute)
    event = lambda seq, kind, **kw: {"session_id": "s1", "seq": seq, "ts": at(seq), "kind": kind, **kw}
    events = [event(1, "lookup", customer_id="C1"), event(2, "request", customer_id="C2"), event(3, "meta", meta_key="customer_id", meta_value="C9"),
              event(4, "search", query_text="?"), event(4, "search", query_text="?"), event(5, "lookup", customer_id="C2"), event(6, "request", customer_id="")]
    calls = [{"call_id": 1, "session_id": "s1", "agent_name": "a", "end_ts": at(30), "input_tokens": 10, "output_tokens": 5}] * 2
    calls.append({"call_id": 2, "session_id": None, "agent_name": "a", "end_ts": at(2), "input_tokens": 1})
    tools = [{"call_id": n, "session_id": s, "ts": at(40 + n), "tool_name": "t", "success": ok, "args": "{}"}
             for n, s, ok in ((1, "s1", True), (2, "s1", False), (2, "s1", False), (3, "s3", False))]
    log = table(spark, "session_events", events)
    verified = cu.session_verification(cu.lookups(log, table(spark, "customers", [{"customer_id": "C1"}, {"customer_id": "C2"}])))
    found = {r.pop("session_id"): r for r in rows(tm.session_report(log, table(spark, "llm_call_logs", calls), table(spark, "tool_call_logs", tools),
                                                                    verified, cu.access_audit(log, verified)))}
    counts = lambda r: [r[c] for c in ("requests", "refused_requests", "questions", "model_calls", "total_tokens", "tool_calls", "tool_errors")]
    assert set(found) == {"s1", "unknown", "s3"}
    # The first request is allowed (verified as C1), the second has nobody verified any more.
    assert counts(found["s1"]) == [2, 1, 1, 1, 15, 2, 1] and counts(found["unknown"]) == [0, 0, 0, 1, 1, 0, 0] and counts(found["s3"]) == [0, 0, 0, 0, 0, 1, 1]
    s1 = found["s1"]
    assert (s1["first_ts"], s1["last_ts"], s1["linked_customer_id"], s1["verified_customer_id"]) == (at(1), at(42), "C9", None)


def test_session_report_counts_every_call(spark, tiny):
    t, found = Tables(spark, tiny), rows(telemetry.session_report(spark, tiny))
    assert sum(r["model_calls"] for r in found) == t.llm_call_logs.select("call_id").distinct().count()
    assert sum(r["tool_calls"] for r in found) == t.tool_call_logs.select("call_id").distinct().count()


def test_prepared_ledger(spark, tiny, tmp_path):
    whole = bank.prepare_ledger(spark, tiny, str(tmp_path / "ledger"))
    assert whole.count() == Tables(spark, tiny).ledger_entries.count()
    assert sorted(p.name for p in (tmp_path / "ledger").glob("refused=*")) == ["refused=false", "refused=true"]
    usable = whole.where("refusal is null and entry_date between '2024-10-02' and '2024-12-31'")
    same = ["customer_id", "account_id", "entry_date", "description", "amount"]
    kept = bank.customer_transactions(spark, tiny, "2024-12-31", 90)
    assert usable.select(*same).exceptAll(kept.select(*same)).isEmpty() and usable.count() == kept.count()


def test_ledger_is_written_without_sorting_it(spark, tiny, tmp_path):
    path, name = str(tmp_path / "unsorted_ledger"), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    bank.prepare_ledger(spark, tiny, path)
    assert spark.conf.get(name, None) == before
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    plan, = [p for p in plans if path in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert "Sort" not in plan.replace("SortMergeJoin", "")
