"""Identity verification replay, the request gate and customer lookups."""

from __future__ import annotations

from ledgerlens.operators import customers as cu
from ledgerlens.plans import bank
from ledgerlens.streaming.jobs import replay_lookups
from tests.conftest import data_dir
from tests.helpers import customer, rows, table


def _events(spark, items):
    return spark.createDataFrame(
        [(s, q, "2024-10-01 00:00:00", k, c, None, None, None, None) for s, q, k, c in items],
        "session_id string, seq bigint, ts string, kind string, customer_id string, meta_key string, "
        "meta_value string, query_text string, query_vec array<float>").selectExpr(
        "session_id", "seq", "cast(ts as timestamp) as ts", "kind", "customer_id", "meta_key", "meta_value",
        "query_text", "query_vec")


def test_lookups_a_b_b(spark):
    cust = table(spark, "customers", [customer("A"), customer("B")])
    ev = _events(spark, [("s", 1, "lookup", "A"), ("s", 2, "lookup", "B"), ("s", 3, "lookup", "B"),
                         ("s", 4, "lookup", "B"), ("s", 5, "lookup", None), ("s", 6, "lookup", "A")])
    got = rows(cu.session_verification(cu.lookups(ev, cust)).orderBy("seq"))
    assert [(r["outcome"], r["verified_customer_id"]) for r in got] == [
        ("verified", "A"), ("reset", None), ("verified", "B"), ("unchanged", "B"), ("reset", None),
        ("verified", "A")]


def test_verification_matches_plain_fold_on_real_sessions(spark):
    folder = data_dir("sf0.01")
    got = {(r["session_id"], r["seq"]): (r["outcome"], r["verified"], r["verified_customer_id"])
           for r in bank.session_verification(spark, folder).collect()}
    from ledgerlens.sources.tables import Tables
    t = Tables(spark, folder)
    known = {r[0] for r in t.customers.select("customer_id").collect()}
    lookups = {}
    for r in t.session_events.where("kind = 'lookup'").collect():
        lookups.setdefault(r["session_id"], {})[r["seq"]] = r["customer_id"] or ""
    expected = {}
    for sid, by_seq in lookups.items():
        seqs = list(by_seq)
        ids = [by_seq[s] for s in seqs]
        for seq, _, outcome, verified, vid in replay_lookups(seqs, ids, [i in known for i in ids]):
            expected[(sid, seq)] = (outcome, verified, vid)
    assert got == expected


def test_access_gate(spark):
    cust = table(spark, "customers", [customer("A"), customer("B")])
    ev = _events(spark, [("s", 1, "request", ""), ("s", 2, "lookup", "A"), ("s", 3, "request", None),
                         ("s", 4, "request", "B"), ("s", 5, "lookup", "B"), ("s", 6, "request", "B"),
                         ("t", 1, "request", "A")])
    got = rows(cu.access_audit(ev, cu.session_verification(cu.lookups(ev, cust))).orderBy("session_id", "seq"))
    assert [(r["seq"], r["effective_id"], r["outcome"], r["id_mismatch"]) for r in got] == [
        (1, None, "no_id", False), (3, "A", "allowed", False), (4, "B", "allowed", True),
        (6, "B", "not_verified", False), (1, "A", "not_verified", False)]


def test_lookup_normalisation(spark):
    cust = table(spark, "customers", [customer("C00000000001")])
    ev = _events(spark, [("s", 1, "lookup", " c00000000001 "), ("s", 2, "lookup", ""),
                         ("s", 3, "lookup", "C00000000001")])
    on = {r["typed_id"]: r["found"] for r in rows(cu.customer_lookup(ev, cust))}
    off = {r["typed_id"]: r["found"] for r in rows(cu.customer_lookup(ev, cust, normalise=False))}
    assert on == {" c00000000001 ": True, "": False, "C00000000001": True}
    assert off == {" c00000000001 ": False, "": False, "C00000000001": True}
