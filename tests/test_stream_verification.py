"""Identity verification kept current by a stream: what each micro-batch emits, and how sessions reach Python."""

from __future__ import annotations

import pyarrow as pa

from ledgerlens.streaming import jobs
from tests.helpers import rows, table


def test_late_and_repeated_lookups(spark, tmp_path):
    source, updates, checkpoint = (str(tmp_path / x) for x in ("source", "updates", "checkpoint"))
    customers = table(spark, "customers", [{"customer_id": "C1"}, {"customer_id": "C2"}])

    def arrive(*lookups):
        events = [{"session_id": s, "seq": n, "kind": "lookup", "customer_id": c} for s, n, c in lookups]
        table(spark, "session_events", events).coalesce(1).write.mode("append").parquet(source)
        jobs.stream_session_verification(spark, source, customers, updates, checkpoint)

    arrive(("a", 1, "C1"), ("a", 5, "C1"), ("a", 7, "C2"), ("b", 1, None))
    arrive(("a", 5, "C1"), ("b", 1, None))  # delivered again
    arrive(("a", 3, "C2"), ("a", 1, "C1"), ("b", 2, "C2"))  # one late, one again, one new
    sent = spark.read.parquet(updates).orderBy("batch_id", "session_id", "seq")
    assert [(r["batch_id"], r["session_id"], r["seq"], r["outcome"]) for r in rows(sent)] == [
        (0, "a", 1, "verified"), (0, "a", 5, "unchanged"), (0, "a", 7, "reset"), (0, "b", 1, "not_found"),
        (2, "a", 3, "reset"), (2, "a", 5, "verified"), (2, "a", 7, "reset"), (2, "b", 2, "verified")]
    now = jobs.session_verification_state(spark, updates).orderBy("session_id", "seq")
    assert [r["verified_customer_id"] for r in rows(now)] == ["C1", None, "C1", None, None, "C2"]


def test_many_sessions_are_replayed_in_one_batch():
    lookup = pa.struct([("seq", pa.int64()), ("lookup_id", pa.string()), ("known", pa.bool_())])
    sessions = pa.RecordBatch.from_pylist(
        [{"session_id": f"s{n}", "since": 2 if n % 2 else None,
          "lookups": [{"seq": seq, "lookup_id": "C1", "known": True} for seq in (2, 1)]} for n in range(1000)],
        pa.schema([("session_id", pa.string()), ("lookups", pa.list_(lookup)), ("since", pa.int64())]))
    found = list(jobs._session_folder()[1](iter([sessions.slice(0, 0), sessions.slice(10)])))
    assert len(found) == 1
    assert [(r["session_id"], r["seq"], r["outcome"]) for r in found[0].to_pylist()[:3]] == [
        ("s10", 1, "verified"), ("s10", 2, "unchanged"), ("s11", 2, "unchanged")]
    assert found[0].num_rows == 495 * 3
