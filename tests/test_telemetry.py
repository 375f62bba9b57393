"""Pricing, exact percentiles and the newest-first rankings."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from ledgerlens.functions.stats import exact_median_p95
from ledgerlens.operators import telemetry as tm
from ledgerlens.plans import telemetry
from tests.conftest import data_dir


def test_percentiles_1_to_20_and_small_counts(spark):
    for n, p50, p95 in [(20, 10.5, 20), (1, 1, 1), (19, 10, 19), (21, 11, 20)]:
        df = spark.range(1, n + 1).select(F.lit("k").alias("k"), F.col("id").cast("double").alias("v"))
        got = exact_median_p95(df, ["k"], "v").collect()[0]
        assert (got["n"], got["p50"], got["p95"]) == (n, p50, p95)


def test_percentiles_of_many_groups_with_ties_and_null_keys(spark):
    groups = {None: [3.0, 1.0], "a": [5.0] * 7 + [1.0], "b": [float(i % 13) for i in range(100)], "c": [None]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double").repartition(5)
    got = {r["k"]: (r["n"], r["p50"], r["p95"]) for r in exact_median_p95(df, ["k"], "v").collect()}
    want = {k: (len(v), median(v), sorted(v)[len(v) * 95 // 100]) for k, v in groups.items() if v != [None]}
    assert got == want


def test_unknown_model_default_price(spark):
    # Model-call log rows made up for the test.
    logs = spark.createDataFrame(
        [(1, "s", "a", "  Publishers/Acme/Models/Mystery-9 ", "2024-10-01 00:00:00", "2024-10-01 00:00:01.5",
          1000, 200, ["hi", None, "there"], None),
         (2, None, "a", "acme/GEMINI-2.0-flash-thinking-exp", None, "2024-10-01 00:00:02", None, 10, [], ["x"])],
        "call_id long, session_id string, agent_name string, model string, start_ts string, end_ts string, "
        "input_tokens long, output_tokens long, prompt_parts array<string>, response_parts array<string>"
    ).withColumn("start_ts", F.col("start_ts").cast("timestamp")).withColumn("end_ts", F.col("end_ts").cast("timestamp"))
    recs = {r["call_id"]: r for r in tm.llm_call_records(logs.unionByName(logs)).collect()}
    assert len(recs) == 2
    assert abs(recs[1]["cost_usd"] - 0.0008) < 1e-12 and recs[1]["latency_ms"] == 1500.0
    assert recs[1]["prompt_preview"] == "hi there" and recs[1]["response_preview"] == ""
    assert recs[2]["session_id"] == "unknown" and recs[2]["latency_ms"] == 0.0
    assert abs(recs[2]["cost_usd"] - 10 * 0.40 / 1e6) < 1e-15
    prices = {r["model"]: r["price_key"] for r in tm.model_pricing(logs).collect()}
    assert prices["acme/GEMINI-2.0-flash-thinking-exp"] == "gemini-2.0-flash"
    assert prices["  Publishers/Acme/Models/Mystery-9 "] is None


def test_rankings_agree_with_and_without_limit(spark):
    folder = data_dir("sf0.01")
    full = telemetry.cost_by_turn(spark, folder).orderBy("turn_rank").collect()
    top = telemetry.cost_by_turn(spark, folder, limit=20).orderBy("turn_rank").collect()
    assert [r["call_id"] for r in full[:20]] == [r["call_id"] for r in top]
    assert [r["turn_rank"] for r in full] == list(range(1, len(full) + 1))
    assert telemetry.recent_traces(spark, folder, n=0).count() == 0


def test_approx_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    records = telemetry.llm_call_records(spark, folder, previews=False).collect()
    approx = telemetry.approx_latency_percentiles(spark, folder).collect()
    for row in approx:
        vals = sorted(r["latency_ms"] for r in records if r["agent_name"] == row["agent_name"])
        n = len(vals)
        assert row["calls"] == n
        for target, v in ((0.5 * n, row["p50_ms"]), ((n * 95) // 100, row["p95_ms"])):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= target + 0.01 * n and at_or_below >= target - 0.01 * n
