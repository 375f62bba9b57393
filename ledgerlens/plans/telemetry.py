"""Telemetry jobs that read a folder of stored logs and return the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import customers as cu
from ledgerlens.operators import telemetry as tm
from ledgerlens.sources.tables import Tables


def _records(spark: SparkSession, folder: str, previews: bool = True) -> DataFrame:
    return tm.llm_call_records(Tables(spark, folder).llm_call_logs, previews)


def model_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return tm.model_pricing(Tables(spark, folder).llm_call_logs)


def llm_call_records(spark: SparkSession, folder: str, previews: bool = True) -> DataFrame:
    return _records(spark, folder, previews)


def llm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tm.llm_summary(_records(spark, folder, previews=False))


def cost_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return tm.cost_by_session(_records(spark, folder, previews=False))


def cost_by_turn(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return tm.cost_by_turn(_records(spark, folder, previews=False), limit)


def recent_traces(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return tm.recent_traces(_records(spark, folder), n)


def tool_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tm.tool_stats(Tables(spark, folder).tool_call_logs)


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return tm.approx_latency_percentiles(_records(spark, folder, previews=False))


def approx_tool_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return tm.approx_tool_duration_percentiles(Tables(spark, folder).tool_call_logs)


def session_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return tm.session_metadata(Tables(spark, folder).session_events)


def telemetry_dashboard(spark: SparkSession, folder: str, latest_turns: int = 20) -> DataFrame:
    """One refresh of the dashboard as a single row: the overall summary, the latest
    turn costs and the per-tool statistics, nested."""
    records = _records(spark, folder, previews=False)
    summary = tm.llm_summary(records)
    turns = (tm.cost_by_turn(records, latest_turns)
             .agg(F.array_sort(F.collect_list(F.struct("*"))).alias("latest_turns")))
    tools = (tm.tool_stats(Tables(spark, folder).tool_call_logs)
             .agg(F.array_sort(F.collect_list(F.struct("*"))).alias("tools")))
    return summary.crossJoin(turns).crossJoin(tools)


def session_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    verification = cu.session_verification(cu.lookups(t.session_events, t.customers)).checkpoint()
    return tm.session_report(t.session_events, t.llm_call_logs, t.tool_call_logs, verification, cu.access_audit(t.session_events, verification))
