"""Cost and latency analytics over the assistant's model-call and tool-call logs.

Logs may hold a call twice (identical rows); every statistic counts each
``call_id`` once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_MODEL_PRICE, MODEL_PRICES
from ledgerlens.functions.ranking import global_row_number
from ledgerlens.functions.stats import exact_median_p95
from ledgerlens.sources.published import replace_table

PREVIEW_CHARS = 500
RECORD_COLUMNS = ["call_id", "ts", "session_id", "agent_name", "model", "input_tokens", "output_tokens",
                  "total_tokens", "cost_usd", "latency_ms", "prompt_preview", "response_preview"]


def _exact(col: str) -> Column:
    """Milliseconds as an exact decimal, so means and midpoints round half up exactly."""
    return F.col(col).cast("decimal(18,3)")


def _round2(value: Column) -> Column:
    """Round half up to 2 places; NULL (no values) gives 0."""
    return F.coalesce(F.round(value, 2).cast("double"), F.lit(0.0))


def normalised_model(model: Column) -> Column:
    """Trim and lower-case, then keep the text after the last '/'; NULL gives ''."""
    return F.coalesce(F.substring_index(F.lower(F.trim(model)), "/", -1), F.lit(""))


def _price_lookup(norm: Column) -> tuple[Column, Column, Column]:
    key = in_p = out_p = None
    for prefix, pin, pout in MODEL_PRICES:
        cond = norm.startswith(F.lit(prefix))
        if key is None:
            key, in_p, out_p = F.when(cond, prefix), F.when(cond, pin), F.when(cond, pout)
        else:
            key, in_p, out_p = key.when(cond, prefix), in_p.when(cond, pin), out_p.when(cond, pout)
    return (key, in_p.otherwise(DEFAULT_MODEL_PRICE[0]).cast("double"),
            out_p.otherwise(DEFAULT_MODEL_PRICE[1]).cast("double"))


def model_pricing(llm_logs: DataFrame) -> DataFrame:
    """One row per distinct raw model value with its normalised name and prices."""
    norm = normalised_model(F.col("model"))
    key, pin, pout = _price_lookup(F.col("normalised"))
    return (llm_logs.select("model").distinct().withColumn("normalised", norm)
            .select("model", "normalised", key.alias("price_key"), pin.alias("input_price"),
                    pout.alias("output_price")))


def _preview(parts: Column) -> Column:
    joined = F.array_join(F.filter(parts, lambda p: p.isNotNull()), " ")
    return F.coalesce(F.substring(joined, 1, PREVIEW_CHARS), F.lit(""))


def llm_call_records(llm_logs: DataFrame, previews: bool = True) -> DataFrame:
    """One priced record per call: latency, tokens, cost and 500-character previews.

    Previews are cut before repeated calls are dropped, so no whole prompt is shuffled.
    """
    return record_columns(llm_logs, previews).dropDuplicates(["call_id"])


def record_columns(calls: DataFrame, previews: bool = True) -> DataFrame:
    """Price and describe calls row by row (also used on streams)."""
    _, pin, pout = _price_lookup(normalised_model(F.col("model")))
    tin = F.coalesce(F.col("input_tokens"), F.lit(0)).cast("bigint")
    tout = F.coalesce(F.col("output_tokens"), F.lit(0)).cast("bigint")
    latency = F.when(F.col("start_ts").isNull(), F.lit(0.0)).otherwise(
        F.round((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1000.0, 2))
    cost = F.round((tin * pin + tout * pout) / 1_000_000.0, 8)
    prompt = _preview(F.col("prompt_parts")) if previews else F.lit(None).cast("string")
    response = _preview(F.col("response_parts")) if previews else F.lit(None).cast("string")
    return calls.select(
        "call_id", F.col("end_ts").alias("ts"),
        F.coalesce(F.col("session_id"), F.lit("unknown")).alias("session_id"), "agent_name", "model",
        tin.alias("input_tokens"), tout.alias("output_tokens"), (tin + tout).alias("total_tokens"),
        cost.alias("cost_usd"), latency.alias("latency_ms"),
        prompt.alias("prompt_preview"), response.alias("response_preview"))


def llm_summary(records: DataFrame) -> DataFrame:
    """Totals over all calls, with mean, median and p95 latency (zeros when empty)."""
    totals = records.agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.round(F.coalesce(F.sum("cost_usd"), F.lit(0.0)), 8).alias("total_cost"),
        _round2(F.avg(_exact("latency_ms"))).alias("mean_latency_ms"))
    stats = exact_median_p95(records.select(F.lit(1).alias("_all"), _exact("latency_ms").alias("ms")),
                             ["_all"], "ms")
    return (totals.join(F.broadcast(stats.select("p50", "p95")), F.lit(True), "left")
            .select("calls", "input_tokens", "output_tokens", "total_tokens", "total_cost",
                    "mean_latency_ms",
                    _round2(F.col("p50")).alias("p50_latency_ms"),
                    _round2(F.col("p95")).alias("p95_latency_ms")))


def cost_by_session(records: DataFrame) -> DataFrame:
    """Per session: calls, tokens, cost and mean latency."""
    return (records.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("input_tokens").cast("bigint").alias("input_tokens"),
                 F.sum("output_tokens").cast("bigint").alias("output_tokens"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.round(F.sum("cost_usd"), 8).alias("cost_usd"),
                 _round2(F.avg(_exact("latency_ms"))).alias("mean_latency_ms")))


def _newest_first(records: DataFrame, limit: int | None, rank_col: str, cols: list[str]) -> DataFrame:
    order = [F.col("ts").desc(), F.col("call_id").desc()]
    base = records
    if limit is not None:
        base = records.orderBy(*order).limit(int(limit))
        rank = F.row_number().over(Window.orderBy(*order))
    else:
        return global_row_number(records, order, rank_col).select(rank_col, *cols)
    return base.select(rank.cast("bigint").alias(rank_col), *cols)


def cost_by_turn(records: DataFrame, limit: int | None = None) -> DataFrame:
    """One cost row per call, newest first; ``limit`` keeps the latest N."""
    cols = ["call_id", "ts", "session_id", "agent_name", "model", "total_tokens", "cost_usd", "latency_ms"]
    return _newest_first(records, limit, "turn_rank", cols)


def recent_traces(records: DataFrame, n: int = 100) -> DataFrame:
    """The newest n call records, newest first (n = 0 gives none)."""
    cols = ["call_id", "ts", "session_id", "agent_name", "model", "total_tokens", "cost_usd",
            "latency_ms", "prompt_preview", "response_preview"]
    return _newest_first(records, max(int(n), 0), "trace_rank", cols)


def tool_stats(tool_logs: DataFrame) -> DataFrame:
    """Per tool: calls, successes, errors, duration mean/median/p95 and share of the busiest."""
    calls = tool_logs.dropDuplicates(["call_id"])
    base = (calls.groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("success")).alias("successes"),
                 F.count_if(~F.col("success")).alias("errors"),
                 F.avg(_exact("duration_ms")).alias("mean_ms")))
    pct = exact_median_p95(calls.select("tool_name", _exact("duration_ms").alias("duration_ms")),
                           ["tool_name"], "duration_ms")
    everyone = Window.partitionBy()
    return (base.join(pct, "tool_name", "left")
            .select("tool_name", "calls", "successes", "errors",
                    _round2(F.col("mean_ms")).alias("mean_ms"),
                    _round2(F.col("p50")).alias("p50_ms"),
                    _round2(F.col("p95")).alias("p95_ms"),
                    (F.col("calls") / F.max("calls").over(everyone)).alias("share_of_busiest"),
                    F.sum("calls").over(everyone).cast("bigint").alias("total_calls")))


def approx_percentiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and approximate p50 / p95 within ~1/accuracy rank error.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so it suits very large logs and hot keys.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.percentile_approx(value, [0.5, 0.95], accuracy).alias("_p"))
            .select(key, "calls", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms")))


def approx_latency_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_percentiles(records, "agent_name", "latency_ms", accuracy)


def approx_tool_duration_percentiles(tool_logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_percentiles(tool_logs.dropDuplicates(["call_id"]), "tool_name", "duration_ms", accuracy)


def session_metadata(session_events: DataFrame) -> DataFrame:
    """Current metadata per (session, key): the write with the highest seq wins."""
    writes = (session_events.where((F.col("kind") == "meta") & F.col("meta_key").isNotNull())
              .dropDuplicates(["session_id", "seq"]))
    return (writes.groupBy("session_id", "meta_key")
            .agg(F.max_by("meta_value", "seq").alias("meta_value"), F.max("seq").alias("last_seq")))


def merge_session_meta(stored: DataFrame, batch_writes: DataFrame) -> DataFrame:
    """Merge new metadata writes into a stored (session, key) table; last write wins.

    Re-applying the same batch gives the same table (the merge is idempotent).
    """
    latest = session_metadata(batch_writes)
    both = stored.select("session_id", "meta_key", "meta_value", "last_seq").unionByName(latest)
    return (both.groupBy("session_id", "meta_key")
            .agg(F.max_by("meta_value", "last_seq").alias("meta_value"),
                 F.max("last_seq").alias("last_seq")))


def merge_session_meta_table(spark: SparkSession, table: str, batch_writes: DataFrame, storage: str) -> DataFrame:
    """Merge a batch of metadata writes into a stored catalogue table, which is created if it is missing.

    The table changes in one step once the merged rows are written below ``storage``, so a merge
    that fails changes nothing and can be run again.
    """
    merged = merge_session_meta(spark.table(table), batch_writes) if spark.catalog.tableExists(table) else session_metadata(batch_writes)
    return replace_table(spark, table, merged, storage)


def session_report(session_events: DataFrame, llm_logs: DataFrame, tool_logs: DataFrame, verification: DataFrame,
                   audit: DataFrame) -> DataFrame:
    """One row per session of any of the three logs: who it served, what was refused, what failed and what it cost.

    Each log is first reduced to a row per session, then the rows are laid under one another and
    added up once. ``verification`` and ``audit`` are the results of ``session_verification`` and
    ``access_audit`` for the same events. Calls without a session count for ``unknown``.
    """
    session = F.coalesce(F.col("session_id"), F.lit("unknown")).alias("session_id")
    span = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    events = session_events.select(session, "seq", "ts", "kind").dropDuplicates(["session_id", "seq"])
    calls = record_columns(llm_logs, previews=False).dropDuplicates(["call_id"])
    tools = tool_logs.select("call_id", session, "ts", "success").dropDuplicates(["call_id"])
    parts = [
        events.groupBy("session_id").agg(*span, F.count_if(F.col("kind") == "search").alias("questions")),
        session_metadata(session_events).where("meta_key = 'customer_id'").select(session, F.col("meta_value").alias("linked_customer_id")),
        verification.groupBy(session).agg(F.max_by("verified_customer_id", "seq").alias("verified_customer_id")),
        audit.groupBy(session).agg(F.count("*").alias("requests"), F.count_if(F.col("outcome") != "allowed").alias("refused_requests")),
        calls.groupBy("session_id").agg(*span, F.count("*").alias("model_calls"), F.sum("total_tokens").alias("total_tokens"),
                                        F.round(F.sum("cost_usd"), 8).alias("cost_usd")),
        tools.groupBy("session_id").agg(*span, F.count("*").alias("tool_calls"), F.count_if(~F.col("success")).alias("tool_errors")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return rows.groupBy("session_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("linked_customer_id").alias("linked_customer_id"),
        F.max("verified_customer_id").alias("verified_customer_id"), total("requests"), total("refused_requests"), total("questions"),
        total("model_calls"), total("total_tokens"), F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"), total("tool_calls"),
        total("tool_errors"))
