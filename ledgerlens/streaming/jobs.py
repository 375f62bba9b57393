"""Structured Streaming jobs over the assistant's logs.

Each job reads a folder of log files as a stream with the declared schema,
drops re-delivered records with keyed de-duplication state, and keeps its
progress and state in a checkpoint folder, so it can be stopped and restarted
at any point without losing or double-counting a record.

Running results are kept as a current table: every micro-batch adds the rows it
changed, and every COMPACT_EVERY-th one begins a new epoch with one row per key,
so a reader meets a compacted table and a few changes, however long the stream
has run. A micro-batch that is replayed after a failure writes identical rows
again, so the current table never double counts.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import telemetry as tm
from ledgerlens.sources.tables import SCHEMAS


def _stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


COMPACT_EVERY = 50  # micro-batches


def _newest(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: that with the highest ``order``."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _keep_current(path: str, keys: list[str], order: str = "batch_id", every: int | None = None):
    """Write each micro-batch's changed rows; the first one of an epoch also takes over the last epoch's table."""
    every = every or COMPACT_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        epoch = batch_id // every
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if epoch and batch_id % every == 0:
            rows = _newest(rows.unionByName(batch.sparkSession.read.parquet(f"{path}/epoch={epoch - 1}")), keys, order)
        rows.write.mode("append").parquet(f"{path}/epoch={epoch}")
    return write


def current_table(spark: SparkSession, path: str, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The table that a stream keeps at ``path``, as of its last finished micro-batch; only the newest epoch is read."""
    rows = spark.read.parquet(path)
    newest = rows.agg(F.max("epoch")).first()[0]
    return _newest(rows.where(F.col("epoch") == newest).drop("epoch"), keys, order).drop("batch_id")


# --- model-call records ------------------------------------------------------------

def ingest_llm_calls(spark: SparkSession, source: str, table: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True):
    """Stream raw call-log files into the priced call-record table, once per call_id.

    The file sink commits each micro-batch atomically with the checkpoint, and
    the de-duplication state remembers every call_id seen, so late or
    re-delivered log rows are dropped whatever their timestamps.
    """
    records = tm.llm_call_records(_stream(spark, source, "llm_call_logs", files_per_trigger))
    writer = (records.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def stream_session_totals(spark: SparkSession, source: str, updates: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Running calls, tokens, cost and latency per session as call logs stream in."""
    calls = tm.llm_call_records(_stream(spark, source, "llm_call_logs", files_per_trigger), previews=False)
    totals = (calls.groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.sum("input_tokens").alias("input_tokens"),
                   F.sum("output_tokens").alias("output_tokens"),
                   F.sum("total_tokens").alias("total_tokens"),
                   F.sum("cost_usd").alias("cost_sum"),
                   F.sum(F.col("latency_ms").cast("decimal(18,3)")).alias("latency_sum")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_keep_current(updates, ["session_id"])))
    return _run(writer, available_now)


def session_totals(spark: SparkSession, updates: str) -> DataFrame:
    """The current per-session totals, in the same form as the batch per-session costs."""
    cur = current_table(spark, updates, ["session_id"])
    return cur.select("session_id", F.col("calls").cast("bigint").alias("calls"),
                      F.col("input_tokens").cast("bigint").alias("input_tokens"),
                      F.col("output_tokens").cast("bigint").alias("output_tokens"),
                      F.col("total_tokens").cast("bigint").alias("total_tokens"),
                      F.round("cost_sum", 8).alias("cost_usd"),
                      F.round(F.col("latency_sum") / F.col("calls"), 2).cast("double").alias("mean_latency_ms"))


# --- tool calls --------------------------------------------------------------------

def stream_tool_stats(spark: SparkSession, source: str, updates: str, checkpoint: str,
                      files_per_trigger: int | None = None, available_now: bool = True):
    """Running per-tool call, success and error counts and duration sums."""
    calls = _stream(spark, source, "tool_call_logs", files_per_trigger).dropDuplicates(["call_id"])
    stats = (calls.groupBy("tool_name")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.count_if(F.col("success")).alias("successes"),
                  F.count_if(~F.col("success")).alias("errors"),
                  F.sum(F.col("duration_ms").cast("decimal(18,3)")).alias("duration_sum"),
                  F.count("duration_ms").alias("durations")))
    writer = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_keep_current(updates, ["tool_name"])))
    return _run(writer, available_now)


def tool_totals(spark: SparkSession, updates: str) -> DataFrame:
    cur = current_table(spark, updates, ["tool_name"])
    mean = F.when(F.col("durations") > 0, F.round(F.col("duration_sum") / F.col("durations"), 2))
    return cur.select("tool_name", F.col("calls").cast("bigint").alias("calls"),
                      F.col("successes").cast("bigint").alias("successes"),
                      F.col("errors").cast("bigint").alias("errors"),
                      F.coalesce(mean.cast("double"), F.lit(0.0)).alias("mean_ms"))


# --- session verification -----------------------------------------------------------

VERIFY_OUT = "session_id string, seq bigint, lookup_id string, outcome string, verified boolean, " \
             "verified_customer_id string"


def replay_lookups(seqs: list[int], ids: list[str], known: list[bool]) -> list[tuple]:
    """Fold one session's lookups in seq order: (seq, id, outcome, verified, verified id)."""
    return _session_folder()[0](seqs, ids, known)


def _session_folder():
    """The per-session fold and its use on batches of sessions, built as closures so that they
    are shipped to Python workers by value."""
    def replay(seqs, ids, known):
        out = []
        current = None
        for seq, lid, ok in sorted(zip(seqs, ids, known)):
            if current is None:
                outcome = "verified" if ok else "not_found"
                current = lid if ok else None
            elif lid == current:
                outcome = "unchanged"
            else:
                outcome, current = "reset", None
            out.append((seq, lid, outcome, current is not None, current))
        return out

    def fold(batches):
        for batch in batches:
            lookups = batch.column("lookups")
            seqs, ids, known = (x.to_pylist() for x in lookups.flatten().flatten())
            sessions, rows, at = [], [], 0
            for session_id, size, since in zip(*(x.to_pylist() for x in (
                    batch.column("session_id"), pc.list_value_length(lookups), batch.column("since")))):
                part = slice(at, at + size)
                new = [r for r in replay(seqs[part], ids[part], known[part]) if since is None or r[0] >= since]
                sessions += [session_id] * len(new)
                rows += new
                at += size
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip((sessions, *zip(*rows)), kinds)], names=names)

    names = ["session_id", "seq", "lookup_id", "outcome", "verified", "verified_customer_id"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.string()]
    return replay, fold


def stream_session_verification(spark: SparkSession, source: str, customers: DataFrame, updates: str,
                                checkpoint: str, files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Keep each session's verification state current as lookups stream in.

    Lookups are applied in seq order whatever their arrival order: a session's
    state holds its lookups, and a late lookup re-plays the session from its
    position, re-emitting only the lookups at or after it. Re-delivered
    lookups (same session and seq) are ignored.
    """
    events = _stream(spark, source, "session_events", files_per_trigger)
    typed = (events.where(F.col("kind") == "lookup")
             .select("session_id", "seq", F.coalesce(F.col("customer_id"), F.lit("")).alias("lookup_id")))
    known_ids = customers.select(F.col("customer_id").alias("lookup_id"), F.lit(True).alias("hit"))
    lookups = (typed.join(known_ids, "lookup_id", "left")
               .select("session_id", "seq", "lookup_id", F.coalesce(F.col("hit"), F.lit(False)).alias("known"))
               .dropDuplicates(["session_id", "seq"]))
    # The time is the same throughout a micro-batch, so it tells the lookups that came with this one.
    age = -F.unix_millis(F.current_timestamp())
    sessions = (lookups.withColumn("age", age).groupBy("session_id")
                .agg(F.collect_list(F.struct("seq", "lookup_id", "known")).alias("lookups"),
                     F.min(F.struct("age", "seq")).alias("newest"))
                .select("session_id", "lookups", F.when(F.col("newest.age") == age, F.col("newest.seq")).alias("since")))
    result = sessions.mapInArrow(_session_folder()[1], VERIFY_OUT)
    writer = (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_keep_current(updates, ["session_id", "seq"])))
    return _run(writer, available_now)


def session_verification_state(spark: SparkSession, updates: str) -> DataFrame:
    return current_table(spark, updates, ["session_id", "seq"])


# --- session metadata ---------------------------------------------------------------

def stream_session_metadata(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_trigger: int | None = None, available_now: bool = True):
    """Keep every session's current metadata as events stream in: the write with the highest seq wins.

    Late and repeated writes change nothing, so no state is needed besides the table itself.
    """
    def latest(batch: DataFrame, batch_id: int) -> None:
        write(tm.session_metadata(batch), batch_id)

    write = _keep_current(table, ["session_id", "meta_key"], "last_seq")
    events = _stream(spark, source, "session_events", files_per_trigger)
    return _run(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(latest), available_now)


def current_session_metadata(spark: SparkSession, table: str) -> DataFrame:
    """The table of ``stream_session_metadata`` as of its last finished micro-batch: equal to ``session_metadata`` of all events read."""
    return current_table(spark, table, ["session_id", "meta_key"], "last_seq")
