"""Exact duplicates, with the most frequent texts settled without a shuffle.

A text that makes up a large share of the table would send all its rows to one task. A
Misra-Gries summary in each task (bounded counters, no frequent value can be missed)
names the digests that may be that frequent; their true counts and winning rows are
worked out by map-side aggregation and broadcast. All other digests are shuffled.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import kept_rows, numbered

COUNTERS = 1000  # per task; also bounds the number of digests that are broadcast


def _summaries(batches):
    """Misra-Gries counters over a task's digests: each is too low by at most rows / (COUNTERS + 1)."""
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch.column(0).to_pylist())
        if len(counts) > COUNTERS:
            cut = sorted(counts.values(), reverse=True)[COUNTERS]
            counts = Counter({k: n - cut for k, n in counts.items() if n > cut})
    yield pa.RecordBatch.from_pydict({"digest": pa.array(list(counts), pa.binary()),
                                      "n": pa.array(list(counts.values()), pa.int64())})


def frequent_digests(rows: DataFrame, total: int) -> DataFrame:
    """At most COUNTERS digests, among them every one with over 2 / COUNTERS of all rows."""
    return (rows.select("digest").mapInArrow(_summaries, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > total / COUNTERS).select("digest"))


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Which row stays of every group of texts that are equal without their ASCII white space.

    Returns one row per input row: ``_row`` (its number, see ``numbered``), the key,
    ``keep_id`` (key of the row that stays: most code points, then smallest key, null
    last, then first in the table), ``group_size``, ``kept`` and ``text_sha256``. A
    null text counts as empty; empty texts are equal to each other. Of fully repeated
    rows one stays. An empty table gives no rows; other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = numbered(docs.select(key, text)).select(
        "_row", F.col(key).alias("id"), F.length(whole).alias("size"),
        F.unhex(F.sha2(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "").cast("binary"), 256)).alias("digest")).checkpoint()
    best = [F.min(F.struct((-F.col("size")).alias("size"), F.col("id").isNull().alias("none"), "id", "_row")).alias("best"),
            F.count("*").alias("group_size")]
    frequent = F.broadcast(frequent_digests(rows, rows.count()).checkpoint())
    heavy = rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(*best)
    rest = rows.join(frequent, "digest", "left_anti")
    settled = (rows.join(F.broadcast(heavy), "digest")
               .unionByName(rest.join(rest.groupBy("digest").agg(*best), "digest")))
    return settled.select("_row", F.col("id").alias(key), F.col("best.id").alias("keep_id"), "group_size",
                          (F.col("_row") == F.col("best._row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    return kept_rows(docs, exact_duplicates(docs, text, key).where("kept"))
