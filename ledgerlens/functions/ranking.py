"""Row numbers over a whole table, or within keys, without funnelling a key through one task.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task,
so a key holding a third of the table is sorted by a single task. Here the
table is range-partitioned and sorted by (key, order) instead — the sampled
range bounds split a hot key over many tasks — each task numbers its own rows,
and the row count of every earlier task (one small row per task, broadcast)
is added. A key's first global number, an aggregate that combines map-side,
turns global numbers into numbers within the key.

The sorted table is checkpointed (to the session's checkpoint folder) before
it is read twice — once per task range and once for the range totals — so
the two reads see the same partitioning and stacked scans do not recompute
their inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` (which must be a total order)."""
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def row_number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` with ``name`` = 1..n within each key, in ``order`` (a total order within a key)."""
    numbered = global_row_number(df, [F.col(k).asc_nulls_first() for k in keys] + order, "_g")
    first = numbered.groupBy(*keys).agg(F.min("_g").alias("_first"))
    return (numbered.join(first, keys)
            .withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("bigint"))
            .drop("_g", "_first"))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None) -> DataFrame:
    """Running sums and running maxima over the whole table in ``order`` (a total order).

    Each task scans its own range of the sorted table; the totals of all
    earlier ranges (one small row per task, broadcast) are then added in, so no
    task ever needs more than its own range.
    """
    sums, maxes = dict(sums or {}), dict(maxes or {})
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sorted_df.select("*", *[F.sum(e).over(upto).alias(f"_ls_{n}") for n, e in sums.items()],
                             *[F.max(e).over(upto).alias(f"_lm_{n}") for n, e in maxes.items()])
    per_part = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(e).alias(f"_ts_{n}") for n, e in sums.items()],
        *[F.max(e).alias(f"_tm_{n}") for n, e in maxes.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", *[F.coalesce(F.sum(f"_ts_{n}").over(before), F.lit(0)).alias(f"_os_{n}")
                                         for n in sums],
                              *[F.max(f"_tm_{n}").over(before).alias(f"_om_{n}") for n in maxes])
    out = local.join(F.broadcast(offsets), "_part")
    for n in sums:
        out = out.withColumn(n, F.col(f"_os_{n}") + F.coalesce(F.col(f"_ls_{n}"), F.lit(0)))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_om_{n}"), F.col(f"_lm_{n}")))
    helpers = ["_part"] + [f"_{p}_{n}" for n in sums for p in ("ls", "os")] + \
              [f"_{p}_{n}" for n in maxes for p in ("lm", "om")]
    return out.drop(*helpers)
