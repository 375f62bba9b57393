"""Exact order statistics per group, computed from value counts.

The median is interpolated (mean of the two middle values for an even count).
The 95th percentile is the element at zero-based index ``floor(n * 0.95)`` of
the ascending values, which neither ``percentile`` nor ``percentile_disc``
returns. Rows are counted per distinct value (a partial aggregate). One running
count over all groups' values, spread over tasks by range, then gives each
value its places, so not even the distinct values of one group must fit a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import running_totals


def exact_median_p95(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: n, p50 (interpolated) and p95 (index floor(0.95 n)) of ``value``.

    NULL values are ignored; groups with no values are absent, and NULL keys are
    a group. The results keep the value's type, so a decimal input gives an exact
    midpoint for p50.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("c")))
    ranked = running_totals(counts, [F.col(k).asc_nulls_first() for k in keys] + [F.col(value)], sums={"upto": F.col("c")})
    groups = (ranked.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
              .agg(F.sum("c").alias("n"), F.min(F.col("upto") - F.col("c")).alias("start")))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    placed = ranked.join(groups, same).withColumn("upto", F.col("upto") - F.col("start"))

    def holds(idx):
        return (F.col("upto") - F.col("c") <= idx) & (idx < F.col("upto"))

    n = F.col("n")
    lo = F.floor((n - 1) / 2)
    hi = F.ceil((n - 1) / 2)
    p95 = F.floor(n * 95 / 100)
    v = F.col(value)
    return (placed.groupBy(*keys)
            .agg(F.first("n").alias("n"),
                 F.max(F.when(holds(lo), v)).alias("_lo"),
                 F.max(F.when(holds(hi), v)).alias("_hi"),
                 F.max(F.when(holds(p95), v)).alias("p95"))
            .select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / 2).alias("p50"), "p95"))
