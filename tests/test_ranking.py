"""Global row numbers and running totals agree with plain window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_row_number, row_number_within, running_totals


def _data(spark):
    # A made-up skewed table: key "hot" holds most rows.
    rows = [("hot" if i % 5 else f"k{i % 7}", i, (i * 37) % 11) for i in range(600)]
    return spark.createDataFrame(rows, "key string, pos long, v long").repartition(7)


def test_global_row_number_matches_window(spark):
    df = _data(spark)
    got = {r["pos"]: r["n"] for r in global_row_number(df, [F.col("v").asc(), F.col("pos").desc()], "n").collect()}
    w = Window.orderBy(F.col("v").asc(), F.col("pos").desc())
    expected = {r["pos"]: r["n"] for r in df.select("pos", F.row_number().over(w).alias("n")).collect()}
    assert got == expected


def test_row_number_within_matches_window(spark):
    df = _data(spark)
    got = {r["pos"]: r["n"] for r in row_number_within(df, ["key"], [F.col("pos").desc()], "n").collect()}
    w = Window.partitionBy("key").orderBy(F.col("pos").desc())
    expected = {r["pos"]: r["n"] for r in df.select("pos", F.row_number().over(w).alias("n")).collect()}
    assert got == expected


def test_running_totals_match_window(spark):
    df = _data(spark)
    order = [F.col("pos").asc()]
    got = {r["pos"]: (r["s"], r["m"]) for r in running_totals(
        df, order, sums={"s": F.col("v")}, maxes={"m": F.when(F.col("key") != "hot", F.col("pos"))}).collect()}
    upto = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r["pos"]: (r["s"], r["m"]) for r in df.select(
        "pos", F.sum("v").over(upto).alias("s"),
        F.max(F.when(F.col("key") != "hot", F.col("pos"))).over(upto).alias("m")).collect()}
    assert got == expected
