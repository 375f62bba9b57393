"""Small table builders for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def customer(cid: str, age: int | None = 40, band: str | None = "25k_40k", **kw) -> dict:
    return {"customer_id": cid, "name": f"Test {cid}", "age": age, "income_band": band, **kw}


def account(aid: str, cid: str | None, ptype: str | None, balance: float | None) -> dict:
    return {"account_id": aid, "customer_id": cid, "product_type": ptype, "balance": balance}


def entry(aid: str, date: str | None, amount: float | None, description: str | None = "x",
          category: str | None = None) -> dict:
    return {"account_id": aid, "description": description, "amount": amount, "date": date, "category": category}


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
