"""Declared schemas of the bank, shop and telemetry tables, and a folder reader.

Schemas are fixed and declared, never inferred. Bank text dates stay text on
load (the warehouse stores them so); jobs parse them where they filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(("customer_id", S), ("name", S), ("dob", S), ("postcode", S),
                         ("address", S), ("age", L), ("gender", S), ("phone", S),
                         ("email", S), ("income_band", S)),
    "accounts": _schema(("account_id", S), ("customer_id", S), ("product_type", S),
                        ("balance", D), ("opened_date", S), ("interest_rate", D)),
    "ledger_entries": _schema(("account_id", S), ("description", S), ("amount", D),
                              ("type", S), ("date", S), ("category", S)),
    "budgets": _schema(("customer_id", S), ("category", S), ("monthly_budget_gbp", D)),
    "bank_products": _schema(("product_id", S), ("name", S), ("product_type", S),
                             ("interest_rate", D), ("monthly_fee", D), ("min_balance", D),
                             ("max_annual_deposit", D), ("min_age", L), ("max_age", L),
                             ("requires_current_account", B), ("features", S),
                             ("description", S)),
    "shop_users": _schema(("user_id", S), ("name", S), ("email", S), ("signup_date", DT)),
    "shop_products": _schema(("product_id", S), ("name", S), ("category", S),
                             ("price", D), ("stock", L)),
    "shop_orders": _schema(("order_id", S), ("user_id", S), ("product_id", S),
                           ("quantity", L), ("order_date", DT), ("status", S)),
    "llm_call_logs": _schema(("call_id", L), ("session_id", S), ("agent_name", S),
                             ("model", S), ("start_ts", TS), ("end_ts", TS),
                             ("input_tokens", L), ("output_tokens", L),
                             ("prompt_parts", T.ArrayType(S)),
                             ("response_parts", T.ArrayType(S))),
    "tool_call_logs": _schema(("call_id", L), ("session_id", S), ("ts", TS),
                              ("tool_name", S), ("duration_ms", D), ("success", B),
                              ("error", S), ("args", S)),
    "session_events": _schema(("session_id", S), ("seq", L), ("ts", TS), ("kind", S),
                              ("customer_id", S), ("meta_key", S), ("meta_value", S),
                              ("query_text", S), ("query_vec", T.ArrayType(T.FloatType()))),
    "site_pages": _schema(("page_id", L), ("url", S), ("fetched_ts", TS), ("html", S),
                          ("embedding", T.ArrayType(T.FloatType()))),
}

BANK_TABLES = ["customers", "accounts", "ledger_entries", "budgets", "bank_products"]
SHOP_TABLES = ["shop_users", "shop_products", "shop_orders"]

# Columns that every shop record must carry (all of them).
REQUIRED_COLUMNS: dict[str, list[str]] = {t: SCHEMAS[t].fieldNames() for t in SHOP_TABLES}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, by name: ``Tables(spark, p).accounts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def with_table(self, name: str, rows: DataFrame) -> Tables:
        """The same tables, but with ``rows`` in place of one of them."""
        other = Tables(self.spark, self.folder)
        other._cache = {**self._cache, name: rows}
        return other

    def register_views(self, names: list[str] | None = None) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names or list(SCHEMAS):
            getattr(self, name).createOrReplaceTempView(name)
