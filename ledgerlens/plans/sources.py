"""Ad-hoc SQL and NDJSON load jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import ndjson
from ledgerlens.sources import sql as adhoc
from ledgerlens.sources.tables import BANK_TABLES, SHOP_TABLES, Tables

# A typical analyst question: spending per category across the bank.
SPENDING_BY_CATEGORY_SQL = """
SELECT COALESCE(category, 'Other') AS category, SUM(-amount) AS spend, COUNT(*) AS entries
FROM {dataset}.transactions
WHERE amount < 0
GROUP BY COALESCE(category, 'Other')
"""

# The shop tool's stated use: best sellers by units, with revenue at current price.
BEST_SELLERS_SQL = """
SELECT p.product_id, p.name, SUM(o.quantity) AS units, SUM(o.quantity * p.price) AS revenue
FROM {ecommerce_dataset}.orders o JOIN {ecommerce_dataset}.products p ON o.product_id = p.product_id
GROUP BY p.product_id, p.name
"""


def run_sql(spark: SparkSession, folder: str, sql: str = SPENDING_BY_CATEGORY_SQL) -> DataFrame:
    """Run a read-only statement over the bank and shop tables of ``folder``."""
    Tables(spark, folder).register_views(BANK_TABLES + SHOP_TABLES)
    return adhoc.run_sql(spark, sql)


def sales_query(spark: SparkSession, folder: str, sql: str = BEST_SELLERS_SQL) -> DataFrame:
    """Run a read-only statement over the shop tables of ``folder``."""
    Tables(spark, folder).register_views(SHOP_TABLES)
    return adhoc.run_sql(spark, sql)


def sql_guard_audit(spark: SparkSession, folder: str) -> DataFrame:
    return adhoc.sql_guard_audit(Tables(spark, folder).tool_call_logs)


def load_table_ndjson(spark: SparkSession, path: str, table: str = "ledger_entries") -> DataFrame:
    return ndjson.read_ndjson(spark, path, table)
