"""Shop jobs that read a folder of stored tables and return the result DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import DEFAULT_AS_OF
from ledgerlens.operators import shop as sh
from ledgerlens.sources.tables import Tables


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sh.order_history(t.shop_users, t.shop_products, t.shop_orders)


def product_stock(spark: SparkSession, folder: str, terms: DataFrame | Sequence[str]) -> DataFrame:
    """Products matching each term of a terms batch (a list or a one-column DataFrame)."""
    return sh.product_stock(Tables(spark, folder).shop_products, terms)


def shop_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sh.shop_summary(t.shop_orders, t.shop_products, as_of)


def shop_top_categories(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sh.shop_top_categories(t.shop_orders, t.shop_products, as_of)


def user_shop_spending(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       identifiers: DataFrame | Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return sh.user_shop_spending(t.shop_users, t.shop_orders, t.shop_products, as_of, identifiers)


def shop_best_sellers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return sh.shop_best_sellers(t.shop_orders, t.shop_products, k)


def shop_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sh.shop_total_revenue(t.shop_orders, t.shop_products)
