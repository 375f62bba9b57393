"""Web-shop reports: order history, stock search, revenue and best sellers.

Orders carry no price; every order is priced at the product's current price.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, as_date, money
from ledgerlens.functions.ranking import row_number_within

# LIKE has an escape character; a control character no search term contains
# stands in for "no escape", so '%' and '_' in a term always act as wildcards.
NO_ESCAPE = "\u0001"


def _priced(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders joined to their product (unknown products dropped), with ``amount``."""
    prod = products.select("product_id", F.col("name").alias("product_name"), "category",
                           money("price").alias("price"))
    return (orders.join(prod, "product_id")
            .withColumn("amount", (F.col("quantity") * F.col("price")).cast(MONEY)))


def _last_30_days(orders: DataFrame, as_of) -> DataFrame:
    end = as_date(as_of)
    return orders.where(F.col("order_date").between(F.lit(end - _dt.timedelta(days=30)), F.lit(end)))


def order_history(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with the user's email, product, quantity, current price and status.

    Orders are numbered newest first within each user; a user with a large share
    of all orders is numbered across many tasks (see ``row_number_within``).
    """
    priced = _priced(orders, products).join(users.select("user_id", "email"), "user_id")
    ranked = row_number_within(priced, ["user_id"], [F.col("order_date").desc(), F.col("order_id").desc()],
                               "order_rank")
    return ranked.select("order_id", "user_id", "email", F.col("order_rank").cast("int"), "order_date",
                         "product_name", "quantity", "price", F.col("amount").alias("line_total"),
                         "status")


def orders_for_email(history: DataFrame, email: str) -> DataFrame:
    """One user's orders: exact, case-sensitive email equality."""
    return history.where(F.col("email") == F.lit(email))


def _as_column(spark: SparkSession, values: DataFrame | Sequence[str], name: str) -> DataFrame:
    """The different values of a list, or of the first column of a DataFrame."""
    if not isinstance(values, DataFrame):
        values = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return values.select(F.col(values.columns[0]).alias(name)).distinct()


def product_stock(products: DataFrame, terms: DataFrame | Sequence[str]) -> DataFrame:
    """Products whose lower-cased name is LIKE %term% (``%`` and ``_`` in a term are wildcards).

    ``terms`` is a list or a one-column DataFrame of search terms. The terms batch is the
    small side of a nested-loop (pattern) join; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    t = _as_column(products.sparkSession, terms, "term").where(F.col("term").isNotNull())
    pattern = F.concat(F.lit("%"), F.lower(F.col("term")), F.lit("%"))
    matches = F.like(F.lower(F.col("name")), pattern, F.lit(NO_ESCAPE))
    return (products.join(t, matches)
            .select("term", "product_id", "name", "category", money("price").alias("price"), "stock"))


def shop_revenue_by_category(orders: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """30-day revenue and order count per product category (every status)."""
    return (_priced(_last_30_days(orders, as_of), products)
            .groupBy("category")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def shop_summary(orders: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """30-day shop revenue and order count."""
    return (_priced(_last_30_days(orders, as_of), products)
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("order_count")))


def shop_top_categories(orders: DataFrame, products: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k product categories with most 30-day revenue."""
    per_cat = shop_revenue_by_category(orders, products, as_of).select(
        "category", F.col("revenue").cast(MONEY).alias("revenue"))
    w = Window.orderBy(F.col("revenue").desc(), F.col("category").asc())
    return (per_cat.orderBy(F.col("revenue").desc(), F.col("category").asc()).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "category", "revenue"))


def _top_categories(k: int) -> Column:
    by_value = F.array_sort(
        F.collect_list(F.struct(F.col("amount").alias("amount"), F.col("category").alias("category"))),
        lambda a, b: F.when(a["amount"] > b["amount"], -1).when(a["amount"] < b["amount"], 1)
        .when(a["category"] < b["category"], -1).when(a["category"] > b["category"], 1).otherwise(0))
    return F.transform(F.slice(by_value, 1, k),
                       lambda s: F.struct(s["category"].alias("category"), s["amount"].alias("amount")))


def user_shop_spending(users: DataFrame, orders: DataFrame, products: DataFrame, as_of,
                       identifiers: DataFrame | Sequence[str] | None = None, k: int = 8) -> DataFrame:
    """Per user: 30-day total, order count and top k categories.

    With ``identifiers`` (a list or a one-column DataFrame), one row per identifier
    instead: an identifier holding ``@`` matches users by exact email, any
    other by exact user id; several matches are summed, none gives zeros.
    """
    priced = _priced(_last_30_days(orders, as_of), products)
    per_user_cat = (priced.groupBy("user_id", "category")
                    .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    if identifiers is None:
        keyed = per_user_cat.withColumnRenamed("user_id", "key")
    else:
        ids = _as_column(users.sparkSession, identifiers, "key")
        by_email = (ids.where(F.col("key").contains("@"))
                    .join(users.select(F.col("email").alias("key"), "user_id"), "key"))
        by_id = ids.where(~F.col("key").contains("@")).join(
            users.select(F.col("user_id").alias("key"), "user_id"), "key")
        resolved = by_email.unionByName(by_id)
        keyed = resolved.join(per_user_cat, "user_id").drop("user_id")
    per_key_cat = keyed.groupBy("key", "category").agg(F.sum("amount").cast(MONEY).alias("amount"),
                                                      F.sum("n").alias("n"))
    per_key = per_key_cat.groupBy("key").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.sum("n").cast("bigint").alias("order_count"),
        _top_categories(k).alias("top_categories"))
    if identifiers is not None:
        per_key = ids.join(per_key, "key", "left").select(
            "key", F.coalesce(F.col("total"), F.lit(0)).cast(MONEY).alias("total"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.col("top_categories"),
                       F.array().cast("array<struct<category:string,amount:decimal(18,2)>>")
                       ).alias("top_categories"))
    return per_key.select(F.col("key").alias("user_id"), "total", "order_count", "top_categories")


def shop_best_sellers(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most units sold over all orders, with revenue at current price."""
    per_product = (_priced(orders, products)
                   .groupBy("product_id", "product_name", "category")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.sum("amount").cast(MONEY).alias("revenue"),
                        F.count(F.lit(1)).cast("bigint").alias("order_count")))
    order = [F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    return (per_product.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "product_id", F.col("product_name").alias("name"), "category", "units",
                    "revenue", "order_count"))


def shop_total_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and order count per order status, plus an ``ALL`` row (one rollup)."""
    rolled = (_priced(orders, products).rollup("status")
              .agg(F.sum("amount").cast(MONEY).alias("revenue"),
                   F.sum("quantity").cast("bigint").alias("units"),
                   F.count(F.lit(1)).cast("bigint").alias("order_count"),
                   F.grouping("status").alias("g")))
    return rolled.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("status")).alias("status"),
                         "revenue", "units", "order_count")
