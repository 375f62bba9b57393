"""Each query with a DuckDB SQL statement beside its code returns what that statement returns."""

from __future__ import annotations

from pathlib import Path

import pytest

import ledgerlens.operators
from pyspark.sql import functions as F

from ledgerlens.plans import bank, retrieval, shop, telemetry
from ledgerlens.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection

SQL_DIR = Path(ledgerlens.operators.__file__).parent
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _stock_search(spark, folder):
    """The stock search fed with a terms batch built from the catalogue: every word of every
    product name, each category in upper case, and the empty term."""
    products = Tables(spark, folder).shop_products
    terms = (products.select(F.explode(F.split("name", " ")).alias("term"))
             .unionByName(products.select(F.upper("category").alias("term")))
             .unionByName(spark.range(1).select(F.lit("").alias("term"))).distinct())
    return shop.product_stock(spark, folder, terms)


def _job(name: str):
    if name == "product_stock":
        return _stock_search
    for module in (bank, shop, telemetry, retrieval):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb_sql(spark, sf001, duck, name):
    df = _job(name)(spark, sf001)
    assert_same_rows(df, duck, (SQL_DIR / f"{name}.sql").read_text())
