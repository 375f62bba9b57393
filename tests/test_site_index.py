"""The stored site index: refreshes in any order equal an index of all pages (pages are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.site_index import address, refresh_site_index
from tests.helpers import rows, table

PAGES = [  # day, page, url, html
    (1, 1, "https://www.fernbank.example/a?x=1", "<p>old a</p><p>second</p>"),
    (1, 2, "https://www.fernbank.example/b", "<p>b stays</p>"),
    (1, 3, "https://www.fernbank.example/c", "<p>c goes</p>"),
    (1, 4, "https://other.example/d", "<p>another site</p>"),
    (2, 5, "HTTP://WWW.fernbank.example/A#top", "<p>new a</p>"),
    (2, 6, "https://www.fernbank.example/b", None),
    (2, 7, "https://www.fernbank.example/c", "<nav><p>menu only</p></nav>"),
    (2, 8, "https://www.fernbank.example/a", "<p>newest a, same time</p>"),
    (3, 9, "https://www.fernbank.example/e", "<p>e one</p><p>e two</p>"),
]
EXPECTED = [("www.fernbank.example/a", 8, 1, "newest a, same time"), ("www.fernbank.example/b", 2, 1, "b stays"),
            ("www.fernbank.example/e", 9, 1, "e one"), ("www.fernbank.example/e", 9, 2, "e two")]


def crawl(spark, day=None):
    return table(spark, "site_pages", [{"page_id": p, "url": u, "html": h, "fetched_ts": dt.datetime(2024, 12, d)}
                                       for d, p, u, h in PAGES if day in (None, d)])


@pytest.mark.parametrize("order", [[None], [1, 2, 2, 3], [3, 2, 1, 2]])
def test_refresh(spark, tmp_path, order):
    name = "index_" + "_".join(map(str, order)).lower()
    for day in order:
        found = refresh_site_index(spark, name, crawl(spark, day), str(tmp_path))
    assert sorted((r["address"], r["page_id"], r["passage_no"], r["text"]) for r in rows(found)) == EXPECTED
    spark.sql(f"DROP TABLE {name}")


def test_address(spark):
    urls = {"https://A.example/B?c=D": "a.example/b", "a.example/x?u=http://b": "a.example/x", "http://a.example#t?x": "a.example", "": ""}
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", address(F.col("url")).alias("a"))
    assert {r.url: r.a for r in found.collect()} == urls
