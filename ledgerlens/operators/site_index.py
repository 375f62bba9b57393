"""The stored passage index of the help site, kept up to date with every crawl.

The index holds one row per address: when its current page was fetched, which page that is, and
its passages (none for a page that has lost them, so that an older crawl applied late does not
bring them back). A refresh compares fetch times only, so crawls may overlap, repeat or come late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.retrieval import DEFAULT_DOMAIN, on_domain, passage_texts
from ledgerlens.sources.published import replace_table

AGE = ["fetched_ts", "page_id"]  # the page with the highest is an address's current one


def address(url: Column) -> Column:
    """What stays of a URL when case, scheme, query string and fragment don't matter."""
    return F.lower(F.regexp_extract(url, r"^(?:[^?#]*?://)?([^?#]*)", 1))


def _current(rows: DataFrame) -> DataFrame:
    """Each address's newest row; the others are dropped before any of their text is shuffled on."""
    columns = [c for c in rows.columns if c != "address"]
    return (rows.groupBy("address").agg(F.max_by(F.struct(*columns), F.struct(*AGE)).alias("page"))
            .select("address", *[F.col(f"page.{c}").alias(c) for c in columns]))


def index_pages(pages: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """The index of one set of pages: address, fetched_ts, page_id, url and texts. Pages without html were not fetched."""
    return _current(pages.where(F.col("html").isNotNull() & on_domain(domain))
                    .select(address(F.col("url")).alias("address"), *AGE, "url", passage_texts().alias("texts")))


def indexed_passages(index: DataFrame) -> DataFrame:
    """One row per passage of every address's current page."""
    return (index.select("address", "page_id", "url", F.posexplode("texts").alias("place", "text"))
            .select("address", "page_id", "url", (F.col("place") + 1).cast("int").alias("passage_no"), "text",
                    F.size(F.split("text", " ")).cast("int").alias("n_words")))


def refresh_site_index(spark: SparkSession, table: str, crawl: DataFrame, storage: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Bring the index in the catalogue table ``table`` up to date with newly crawled pages; returns its passages.

    The new index is written below ``storage`` and takes the old one's place in one step. The
    result equals an index of all pages ever crawled, and applying a crawl again changes nothing.
    A missing table is created.
    """
    new = index_pages(crawl, domain)
    if spark.catalog.tableExists(table):
        new = _current(spark.table(table).unionByName(new))
    return indexed_passages(replace_table(spark, table, new, storage))
