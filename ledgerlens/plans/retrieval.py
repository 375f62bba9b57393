"""Help-site search jobs that read a folder of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import retrieval as rt
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import Tables

DEFAULT_URL = "https://www.fernbank.example/help"


def site_passages(spark: SparkSession, folder: str, domain: str = rt.DEFAULT_DOMAIN, output: str | None = None) -> DataFrame:
    """Write the passage table for the search index and return it; ``output`` defaults to the shared checkpoint folder."""
    path = output or f"{checkpoint_root(spark)}/site_passages/run-{uuid.uuid4().hex}"
    rt.site_passages(Tables(spark, folder).site_pages, domain).write.parquet(path)
    return spark.read.parquet(path)


def search_passages(spark: SparkSession, folder: str, domain: str = rt.DEFAULT_DOMAIN) -> DataFrame:
    t = Tables(spark, folder)
    return rt.search_passages(rt.site_passages(t.site_pages, domain), rt.search_questions(t.session_events))


def vector_top_k(spark: SparkSession, folder: str, k: int = 5, min_similarity: float | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return rt.vector_top_k(rt.question_vectors(t.session_events), t.site_pages, k, min_similarity)


def grounding_context(spark: SparkSession, folder: str, domain: str = rt.DEFAULT_DOMAIN,
                      default_url: str = DEFAULT_URL) -> DataFrame:
    t = Tables(spark, folder)
    questions = rt.search_questions(t.session_events).select("session_id", "seq", "query_text")
    return rt.question_contexts(questions, rt.site_passages(t.site_pages, domain), default_url).drop("query_text")


def product_search(spark: SparkSession, folder: str, domain: str = rt.DEFAULT_DOMAIN,
                   default_url: str = DEFAULT_URL, output: str | None = None) -> DataFrame:
    """The search job end to end: write the passage index, rank pages for every
    question by BM25 and by embedding similarity, and emit grounding contexts.

    Returns one row per question: the context, its sources, and the pages the
    vector search ranks highest (a second opinion from the embeddings).
    """
    t = Tables(spark, folder)
    base = output or f"{checkpoint_root(spark)}/product_search/run-{uuid.uuid4().hex}"
    rt.site_passages(t.site_pages, domain).write.parquet(f"{base}/passages")
    passages = spark.read.parquet(f"{base}/passages")
    vec = (rt.vector_top_k(rt.question_vectors(t.session_events), t.site_pages)
           .groupBy("session_id", "seq")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "page_id"))).alias("_v"))
           .select("session_id", "seq", F.transform("_v", lambda s: s["page_id"]).alias("vector_pages")))
    # The contexts come last: they are far larger than all else, and many questions share one.
    questions = rt.search_questions(t.session_events).select("session_id", "seq", "query_text").join(vec, ["session_id", "seq"], "left")
    return (rt.question_contexts(questions, passages, default_url)
            .select("session_id", "seq", "n_blocks", "context", "sources", "vector_pages"))
