"""Help-site retrieval: passage extraction, BM25 page ranking, exact vector top-k and
grounding contexts for the assistant's answers.

BM25 (Robertson and Zaragoza, 2009) weighs passages with joins and aggregates over
an exploded token table. Both searches are exact: every page is compared with every
question, block by block, with array operations inside each task, so no
question-page pair is ever materialised as a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

DEFAULT_DOMAIN = "fernbank.example"
K1, B = 1.2, 0.75
# Scores are rounded to this many decimals, so that equal passages on different
# pages tie exactly whatever order their terms were summed in.
SCORE_DIGITS = 9
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Elements whose text is never page content.
BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b[^>]*>.*?</\1\s*>"
PARAGRAPH_PATTERN = r"(?is)<p(?:\s[^>]*)?>(.*?)</p\s*>"
# The five basic character entities, decoded in this order (ampersand last).
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")]


def _host() -> Column:
    return F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))


def _clean_passage(p: Column) -> Column:
    text = F.regexp_replace(p, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def on_domain(domain: str) -> Column:
    """Whether a page's ``url`` lies under ``domain`` or one of its subdomains."""
    host, d = _host(), domain.lower()
    return (host == d) | host.endswith("." + d)


def passage_texts() -> Column:
    """The paragraphs of a page's ``html`` as plain text, in order and without empty ones."""
    body = F.regexp_replace(F.col("html"), BOILERPLATE_PATTERN, "")
    return F.filter(F.transform(F.regexp_extract_all(body, F.lit(PARAGRAPH_PATTERN), 1), _clean_passage), lambda t: t != "")


def site_passages(pages: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Paragraph passages of plain text from pages under ``domain`` (or its subdomains)."""
    return (pages.where(F.col("html").isNotNull() & on_domain(domain))
            .select("page_id", "url", F.posexplode(passage_texts()).alias("pos", "text"))
            .select("page_id", "url", (F.col("pos") + 1).cast("int").alias("passage_no"), "text",
                    F.size(F.split("text", " ")).cast("int").alias("n_words")))


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def search_questions(session_events: DataFrame) -> DataFrame:
    """Help-site questions: one per (session, seq) with non-null text."""
    return (session_events.where((F.col("kind") == "search") & F.col("query_text").isNotNull())
            .select("session_id", "seq", "query_text", "query_vec")
            .dropDuplicates(["session_id", "seq"]))


def question_vectors(session_events: DataFrame) -> DataFrame:
    """Help-site questions with an embedding, whether or not their text was logged."""
    return (session_events.where((F.col("kind") == "search") & F.col("query_vec").isNotNull())
            .select("session_id", "seq", "query_vec").dropDuplicates(["session_id", "seq"]))


def search_terms(questions: DataFrame) -> DataFrame:
    """``questions`` with their distinct tokens in order, as ``terms``: all that a search depends on."""
    return questions.withColumn("terms", F.array_sort(F.array_distinct(tokens(F.col("query_text")))))


def bm25_weights(passages: DataFrame, texts: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """(token, page_id, passage_no, w): what each token of ``texts`` adds to the BM25 score of each passage with it."""
    ptoks = passages.select("page_id", "passage_no", tokens(F.col("text")).alias("toks"))
    lengths = ptoks.select("page_id", "passage_no", F.size("toks").alias("dl"))
    stats = lengths.agg(F.count(F.lit(1)).alias("N"), F.avg("dl").alias("avgdl"))
    asked = texts.select(F.explode("terms").alias("token")).distinct()
    tf = (ptoks.select("page_id", "passage_no", F.explode("toks").alias("token")).join(asked, "token", "left_semi")
          .groupBy("page_id", "passage_no", "token").agg(F.count(F.lit(1)).alias("tf")))
    df_ = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = (df_.crossJoin(F.broadcast(stats))
           .select("token", F.log(1 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"),
                   "avgdl"))
    norm = F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.col("avgdl"))
    return (tf.join(lengths, ["page_id", "passage_no"]).join(idf, "token")
            .select("token", "page_id", "passage_no", (F.col("idf") * F.col("tf") * (k1 + 1) / norm).alias("w")))


def _blocks(rows: DataFrame, n: int, *key: str) -> GroupedData:
    """``rows`` in n groups, dealt to as many partitions, so that a task meets few pairs of blocks at once."""
    return rows.withColumn("_blk", F.pmod(F.xxhash64(*key), F.lit(n))).repartition(n, "_blk").groupBy("_blk")


def _best_passages(k: int, segments: int):
    """Score each text of a block with all passages of a block; keep its k best pages and their best passages."""
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                token, page, no, w = (np.asarray(x) for x in (row.tokens, row.page_ids, row.passage_nos, row.weights))
                order = np.lexsort((token, no, page))
                token, page, no, w = token[order], page[order], no[order], w[order]
                new_page = np.append(True, page[1:] != page[:-1])
                new = new_page | np.append(True, no[1:] != no[:-1])
                place = np.cumsum(new) - 1
                first = np.append(place[new_page], place[-1] + 1)
                pages, no = page[new_page], no[new]
                order = np.argsort(token, kind="stable")
                token, place, w = token[order], place[order], w[order]
                found = []
                for qid, terms in zip(row.qids, row.terms):
                    spans = [slice(*x) for x in zip(np.searchsorted(token, terms), np.searchsorted(token, terms, "right"))]
                    if not any(x.stop > x.start for x in spans):
                        continue
                    # Summed in the order of the terms, so that equal passages have equal scores.
                    scores = np.bincount(np.concatenate([place[x] for x in spans]),
                                         np.concatenate([w[x] for x in spans]), first[-1])
                    scores = np.where(scores > 0, np.round(scores, SCORE_DIGITS), -1)
                    best = np.maximum.reduceat(scores, first[:-1])
                    least = np.partition(best, -min(k, len(best)))[-min(k, len(best))]
                    top = np.flatnonzero((best >= least) & (best >= 0))
                    for i in top[np.argsort(-best[top], kind="stable")[:k]]:
                        part = scores[first[i]:first[i + 1]]
                        chosen = np.argsort(-part, kind="stable")[:segments]
                        found.append((qid, pages[i], best[i], no[first[i] + chosen[part[chosen] >= 0]]))
                yield pd.DataFrame(found, columns=["qid", "page_id", "score", "passage_nos"])
    return run


def rank_pages(passages: DataFrame, texts: DataFrame, k: int = 10, segments: int = 10,
               block_weights: int = 250_000, block_texts: int = 2000) -> DataFrame:
    """Per text (``qid``, ``terms``), the k best pages by BM25 and the numbers of their best passages.

    A page's score is that of its best passage, rounded to ``SCORE_DIGITS`` places. Passages and
    texts are packed into blocks; every pair of blocks is scored in one task, which keeps only
    each text's k best pages. Tokens are compared there by 64-bit hashes.
    """
    weights = bm25_weights(passages, texts).checkpoint()
    p_blocks = math.ceil(weights.count() / block_weights) or 1
    q_blocks = math.ceil(texts.count() / block_texts) or 1
    pb = (_blocks(weights, p_blocks, "page_id")
          .agg(F.collect_list(F.struct(F.xxhash64("token").alias("token"), "page_id", "passage_no", "w")).alias("v"))
          .select(F.col("v.token").alias("tokens"), F.col("v.page_id").alias("page_ids"),
                  F.col("v.passage_no").alias("passage_nos"), F.col("v.w").alias("weights")).coalesce(p_blocks))
    hashed = F.transform("terms", lambda t: F.xxhash64(t))
    qb = (_blocks(texts.where(F.size("terms") > 0), q_blocks, "qid")
          .agg(F.collect_list(F.struct("qid", hashed.alias("terms"))).alias("v"))
          .select(F.col("v.qid").alias("qids"), F.col("v.terms").alias("terms")).coalesce(q_blocks))
    found = qb.crossJoin(pb).mapInPandas(_best_passages(k, segments), "qid long, page_id long, score double, passage_nos array<int>")
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("page_id").asc())
    return (found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("qid", "rank", "page_id", "score", "passage_nos"))


def with_segments(ranked: DataFrame, passages: DataFrame) -> DataFrame:
    """``ranked`` pages with their ``url`` and, for ``passage_nos``, the passages' texts as ``segments``."""
    pages = passages.groupBy("page_id", "url").agg(
        F.map_from_entries(F.collect_list(F.struct("passage_no", "text"))).alias("_texts"))
    return (ranked.join(pages, "page_id")
            .withColumn("segments", F.transform("passage_nos", lambda no: F.col("_texts")[no])).drop("_texts", "passage_nos"))


def search_texts(questions: DataFrame) -> DataFrame:
    """The distinct ``terms`` of ``questions`` with a numeric ``qid``, checkpointed so that the ids are fixed."""
    return search_terms(questions).select("terms").distinct().withColumn("qid", F.monotonically_increasing_id()).checkpoint()


def search_passages(passages: DataFrame, questions: DataFrame, k: int = 10, segments: int = 10) -> DataFrame:
    """Per question: the k best pages (page score = best passage score), each with up to
    ``segments`` matching passages by score.

    Questions with the same tokens are searched once. The passages' texts are joined last,
    so that no shuffle carries them once per question.
    """
    texts = search_texts(questions)
    hits = (search_terms(questions).select("session_id", "seq", "terms").join(texts, "terms")
            .join(rank_pages(passages, texts, k, segments), "qid"))
    return with_segments(hits, passages).select("session_id", "seq", "rank", "page_id", "url", "score", "segments")


def grounding_context(questions: DataFrame, hits: DataFrame, default_url: str,
                      keys: tuple[str, ...] = ("session_id", "seq")) -> DataFrame:
    """One source-tagged context text and distinct source list per question, which ``keys`` name."""
    content = F.array_join("segments", " ")
    snippet = F.substring(F.coalesce(F.col("segments")[0], F.lit("")), 1, 200)
    body = F.when(content != "", content).otherwise(snippet)
    url = F.coalesce(F.col("url"), F.lit(default_url))
    blocks = (hits.select(*keys, "rank", url.alias("src"), body.alias("body"))
              .where(F.col("body") != "")
              .groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(
                  "rank", F.concat(F.lit("SOURCE: "), F.col("src"), F.lit("\nCONTENT: "), F.col("body")).alias("block"),
                  "src"))).alias("_b")))
    joined = questions.select(*keys).join(blocks, list(keys), "left")
    n = F.coalesce(F.size("_b"), F.lit(0))
    return joined.select(
        *keys, n.cast("int").alias("n_blocks"),
        F.when(n > 0, F.array_join(F.transform("_b", lambda s: s["block"]), "\n\n---\n\n"))
        .otherwise(F.lit("no data")).alias("context"),
        F.when(n > 0, F.array_distinct(F.transform("_b", lambda s: s["src"])))
        .otherwise(F.array().cast("array<string>")).alias("sources"))


def question_contexts(questions: DataFrame, passages: DataFrame, default_url: str) -> DataFrame:
    """``questions`` with the context and sources of their best pages.

    Questions with the same tokens share one context, which is put together once.
    """
    texts = search_texts(questions)
    contexts = grounding_context(texts, with_segments(rank_pages(passages, texts), passages), default_url, ("qid",))
    return search_terms(questions).join(texts, "terms").join(contexts, "qid").drop("terms", "qid")


# --- exact vector top-k ---------------------------------------------------------

def _unit(vec: Column) -> tuple[Column, Column]:
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return norm, F.transform(vec, lambda x: x.cast("double") / norm)


ROUNDING = 1e-9  # more than a product of two unit vectors can be off
AT_ONCE = 1 << 20  # question-page pairs whose similarities are in memory at once


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, rows: int = 1 << 15) -> np.ndarray:
    """The products of a[i] and b[j], row by row, each summed in the same order."""
    return np.concatenate([np.empty(0), *[(a[i[n:n + rows]] * b[j[n:n + rows]]).sum(axis=1) for n in range(0, len(i), rows)]])


def _block_top_k(k: int):
    """Score one (question block, page block) pair per input row; keep each question's k best."""
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                pids = np.asarray(row.p_ids, dtype=np.int64)
                sessions, seqs = np.asarray(row.q_sessions, dtype=object), np.asarray(row.q_seqs, dtype=np.int64)
                pmat, qmat = np.stack(row.p_vecs), np.stack(row.q_vecs)
                take, step = min(k, len(pids)), max(1, AT_ONCE // len(pids))
                for first in range(0, len(qmat), step):
                    part = qmat[first:first + step]
                    sims = part @ pmat.T
                    # A matrix product rounds equal vectors differently, so all that may belong to the
                    # best are compared again, each summed in the same order.
                    least = np.partition(sims, -take, axis=1)[:, -take] - ROUNDING
                    q, p = np.nonzero(sims >= least[:, None])
                    exact = _products(part, q, pmat, p)
                    order = np.lexsort((pids[p], -exact, q))
                    q, p, exact = q[order], p[order], exact[order]
                    best = np.arange(len(q)) - np.searchsorted(q, q) < k
                    yield pd.DataFrame({"session_id": sessions[first + q[best]], "seq": seqs[first + q[best]],
                                        "page_id": pids[p[best]], "similarity": exact[best]})
    return run


def vector_top_k(questions: DataFrame, pages: DataFrame, k: int = 5, min_similarity: float | None = None,
                 block_rows: int = 4096) -> DataFrame:
    """Per question vector, the k most cosine-similar page embeddings (exact).

    Questions and pages are packed into blocks of at most ``block_rows`` unit
    vectors. Every (question block, page block) pair is scored in one task by a
    matrix product that keeps only each question's k best pages; a per-question
    top-k over the blocks' candidates then gives the exact answer. Zero-length
    vectors have no similarity and are skipped.
    """
    qn, qu = _unit(F.col("query_vec"))
    pn, pu = _unit(F.col("embedding"))
    q = (questions.where(F.col("query_vec").isNotNull())
         .select("session_id", "seq", qn.alias("n"), qu.alias("u")).where(F.col("n") > 0))
    p = pages.select("page_id", pn.alias("n"), pu.alias("u")).where(F.col("n") > 0)
    n_pages = p.count()
    n_q = q.count()
    p_blocks = max(1, math.ceil(n_pages / block_rows))
    q_blocks = max(1, math.ceil(n_q / block_rows))
    pb = (_blocks(p, p_blocks, "page_id")
          .agg(F.collect_list("page_id").alias("p_ids"), F.collect_list("u").alias("p_vecs")).drop("_blk").coalesce(p_blocks))
    qb = (_blocks(q, q_blocks, "session_id", "seq")
          .agg(F.collect_list("session_id").alias("q_sessions"), F.collect_list("seq").alias("q_seqs"),
               F.collect_list("u").alias("q_vecs")).drop("_blk").coalesce(q_blocks))
    cand = qb.crossJoin(pb).mapInPandas(_block_top_k(k), "session_id string, seq bigint, page_id bigint, similarity double")
    if min_similarity is not None:
        cand = cand.where(F.col("similarity") >= min_similarity)
    w = Window.partitionBy("session_id", "seq").orderBy(F.col("similarity").desc(), F.col("page_id").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("session_id", "seq", F.col("rank").cast("int").alias("rank"), "page_id", "similarity"))
