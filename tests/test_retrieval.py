"""Passage extraction, BM25 and exact vector search against plain Python versions."""

from __future__ import annotations

import math
import re
import tracemalloc

import numpy as np
import pandas as pd

from ledgerlens.operators import retrieval as rt
from ledgerlens.plans import retrieval
from ledgerlens.sources.tables import Tables
from tests.conftest import data_dir


def test_passages_skip_boilerplate_and_decode_entities(spark):
    # A made-up page for the test.
    html = ("<html><head><script>var p='<p>no</p>';</script><style>p{}</style></head><body>"
            "<nav><p>Menu</p></nav><P class='x'>Fish &amp; chips\n  <b>today</b>&lt;3</P><p>   </p>"
            "<p>Second &quot;one&quot;</p><footer><p>Cookies</p></footer></body></html>")
    pages = spark.createDataFrame(
        [(1, "https://WWW.Fernbank.example/a?x=1", html), (2, "http://fernbank.example.evil.test/b", html),
         (3, "https://fernbank.example/c", None), (4, "https://help.fernbank.example/d", html)],
        "page_id long, url string, html string")
    got = [(r["page_id"], r["passage_no"], r["text"], r["n_words"])
           for r in rt.site_passages(pages).orderBy("page_id", "passage_no").collect()]
    assert got == [(1, 1, "Fish & chips today<3", 4), (1, 2, 'Second "one"', 2),
                   (4, 1, "Fish & chips today<3", 4), (4, 2, 'Second "one"', 2)]


def _tok(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_bm25_matches_plain_python(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    passages = rt.site_passages(t.site_pages).collect()
    questions = rt.search_questions(t.session_events).collect()
    docs = {(p["page_id"], p["passage_no"]): _tok(p["text"]) for p in passages}
    n = len(docs)
    avgdl = sum(len(d) for d in docs.values()) / n
    df = {}
    for d in docs.values():
        for w in set(d):
            df[w] = df.get(w, 0) + 1
    expected = {}
    for q in questions:
        scores = {}
        for key, d in docs.items():
            s = 0.0
            for w in set(_tok(q["query_text"])):
                tf = d.count(w)
                if tf:
                    idf = math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(d) / avgdl))
            if s > 0:
                scores[key] = s
        pages = {}
        for (pid, _), s in scores.items():
            pages[pid] = max(pages.get(pid, 0), s)
        ranked = sorted(pages.items(), key=lambda x: (-x[1], x[0]))[:10]
        for rank, (pid, s) in enumerate(ranked, 1):
            expected[(q["session_id"], q["seq"], rank)] = (pid, s)
    got = {(r["session_id"], r["seq"], r["rank"]): (r["page_id"], r["score"])
           for r in retrieval.search_passages(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (pid, s) in expected.items():
        assert got[k][0] == pid and abs(got[k][1] - s) < 1e-9


def test_vector_top_k_is_exact(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    pages = [(r["page_id"], np.asarray(r["embedding"], dtype=np.float64)) for r in t.site_pages.collect()]
    questions = [r for r in rt.search_questions(t.session_events).collect() if r["query_vec"] is not None]
    expected = {}
    for q in questions:
        v = np.asarray(q["query_vec"], dtype=np.float64)
        if not np.linalg.norm(v):
            continue
        sims = sorted(((-(v @ e) / (np.linalg.norm(v) * np.linalg.norm(e)), pid) for pid, e in pages
                       if np.linalg.norm(e)))[:5]
        for rank, (neg, pid) in enumerate(sims, 1):
            expected[(q["session_id"], q["seq"], rank)] = (pid, -neg)
    for block in (3, 4096):
        got = {(r["session_id"], r["seq"], r["rank"]): (r["page_id"], r["similarity"])
               for r in rt.vector_top_k(rt.search_questions(t.session_events), t.site_pages,
                                        block_rows=block).collect()}
        assert got.keys() == expected.keys()
        for k, (pid, s) in expected.items():
            assert got[k][0] == pid and abs(got[k][1] - s) < 1e-9


def test_grounding_context_shape(spark):
    folder = data_dir("sf0.001")
    rows = retrieval.grounding_context(spark, folder).collect()
    assert rows
    for r in rows:
        if r["n_blocks"] == 0:
            assert r["context"] == "no data" and r["sources"] == []
        else:
            assert r["context"].startswith("SOURCE: ")
            assert r["context"].count("\n\n---\n\n") == r["n_blocks"] - 1
            assert len(r["sources"]) == len(set(r["sources"]))


def test_questions_with_a_vector_and_no_text_are_answered(spark):
    events = spark.createDataFrame([("s", 1, "search", None, [1.0, 0.0]), ("s", 2, "search", "text only", None)],
                                   "session_id string, seq long, kind string, query_text string, query_vec array<float>")
    pages = spark.createDataFrame([(7, [1.0, 0.0]), (8, [0.0, 1.0])], "page_id long, embedding array<float>")
    assert [(r.seq, r.page_id) for r in rt.vector_top_k(rt.question_vectors(events), pages, k=1).collect()] == [(1, 7)]


def test_equal_vectors_rank_by_page(spark):
    # Made-up vectors: 251 pages with the same embedding, and some others.
    rng = np.random.default_rng(4)
    same, other = rng.normal(size=32).tolist(), rng.normal(size=(40, 32)).tolist()
    pages = spark.createDataFrame([(i, same if i < 251 else other[i - 251]) for i in range(291)], "page_id long, embedding array<float>").repartition(7)
    near = [(f"s{i}", i, (np.array(same) + rng.normal(size=32) * 0.3).tolist()) for i in range(50)]
    found = rt.vector_top_k(spark.createDataFrame(near, "session_id string, seq long, query_vec array<float>"), pages, 5, block_rows=60).collect()
    assert len(found) == 250 and all(r.page_id == r["rank"] - 1 for r in found)


def test_pages_are_ranked_alike_in_blocks_of_any_size(spark, tiny):
    t = Tables(spark, tiny)
    passages, texts = rt.site_passages(t.site_pages), rt.search_texts(rt.search_questions(t.session_events))
    whole = sorted(map(tuple, rt.rank_pages(passages, texts, 4, 3).collect()))
    assert whole and whole == sorted(map(tuple, rt.rank_pages(passages, texts, 4, 3, block_weights=40, block_texts=25).collect()))


def test_questions_with_the_same_words_are_searched_once(spark):
    # Made-up questions and passages for the test.
    questions = spark.createDataFrame([("s", 1, "Open an ISA"), ("s", 2, "isa: open an isa?"), ("s", 3, "...")],
                                      "session_id string, seq long, query_text string")
    passages = spark.createDataFrame([(1, "u1", 1, "An ISA"), (1, "u1", 2, "Loans"), (2, "u2", 1, "Open an ISA today")],
                                     "page_id long, url string, passage_no int, text string")
    assert rt.search_texts(questions).count() == 2
    hits = {(r.seq, r["rank"]): (r.page_id, r.segments) for r in rt.search_passages(passages, questions).collect()}
    assert hits == {(seq, rank): hit for seq in (1, 2) for rank, hit in ((1, (2, ["Open an ISA today"])), (2, (1, ["An ISA"])))}
    contexts = {r.seq: r.context for r in rt.question_contexts(questions, passages, "none").collect()}
    assert contexts == {1: contexts[2], 2: "SOURCE: u2\nCONTENT: Open an ISA today\n\n---\n\nSOURCE: u1\nCONTENT: An ISA", 3: "no data"}


def test_equal_pages_take_no_more_memory_than_others():
    # Made-up vectors: all pages of a block are the same, so every one may belong to each question's best.
    rng = np.random.default_rng(5)
    unit = lambda x: list(x / np.linalg.norm(x, axis=1)[:, None])
    block = pd.DataFrame({"q_sessions": [np.array(["s"] * 1000, object)], "q_seqs": [np.arange(1000)], "q_vecs": [unit(rng.normal(size=(1000, 32)))],
                          "p_ids": [np.arange(2000)], "p_vecs": [unit(np.tile(rng.normal(size=32), (2000, 1)))]})
    tracemalloc.start()
    found = pd.concat(rt._block_top_k(5)(iter([block])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["page_id"].tolist() == [0, 1, 2, 3, 4] * 1000 and peak < 200 << 20
