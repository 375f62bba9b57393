"""How pairs of texts are ruled out before their whole sets of shingles are compared."""

from __future__ import annotations

import time

import numpy as np

from ledgerlens.llm import jaccard_join as jj
from ledgerlens.llm.text import U, numbered


def test_long_unlike_texts_are_ruled_out_without_their_sets(spark, monkeypatch):
    # Made-up texts: two long ones that share a third of their words, and one with a few changes.
    words = np.random.default_rng(3).integers(0, 10**9, 7000).astype(str)
    near = words[:3000].copy()
    near[::100] = "changed"
    texts = [" ".join(w) for w in (words[:3000], words[2000:5000], near)]
    docs = numbered(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    rows = docs.mapInArrow(jj._prefixes(5, 80, spark.sparkContext.broadcast(np.empty(0, U))),
                           "_row long, n long, sig_a long, sig_b long, parity array<long>, prefix array<long>").checkpoint()
    a, b, c = [r[0] for r in docs.orderBy("_row").select("_row").collect()]
    sent, whole = [], jj._sets_of

    def sets_of(ends, *rest):
        sent.extend(r[0] for r in ends.distinct().collect())
        return whole(ends, *rest)

    monkeypatch.setattr(jj, "_sets_of", sets_of)
    pairs = spark.createDataFrame([(b, a), (c, a), (c, b)], "a long, b long")
    assert [tuple(r) for r in jj._verified(pairs, rows, docs, 5, 80).collect()] == [(c, a)]
    assert sorted(sent) == [a, c]


def test_parities_of_fewer_shares(spark):
    sets = [np.random.default_rng(n).integers(0, 2**62, n) for n in (600, 5000)]
    bits = lambda s, k: np.packbits(np.bincount(s % k, minlength=k) & 1).view(np.int64).tolist()
    rows = spark.createDataFrame([(bits(s, 8192),) for s in sets], "parity array<long>")
    for k in (512, 2048, 8192, 16384):
        found = [r[0] for r in rows.select(jj._folded("parity", jj.F.lit(k // 64))).collect()]
        assert found == [bits(s, min(k, 8192)) for s in sets]


def test_shuffle_files_do_not_pile_up(spark):
    # Made-up texts: ten groups of near copies.
    docs = spark.range(60).selectExpr(
        "id as doc_id", "concat_ws(' ', transform(sequence(1, 80), x -> sha(string(id % 10 * 1000 + x)))) || ' end ' || id as text")
    stored = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f.name() for f in map(stored.getAllBlocks().apply, range(stored.getAllBlocks().size())) if f.isShuffle()}
    before = shuffles()
    found = jj.near_duplicate_groups(docs)
    for _ in range(50):  # files are removed in the background
        if not shuffles() - before:
            break
        time.sleep(0.2)
    assert not shuffles() - before
    assert [tuple(r) for r in found.select("doc_id", "component_id").orderBy("doc_id").collect()] == [(n, n % 10) for n in range(60)]
    assert found.count() == found.count() == 60
