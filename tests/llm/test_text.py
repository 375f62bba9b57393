"""What a worker keeps in memory between its tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm import text, toxicity


def test_worker_keeps_one_thing_at_a_time():
    made = []
    build = lambda name: lambda: made.append(name) or name
    assert [text.held((n,), build(n)) for n in "aabba"] == list("aabba")
    assert made == ["a", "b", "a"]


def test_texts_are_scored_where_they_stand_in_their_rows(spark):
    docs = spark.createDataFrame([("one two", 1), (None, 2), ("", 3), ("a b", 4)], "text string, n int").repartition(4)
    weights = np.ones((toxicity.FOLDS + 1, 2 * toxicity.BUCKETS), np.float32)
    fold = "cast(null as int) as label", f"{toxicity.FOLDS} as fold"
    alone = toxicity.with_features(docs.selectExpr("n as id", "text", *fold), weights)
    inside = toxicity.with_features(docs.selectExpr("struct(n, text) as id", *fold), weights, "text")
    found = [tuple(r) for r in inside.select("id.n", "features").orderBy("n").collect()]
    assert found == [tuple(r) for r in alone.select("id", "features").orderBy("id").collect()]
    assert len(found) == 4


def test_shingles_of_few_words():
    for texts in ([""], [None, "a"], ["a b"], ["a b", "c"], ["a b c d"]):
        hashes, at = text.shingle_hashes(pa.array(texts, pa.string()), 5)
        assert len(hashes) == at[-1] == sum(bool(t) for t in texts)
