"""What the removal of repeated passages leaves on disk."""

from __future__ import annotations

import time

from ledgerlens.llm.repeated_passages import without_repeated_passages


def test_shuffle_files_do_not_pile_up(spark):
    # Made-up texts: every passage of 400 bytes stands in two of them, between bytes of their own.
    docs = spark.range(40).selectExpr(
        "id as doc_id", "sha(string(id)) || concat_ws('', transform(sequence(1, 10), x -> sha(string(id % 20 * 1000 + x)))) || sha(string(-id - 1)) as text")
    stored = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f.name() for f in map(stored.getAllBlocks().apply, range(stored.getAllBlocks().size())) if f.isShuffle()}
    before = shuffles()
    found = without_repeated_passages(docs)
    for _ in range(50):  # files are removed in the background
        if not shuffles() - before:
            break
        time.sleep(0.2)
    assert not shuffles() - before
    assert all(400 <= r.n_removed < 480 and r.n_spans == 1 for r in found.collect())
    assert found.count() == found.count() == 40
