"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling_variants as variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    """Words with misspelt copies, words of one letter, and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 9))) for _ in range(300)]
    words += ["a" * n for n in range(4, 12)] + ["ab" * 40, "ab" * 40 + "c", "b" + "ab" * 39 + "b", "x" * 9000, "x" * 9001]
    for _ in range(200):
        word = rng.choice(words[:300])
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "ö"]) + word[at + rng.randint(0, 1) :])
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 3, 4, 7, 15]))]


@pytest.mark.parametrize("cells", [1 << 22, 3000])
def test_spelling_variants(spark, monkeypatch, cells):
    monkeypatch.setattr(variants, "CELLS", cells)
    words = made_up_words()
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    form, around = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if abs(len(w) - len(word)) < 2 and near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        around[word], form[word] = len(others), best if best and counts[best] >= 2 * n else None
    rows = variants.spelling_variants(spark.createDataFrame([(w, "x") for w in [*words, None, ""]], "word string, n string")).collect()
    assert len(rows) == len(counts) and sum(r.form is not None for r in rows) > 20
    for r in rows:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, counts[r.word], around[r.word], counts.get(form[r.word]))
