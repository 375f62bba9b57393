"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur in a sample of each language; the
language that needs the fewest phrases for the text's length describes it best. The
sample's suffix automaton, written out as a table of next states, finds the longest match
one character a step, so that many blocks of text are parsed side by side with array
operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import as_bytes, slices

EXCERPTS, EXCERPT_CHARS = 150, 200  # labelled text that is learned per language
LETTERS = 60
BLOCK = 512  # characters parsed in one go; a phrase ends where a block ends
STOP, SPACE, OTHER = 0, 1, 2
NEW = np.int32(1 << 30)


def excerpts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """EXCERPTS different texts of each language, a passage of EXCERPT_CHARS characters from each."""
    rows = labelled.where(f"`{text}` is not null and `{lang}` is not null").select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    first = Window.partitionBy("lang").orderBy("h")
    picked = (rows.groupBy("lang", "h").agg(F.count("*").alias("n")).withColumn("r", F.row_number().over(first))
              .where(F.col("r") <= EXCERPTS).select("lang", "h"))
    start = F.pmod(F.shiftright("h", 8), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    found = (rows.join(F.broadcast(picked), ["lang", "h"]).groupBy("lang", "h")
             .agg(F.min(F.col("text").substr(start, F.lit(EXCERPT_CHARS))).alias("part")).orderBy("lang", "h").collect())
    out: dict[str, list[str]] = {}
    for row in found:
        out.setdefault(row["lang"], []).append(row["part"])
    return out


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``codes``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        now = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and code not in steps[p]:
            steps[p][code] = now
            p = link[p]
        if p >= 0:
            q = steps[p][code]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(code) == q:
                    steps[p][code] = copy
                    p = link[p]
                link[q] = link[now] = copy
        last = now
    return steps


class Models:
    """A table of next states for each language, and the code of every character."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        counts: dict[str, int] = {}
        for parts in samples.values():
            for char in "".join(parts).lower():
                if char.isalpha():
                    counts[char] = counts.get(char, 0) + 1
        self.letters = sorted(counts, key=lambda c: (-counts[c], c))[:LETTERS]
        self.width = len(self.letters) + 3
        self.codes = self._codes()
        self.tables = [self._table(samples[lang]) for lang in self.languages]

    def _codes(self) -> np.ndarray:
        codes = np.full(0x110000, SPACE, np.uint8)
        every = np.array([c for c in range(0x110000) if chr(c).isalpha()])
        codes[every] = OTHER
        for n, letter in enumerate(self.letters):
            codes[ord(letter)] = n + 3
            if len(letter.upper()) == 1:
                codes[ord(letter.upper())] = n + 3
        return codes

    def _table(self, parts: list[str]) -> np.ndarray:
        codes = self.encode(np.frombuffer(" ".join(parts).encode("utf-32-le"), np.uint32))
        steps = _automaton(codes[codes != OTHER].tolist())
        root = np.full(self.width, NEW, np.int32)  # an unknown character is a phrase of its own
        for code, state in steps[0].items():
            root[code] = state * self.width | NEW
        table = np.tile(root, (len(steps), 1))
        for state, step in enumerate(steps):
            for code, to in step.items():
                table[state, code] = to * self.width
        table[:, STOP] = 0
        return table.ravel()

    def encode(self, points: np.ndarray) -> np.ndarray:
        codes = self.codes[points]
        return codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))] if len(codes) else codes

    def phrases(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of phrases per text and language, and the number of letters per text."""
        data, offsets = as_bytes(column)
        points = self.codes[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        keep = np.ones(len(points), bool)
        keep[1:] = (points[1:] != SPACE) | (points[:-1] != SPACE)
        points, at = points[keep], np.concatenate([[0], np.cumsum(keep)])[at]
        letters = np.concatenate([[0], np.cumsum(points >= OTHER)])[at]
        blocks = -(-np.diff(at) // BLOCK)
        text = np.repeat(np.arange(len(blocks)), blocks)
        start = at[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        size = np.minimum(at[text + 1] - start, BLOCK)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        running = np.searchsorted(-size, -np.arange(BLOCK), "left")
        out = np.zeros((len(self.tables), len(blocks)))
        for n, table in enumerate(self.tables):
            state, count = np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)
            for step in range(BLOCK):
                live = running[step]
                if not live:
                    break
                now = table[state[:live] + points[start[:live] + step]]
                count[:live] += now >> 30
                state[:live] = now & (NEW - 1)
            out[n] = np.bincount(text, count, len(blocks))
        return out, np.diff(letters)


_models: dict[int, Models] = {}


def identify_languages(docs: DataFrame, samples: dict[str, list[str]], text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: the key, ``lang_pred`` and ``score``.

    The score is 0 where two languages fit equally well (the first in the alphabet wins)
    and nears 1 as the second best needs many times the phrases. A null text, or one
    without a letter, is ``und`` with score 0. Repeated rows each give a row, an empty
    table none; other columns are ignored.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(samples), hash(repr(sorted(samples.items())))

    def run(batches):
        if name not in _models:
            _models.clear()
            _models[name] = Models(shared.value)
        models = _models[name]
        for part in slices(batches, "text"):
            counts, letters = models.phrases(part.column("text"))
            best, score = np.full(part.num_rows, "und", object), np.zeros(part.num_rows)
            if models.languages:
                ranked = np.sort(counts, axis=0) + 1.0
                second = ranked[1] if len(ranked) > 1 else ranked[0] * 1e9
                some = letters > 0
                best[some] = np.array(models.languages, object)[counts.argmin(0)][some]
                score[some] = (1 - ranked[0] / second)[some]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(best, pa.string()), pa.array(score)],
                                             names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", key)
