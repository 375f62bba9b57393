"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labelled texts: the weight of each word, and of each run of
GRAM bytes, is its log-odds of standing in a toxic text. The trees see lexicon densities,
closeness of second-person words to lexicon hits, and the rates of capitals, punctuation
and disguised words. Labelled texts are dealt into FOLDS parts by a hash of the text, and
each is described by the lexicon of the other parts, so that the trees meet densities like
those of new texts. The last part calibrates the trees' scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import U, as_bytes, mix, release, slices, span_hashes

LEARN_ROWS = 20_000  # labelled texts that are learned from, at most
FOLDS = 5
BUCKETS = 1 << 18
BLOCKS = 64  # parts in which the counts of all buckets are added up
SCORED_BYTES = 1 << 19  # text described at once
TASKS = 8  # for the labelled texts, of which there are never more than LEARN_ROWS
GRAM = 6
WINDOW = 200  # words; a toxic passage shows in a long text too
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre vos tú usted ustedes tus".split()
FEATURES = ["word_mean", "word_strong", "word_very_strong", "word_hits", "word_peak", "gram_mean", "gram_strong", "gram_peak",
            "near_you", "you", "capitals", "shouting", "marks", "disguised", "length"]

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_PART = _LETTER.copy()
_PART[[*range(48, 58), 36, 42, 64]] = True  # digits, $, * and @ stand in for letters in disguised words
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _words(data: np.ndarray, offsets: np.ndarray):
    """Spans of words, and where each text's words begin."""
    inside, cut = _PART[data], np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _keys(data: np.ndarray, offsets: np.ndarray):
    """Bucket of each word and of each run of GRAM bytes, with the words' spans and first words."""
    starts, ends, first = _words(data, offsets)
    words = (span_hashes(data, starts, ends, lower=True) % U(BUCKETS)).astype(np.int64)
    folded = _FOLD[data].astype(U)
    grams = np.zeros(len(data), U)
    for j in range(GRAM):
        grams[: max(len(data) - j, 0)] += folded[j:] * U(pow(0x9E3779B97F4A7C15, j + 1, 2**64))
    return words, (mix(grams) >> U(46)).astype(np.int64), starts, ends, first


def _seen(batches):
    """How many toxic and other texts of each fold hold each bucket (grams follow the words)."""
    counts = np.zeros((FOLDS, 2, 2 * BUCKETS), np.int32)
    for part in slices(batches, "text"):
        data, offsets = as_bytes(part.column("text"))
        words, grams, _, _, first = _keys(data, offsets)
        for n, (label, fold) in enumerate(zip(part.column("label").to_pylist(), part.column("fold").to_pylist())):
            own = counts[fold, label]
            own[np.unique(words[first[n] : first[n + 1]])] += 1
            own[BUCKETS + np.unique(grams[offsets[n] : max(offsets[n], offsets[n + 1] - GRAM + 1)])] += 1
    blocks = np.split(counts, BLOCKS, axis=2)
    yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "counts": [b.tobytes() for b in blocks]})


def lexicons(labelled: DataFrame) -> np.ndarray:
    """Log-odds of each bucket for toxic texts, drawn to 0 where it is rarely seen.

    One row for each fold, learned without it, and a last one learned from all texts.
    """
    texts = labelled.groupBy("fold", "label").agg(F.count("*").alias("n")).toPandas()
    total = np.zeros((FOLDS, 2))
    total[texts["fold"], texts["label"]] = texts["n"]

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(x, np.int32).astype(np.float32) for x in rows["counts"]).reshape(FOLDS, 2, -1)
        weights = []
        for fold in range(FOLDS + 1):
            others = [f for f in range(FOLDS) if f != fold]
            share = (total[others, 1].sum() + 1) / (total[others, 0].sum() + 1)
            weights.append(np.log((counts[others, 1].sum(0) + share) / (counts[others, 0].sum(0) + 1) / share))
        return pd.DataFrame({"block": rows["block"][:1], "weights": [np.stack(weights).astype(np.float32).tobytes()]})

    blocks = (labelled.select("text", "label", "fold").mapInArrow(_seen, "block int, counts binary")
              .groupBy("block").applyInPandas(weigh, "block int, weights binary").orderBy("block").collect())
    return np.concatenate([np.frombuffer(b["weights"], np.float32).reshape(FOLDS + 1, -1) for b in blocks], axis=1)


def _features(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text."""
    data, offsets = as_bytes(column)
    words, grams, starts, ends, first = _keys(data, offsets)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[at])

    def peak(values: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
        """The largest sum over a block of ``window`` values of each text, per value."""
        out = np.zeros(len(at) - 1)
        blocks = -(-np.diff(at) // window)
        text = np.repeat(np.arange(len(blocks)), blocks)
        begin = at[text] + window * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        if len(begin):
            np.maximum.at(out, text, np.add.reduceat(values, begin) / window)
        return out

    word, gram = weights[words], weights[BUCKETS + grams]
    if len(gram):
        gram[np.minimum((offsets[1:, None] - np.arange(1, GRAM)).ravel().clip(0), len(gram) - 1)] = 0
    strong, gram_strong = word > 1.5, gram > 1.5
    you = np.isin(words, _YOU)
    close = np.convolve(you, np.ones(9), "same") > 0 if len(you) > 9 else you
    upper = (data >= 65) & (data <= 90)
    capitals = np.concatenate([[0], np.cumsum(upper)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    long = ends - starts
    mixed = (letters[ends] - letters[starts] < long) & _LETTER[data[starts]] & _LETTER[data[ends - 1]]
    marks = (data == 33) | (data == 63)
    rows = [total(word, first) / count, total(strong, first) / count, total(word > 2.5, first) / count,
            np.log1p(total(word > 2.5, first)), peak(strong.astype(np.float64), first, WINDOW),
            total(gram, offsets) / size, total(gram_strong, offsets) / size, peak(gram_strong.astype(np.float64), offsets, 8 * WINDOW),
            total(strong & close, first) / count, total(you, first) / count, total(upper, offsets) / size,
            total((capitals[ends] - capitals[starts] == long) & (long > 2), first) / count,
            total(marks, offsets) / size, total(mixed, first) / count, np.log1p(size)]
    return np.stack(rows, axis=1)


def _second_person() -> np.ndarray:
    data = " ".join(SECOND_PERSON).encode()
    return _keys(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]


_YOU = _second_person()


def with_features(docs: DataFrame, weights: np.ndarray, within: str | None = None) -> DataFrame:
    """``docs`` (id, label, fold, text) with ``features`` in place of the text; FOLDS stands for no fold.

    With ``within``, the text is that field of ``id`` and no column of its own, so it is sent to the workers once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        release()
        for batch in batches:
            if within:
                batch = batch.append_column("text", pc.struct_field(batch.column("id"), within))
            folds = batch.column("fold").unique().to_pylist()
            for fold in folds:
                own = batch if len(folds) == 1 else batch.filter(pc.equal(batch.column("fold"), fold))
                for part in slices([own], "text", SCORED_BYTES):
                    rows = _features(shared.value[fold], part.column("text"))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))
                    yield pa.RecordBatch.from_arrays([*map(part.column, ("id", "label", "fold")), lists], names=["id", "label", "fold", "features"])

    kind = T.StructType([*docs.select("id", "label", "fold").schema, T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = docs.select("id", "label", "fold", *[] if within else ["text"]).mapInArrow(run, kind)
    return rows.withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """Lexicon, trees and calibration, learned from labelled texts (columns text, label 0 or 1)."""

    def __init__(self, labelled: DataFrame):
        rows = labelled.where("text is not null and label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
        share = min(1.0, LEARN_ROWS / max(rows.count(), 1))
        rows = (rows.where(F.pmod(F.shiftright(F.xxhash64("text"), 20), F.lit(1 << 20)) < int(share * (1 << 20)))
                .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
                .withColumn("id", F.lit(0).cast("long")).repartition(TASKS).checkpoint())
        self.weights = lexicons(rows)
        every = with_features(rows, self.weights).coalesce(4).checkpoint()
        seen, held = every.where(F.col("fold") < FOLDS - 1), every.where(F.col("fold") == FOLDS - 1)
        self.trees = self.steps = None
        if seen.select("label").distinct().count() == 2:
            self.trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.2, seed=7).fit(seen)
            held = self._raw(held).select("label", "raw").checkpoint()
            if held.select("label").distinct().count() == 2:
                self.steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """The key and a ``score`` from 0 to 1 for every whole text.

        Null and empty texts are scored as texts without words. Where the labelled texts
        hold one class only, every score is 0. Repeated rows each give a row, an empty
        table none; other columns are ignored.
        """
        return self._scored(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))).withColumnRenamed("id", key)

    def _scored(self, docs: DataFrame, within: str | None = None) -> DataFrame:
        """``id`` and ``score``; for ``within`` see ``with_features``."""
        if self.trees is None:
            return docs.select("id", F.lit(0.0).alias("score"))
        rows = docs.withColumns({"label": F.lit(None).cast("int"), "fold": F.lit(FOLDS)})
        rows = self._raw(with_features(rows, self.weights, within))
        score = F.col("raw")
        if self.steps is not None:  # a hundredth of the trees' own score orders texts on the same step
            rows, score = self.steps.transform(rows), 0.99 * F.col("prediction") + 0.01 * F.col("raw")
        return rows.select("id", score.alias("score"))

    def keep_below(self, docs: DataFrame, threshold: float, text: str = "text") -> DataFrame:
        """The rows of ``docs``, with all their columns, whose score is below ``threshold``.

        Rows travel with their text through the scoring, so nothing is joined or shuffled.
        Null and empty texts are scored as in ``score``; repeated rows stay or go together.
        """
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("id"))
        return self._scored(whole, text).where(F.col("score") < threshold).select("id.*")
