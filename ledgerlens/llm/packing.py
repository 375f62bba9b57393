"""Pack tokenised documents into as few full sequences as possible.

Documents are encoded with a tokenizer file, closed with an end id and cut only if longer
than a sequence. Which pieces share a sequence is found by a grouping genetic algorithm:
a solution's genes are whole sequences, and crossover puts well-filled sequences of one
parent into the other, removes what is then there twice, and best-fits the displaced
pieces, longest first. The pieces are dealt into lands of bounded size; on each land
several islands breed solutions in tasks of their own and pass their best on between
epochs. Sequences that stay poorly filled are opened again and their pieces packed in a
next round with fewer lands, until one land holds all that is left.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import Known, as_bytes, held, joined_runs, numbered, slices, span_hashes, word_spans

LAND = 4000  # pieces that one population packs together
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
FULL = 0.995  # sequences filled less than this are opened again for the next round
PARTS = 50_000  # runs of letters that a worker remembers before it starts anew
BATCH_BYTES = 1 << 20  # text that a worker encodes at once
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class _Encoder:
    """Ids of words split at white space: this tokenizer drops white space and never joins words over it."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.known = Known()
        self.parts: dict[str, list[int]] = {}
        self.model = self.tokenizer.model
        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_letters.pre_tokenize_str(chr(n))[0][0] for n in range(ord("ß"), ord("ÿ") + 1)}

    def part(self, text: str) -> list[int]:
        """Ids of one run of plain letters or of punctuation."""
        if text not in self.parts:
            if len(self.parts) > PARTS:
                self.parts.clear()
            plain = text.lower() if text.isascii() else text.lower().translate(self.letters)
            self.parts[text] = [t.id for t in self.model.tokenize(plain)]
        return self.parts[text]

    def words(self, words: list[str]) -> list[list[int]]:
        found = []
        for word in words:
            plain = SIMPLE.fullmatch(word)
            found.append(None if plain is None else self.part(plain[1]) + (self.part(plain[2]) if plain[2] else []))
        other = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin."""
        data, offsets = as_bytes(column)
        starts, ends, first = word_spans(data, offsets)
        hashes, example, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

        def encode_new(new):
            spans, raw = zip(starts[example[new]].tolist(), ends[example[new]].tolist()), data.tobytes()
            ids = self.words([raw[a:b].decode() for a, b in spans])
            sizes = np.array([len(x) for x in ids], np.int64)
            return np.array([i for x in ids for i in x], np.int32), np.concatenate([[0], np.cumsum(sizes)])

        ids, begins, sizes = self.known.encode(hashes, encode_new)
        ids, begins = joined_runs(ids, begins[word], sizes[word])
        return ids, begins[first]


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text's ids and the end id, cut into pieces of at most ``limit`` ids.

    Returns per piece: ``_row`` and the key of its text, ``piece`` (from 0), ``start``,
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    ``tokenizer`` is the content of a tokenizer file whose words end at white space.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(tokenizer), zlib.crc32(tokenizer.encode())

    def cut(batches):
        encoder = held(("packing", name), lambda: _Encoder(shared.value))
        for part in slices(batches, "text", BATCH_BYTES):
            ids, at = encoder.texts(part.column("text"))
            out = []
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4")
                out += [(i, n, s, len(x := own[s : s + limit]), zlib.crc32(x)) for n, s in enumerate(range(0, len(own), limit))]
            which, *rest = (np.array(c, np.int64) for c in zip(*out)) if out else [np.empty(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(which)), part.column("id").take(pa.array(which)),
                                              *map(pa.array, rest)], names=["_row", "id", "piece", "start", "length", "ids_crc32"])

    rows = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    kind = f"_row long, id {rows.schema['id'].dataType.simpleString()}, piece long, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, kind).withColumnRenamed("id", key)


def _best_fit(bins: list[list[int]], loose: list[int], size: list[int], limit: int) -> list[list[int]]:
    """Put each loose piece, longest first, where it leaves the least room."""
    room = sorted((limit - sum(size[i] for i in b), n) for n, b in enumerate(bins))
    for i in sorted(loose, key=lambda i: -size[i]):
        at = bisect_left(room, (size[i], -1))
        if at < len(room):
            free, n = room.pop(at)
            bins[n].append(i)
        else:
            free, n = limit, len(bins)
            bins.append([i])
        if free > size[i]:
            insort(room, (free - size[i], n))
    return bins


def _fitness(bins: list[list[int]], size: list[int], limit: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, unevenly filled ones leave more to gain."""
    return -len(bins), sum((sum(size[i] for i in b) / limit) ** 2 for b in bins)


def _cross(mother: list[list[int]], father: list[list[int]], size: list[int], limit: int, rng: random.Random) -> list[list[int]]:
    """Inject well-filled sequences of the father into the mother and best-fit what they displace."""
    full = [b for b in father if sum(size[i] for i in b) >= FULL * limit and rng.random() < 0.5]
    there = {i for b in full for i in b}
    child, loose = [list(b) for b in full], []
    for b in mother:
        if there.isdisjoint(b) and (sum(size[i] for i in b) >= FULL * limit or rng.random() < 0.5):
            child.append(list(b))
        else:
            loose += [i for i in b if i not in there]
    return _best_fit(child, loose, size, limit)


def _as_bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _evolve(limit: int, generations: int):
    """One epoch of an island: its columns are piece, length, own (sequence so far or -1) and guest (an elite's)."""
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_piece", ignore_index=True)
        rng, size = random.Random(hash(tuple(int(k) for k in key))), rows["length"].tolist()
        least = -(-sum(size) // limit)
        people = [_as_bins(rows[c].to_numpy()) for c in ("own", "guest") if rows[c].iloc[0] >= 0]
        while len(people) < POPULATION and not any(len(p) == least for p in people):
            some = rng.sample(range(len(size)), len(size) // 3 if people else 0)
            first = _best_fit([], some, size, limit)
            taken = set(some)
            people.append(_best_fit(first, [i for i in range(len(size)) if i not in taken], size, limit))
        rank = lambda p: _fitness(p, size, limit)
        people.sort(key=rank, reverse=True)
        for _ in range(generations):
            if len(people[0]) == least:
                break
            mother, father = rng.sample(people, 2)
            people = sorted([*people, _cross(mother, father, size, limit, rng)], key=rank, reverse=True)[:POPULATION]
        own = np.empty(len(size), np.int64)
        for n, b in enumerate(people[0]):
            own[b] = n
        return rows.assign(own=own, score=rank(people[0])[1] - len(people[0]) * 1e3)
    return run


def pack(pieces: DataFrame, limit: int = 4096, generations: int = 12) -> DataFrame:
    """(``_piece``, ``sequence_id``, ``offset``) for pieces with a unique ``_piece`` and a ``length`` up to ``limit``.

    Offsets leave no gap from 0, and sequence ids are the smallest ``_piece`` in them. An
    empty table gives no rows.
    """
    kind = "_piece long, length long, land long, island long, own long, guest long, score double"
    spark, done = pieces.sparkSession, None
    rest, left, last = pieces.select("_piece", "length"), pieces.count(), None
    while left:
        lands = -(-left // LAND)
        new = F.lit(-1).cast("long")
        state = rest.select("_piece", "length", F.pmod(F.xxhash64("_piece", F.lit(lands)), F.lit(lands)).alias("land"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ISLANDS - 1).cast("long"))).alias("island"),
                            new.alias("own"), new.alias("guest"), F.lit(0.0).alias("score"))
        for epoch in range(EPOCHS):
            if epoch:  # each island's best solution sails to the next island
                sails = state.select("_piece", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("own").alias("guest"))
                state = state.drop("guest").join(sails, ["_piece", "island"]).select("_piece", "length", "land", "island", "own", "guest", "score")
            state = state.groupBy("land", "island").applyInPandas(_evolve(limit, generations), kind).checkpoint()
        best = state.groupBy("land").agg(F.max_by("island", F.struct("score", "island")).alias("island"))
        chosen = state.join(best, ["land", "island"])
        bins = chosen.groupBy("land", "own").agg(F.min("_piece").alias("sequence_id"), F.sum("length").alias("fill"))
        chosen = chosen.join(bins, ["land", "own"]).select("_piece", "length", "sequence_id", "fill").checkpoint()
        final = lands == 1 or (last is not None and left > 0.9 * last)
        kept = chosen if final else chosen.where(F.col("fill") >= FULL * limit)
        done = kept if done is None else done.unionByName(kept)
        rest = chosen.where(F.col("fill") < FULL * limit).select("_piece", "length")
        last, left = left, 0 if final else rest.count()
    if done is None:
        return spark.createDataFrame([], "_piece long, sequence_id long, offset long")

    before = Window.partitionBy("sequence_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return done.select("_piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise and pack every whole text; one row per piece with its place.

    Columns: the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null or empty text is a piece with the end id alone. Repeated rows are
    packed like any others; an empty table gives no rows; other columns are ignored.
    """
    pieces = numbered(token_pieces(docs, tokenizer, limit, end_id, text, key).drop("_row"), "_piece").checkpoint()
    return (pieces.join(pack(pieces, limit), "_piece")
            .select(key, F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset"))
