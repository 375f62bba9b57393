"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Texts are encoded by a byte-level BPE of the ``tokenizers`` library (A) and by a
``sentencepiece`` model (B). Both give the span of each token in the text, and where spans of
both end together the text is cut. Spans only tell whole characters: where several tokens
share one character, or a byte stands for itself, the tokens' decoded bytes say where they end.

Neither tokenizer joins anything across the start of white space, so a text is put together
from its runs of white space and letters, and each worker encodes a frequent run once.

How often two ids are linked is counted over the whole corpus. Links that make up more than a
FREQUENT-th of all are few by that very count and are broadcast; the counts of all other links
are joined to their texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import blank_starts
from ledgerlens.llm.text import as_bytes, joined_runs, numbered, slices, span_hashes
from ledgerlens.session import checkpoint_root

FREQUENT = 1 << 19  # also the most links that are broadcast
KNOWN = 200_000  # runs that a worker remembers before it starts anew
TOGETHER, AT_ONCE = 50, 10_000  # new runs that are encoded as one text, and that are aligned at once
BATCH_BYTES, BATCH_LINKS = 1 << 19, 1 << 18
B_IDS = (1 << 32) - 1  # a link is one number: A's id in the upper half, B's in the lower


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, others follow 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


def _ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, given its span in bytes and how many bytes it holds.

    A token ends where its span does, unless it has none or the next token begins before that;
    then it ends as many bytes behind the last token with a sure end as the tokens hold.
    """
    sure = (ends > begins) & np.append(begins[1:] >= ends[:-1], True)
    last, behind = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1)), np.cumsum(sizes)
    return behind + np.where(last >= 0, ends[last] - behind[last], 0)


class _Tokens:
    """The bytes of all tokens of a vocabulary, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def found_in(self, data: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each token holds the very bytes between its end and the last one's."""
        begins, sizes = np.append(0, ends[:-1]), self.sizes[ids]
        right = ends - begins == sizes
        own, at = joined_runs(self.data, self.starts[ids[right]], sizes[right])
        same = own == joined_runs(data, begins[right], sizes[right])[0]
        right[right] = np.add.reduceat(~same, at[:-1]) == 0 if len(own) else True
        return right


class Aligner:
    """Both tokenizers, and what is known about every run of text met so far: its groups as text, its links and token counts."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on every core
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters, names = _byte_of_letter(), self.a.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            tokens[i] = bytes(letters[c] for c in name)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(" " in p.replace("▁", " ").lstrip(" ") for p in pieces):
            raise ValueError("the sentencepiece model joins words over spaces, so texts cannot be cut there")
        self.a_tokens = _Tokens(tokens)
        self.b_tokens = _Tokens([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.numbers = _Tokens([b"%d," % i for i in range(max(len(tokens), len(pieces)))])
        self.space = self.b.piece_to_id("▁")
        self.known: dict[int, tuple[bytes, bytes, int, int]] = {}

    def _encoded(self, texts: list[str], data: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of A, where its tokens end, and the same for B, with all texts (``data`` in bytes) end to end."""
        flat = lambda parts: np.fromiter(chain.from_iterable(parts), np.int64)
        shift = lambda parts, starts: np.repeat(starts, [len(p) for p in parts])
        a = self.a.encode_batch(texts, add_special_tokens=False)
        a_ids, spans = [x.ids for x in a], flat(chain.from_iterable(x.offsets for x in a)).reshape(-1, 2)
        letters = np.cumsum([0, *map(len, texts)])[:-1]
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[spans + shift(a_ids, letters)[:, None]]
        raw = [t.encode() for t in texts]
        b = [self.b.encode(t[1:], return_type="offset_mapping") if len(t) > 1 else {"ids": [self.space], "offsets": [(0, 0)]} for t in raw]
        b_ids, spans = [x["ids"] for x in b], flat(chain.from_iterable(x["offsets"] for x in b)).reshape(-1, 2)
        spans = spans + (shift(b_ids, np.cumsum([0, *map(len, raw)])[:-1]) + 1)[:, None]  # behind the space that B adds itself
        a_flat, b_flat = flat(a_ids), flat(b_ids)
        return (a_flat, _ends(place[:, 0], place[:, 1], self.a_tokens.sizes[a_flat]),
                b_flat, _ends(spans[:, 0], spans[:, 1], self.b_tokens.sizes[b_flat]))

    def _learn(self, hashes: list[int], runs: list[str]) -> None:
        """Align new runs. Those that cannot meet the next one's space in another way are encoded together."""
        alone = [r[-1].isspace() or "▁" in r for r in runs]
        order = sorted(range(len(runs)), key=alone.__getitem__)
        runs, many = [runs[n] for n in order], len(runs) - sum(alone)
        data = np.frombuffer("".join(runs).encode(), np.uint8)
        stops = np.cumsum([len(r.encode()) for r in runs])
        a_ids, a_ends, b_ids, b_ends = self._encoded(
            ["".join(runs[n : min(n + TOGETHER, many)]) for n in range(0, many, TOGETHER)] + runs[many:], data)
        a_run, b_run, lost = np.searchsorted(stops, a_ends), np.searchsorted(stops, b_ends), np.zeros(len(runs) + 1, bool)
        lost[a_run[~self.a_tokens.found_in(data, a_ids, a_ends)]] = lost[b_run[~self.b_tokens.found_in(data, b_ids, b_ends)]] = True
        (a_ids, a_ends, a_run), (b_ids, b_ends, b_run) = ([x[~lost[run]] for x in (ids, ends, run)] for ids, ends, run in (
            (a_ids, a_ends, a_run), (b_ids, b_ends, b_run)))
        a_cut, b_cut = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        links = a_ids[a_cut] << 32 | b_ids[b_cut]
        group = np.concatenate([2 * (np.cumsum(a_cut) - a_cut), 2 * (np.cumsum(b_cut) - b_cut) + 1])
        written = np.argsort(group, kind="stable")
        ids, run = np.concatenate([a_ids, b_ids])[written], np.concatenate([a_run, b_run])[written]
        text, at = joined_runs(self.numbers.data, self.numbers.starts[ids], self.numbers.sizes[ids])
        text[at[1:][np.concatenate([a_cut, np.zeros(len(b_cut), bool)])[written]] - 1] = ord("|")
        text[at[1:][np.concatenate([np.zeros(len(a_cut), bool), b_cut])[written]] - 1] = ord(";")
        every = np.arange(len(runs) + 1)
        texts, lists = at[np.searchsorted(run, every)].tolist(), np.searchsorted(a_run[a_cut], every).tolist()
        n_a, n_b = (np.where(lost, -1, np.bincount(r, minlength=len(lost))).tolist() for r in (a_run, b_run))
        text, raw = text.tobytes(), links.tobytes()
        for n, i in enumerate(order):
            self.known[hashes[i]] = text[texts[n] : texts[n + 1]], raw[8 * lists[n] : 8 * lists[n + 1]], n_a[n], n_b[n]

    def texts(self, column: pa.Array) -> list[pa.Array]:
        """Per text, each of which starts with a space or is empty: n_a, n_b, groups (text or null) and links."""
        data, offsets = as_bytes(column)
        starts, _ = blank_starts(data, offsets)
        starts = starts[data[starts] == 32]
        first, ends = np.searchsorted(starts, offsets), np.append(starts[1:], len(data))[: len(starts)]
        hashes, example, run = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN:
            self.known.clear()
        keys = hashes.tolist()
        new = [n for n, h in enumerate(keys) if h not in self.known]
        for n in range(0, len(new), AT_ONCE):
            some = new[n : n + AT_ONCE]
            spans = zip(starts[example[some]].tolist(), ends[example[some]].tolist())
            self._learn([keys[i] for i in some], [data[a:b].tobytes().decode() for a, b in spans])
        found = [self.known[h] for h in keys]
        sizes = np.array([(len(f[1]) // 8, f[2], f[3]) for f in found], np.int64).reshape(-1, 3)
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(sizes[run], axis=0)])
        bad = np.diff(np.concatenate([[0], np.cumsum(sizes[run, 1] < 0)])[first]) > 0
        parts = [f[0] for f in found]
        groups = [None if lost or a == b else b"".join(map(parts.__getitem__, run[a:b].tolist()))[:-1]
                  for a, b, lost in zip(first[:-1].tolist(), first[1:].tolist(), bad.tolist())]
        empty = np.array([g is None for g in groups], bool)
        counts = np.where(empty[:, None], 0, np.diff(sums[first], axis=0))
        flat = np.frombuffer(b"".join(f[1] for f in found), np.int64)
        begin = np.cumsum(sizes[:, 0]) - sizes[:, 0]
        use = run[~np.repeat(empty, np.diff(first))]
        links, _ = joined_runs(flat, begin[use], sizes[use, 0])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts[:, 0])]), pa.int32()), pa.array(links))
        return [pa.array(counts[:, 1]), pa.array(counts[:, 2]), pa.array(groups, pa.binary()), lists]


_aligners: dict[int, Aligner] = {}


def align_texts(docs: DataFrame, tokenizer: str, model: bytes, text: str = "text", key: str = "doc_id",
                with_groups: bool = False) -> DataFrame:
    """Every whole text cut where tokens of both tokenizers end together.

    ``tokenizer`` is the content of a byte-level ``tokenizers`` file, ``model`` that of a
    ``sentencepiece`` model that adds a space in front; the other one gets that space with
    the text. Special tokens in a text are plain text. Returns one row per input row: ``_row``
    (see ``numbered``), the key, ``n_a`` and ``n_b`` (tokens), ``links`` (one per cut: the ids
    that end there, see ``link_ids``), ``groups_sha256`` and, with ``with_groups``, the groups
    themselves as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer does
    not give back byte for byte, have no tokens: counts of 0, no links and an empty string.
    Repeated rows each give a row; an empty table gives none; other columns are ignored.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast((tokenizer, model)), zlib.crc32(model, zlib.crc32(tokenizer.encode()))

    def run(batches):
        if name not in _aligners:
            _aligners.clear()
            _aligners[name] = Aligner(*shared.value)
        for part in slices(batches, "text", BATCH_BYTES):
            n_a, n_b, groups, links = _aligners[name].texts(part.column("text"))
            plain = groups.to_pylist()
            columns = [part.column("_row"), part.column("id"), n_a, n_b, links,
                       pa.array(["" if g is None else hashlib.sha256(g).hexdigest() for g in plain], pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [groups.fill_null(b"").cast(pa.string())] * with_groups,
                                             names=["_row", "id", "n_a", "n_b", "links", "groups_sha256", "groups"][: 6 + with_groups])

    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    rows = numbered(docs.select(F.col(key).alias("id"), spaced.alias("text")))
    kind = f"_row long, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, links array<long>, groups_sha256 string"
    return rows.mapInArrow(run, kind + ", groups string" * with_groups).withColumnRenamed("id", key)


def link_ids(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``link``, ``a``, ``b``, ``times`` and whether no other link of ``b`` is more frequent."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times")).select(
        "link", F.shiftright("link", 32).alias("a"), F.col("link").bitwiseAND(F.lit(B_IDS)).alias("b"), "times").checkpoint()
    most = counts.groupBy("b").agg(F.max("times").alias("most"))
    return counts.join(most, "b").select("link", "a", "b", "times", (F.col("times") == F.col("most")).alias("best"))


def _frequent_sums(shared):
    """Sums over each text's frequent links, and its other links."""
    def run(batches):
        _aligners.clear()  # a worker that has aligned texts needs their memory now
        known, times, best = shared.value
        for batch in batches:
            every = np.concatenate([[0], np.cumsum(batch.column("links").value_lengths().to_numpy())])
            first = 0
            while first < batch.num_rows:
                stop = max(first + 1, int(np.searchsorted(every, every[first] + BATCH_LINKS, "right")) - 1)
                part, at, first = batch.slice(first, stop - first), every[first : stop + 1] - every[first], stop
                links = part.column("links").flatten().to_numpy()
                place = np.minimum(np.searchsorted(known, links), len(known) - 1)
                hit = known[place] == links
                total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[at]))
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~hit)])[at], pa.int32()), pa.array(links[~hit]))
                yield pa.RecordBatch.from_arrays([part.column("_row"), total(hit & best[place]), total(np.where(hit, times[place], 0)), rest],
                                                 names=["_row", "n_best", "count_sum", "rest"])
    return run


def alignment_scores(docs: DataFrame, tokenizer: str, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How well each text's links agree with those of the whole corpus.

    Per row of ``docs``: the key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    that are the most frequent of their B id, ties included), ``count_sum`` (how often its
    links occur in the corpus, added up) and ``groups_sha256``. Odd rows: see ``align_texts``.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    align_texts(docs, tokenizer, model, text, key).withColumnRenamed(key, "id").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    known = link_ids(aligned).checkpoint()
    total = known.agg(F.sum("times")).first()[0] or 0
    often = known.where(F.col("times") * FREQUENT > total).select("link", "times", "best").orderBy("link").toPandas()
    columns = (np.append(often["link"].to_numpy(np.int64), -1), np.append(often["times"].to_numpy(np.int64), 0), np.append(often["best"].to_numpy(bool), False))
    order = np.argsort(columns[0])
    shared = spark.sparkContext.broadcast(tuple(c[order] for c in columns))
    sums = aligned.select("_row", "links").mapInArrow(_frequent_sums(shared), "_row long, n_best long, count_sum long, rest array<long>").checkpoint()
    rare = (sums.select("_row", F.explode("rest").alias("link")).join(known.where(F.col("times") * FREQUENT <= total), "link")
            .select("_row", F.col("best").cast("long").alias("n_best"), F.col("times").alias("count_sum")))
    every = sums.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    cuts = F.size("links").cast("long")
    return aligned.join(every, "_row").select(F.col("id").alias(key), "n_a", "n_b", cuts.alias("n_groups"), cuts.alias("n_links"),
                                              "n_best", "count_sum", "groups_sha256")
