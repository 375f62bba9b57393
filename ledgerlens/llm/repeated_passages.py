"""Removal of every passage that also stands elsewhere, from a distributed sort of suffixes.

A byte goes if a string of ``length`` bytes around it starts at another place too. Sorting
the suffixes of a text brings equal strings together, but a suffix for every byte is too much
to shuffle. Every such string holds an anchor, the run of bytes with the smallest hash in
it, and equal strings have theirs at the same place; so first only the suffixes that start
at anchors are sorted. Where an anchor is repeated but its surroundings are not, the strings
around it are sorted as well: first in blocks that share most of their bytes, then one by
one in the blocks that stay open.

Suffixes are dealt by sampled splitters over their leading bytes, so that a frequent
beginning is cut into several buckets while equal strings always meet in one. A bucket is
sorted by the leading bytes and then by a 64-bit hash of the whole string. A task settles what
is repeated within its own texts and sends such a string once, so copies crowd no bucket. Of
equal surroundings one speaks for all when the strings in them are compared with others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import U, Sums, as_bytes, joined_runs, marked, mix, numbered, slices
from ledgerlens.session import DROP_SHUFFLES, setting

REACH = 168  # strings around one anchor start at most so far before it
BLOCK = 16
SAMPLE = 64  # one text of so many helps to choose the splitters; they decide balance only
SUFFIX = np.dtype([("lead", "<u8"), ("rest", "<u4"), ("row", "<i8"), ("at", "<u4"), ("more", "<u4")])
CORE, WHOLE = 0, 1
SPEAKS, KNOWN = 1 << 30, 1 << 31  # flags in ``more``
SENT = np.dtype([(n, "<u4" if n == "row" else SUFFIX[n]) for n in SUFFIX.names])  # where all row numbers share their upper half, it is sent once
DEALT = "bucket int, settled boolean, high long, suffixes binary"
HITS = "_row long, at long, more long"


def _pair(high: str, low: str) -> Column:
    """Two numbers below 2^31 as one, which takes a quarter of the room of a struct."""
    return F.shiftleft(high, 32).bitwiseOR(F.col(low))


def _apart(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    both = lists.flatten().to_numpy()
    return both >> 32, both & 0xFFFFFFFF


def _anchor_size(length: int) -> int:
    return max(length - REACH, length // 4, 1)


def _anchors(sums: Sums, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, anchor) for each run of strings with the same anchor."""
    size, n = _anchor_size(length), len(sums.data)
    if n < length:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(n - size + 1)
    low = (sums.hashes(at, at + size) & U(0xFFFFFFFF00000000)) | at.astype(U)
    width, reach = 1, length - size + 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    count = n - length + 1
    anchor = (np.minimum(low[:count], low[reach - width :][:count]) & U(0xFFFFFFFF)).astype(np.int64)
    anchor[np.arange(count) + length > np.repeat(offsets[1:], np.diff(offsets))[:count]] = -1  # reaches into the next text
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    many = np.diff(np.append(first, count))
    real = anchor[first] >= 0
    return first[real], many[real], anchor[first[real]]


def _suffixes(sums: Sums, start: np.ndarray, stop: np.ndarray, tag: np.ndarray | int, row, at, more) -> np.ndarray:
    """Sort keys of the strings start:stop; strings with different tags never count as equal."""
    found = np.empty(len(start), SUFFIX)
    whole = mix(sums.hashes(start, stop) + np.asarray(tag).astype(U) * U(0x9E3779B97F4A7C15))
    lead = np.zeros(len(start), U)
    for i in range(4):
        lead = lead << U(8) | sums.data[np.minimum(start + i, stop - 1)].astype(U)
    found["lead"], found["rest"] = lead << U(32) | whole >> U(32), whole & U(0xFFFFFFFF)
    found["row"], found["at"], found["more"] = row, at, more
    return found


def _text_suffixes(part: pa.RecordBatch, length: int) -> np.ndarray:
    """Anchors and their whole surroundings; ``more`` holds the number of starts, the anchor's distance and the kind."""
    data, offsets = as_bytes(part.column("text"))
    sums = Sums(data)
    first, many, anchor = _anchors(sums, offsets, length)
    text = np.searchsorted(offsets, first, "right") - 1
    rows = part.column("_row").to_numpy()
    row, at, more = rows[text], first - offsets[text], many << 9 | (anchor - first) << 1
    return np.concatenate([
        _suffixes(sums, anchor, anchor + _anchor_size(length), 0, row, at, more | CORE),
        _suffixes(sums, first, first + many - 1 + length, 1 + (anchor - first), row, at, more | WHOLE)])


def _dealt(batches, column: str, splitters: np.ndarray, keys):
    """Suffixes by bucket; those repeated within one slice are settled here and sent on once."""
    for part in slices(batches, column):
        found = keys(part)
        if not len(found):
            continue
        high = np.unique(found["row"] >> 32)
        high, kind = (int(high[0]), SENT) if len(high) == 1 else (-1, SUFFIX)
        found = found[np.lexsort((found["rest"], found["lead"]))]
        new = np.append(True, (found["lead"][1:] != found["lead"][:-1]) | (found["rest"][1:] != found["rest"][:-1]))
        alone = new & np.append(new[1:], True)
        settled, sent = found[~new].astype(kind), found[new].astype(kind)
        sent["more"][~alone[new]] |= KNOWN
        bucket = np.searchsorted(splitters, sent["lead"], "right")
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        numbers, parts = bucket[cuts].tolist(), [x.tobytes() for x in np.split(sent, cuts[1:])]
        known = [False] * len(parts)
        if len(settled):
            numbers, parts, known = [*numbers, int(settled["rest"].sum() % (len(splitters) + 1))], [*parts, settled.tobytes()], [*known, True]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(known), pa.array([high] * len(parts), pa.int64()),
                                          pa.array(parts, pa.binary())], names=["bucket", "settled", "high", "suffixes"])


def _hits(batches):
    """Where the suffixes of a bucket stand that are equal to a neighbour in sorted order."""
    found = []
    answer = lambda x: pa.RecordBatch.from_arrays([pa.array(x[c].astype(np.int64)) for c in ("row", "at", "more")], names=["_row", "at", "more"])
    for batch in batches:
        for settled, high, part in zip(*(batch.column(c).to_pylist() for c in ("settled", "high", "suffixes"))):
            part = np.frombuffer(part, SENT if high >= 0 else SUFFIX).astype(SUFFIX)
            part["row"] |= max(high, 0) << 32
            if settled:
                yield answer(part)
            else:
                found.append(part)
    if found:
        every = np.concatenate(found)
        found.clear()
        every = every[np.lexsort((every["rest"], every["lead"]))]
        same = (every["lead"][1:] == every["lead"][:-1]) & (every["rest"][1:] == every["rest"][:-1])
        first = np.append(True, ~same)
        group = np.cumsum(first) - 1
        known = np.bincount(group, 1 + (every["more"] >= KNOWN)) > 1
        every["more"] &= KNOWN - 1
        every["more"][first & (every["more"] & 1 == WHOLE)] |= SPEAKS
        yield answer(every[known[group]])


def _repeated(rows: DataFrame, column: str, splitters: np.ndarray, keys) -> DataFrame:
    """``_row``, ``at`` and ``more`` of all suffixes of ``rows`` that occur more than once."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(lambda batches: _dealt(batches, column, splitters, keys), DEALT)
            .repartition(tasks, "bucket").mapInArrow(_hits, HITS))


def _splitters(texts: DataFrame, length: int) -> np.ndarray:
    """Leading bytes that cut a sample of the suffixes into even parts, four for each shuffle partition."""
    def leads(batches):
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array((_text_suffixes(part, length)["lead"] ^ U(1 << 63)).view(np.int64))], names=["lead"])

    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = (texts.where(f"_row % {SAMPLE} = 0").mapInArrow(leads, "lead long")
            .agg(F.percentile_approx("lead", [i / parts for i in range(1, parts)], 10 * parts)).first()[0])
    return np.unique(np.array(cuts or [], np.int64).view(U) ^ U(1 << 63))


def _surroundings(length: int):
    """Settled runs of starts as (start, stop) without ``part``; open anchors with the bytes around them."""
    def run(batches):
        for part in slices(batches, "text"):
            data, offsets = as_bytes(part.column("text"))
            lists = part.column("hits")
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            at, more = _apart(lists)
            order = np.lexsort((-more, at, text))  # of an anchor with both hits, the whole one comes first
            text, at, more = text[order], at[order], more[order]
            one = np.append(True, (text[1:] != text[:-1]) | (at[1:] != at[:-1]))[: len(at)]
            text, at, more = text[one], at[one], more[one]
            whole, speaks = (more & 1) == WHOLE, more >= SPEAKS
            more &= SPEAKS - 1
            many, anchor = more >> 9, at + (more >> 1 & 255)
            rows, names = part.column("_row").to_numpy()[text], ["text_row", "start", "stop", "anchor", "near", "far", "part"]
            begin, end = np.maximum(anchor - (anchor - at | BLOCK - 1), 0), np.minimum(at + many - 1 + length + BLOCK, np.diff(offsets)[text])
            for some, start, stop in ((whole, at, at + many - 1 + length), (~whole | speaks, begin, end)):
                columns = [x[some] for x in (rows, start, stop, anchor, anchor - at - many + 1, anchor - at)]
                first = (offsets[text] + start)[some]
                flat, cuts = joined_runs(data, first, np.zeros_like(first) if some is whole else columns[2] - columns[1])
                parts = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), parts], names=names)
    return run


def _part_suffixes(length: int, width: int):
    """Strings around open anchors, by their distance before the anchor: blocks of ``width`` starts."""
    def keys(part: pa.RecordBatch) -> np.ndarray:
        data, offsets = as_bytes(part.column("part"))
        sums = Sums(data)
        anchor = part.column("anchor").to_numpy() - part.column("start").to_numpy() + offsets[:-1]
        if width == 1:
            lists = part.column("blocks")
            item = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            item, block = np.repeat(item, BLOCK), (lists.flatten().to_numpy()[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            inside = (block >= part.column("near").to_numpy()[item]) & (block <= part.column("far").to_numpy()[item])
            item, block = item[inside], block[inside]
        else:
            first, last = (part.column(c).to_numpy() // width for c in ("near", "far"))
            item = np.repeat(np.arange(len(first)), last - first + 1)
            block = np.arange(len(item)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[item]
        rows = part.column("_row").to_numpy()
        row, near, far = rows[item], block * width, block * width + width - 1
        low, high = anchor[item] - far, anchor[item] - near  # first and last start of the block
        fits = (low >= offsets[item]) & (high + length <= offsets[item + 1])
        whole = _suffixes(sums, low[fits], high[fits] + length, 2 * block[fits] + 1, row[fits], block[fits], WHOLE)
        if width == 1:
            return whole
        # What all strings of the block share; where a text begins or ends, some of them don't exist.
        start, stop = high, low + length
        return np.concatenate([whole, _suffixes(sums, start, stop, 2 * block, row, block, CORE)])
    return keys


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """(``_row``, ``start``, ``stop``) of byte ranges covered by repeated strings; they may overlap.

    ``docs`` has row numbers ``_row`` (see ``numbered``).
    """
    texts = docs.select("_row", F.col(text).alias("text"))
    splitters = _splitters(texts, length)
    hits = _repeated(texts, "text", splitters, lambda part: _text_suffixes(part, length))
    hits = hits.groupBy("_row").agg(F.collect_list(_pair("at", "more")).alias("hits")).checkpoint()
    around = numbered(marked(texts, hits).join(hits, "_row").mapInArrow(_surroundings(length), (
        "text_row long, start long, stop long, anchor long, near long, far long, part binary"))).checkpoint()
    found = [around.where("length(part) = 0").select("text_row", "start", "stop")]
    open_ = around.where("length(part) > 0")
    place = open_.select("_row", "text_row", "anchor")

    def covered(hits: DataFrame, width: int) -> DataFrame:
        first = F.col("anchor") - F.col("at") * width - (width - 1)
        return hits.where(F.col("more") % 2 == WHOLE).join(place, "_row").select(
            "text_row", first.alias("start"), (first + (width - 1 + length)).alias("stop"))

    blocks = _repeated(open_, "part", splitters, _part_suffixes(length, BLOCK)).checkpoint()
    found.append(covered(blocks, BLOCK))
    left = (blocks.groupBy("_row", "at").agg(F.max("more").alias("more")).where(F.col("more") != WHOLE)
            .groupBy("_row").agg(F.collect_list("at").alias("blocks")))
    found.append(covered(_repeated(open_.join(left, "_row"), "part", splitters, _part_suffixes(length, 1)), 1))
    return found[0].unionByName(found[1]).unionByName(found[2]).withColumnRenamed("text_row", "_row")


def without_repeated_passages(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id",
                              with_kept: bool = False) -> DataFrame:
    """What is left of every text without the bytes of strings that also start elsewhere.

    Texts are UTF-8 bytes; all strings are judged on the input, overlaps count and no string
    spans two texts. Returns one row per input row: the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and, with ``with_kept``, the bytes
    themselves (a cut may split a character). Null and empty texts, and texts shorter than
    ``length``, lose nothing. Of repeated rows none keeps its copy. An empty table gives no
    rows; other columns are ignored.
    """
    docs = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    with setting(docs.sparkSession, DROP_SHUFFLES, "true"):  # each step reads only what is stored before it
        ranges = repeated_spans(docs, length).groupBy("_row").agg(F.collect_list(_pair("start", "stop")).alias("spans")).checkpoint()

    def cut(batches):
        for part in slices(batches, "text"):
            data, offsets = as_bytes(part.column("text"))
            lists = part.column("spans")
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            begin = np.repeat(offsets[:-1], size)
            start, stop = (begin + x for x in _apart(lists))
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            opened = gone.copy()
            opened[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            opened[edges] = gone[edges]
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
            kept, at = data[~gone], np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = [kept[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            columns = [part.column("id"), *map(pa.array, (np.diff(offsets), total(gone), total(opened))),
                       pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * with_kept,
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_kept])

    kind = f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    # Texts that lose nothing take no part in the join.
    rows = marked(docs, ranges).join(ranges, "_row", "left").unionByName(marked(docs, ranges, others=True), allowMissingColumns=True)
    return rows.mapInArrow(cut, kind + ", kept binary" * with_kept).withColumnRenamed("id", key)
