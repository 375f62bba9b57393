"""Byte-level BPE encoding and decoding by replaying the merges over all words at once.

Instead of encoding one word after another, the distinct words of a large batch of texts
lie end to end in one array. An inverted index leads from each token pair (named by the
rank of its merge) to the places where it stands. Merges are applied in rank order, each
at all its places together, and only the pairs on either side of a merge are looked up
again. Texts then take their ids from their words.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import WHITE, Known, as_bytes, joined_runs, slices, span_hashes

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 12 << 20
LONG = 400  # bytes of a word that is merged by itself
NONE = np.int64(1 << 40)


class Vocabulary:
    """Byte strings by rank, and the rank of every pair of tokens whose joined bytes are a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = sorted(ranks, key=ranks.get)
        order = np.array([ranks[t] for t in tokens], np.int64)
        size = int(order[-1]) + 1
        self.known = Known()
        self.lengths = np.zeros(size, np.int64)
        self.lengths[order] = [len(t) for t in tokens]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [2**62], np.int64)
        self.merged = np.array([r for _, r in pairs] + [NONE], np.int64)

    @cached_property
    def merges(self) -> dict[int, int]:
        return dict(zip(self.pairs[:-1].tolist(), self.merged[:-1].tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or NONE."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)


def replay(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of the words data[offsets[i]:offsets[i+1]] end to end, and where each word's ids begin."""
    n = len(data)
    token = np.append(vocabulary.byte[data], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    last = np.ones(n + 1, bool)
    last[:-1][:-1] = word[1:] != word[:-1]
    now = np.full(n + 1, NONE)
    inner = np.flatnonzero(~last)
    now[inner] = vocabulary.rank(token[inner], token[inner + 1])
    alive = np.ones(n, bool)

    places: dict[int, list[np.ndarray]] = {}

    def index(at: np.ndarray) -> None:
        at = at[now[at] < NONE]
        if len(at):
            order = at[np.argsort(now[at], kind="stable")]
            ranks = now[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            firsts = ranks[np.concatenate([[0], cuts])].tolist()
            ends = [*cuts.tolist(), len(order)]
            start = 0
            for r, end in zip(firsts, ends):
                if r in places:
                    places[r].append(order[start:end])
                else:
                    places[r] = [order[start:end]]
                    heappush(queue, r)
                start = end

    queue: list[int] = []
    index(inner)
    heapify(queue)
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[now[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:  # the leftmost place of each word first: it may change the next one
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            if not first.all():
                places[rank] = [at[~first]]
                heappush(queue, rank)
                at = at[first]
        gone = after[at]
        token[at] = rank
        alive[gone] = False
        last[at] = last[gone]
        now[gone] = now[at] = NONE
        after[at] = after[gone]
        before[np.minimum(after[at], n)] = at
        right = at[~last[at]]
        now[right] = vocabulary.rank(token[right], token[after[right]])
        left = before[at]
        left = left[(left >= 0) & ~last[left]]
        now[left] = vocabulary.rank(token[left], token[after[left]])
        index(np.concatenate([right, left]))
    counts = np.bincount(word[alive], minlength=len(offsets) - 1)
    return token[:-1][alive], np.concatenate([[0], np.cumsum(counts)])


def replay_long(vocabulary: Vocabulary, word: bytes) -> list[int]:
    """The token ids of one word, merged place by place from a heap of (rank, place).

    ``replay`` handles one place of each word at a time, which takes too long for a long word.
    """
    start = vocabulary.byte[np.frombuffer(word, np.uint8)]
    token, size, merges = start.tolist(), len(word), vocabulary.merges
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    ranks = vocabulary.rank(start[:-1], start[1:])
    some = np.flatnonzero(ranks < NONE)
    queue = (ranks[some] << 32 | some).tolist()
    heapify(queue)
    while queue:
        rank, at = divmod(heappop(queue), 1 << 32)
        gone = after[at]
        if token[at] < 0 or gone >= size or merges.get(token[at] << 32 | token[gone]) != rank:
            continue  # one of the two has been merged since
        token[at], token[gone], after[at] = rank, -1, after[gone]
        if after[at] < size:
            before[after[at]] = at
        for left, right in ((before[at], at), (at, after[at])):
            if left >= 0 and right < size and (new := merges.get(token[left] << 32 | token[right])) is not None:
                heappush(queue, new << 32 | left)
    return [t for t in token if t >= 0]


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words end to end, and where each word's ids begin."""
    short = [w if len(w) <= LONG else b"" for w in words]
    ids, at = replay(vocabulary, np.frombuffer(b"".join(short), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in short], dtype=np.int64)]))
    long = [n for n, w in enumerate(words) if len(w) > LONG]
    if not long:
        return ids, at
    sizes, parts = np.diff(at), np.split(ids, at[long])
    for place, n in enumerate(long):
        found = np.array(replay_long(vocabulary, words[n]), np.int64)
        parts[place], sizes[n] = np.concatenate([parts[place], found]), len(found)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])


def blank_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts where white space begins: no match of the split pattern spans such a place.

    A place after any other kind of space (such as a no-break space) is left uncut.
    """
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    start = WHITE[data]
    blank = WHITE[data] | ((data >= 0x1C) & (data <= 0x1F))
    blank[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    blank[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & (data[2:] >= 0x80)
    start[1:] &= ~blank[:-1]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


def encode_texts(vocabulary: Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts end to end, and where each text's ids begin."""
    data, offsets = as_bytes(column)
    starts, first = blank_starts(data, offsets)
    if not len(starts):
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    ends = np.append(starts[1:], len(data))
    hashes, example, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

    def encode_new(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number: dict[str, int] = {}
        pieces, sizes = [], []
        for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist()):
            found = vocabulary.split.findall(data[a:b].tobytes().decode())
            sizes.append(len(found))
            for piece in found:
                pieces.append(number.setdefault(piece, len(number)))
        words = [w.encode() for w in number]
        ids, at = encode_words(vocabulary, words)
        pieces = np.array(pieces, np.int64)
        ids, begins = joined_runs(ids, at[pieces], np.diff(at)[pieces])
        return ids, begins[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]

    ids, begins, sizes = vocabulary.known.encode(hashes, encode_new)
    ids, begins = joined_runs(ids, begins[unit], sizes[unit])
    return ids, begins[first]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end from their ids, and where each text begins."""
    data, begins = joined_runs(vocabulary.bytes, vocabulary.offsets[ids], vocabulary.lengths[ids])
    return data, begins[at]


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(shared, name: int) -> Vocabulary:
    """The worker's own copy, kept from task to task."""
    if name not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[name] = Vocabulary(shared.value)
    return _vocabularies[name]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id",
                      with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the key, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded bytes) and,
    with ``with_ids``, the ids themselves. Null and empty texts have no ids. Repeated rows
    each give a row; an empty table gives none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = zlib.crc32(repr(sorted(ranks.items())).encode())

    def run(batches):
        vocabulary = _vocabulary(shared, name)
        for part in slices(batches, "text", BATCH_BYTES):
            ids, at = encode_texts(vocabulary, part.column("text"))
            data, ends = decode_ids(vocabulary, ids, at)
            ids = ids.astype("<u4")
            digest = lambda flat, cuts: [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]
            columns = [part.column("id"), pa.array(np.diff(at)), pa.array(digest(ids, at)), pa.array(digest(data, ends))]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, kind + ", ids array<int>" * with_ids).withColumnRenamed("id", key)
