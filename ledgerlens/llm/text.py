"""Whole batches of texts as byte arrays: words, shingles and their 64-bit hashes.

Operators that run inside ``mapInArrow`` see a batch of texts as one run of UTF-8 bytes
with offsets, so that words are found and hashed with a few array operations and no
per-word Python code. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U = np.uint64
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | U(1)
_powers = [np.ones(1, U), np.ones(1, U)]

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def numbered(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a row number that is the same on every read of a stored table."""
    return docs.withColumn(name, F.monotonically_increasing_id())


def kept_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose number is a ``_row`` of ``rows``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    return numbered(whole).join(rows.select("_row"), "_row", "left_semi").select("_doc.*")


MARKS = 1 << 25  # bits that mark rows (4 MB); where two share a bit, one is marked in vain


def marked(docs: DataFrame, rows: DataFrame, others: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``_row`` may be in ``rows``, or with ``others`` all that are left.

    A bitmap of fixed size is broadcast, so that rows without a partner can stay out of a join.
    All of ``rows`` are found, and some more where bits are shared.
    """
    place = F.pmod(F.xxhash64("_row"), F.lit(MARKS)) + 1
    bits = rows.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left")
            .where(~found if others else found).select(*docs.columns))


_held: dict[tuple, object] = {}


def held(name: tuple, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept by this worker for its next tasks under ``name``; a worker keeps one such thing at a time."""
    if name not in _held:
        release()
        _held[name] = build()
    return _held[name]


def release() -> None:
    """Give up what this worker keeps, for a task that needs the memory for something else."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each come to at most ``most`` bytes; one longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one uint8 array, and the offsets between them (one more than there are texts)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit word."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Sums:
    """Running sums over bytes, from which the hash of any part follows in one step."""

    def __init__(self, data: np.ndarray):
        self.data = data
        power, self.inverse = _power(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


_weights = np.ones(1, U)


def _weight(n: int) -> np.ndarray:
    """A random number for each of the first ``n`` places in a string."""
    global _weights
    if len(_weights) < n:
        _weights = mix(np.arange(1, max(n, 1 << 16) + 1, dtype=U) * U(_BASE))
    return _weights


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[start:end] (in order, not overlapping); equal bytes give equal hashes.

    Each byte counts with a random number of its own place, so that no regular strings collide
    as they do with powers of one number. ``lower`` reads A-Z as a-z.
    """
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    out, done = np.empty(len(starts), U), 0
    while done < len(starts):  # a part at a time, for the memory of the running sums
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(starts, first + SLICE_BYTES)))
        part = data[first : ends[upto - 1]]
        a, b = starts[done:upto] - first, ends[done:upto] - first
        sizes = np.diff(np.append(a, len(part)))
        place = np.arange(len(part)) - np.repeat(a, sizes)
        sums = np.zeros(len(part) + 1, U)
        np.cumsum(codes[part] * _weight(int(sizes.max()))[place], out=sums[1:])
        out[done:upto] = mix(sums[b] - sums[a])
        done = upto
    return out


def joined_runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs flat[start:start+size] end to end, and where each begins in the result."""
    at = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])], at


class Known:
    """Token ids of words met before, by hash, so that a worker encodes each frequent word once.

    It stops learning at MOST words; later new words are encoded each time they come up.
    """

    MOST = 300_000

    def __init__(self):
        self.hashes, self.starts, self.sizes = np.empty(0, U), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, hashes: np.ndarray, encode_new) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, sizes) of the words with these sorted hashes; encode_new(indices) gives (ids, offsets)."""
        at = np.searchsorted(self.hashes, hashes)
        hit = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        hit[inside] = self.hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~hit)
        more, cuts = encode_new(new)
        at[new] = len(self.hashes) + np.arange(len(new))
        ids = np.concatenate([self.ids, more.astype(np.int32)])
        starts = np.concatenate([self.starts, cuts[:-1] + len(self.ids)])
        sizes = np.concatenate([self.sizes, np.diff(cuts)])
        if len(starts) <= self.MOST:
            every = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(every, kind="stable")  # merges the two sorted parts
            self.hashes, self.starts, self.sizes, self.ids = every[order], starts[order], sizes[order], ids
        return ids, starts[at], sizes[at]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and where each text's words begin."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends[:-1] &= ~word[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` lower-cased (A-Z) words, and the offsets of each text's hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    data, offsets = as_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    one = span_hashes(data, starts, ends, lower=True)
    steps = [U(pow(0xD1342543DE82EF95, j + 1, 2**64)) for j in range(words)]
    total, keep = np.zeros(len(one), U), np.ones(len(one), bool)
    for j, step in enumerate(steps):
        total[: max(len(one) - j, 0)] += one[j:] * step
        if j:
            late = first[1:] - j
            keep[late[late >= first[:-1]]] = False
    count = np.diff(first)
    for text in np.flatnonzero((count > 0) & (count < words)):
        at, n = first[text], count[text]
        total[at] = np.sum(one[at : at + n] * np.array(steps[:n], U)) + U(n)
        keep[at] = True
    sizes = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])
