"""Spelling variants: frequent words that differ in one letter, grouped under the most frequent form.

Two words are one edit apart if what they have in common from the front and from the back adds up
to the longer one's length but one. Words are dealt into tiles: all words of a tile share what lies
before and behind a gap of a few letters, so an edit can only be in the gap. Every pair one edit
apart meets in the tile around its edit, and a tile stays small because few words fit its gap.
Inside a task the words of many tiles are padded to one matrix of code points, and all pairs of
each tile are compared at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import joined_runs

GAP, GAPS = 2, 16  # letters in a gap; longer words have GAPS longer ones
CELLS = 1 << 22  # code points compared at once
NEAR = "word string, near long, times long, form string"


def word_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ``word``) for every run of Latin letters in every whole text, A-Z in lower case; null texts have none."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(key), F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _tiles(longest: Column, same: bool) -> Column:
    """The tiles of a word in which the longer word of a pair has ``longest`` letters; the word itself has as many or one less."""
    gap = F.greatest(F.lit(GAP), F.ceil(longest / GAPS)).cast("int")

    def tile(n: Column) -> Column:
        front = F.substring("word", F.lit(1), n * gap)
        back = F.substring("word", n * gap + gap + (1 if same else 0), F.length("word"))
        return F.struct(longest.alias("longest"), n.alias("gap"), F.xxhash64(longest, n, front, back).alias("tile"))

    return F.transform(F.sequence(F.lit(0), F.floor((longest - 1) / gap).cast("int")), tile)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points each pair of rows has in common from the front."""
    other = left != right
    return np.where(other.any(1), other.argmax(1), left.shape[1])


def _near_words(rows: pa.Table) -> pa.RecordBatch | None:
    """Per word of these whole tiles: how many words are near in them, and the most frequent of those."""
    tile, longest, gap = (rows.column(c).to_numpy() for c in ("tile", "longest", "gap"))
    words, times = rows.column("word").combine_chunks(), rows.column("times").to_numpy()
    size = pc.utf8_length(words).to_numpy()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    width, at = int(size.max()), np.cumsum(size) - size
    front, back = np.zeros((2, len(size), width), np.uint32)
    row, column = np.repeat(np.arange(len(size)), size), np.arange(len(points)) - np.repeat(at, size)
    front[row, column] = points
    back[row, size[row] - 1 - column] = points
    first = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
    last = np.repeat(np.append(first[1:], len(tile)), np.diff(np.append(first, len(tile))))
    others = last - np.arange(len(tile)) - 1  # each word is compared with those behind it in its tile
    found, start, sums = [], 0, np.cumsum(others)
    while start < len(tile):
        stop = max(start + 1, int(np.searchsorted(sums, (sums[start - 1] if start else 0) + CELLS // width, "right")))
        many = others[start:stop]
        a = np.repeat(np.arange(start, stop), many)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
        long = np.maximum(size[a], size[b])
        before = np.minimum(_common(front[a], front[b]), long)
        behind = np.minimum(_common(back[a], back[b]), long)
        near = (long == longest[a]) & (before + behind >= long - 1) & (before // np.maximum(GAP, -(-long // GAPS)) == gap[a])
        found.append(np.stack([a[near], b[near]]))
        start = stop
    a, b = np.concatenate(found, axis=1)
    if not len(a):
        return None
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[b], -times[b], a))
    a, b = a[order], b[order]
    new = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
    best = b[new]
    return pa.RecordBatch.from_arrays([words.take(pa.array(a[new])), pa.array(np.diff(np.append(new, len(a)))), pa.array(times[best]),
                                       words.take(pa.array(best))], names=["word", "near", "times", "form"])


def _compare(batches):
    """Near words from rows sorted by tile; a tile may go on in the next batch."""
    held: list[pa.RecordBatch] = []

    def whole(table: pa.Table):
        tile = table.column("tile").to_numpy()
        twin = tile[1:] == tile[:-1]
        table = table.filter(pa.array(np.append(False, twin) | np.append(twin, False)))  # most words are alone in a tile
        while table.num_rows:
            cells = np.maximum.accumulate(table.column("longest").to_numpy().astype(np.int64)) * np.arange(1, table.num_rows + 1)
            tile = table.column("tile").to_numpy()
            ends = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, table.num_rows)
            cut = int(ends[max(int(np.searchsorted(cells[ends - 1], CELLS, "right")) - 1, 0)])
            near = _near_words(table.slice(0, cut))
            if near is not None:
                yield near
            table = table.slice(cut)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        tile = batch.column("tile").to_numpy()
        cut = int(np.flatnonzero(tile == tile[-1])[0])
        if cut:
            table = pa.Table.from_batches(held)
            yield from whole(table.slice(0, table.num_rows - (batch.num_rows - cut)))
            held = [batch.slice(cut)]
    if held:
        yield from whole(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words (``word``, ``n``) with near ones: ``n_near``, and of these the most frequent (``near_n``, ``near``).

    Two words are near if one inserted, deleted or replaced code point makes one the other; of
    equally frequent ones the first in code-point order counts.
    """
    size = F.length("word")
    every = F.concat(_tiles(size, True), _tiles(size + 1, False))
    tiles = words.where("word <> ''").select("word", F.col("n").alias("times"), F.inline(every))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = tiles.repartition(tasks, "tile").sortWithinPartitions("longest", "tile").mapInArrow(_compare, NEAR)
    best = F.min(F.struct((-F.col("times")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.form").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) from (``word``, ``form``) without loops: forms are followed to the last, in doubling steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(words: DataFrame, least_chars: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """Groups of words that are likely to be spellings of one word.

    ``words`` has one row per occurrence (``word``). Words count from ``least_chars`` code points
    and ``least_times`` occurrences. Returns per word: ``form`` (its most frequent near word, if
    that is at least ``ratio`` times as frequent; else null), ``root`` (the last word on the way
    from form to form, or the word itself), ``n``, ``n_near`` and ``form_n``. Null words are left
    out, repeated rows are occurrences, an empty table gives no rows, other columns are ignored.
    """
    counts = (words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= least_times).checkpoint())
    follows = F.col("near_n") >= ratio * F.col("n")
    found = counts.join(near_words(counts), "word", "left").select(
        "word", F.when(follows, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("near_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
