"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

The join is a grouped prefix join. All shingles have one common order, rare ones first,
and two sets can only be similar enough if they share a shingle within a short prefix of
that order. Sets with the same prefix and size form one group, so a shingle's list names
each group once; group pairs are filtered by size and by what their prefixes have in common,
then expanded and their members verified on their full sets.

A large group of copies would still make a quadratic number of pairs. The result asks
only who is connected, so each shingle's list is first compared with a few pivots of its
own: its most central texts, which connect nearly all of it. After that only pairs whose
ends are not yet connected are compared, and all of those are that share enough of their
prefixes.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text import U, kept_rows, numbered, shingle_hashes, slices
from ledgerlens.session import DROP_SHUFFLES, setting

PIVOTS = 6  # per shingle; more leave fewer members of a large group unconnected
FREQUENT = 50_000  # shingles moved to the end of the order; more or fewer change the speed only
TOP = U(1 << 63)
PARITIES = 512  # per text at least, and one or two per shingle of longer ones
MARKS = 1 << 25  # bits that mark the texts to verify (4 MB); where two share a bit, one is read in vain


def _frequent_counts(words: int):
    """Per task, how many texts hold each of its most frequent shingles."""
    def count(batches):
        counts: Counter = Counter()
        for part in slices(batches, "text"):
            hashes, _ = shingle_hashes(part.column("text"), words)
            keys, n = np.unique(hashes >> U(1), return_counts=True)
            often = n > 2
            counts.update(dict(zip(keys[often].tolist(), n[often].tolist())))
            if len(counts) > 4 * FREQUENT:
                counts = Counter(dict(counts.most_common(FREQUENT)))
        yield pa.RecordBatch.from_pydict({"key": pa.array(list(counts), pa.int64()),
                                          "n": pa.array(list(counts.values()), pa.int64())})
    return count


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, at most FREQUENT, in order; those of about the same count are all in or all out."""
    step = F.floor(8 * F.log2("n"))
    counts = (texts.select("text").mapInArrow(_frequent_counts(words), "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")).select("key", step.alias("step")).checkpoint())
    total, least = 0, None
    for found, n in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        total += n
        if total > FREQUENT:
            break
        least = found
    keys = [] if least is None else [key for key, in counts.where(F.col("step") >= least).select("key").collect()]
    return np.sort(np.array(keys, np.int64).astype(U))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum([len(p) for p in parts])]), pa.int32()),
        pa.array(np.concatenate([np.empty(0, U), *parts]).view(np.int64)))


def _prefixes(words: int, percent: int, frequent):
    """The size and two sums of each text's set, and the prefix in the common order that any similar set must meet.

    ``parity`` cuts all shingles into equal shares, at least as many as the set has shingles, and
    has a bit for each: whether the set holds an odd number of that share. The number of shares
    is a power of two, so that two texts' parities can be brought to the same shares.
    """
    def build(batches):
        late = frequent.value
        for part in slices(batches, "text"):
            hashes, at = shingle_hashes(part.column("text"), words)
            keys = hashes >> U(1)
            if len(late):
                keys |= np.where(late[np.minimum(np.searchsorted(late, keys), len(late) - 1)] == keys, TOP, U(0))
            sets = [np.unique(keys[a:b]) for a, b in zip(at[:-1], at[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            cuts = [s[: len(s) - (len(s) * percent + 99) // 100 + 1] if len(s) else s for s in sets]
            sums = [[int(f(s).sum(dtype=U).astype(np.int64)) for s in sets]
                    for f in (lambda s: s * s * U(0xD6E8FEB86659FD93), lambda s: (s ^ (s >> U(29))) * (s >> U(7)))]
            shares = [max(PARITIES, 1 << len(s).bit_length()) for s in sets]
            odd = [np.packbits(np.bincount((s % U(k)).astype(np.int64), minlength=k) & 1).view(U) for s, k in zip(sets, shares)]
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), pa.array(sizes), *map(pa.array, sums), _lists(odd),
                 _lists([c ^ TOP for c in cuts])],  # the same order as signed numbers
                names=["_row", "n", "sig_a", "sig_b", "parity", "prefix"])
    return build


def _marked_sets(words: int, marks):
    """The distinct shingles of each text whose ``place`` is marked."""
    def build(batches):
        bits = marks.value
        place = lambda batch: batch.column("place").to_numpy()
        found = (b.filter(pa.array((bits[place(b) >> 3] >> (place(b) & 7)) & 1 == 1)) for b in batches)
        for part in slices(found, "text"):
            hashes, at = shingle_hashes(part.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), _lists([np.unique(hashes[a:b] >> U(1)) for a, b in zip(at[:-1], at[1:])])],
                names=["_row", "shingles"])
    return build


def _sets_of(rows: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The whole sets of the texts in ``rows``, and of a few others; the texts are read where they lie, without a shuffle."""
    place = F.pmod(F.xxhash64("_row"), F.lit(MARKS))
    found = (rows.groupBy(F.bitmap_bucket_number(place + 1).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).toPandas())
    bits = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, part in zip(found["bucket"], found["bits"]):
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    marks = docs.sparkSession.sparkContext.broadcast(bits.ravel())
    return docs.select("_row", "text", place.alias("place")).mapInArrow(_marked_sets(words, marks), "_row long, shingles array<long>")


def _possible(common: Column, percent: int) -> Column:
    """Whether sets of n and m shingles can be similar enough when their prefixes have ``common`` ones in common.

    Up to the end of one of the prefixes all shared shingles are known; at most all others
    of that set are shared as well.
    """
    behind = F.expr(f"greatest(({percent} * n + 99) div 100, ({percent} * m + 99) div 100) - 1")
    return (100 + percent) * (common + behind) >= percent * (F.col("n") + F.col("m"))


def _folded(parity: str, size: Column) -> Column:
    """The parities of fewer and larger shares, as ``size`` words of 64; both numbers of words are powers of two."""
    parts = F.sequence(F.lit(0), (F.size(parity) / size).cast("int") - 1)
    return F.when(F.size(parity) <= size, F.col(parity)).otherwise(F.aggregate(
        parts, F.array_repeat(F.lit(0).cast("long"), size),
        lambda sums, i: F.zip_with(sums, F.slice(parity, i * size + 1, size), lambda x, y: x.bitwiseXOR(y))))


def _near(pairs: DataFrame, rows: DataFrame, percent: int, parity: Column) -> DataFrame:
    """The pairs (a, b) that these parities of ``rows`` do not rule out.

    Where two parities differ, at least one shingle is in one set only.
    """
    side = lambda name: rows.select(F.col("_row").alias(name), F.col("n").alias(f"n_{name}"), parity.alias(f"odd_{name}"))
    size = F.least(F.size("odd_a"), F.size("odd_b"))
    differ = F.zip_with(_folded("odd_a", size), _folded("odd_b", size), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda total, x: total + x)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b").checkpoint())


def _verified(pairs: DataFrame, rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Few parities rule out most pairs of short and middling texts, and all of them those of
    long texts, before any whole set is sent: a set is 32 to 64 times as large.
    """
    for parity in (_folded("parity", F.lit(PARITIES // 64)), F.col("parity")):
        pairs = _near(pairs, rows, percent, parity)
    if pairs.isEmpty():
        return pairs
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("_row")), docs, words).checkpoint()
    side = lambda name: sets.select(F.col("_row").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").withColumn(
        "common", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b").checkpoint()


def _pivots(lists: DataFrame) -> DataFrame:
    """PIVOTS entries of each shingle's list, the one of most ``weight`` in each share of the texts.

    The weight is high where a text's prefix is known from many other texts. Such a text has
    few changes of its own, so most of its group is close to it.
    """
    share = F.pmod(F.xxhash64("g"), F.lit(PIVOTS))
    entry = F.struct("weight", "g", "n")
    return lists.groupBy("shingle").agg(
        F.array_compact(F.array(*[F.max(F.when(share == i, entry)) for i in range(PIVOTS)])).alias("pivots"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Texts connected by links between sets with Jaccard similarity of at least ``percent`` / 100.

    A text's set holds its distinct runs of ``words`` words (split at ASCII white space,
    A-Z in lower case); a shorter text has its whole sequence as one. Null texts and texts
    without words have an empty set and are linked with nothing. Returns one row per input
    row: ``_row`` (see ``numbered``), the key, ``n_shingles``, ``component_row`` (a row
    number common to the group) and ``component_id`` (the group's smallest key). Repeated
    rows are linked like any equal texts; an empty table gives no rows.

    The result is who is connected, not all links: texts already connected through others
    are not compared, so neither every similar pair nor links per text can be had from it.
    """
    docs = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    with setting(docs.sparkSession, DROP_SHUFFLES, "true"):
        found = _grouped(docs, words, percent)
    least = found.groupBy("component_row").agg(F.min("id").alias("component_id"))
    return found.join(least, "component_row").select("_row", F.col("id").alias(key), "n_shingles", "component_row", "component_id")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``_row``, ``id``, ``n_shingles`` and ``component_row`` of every text, stored; each step reads only what is stored before it."""
    spark, texts = docs.sparkSession, docs.select("_row", "text")
    frequent = spark.sparkContext.broadcast(_frequent(texts, words))

    rows = texts.mapInArrow(_prefixes(words, percent, frequent),
                            "_row long, n long, sig_a long, sig_b long, parity array<long>, prefix array<long>").checkpoint()
    same = ["n", "sig_a", "sig_b"]
    filled = rows.where("n > 0")
    members = (filled.groupBy(*same).agg(F.min("_row").alias("_row"))
               .join(filled.select("_row", "prefix", F.expr("aggregate(parity, 0L, (x, y) -> x ^ y)").alias("odd")), "_row")
               .select("_row", "n", "prefix", "odd", F.xxhash64("n", "prefix").alias("look")))
    groups = members.groupBy("look").agg(F.min("_row").alias("g"))
    members = members.join(groups, "look").select("_row", "g", "n", "prefix", "odd").checkpoint()

    lists = members.where("_row = g").select("g", "n", F.posexplode("prefix").alias("i", "shingle"))
    shared = lists.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    lists = lists.join(shared, "shingle").checkpoint()
    reach = F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")

    known = F.sum(F.log2("times")) / (F.col("n") * (100 - percent) / 100 + 1)
    weights = lists.groupBy("g", "n").agg(known.alias("weight")).drop("n")
    near = (lists.join(_pivots(lists.join(weights, "g")), "shingle").select("g", "n", F.explode("pivots").alias("v"))
            .select("g", "n", F.col("v.g").alias("p"), F.col("v.n").alias("m")).where(reach).where("g <> p")
            .groupBy("g", "n", "p", "m").agg(F.count("*").alias("common")).where(_possible(F.col("common"), percent)).select("g", "p"))
    stars = (members.select(F.col("_row").alias("a"), "g").join(near, "g").select("a", F.col("p").alias("b"))
             .unionByName(members.where("_row <> g").select(F.col("_row").alias("a"), F.col("g").alias("b"))))
    links = _verified(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), rows, docs, words, percent)
    joined = connected_components(links)

    cells = (members.select("_row", "g", "n", "odd").join(joined.withColumnRenamed("node", "_row"), "_row", "left")
             .withColumn("c", F.coalesce("component", "_row")).drop("component").checkpoint())
    ends = cells.select("g", "n", "c", "odd").distinct()
    spread = lists.select("g", "i", "shingle").join(ends, "g")
    open_ = (spread.groupBy("shingle").agg(F.min("c").alias("low"), F.max("c").alias("high"))
             .where("low < high").select("shingle"))
    spread = spread.join(open_, "shingle").select("shingle", "g", "i", "n", "c", "odd")
    renamed = {"g": "p", "i": "j", "n": "m", "c": "d", "odd": "even"}
    # Before the first shingle that two sets share they have none in common, so only what follows can be.
    first = F.expr(f"{100 + percent} * least(n - i, m - j) >= {percent} * (n + m)")
    # Each of 64 parities that differs stands for a shingle that only one of the sets has.
    close = F.expr(f"{100 + percent} * bit_count(odd ^ even) <= {100 - percent} * (n + m)")
    ids = ["g", "c", "odd", "p", "d", "even"]
    apart = spread.join(spread.withColumnsRenamed(renamed), "shingle").where("c < d").where(first & close).select(ids)
    inside = ends.join(ends.select("g", F.col("n").alias("m"), F.col("c").alias("d"), F.col("odd").alias("even")), "g")
    inside = inside.where("c < d").where(close).withColumn("p", F.col("g")).select(ids)
    left = cells.select(F.col("_row").alias("a"), "g", "c", "odd")
    right = cells.select(F.col("_row").alias("b"), "g", "c", "odd").withColumnsRenamed(renamed)
    rest = apart.unionByName(inside).distinct().join(left, ["g", "c", "odd"]).join(right, ["p", "d", "even"]).select("a", "b")
    more = _verified(rest, rows, docs, words, percent)

    whole = connected_components(links.unionByName(more))
    classes = (filled.groupBy(*same).agg(F.min("_row").alias("node")).join(whole, "node", "left")
               .select(*same, F.coalesce("component", "node").alias("component_row")))
    found = (rows.select("_row", *same).join(classes, same, "left")
             .select("_row", F.col("n").alias("n_shingles"), F.coalesce("component_row", "_row").alias("component_row")))
    return docs.select("_row", "id").join(found, "_row").checkpoint()


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first row of every group of similar texts."""
    return kept_rows(docs, near_duplicate_groups(docs, text, key, words, percent).where("_row = component_row"))
