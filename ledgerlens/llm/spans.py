"""Places of pattern matches in texts, found with SQL functions alone.

Spark's pattern functions return matched strings but not where they stand. Here each match
is wrapped in a mark, the text is split at the marks, and the lengths of the parts add up
to the places. Spans are structs (kind, start, stop, body): code points from 0, stop
exclusive; body is the matched text, or its part behind an inner mark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK, INNER = "\x01", "\x02"
BLOCK = 128  # parts; an even number, as every second one is a match
SPAN = "struct<kind:int,start:int,stop:int,body:string>"


def plain(text: Column) -> Column:
    """``text`` with null as empty, and with the mark characters (in no pattern here) exchanged for another."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.contains(MARK) | text.contains(INNER), F.translate(text, MARK + INNER, "\x03\x03")).otherwise(text)


def matches(text: Column, kind: int, pattern: str, replacement: str = "$0") -> Column:
    """All matches of a Java pattern in a ``plain`` text, leftmost first and not overlapping.

    ``replacement`` may put INNER into the match (written with its groups, all of it kept).
    """
    parts = F.split(F.regexp_replace(text, pattern, MARK + replacement + MARK), MARK)
    none = F.array().cast(f"array<{SPAN}>")
    size = lambda part: F.length(part) - F.when(part.contains(INNER), 1).otherwise(0)

    def step(s: Column, part: Column) -> Column:
        stop = s["at"] + size(part)
        span = F.struct(F.lit(kind).alias("kind"), s["at"].alias("start"), stop.alias("stop"), F.substring_index(part, INNER, -1).alias("body"))
        return F.struct(stop.alias("at"), (~s["inside"]).alias("inside"),
                        F.when(s["inside"], F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"))

    def spans_of(some: Column, at: Column) -> Column:
        return F.aggregate(some, F.struct(at.alias("at"), F.lit(False).alias("inside"), none.alias("found")), step, lambda s: s["found"])

    # Each step copies the spans before it, so a text with many matches is taken a block of parts at a time.
    def block(n: Column) -> Column:
        return F.slice(parts, n * BLOCK + 1, F.lit(BLOCK))

    def place(s: Column, n: Column) -> Column:
        return F.struct(F.aggregate(block(n), s["at"], lambda at, part: at + size(part)).alias("at"),
                        F.concat(s["blocks"], F.array(F.struct(n.alias("n"), s["at"].alias("at")))).alias("blocks"))

    blocks = F.aggregate(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")),
                         F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<n:int,at:int>>").alias("blocks")), place, lambda s: s["blocks"])
    many = F.flatten(F.transform(blocks, lambda b: spans_of(block(b["n"]), b["at"])))
    return F.when(F.size(parts) == 1, none).when(F.size(parts) <= BLOCK, spans_of(parts, F.lit(0))).otherwise(many)


def masked(text: Column, spans: Column) -> Column:
    """A ``plain`` text with each character inside ``spans`` (they may overlap) exchanged for one in no pattern here.

    What is matched in it keeps its place and lies outside the spans.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, span: Column) -> Column:
        start, stop = F.greatest(s["at"], span["start"]), F.greatest(s["at"], span["stop"])
        parts = F.array(F.substring(text, s["at"] + 1, start - s["at"]), F.repeat(F.lit("\x03"), stop - start))
        return F.struct(stop.alias("at"), F.concat(s["parts"], parts).alias("parts"))

    rest = F.aggregate(ordered, state, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def listed(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """kind:start:stop of each span, joined by commas; by start and then kind, or the other way round."""
    first, second = ("start", "kind") if by_start else ("kind", "start")
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s[first].alias("a"), s[second].alias("b"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["start"].alias("start"))))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def without(text: Column, spans: Column, instead: str) -> Column:
    """``text`` with every covered passage replaced by ``instead`` (spans may overlap)."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, span: Column) -> Column:
        part = F.substring(text, s["at"] + 1, span["start"] - s["at"])
        return F.struct(F.greatest(s["at"], span["stop"]).alias("at"),
                        F.when((span["start"] >= s["at"]) & ((span["start"] > 0) | (s["at"] == 0)) & ~((F.size(s["parts"]) > 0) & (span["start"] == s["at"])),
                               F.concat(s["parts"], F.array(part))).otherwise(s["parts"]).alias("parts"))

    cut = F.aggregate(ordered, state, step, lambda s: F.array_join(F.concat(
        s["parts"], F.array(F.substring(text, s["at"] + 1, F.length(text)))), instead))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def union(parts: list[Column]) -> Column:
    return reduce(lambda a, b: F.concat(a, b), parts)
