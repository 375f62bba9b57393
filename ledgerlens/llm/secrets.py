"""Secrets in texts: known forms by pattern, unknown ones by sliding-window entropy.

Everything is a SQL expression. Besides assignments, access keys and long hexadecimal
strings, a candidate string is reported if the characters in some window of it are as
evenly mixed as random ones of its character class would be. The window's entropy follows
from running counts: each step adds one character and takes one away.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import spans

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
_UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
#: Strings that look random but are no secrets: UUIDs, integrity hashes, documented examples and names.
ALLOWED = rf"(?i)^{_UUID}$|^sha(256|384|512)-|example|^[a-z]+([_-][a-z]+)+[_-]?[0-9]*$"
#: Paths are no secrets either, but '/' is a base64 character as well: all parts must be words, numbers, UUIDs or short.
PATH = (rf"^(?=/|.*/.*/.*/)(?:[/_=+-]++|(?:(?i:{_UUID})|[A-Za-z0-9]{{1,4}})(?![A-Za-z0-9])"
        r"|[0-9]*+(?:[A-Z][a-z]++|[a-z]{2,}+|[A-Z]{2,}+)*+[0-9]*+(?![A-Za-z0-9]))*+$")
WINDOW = 20
#: Bits per character that a window must reach, by the string's character class.
LEAST_BITS = {r"^[0-9a-fA-F-]+$": 3.2, r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$": 3.6, "": 3.8}


def _peak_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits, over all windows of WINDOW characters of an ASCII string at least as long."""
    part = lambda n: n * math.log2(n) if n else 0.0
    grown = F.array(*[F.lit(part(n + 1) - part(n)) for n in range(WINDOW + 1)])  # by one more of n equal characters
    times = lambda char, string: F.length(string) - F.length(F.replace(string, char, F.lit("")))
    state = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))

    def step(s: Column, come: Column) -> Column:
        longer, full = F.concat(s["window"], come), F.length(s["window"]) == WINDOW
        less = F.when(full, F.get(grown, times(F.substring(s["window"], 1, 1), longer) - 1)).otherwise(0.0)
        return F.struct(F.when(full, F.substring(longer, 2, WINDOW)).otherwise(longer).alias("window"),
                        (s["sum"] + F.get(grown, times(come, s["window"])) - less).alias("sum"),
                        F.when(full, F.greatest(s["peak"], math.log2(WINDOW) - s["sum"] / WINDOW)).otherwise(0.0).alias("peak"))

    return F.aggregate(F.split(text, ""), state, step, lambda s: F.greatest(s["peak"], math.log2(WINDOW) - s["sum"] / WINDOW))


def _mixed(text: Column) -> Column:
    return text.rlike("[0-9]") & text.rlike("[A-Za-z]") & ~text.rlike(ALLOWED)


def _random_looking(span: Column) -> Column:
    """Whether the string, or a long part of it between slashes, looks random for its characters."""
    body = span["body"]
    parts = F.filter(F.split(body, "/"), lambda part: F.length(part) >= WINDOW)

    def scored(text: Column) -> Column:
        least = F.lit(LEAST_BITS[""])
        for pattern, bits in reversed(list(LEAST_BITS.items())[:-1]):
            least = F.when(text.rlike(pattern), bits).otherwise(least)
        return F.when(_mixed(text), _peak_entropy(text) >= least).otherwise(False)

    return F.when(_mixed(body) & ~body.rlike(PATH), F.exists(F.array_distinct(F.concat(F.array(body), parts)), scored)).otherwise(False)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_base`` (spans of KINDS 0 to 2) and ``_more`` (entropy spans apart from those).

    Matches of one kind never overlap; an assignment counts with a value of 8 characters
    or more, an access key of 16, a hexadecimal string of 32. Null and empty texts have no
    spans. Each row is looked at by itself, so repeated rows and other columns don't matter.
    """
    long = lambda least: lambda s: F.length(s["body"]) >= least
    docs = docs.withColumn("_plain", spans.plain(F.col(text)))
    plain = F.col("_plain")
    base = spans.union([
        F.filter(spans.matches(plain, 0, ASSIGN, f"$1{spans.INNER}$2"), long(8)),
        F.filter(spans.matches(plain, 1, ACCESS), long(16)),
        spans.matches(plain, 2, r"(?<![0-9a-f])[0-9a-f]{32,}+")])
    return (docs.withColumn("_base", base).withColumn("_rest", spans.masked(plain, F.col("_base")))
            .withColumn("_tokens", spans.matches(F.col("_rest"), 3, CANDIDATE))
            .withColumn("_more", F.filter("_tokens", _random_looking)).drop("_plain", "_rest", "_tokens"))


def secret_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the key, counts of the three known forms, ``base_sha256`` of their places, and all ``spans``.

    Places are kind:start:stop in code points, by start, joined by commas.
    """
    found = find_secrets(docs.select(F.col(key), F.col(text).alias("text")))
    every = F.concat("_base", "_more")
    return found.select(key, *[spans.count(F.col("_base"), n).alias(f"n_{k}") for n, k in enumerate(KINDS[:3])],
                        F.sha2(spans.listed(F.col("_base"), KINDS, True).cast("binary"), 256).alias("base_sha256"),
                        spans.listed(every, KINDS, True).alias("spans"))


def without_secrets(docs: DataFrame, text: str = "text", instead: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced; texts without one stay as they are."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(text).alias("text"))
    cut = spans.without(F.col("text"), F.concat("_base", "_more"), instead)
    return find_secrets(whole).select(F.col("_doc").withField(f"`{text}`", cut).alias("_doc")).select("_doc.*")
