"""Personal data in texts: known forms by pattern, further identifiers by bootstrapping.

Everything is DataFrame and SQL work. E-mail and IP addresses, card and phone numbers are
found by their form and serve as seeds. The words before them are lexical patterns; a
pattern that mostly leads to known identifiers is trusted, and an unknown number that
trusted patterns lead to is an identifier as well. Trust flows between patterns and
instances for a few rounds over the graph of which pattern was seen with which instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import spans
from ledgerlens.llm.text import numbered

KINDS = ["email", "ip", "card", "phone", "identifier"]
# Runs are entered only at their start, or where the last match ended: the same matches as
# without that condition, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# An unknown number: up to nine groups with digits, joined by a space, a dot or a group in brackets. It may start
# with a group in brackets or with the country and bank of an account number.
_GROUP = r"(?:[A-Za-z]{1,3}-?)?+[0-9](?:[/-]?(?:[a-z]{1,3}(?=[0-9]))?[A-Z0-9])*+[a-z]?+(?![\p{L}0-9])"
OTHER = (r"(?<![\p{L}0-9.,/+-])(?:\([0-9]++\)[\x20.-]?|[A-Z]{2}[0-9]{2}\x20[A-Z]{4}\x20)?+" + _GROUP
         + r"(?:(?:[\x20.-]?\([0-9]++\)[\x20.-]?|[\x20.])" + _GROUP + "){0,8}+")

ROUNDS = 3
SUPPORT = 3  # different instances that a pattern must lead to
TRUST = 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(values, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def find_base(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_base``: spans of the first four KINDS whose checks hold."""
    docs = docs.withColumn("_plain", spans.plain(F.col(text)))
    plain, size = F.col("_plain"), lambda s: F.length(_digits(s["body"]))
    byte = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"
    return docs.withColumn("_base", spans.union([
        spans.matches(plain, 0, EMAIL),
        F.filter(spans.matches(plain, 1, IP), lambda s: F.forall(F.split(s["body"], r"\."), lambda p: p.rlike(byte))),
        F.filter(spans.matches(plain, 2, CARD), lambda s: F.when(size(s).between(16, 19), _luhn(_digits(s["body"]))).otherwise(False)),
        F.filter(spans.matches(plain, 3, PHONE), lambda s: size(s).between(8, 15))]))


def trusted_instances(seen: DataFrame) -> DataFrame:
    """Instances (hashes) of ``seen`` (pattern, instance, seed) that are no seeds but earn TRUST."""
    pairs = seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    trust = pairs.groupBy("instance").agg(F.max("seed").cast("double").alias("trust"))
    for _ in range(ROUNDS):
        patterns = (pairs.join(trust, "instance").groupBy("pattern").agg(F.count("*").alias("n"), F.sum("trust").alias("sum"))
                    .where(F.col("n") >= SUPPORT).select("pattern", (F.col("sum") / (F.col("n") + 1)).alias("worth")))
        trust = (pairs.join(patterns, "pattern", "left").groupBy("instance")
                 .agg(F.max("seed").alias("seed"), F.avg(F.coalesce("worth", F.lit(0.0))).alias("worth"))
                 .select("instance", F.when(F.col("seed") == 1, 1.0).otherwise(F.col("worth")).alias("trust"), "seed").checkpoint())
    return trust.where((F.col("seed") == 0) & (F.col("trust") >= TRUST)).select("instance")


def personal_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the key, counts of the four known forms, ``base_sha256`` of their places, and all ``spans``.

    Places are kind:start:stop in code points, by kind and then start, joined by commas.
    Null and empty texts have none. Repeated rows each give a row; an empty table gives no
    rows; other columns are ignored.
    """
    base = F.col("_base")
    found = find_base(numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))))
    found = found.withColumn("_rest", spans.masked(F.col("_plain"), base))
    found = found.withColumn("_more", F.filter(spans.matches(F.col("_rest"), 4, OTHER), lambda s: F.length(_digits(s["body"])) >= 6))
    before = lambda s: F.regexp_extract(F.lower(F.substring(F.col("_plain"), F.greatest(s["start"] - 39, F.lit(1)),
                                                            F.least(s["start"], F.lit(40)))), r"(\S+)\s*$", 1)
    found = found.select("_row", "id", "_base", "_more", F.transform(F.concat("_base", "_more"), lambda s: F.struct(
        F.xxhash64(before(s)).alias("pattern"), F.xxhash64(s["body"]).alias("instance"),
        F.when(s["kind"] < 4, 1).otherwise(0).alias("seed"))).alias("seen")).checkpoint()
    new = trusted_instances(found.select(F.inline("seen")))
    more = (found.where(F.size("_more") > 0).select("_row", F.explode("_more").alias("s"))
            .withColumn("instance", F.xxhash64("s.body")).join(new, "instance").groupBy("_row").agg(F.collect_list("s").alias("_new")))
    every = F.when(F.col("_new").isNull(), base).otherwise(F.concat("_base", "_new"))
    return found.join(more, "_row", "left").select(
        F.col("id").alias(key), *[spans.count(base, n).alias(f"n_{k}") for n, k in enumerate(KINDS[:4])],
        F.sha2(spans.listed(base, KINDS, False).cast("binary"), 256).alias("base_sha256"), spans.listed(every, KINDS, False).alias("spans"))
