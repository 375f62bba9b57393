"""Web archives (WARC): writing pages as records, and reading archives of any size in parallel.

A record says how long it is, so the true records of a file form a chain from its start. To read
a large file in many tasks it is split wherever a record could begin, which a payload may imitate.
Every such candidate names the place where its successor must begin. Candidates that end exactly
where the next one begins are settled at once; the others are links between stretches of the file,
and pointer jumping from the file's start tells which stretches the chain runs through. Whatever
lies between them is put back into the payload that it came from.

Files are read and written by Spark's own text source, so they can lie in any storage it knows,
and compressed files are read as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import numbered

MAGIC = "WARC/1."
END = "\r\n"
LEAST_REVISIT = 100  # bytes; repeated payloads of fewer are written again
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
SMALL = 250_000  # rows of a few numbers that are broadcast; more are joined by a shuffle


def _if_small(rows: DataFrame) -> DataFrame:
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SMALL else rows


def _bytes(text: Column | str) -> Column:
    return F.octet_length(text).cast("long")


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; control characters would end it."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]+", " "), F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  compression: str = "none") -> None:
    """Write every row of ``pages`` as one record into WARC files below ``path``.

    Of rows with equal payloads of LEAST_REVISIT bytes or more, the one with the smallest key
    (null last, then the first row) is a response that holds the payload, and the others are
    revisits that refer to it. A null payload is an empty one. The field ``Record-Key`` holds the
    key. Records are named by row number, so ``pages`` should be a stored table. Other columns
    are ignored; an empty table writes no record.
    """
    rows = numbered(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("body")))
    rows = rows.withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    long = rows.where(F.octet_length("body") >= LEAST_REVISIT).select("_row", "key", "digest").checkpoint()
    first = (long.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull(), "key", "_row")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("digest", F.col("first._row").alias("origin")))
    rows = rows.join(_if_small(long.join(first, "digest").where("_row <> origin").select("_row", "origin")), "_row", "left")
    name, revisit = f"<urn:uuid:{uuid.uuid4()}#", F.col("origin").isNotNull()
    urn = lambda row: F.concat(F.lit(name), F.col(row).cast("string"), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(f"{MAGIC}0{END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _field("WARC-Record-ID", urn("_row")),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")), _field("Record-Key", F.col("key")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), _field("WARC-Refers-To", urn("origin")),
        _field("WARC-Profile", F.when(revisit, IDENTICAL)), _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", _bytes(block)), F.lit(END), block)
    rows.select(record).write.option("lineSep", END * 2).option("compression", compression).text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The text of all files between the places where a record could begin.

    ``size`` is a part's length with the MAGIC behind it, ``named`` the same as its own header
    says (null without a sound header): they are equal for a record that ends where its part does.
    """
    parts = numbered(spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("value").alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    head = F.substring_index("part", END * 2, 1)
    length = F.regexp_extract("head", r"(?i)^[01]\r\n(?:[^\r\n]*+\r\n)*?Content-Length:[ \t]*+([0-9]{1,15})[ \t]*+(?:\r\n|$)", 1)
    return (parts.withColumn("head", head).withColumn("length", length.try_cast("long"))
            .withColumn("size", _bytes("part") + len(MAGIC)).withColumn("named", _bytes("head") + F.col("length") + 4 * len(END) + len(MAGIC)))


def _places(parts: DataFrame) -> DataFrame:
    """Where each part begins (``at``, counted in its file), and in which ``stretch``: the number of broken parts before it.

    A part is ``broken`` if it is no whole record; ``next`` is where its successor should begin. The
    last row of a file, without a number, stands for its end.
    """
    parts = parts.select("_row", "file", "block", "size", "named", (~F.col("named").eqNullSafe(F.col("size"))).alias("broken")).checkpoint()
    wrong = F.count_if("broken")
    upto = Window.partitionBy("file", "block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy("file", "block").agg(F.sum("size").alias("sizes"), wrong.alias("wrong"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file", "block", F.coalesce(F.sum("sizes").over(earlier), F.lit(0)).alias("sizes"),
                           F.coalesce(F.sum("wrong").over(earlier), F.lit(0)).alias("wrong"))
    at = F.coalesce(F.sum("size").over(upto), F.lit(0))
    local = parts.select("*", at.alias("_at"), wrong.over(upto).alias("_stretch")).join(before, ["file", "block"]).select(
        "_row", "file", (F.col("_at") + F.col("sizes")).alias("at"), (F.col("_stretch") + F.col("wrong")).alias("stretch"), "broken", "named")
    ends = blocks.groupBy("file").agg(F.sum("sizes").alias("at"), F.sum("wrong").alias("stretch")).select(
        F.lit(None).cast("long").alias("_row"), "file", "at", "stretch", F.lit(False).alias("broken"), F.lit(None).cast("long").alias("named"))
    return local.unionByName(ends).withColumn("next", F.col("at") + F.col("named")).drop("named").checkpoint()


def _chain(places: DataFrame, jumps: DataFrame) -> DataFrame:
    """The stretches that each file's chain of records runs through (``file``, ``stretch``), and where it enters them.

    Every round follows twice as many jumps at once as the last one.
    """
    found = places.where(F.col("at") == len(MAGIC)).select("file", "stretch", F.col("at").alias("enter")).checkpoint()
    size = found.count()
    while True:
        more = found.select("file", "stretch").join(jumps, ["file", "stretch"]).select("file", F.col("to").alias("stretch"), "enter")
        found = found.unionByName(more).distinct().checkpoint()
        before, size = size, found.count()
        if size == before:
            return found
        further = jumps.select("file", F.col("stretch").alias("to"), F.col("to").alias("last"), F.col("enter").alias("end"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "stretch", F.col("last").alias("to"), F.col("end").alias("enter")).checkpoint()


def _exceptions(places: DataFrame) -> DataFrame:
    """Parts that are no whole true record: ``owner`` is the part that begins the record they belong to, or null."""
    target = places.select("file", F.col("at").alias("next"), F.col("stretch").alias("to"))
    broken = places.where("broken").join(target, ["file", "next"]).select("_row", "file", "at", "stretch", "to", F.col("next").alias("enter")).checkpoint()
    chain = _chain(places, broken.select("file", "stretch", "to", "enter"))
    entered = places.where("_row is not null").join(chain, ["file", "stretch"], "left").withColumn(
        "real", F.coalesce(F.col("at") >= F.col("enter"), F.lit(False)))
    odd = entered.where("broken or not real").select("_row", "file", "at", "stretch", "real")
    own = broken.join(odd.where("real").select("_row"), "_row")
    spread = own.select("file", F.explode(F.sequence("stretch", "to")).alias("stretch"), F.col("_row").alias("owner"),
                        F.col("at").alias("first"), F.col("enter").alias("behind"))
    inside = (odd.join(spread, ["file", "stretch"]).where((F.col("at") >= F.col("first")) & (F.col("at") < F.col("behind")))
              .select("_row", "owner"))
    return odd.select("_row").join(inside, "_row", "left")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``, in any number of tasks per file.

    Returns per record: ``type``, ``record_id``, ``uri``, ``record_key``, ``refers_to``, ``digest``
    (as written; each null if the record lacks it), ``content_type`` and ``payload`` (binary: the
    block, of HTTP messages without their headers). Text inside a payload that looks like a record
    is none. A file that does not begin with a record has none; one that breaks off inside a
    record, or where a length is wrong, is read up to there. A folder without records gives no rows.
    """
    parts = _parts(spark, path)
    exceptions = _if_small(_exceptions(_places(parts)).withColumn("odd", F.lit(True)))
    parts = parts.select("_row", "part", "head", "length").join(exceptions, "_row", "left")
    split = (parts.where("owner is not null").groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("_row", "part"))).alias("parts"))
             .select(F.array_join("parts.part", MAGIC).alias("part")))
    head = F.substring_index("part", END * 2, 1)
    whole = parts.where("odd is null").select("part").unionByName(split).withColumn("head", F.concat(head, F.lit(END)))

    def field(name: str) -> Column:
        value = F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*+([^\r\n]*)", 1)
        return F.when(value != "", F.trim(value))

    length = field("Content-Length").cast("int")
    block = F.substring(F.col("part").cast("binary"), F.octet_length("head") + len(END) + 1, length)
    found = whole.select(field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("uri"),
                         field("Record-Key").alias("record_key"), field("WARC-Refers-To").alias("refers_to"),
                         field("WARC-Payload-Digest").alias("digest"), field("Content-Type").alias("content_type"), block.alias("block"))
    message = F.coalesce(F.col("content_type").startswith("application/http"), F.lit(False))
    headers = F.octet_length(F.substring_index(F.col("block").cast("string"), END * 2, 1)) + 2 * len(END)
    payload = F.when(message, F.substring("block", headers + 1, F.octet_length("block"))).otherwise(F.col("block"))
    return found.withColumn("payload", payload).drop("block")


def archived_payloads(records: DataFrame) -> DataFrame:
    """Size and SHA-256 of the full payload behind every record of ``read_archive``, revisits included.

    Returns per record: ``record_key``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the key of the record that holds the payload; null for that record itself). A
    revisit of a record that is missing has no payload: its size and digest are null.
    """
    rows = records.select("record_id", "record_key", "type", "refers_to", _bytes("payload").alias("bytes"), F.sha2("payload", 256).alias("sha256")).checkpoint()
    held = F.col("type") != "revisit"
    origin = rows.where(held).select(F.col("record_id").alias("refers_to"), F.col("record_key").alias("origin"),
                                     F.col("bytes").alias("full_bytes"), F.col("sha256").alias("full_sha256"))
    again = rows.where(~held).join(origin, "refers_to", "left").select(
        "record_key", F.col("full_bytes").alias("payload_bytes"), F.col("full_sha256").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("origin").alias("refers_to"))
    return rows.where(held).select("record_key", F.col("bytes").alias("payload_bytes"), F.col("sha256").alias("payload_digest"),
                                   F.col("type").alias("record_type"), F.lit(None).cast("string").alias("refers_to")).unionByName(again)
