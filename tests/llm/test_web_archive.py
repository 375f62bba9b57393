"""Web archives: exact round trips, and payloads that look like records."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlens.llm import web_archive
from ledgerlens.llm.web_archive import archived_payloads, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, head string, _row int"  # the last two clash with names used inside
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def made_up_pages() -> list[str | None]:
    """Pages with repeats, records inside the text, and ends of lines in odd places."""
    rng = random.Random(2)
    pages = [None, "", "\r\n\r\n", "WARC/1.", "é" * 60, "é" * 60, "short", "short", FAKE, FAKE * 3 + "WARC/1.0", "x" * 100000 + FAKE + "y" * 500]
    pages += ["".join(rng.choice(["<p>", "WARC/1.", FAKE, "\r\n", "日", "text ", "Content-Length: 3\r\n\r\n"]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    return pages + [pages[20]] * 3 + pages[30:40]


@pytest.mark.parametrize(("split", "compression", "small"), [(700, "none", 250_000), (1 << 27, "gzip", 0)])
def test_round_trip(spark, tmp_path, monkeypatch, split, compression, small):
    monkeypatch.setattr(web_archive, "SMALL", small)
    pages = made_up_pages()
    rows = [(i, f"http://a.example/{i}\n" if i % 5 else None, p, "x", 1) for i, p in enumerate(pages)]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "pages"))
    write_archive(spark.read.parquet(str(tmp_path / "pages")), str(tmp_path / "archive"), compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = read_archive(spark, str(tmp_path / "archive")).collect()
        found = {int(r.record_key): r for r in archived_payloads(read_archive(spark, str(tmp_path / "archive"))).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(records) == len(found) == len(pages)
    first: dict[str, int] = {}
    for n, page in enumerate(pages):
        data = (page or "").encode()
        origin = first.setdefault(page or "", n) if len(data) >= 100 else n
        r = found[n]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest()), n
        assert (r.record_type, r.refers_to) == (("response", None) if origin == n else ("revisit", str(origin)))
    for r in records:
        n = int(r.record_key)
        assert bytes(r.payload) == (b"" if r.type == "revisit" else (pages[n] or "").encode())
        assert r.uri == (f"http://a.example/{n}" if n % 5 else None)


def test_foreign_and_damaged_files(spark, tmp_path):
    # Made-up archives: other record types, binary payloads, a wrong length, a file that breaks off, and one that is no archive.
    record = lambda kind, body, size=None: (f"WARC/1.1\r\nWARC-Type: {kind}\r\ncontent-length:{len(body) if size is None else size}\r\n\r\n").encode() + body + b"\r\n\r\n"
    binary = bytes(range(256)) * 3
    (tmp_path / "in").mkdir()
    for name, data in {"a": record("warcinfo", b"x: y") + record("resource", binary) + record("metadata", FAKE.encode() + binary),
                       "b": record("resource", b"good") + record("resource", b"bad length", 3) + record("resource", b"lost"),
                       "c": record("resource", b"good") + record("resource", FAKE.encode() * 2)[:-70], "d": b"no archive " + record("resource", b"x"), "e": b""}.items():
        (tmp_path / "in" / f"{name}.warc").write_bytes(data)
    found = sorted((r.type, bytes(r.payload)) for r in read_archive(spark, str(tmp_path / "in")).collect())
    assert found == sorted([("warcinfo", b"x: y"), ("resource", binary), ("metadata", FAKE.encode() + binary), ("resource", b"good"), ("resource", b"good")])


def test_archive_of_nothing(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archived_payloads(read_archive(spark, str(tmp_path / "none"))).count() == 0
