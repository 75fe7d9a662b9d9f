"""WARC archives: exact round trips, revisits, and reading in small byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import random
import uuid
import zlib

import pytest

from webkpi.llm.warc import _AS_THEY_ARE, MAGIC, read_warc, write_warc
from webkpi.sources.workspace import new_run_dir


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_round_trip_with_revisits(spark, small_ranges):
    rng = random.Random(3)
    noise = ["".join(chr(rng.randrange(32, 60000) % 55000) for _ in range(n)) for n in (0, 1, 400, 5000, 20000)]
    big = "x" * 999 + "é"
    pages = [(i, f"http://made.up/{i}", t) for i, t in enumerate(noise)]
    pages += [(10, None, None), (11, "a\r\nb", big), (12, "u", big), (13, "u", big), (14, "u", "short"), (15, "u", "short")]
    pages += [(None, "u", "no id")]
    path = new_run_dir(spark, "test")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").withColumnRenamed("url", "URL"), path)
    got = {r.page_id: r for r in read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (11, 12)
        assert (r.record_type, r.refers_to) == (("revisit", 13) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert got[11].url == "a%0D%0Ab" and got[10].url is None


def test_false_magic_numbers_inside_members(spark, small_ranges, tmp_path):
    """Stored (uncompressed) members full of magic numbers, cut anywhere by the byte ranges."""
    rng = random.Random(5)
    payloads = [
        b"".join(MAGIC if rng.random() < 0.01 else rng.randbytes(3) for _ in range(rng.choice([0, 1, 30, 900, 4000])))
        for _ in range(120)
    ]
    with open(tmp_path / f"{uuid.uuid4()}.warc", "wb") as f:
        for i, payload in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
            packer = zlib.compressobj(0, zlib.DEFLATED, 31)
            record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n"
                      % (i, len(block))) + block + b"\r\n\r\n"
            f.write(packer.compress(record) + packer.flush())
    got = {r.page_id: r.payload for r in read_warc(spark, str(tmp_path)).collect()}
    assert got == {i: payload for i, payload in enumerate(payloads)}


def test_archives_from_elsewhere(spark, small_ranges, tmp_path):
    """Files named .warc.gz with records of a crawler, read in byte ranges."""
    expected = {}
    with open(tmp_path / "crawl.warc.gz", "wb") as f:
        for i in range(60):
            html = f"<p>{i}</p>".encode() * 40 + random.Random(i).randbytes(300)
            block, record_id = b"HTTP/1.1 200 OK\r\n\r\n" + html, uuid.UUID(int=i).urn
            expected[record_id] = html
            f.write(gzip.compress(
                f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                + block + b"\r\n\r\n"))
    records = read_warc(spark, str(tmp_path))
    got = {r.record_id: (r.page_id, r.payload) for r in records.collect()}
    assert got == {i: (None, html) for i, html in expected.items()}
    size = (tmp_path / "crawl.warc.gz").stat().st_size
    assert spark.read.options(**_AS_THEY_ARE).text(str(tmp_path)).rdd.getNumPartitions() >= size // 3000
    (tmp_path / "crawl.warc.gz").rename(tmp_path / "crawl.gz")
    with pytest.raises(ValueError, match="rename"):
        read_warc(spark, str(tmp_path))


def test_empty_table(spark):
    path = new_run_dir(spark, "test")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).collect() == []
