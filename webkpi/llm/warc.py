"""WARC archives of web pages: a writer, and a reader that splits the archives.

Every record is a gzip member of its own. To read, tasks take byte ranges of
the files and look for the three bytes with which members begin; a task owns
the members that start inside its range and reads on to their end. The same
bytes also turn up inside compressed data, so a candidate counts only when it
decompresses to a WARC header. One that does not is put back together with the
candidate it interrupts, across ranges where it has to be.

Both directions go through Spark's text source, with the member's first bytes
as the line separator for reading. It gives byte ranges, works on every file
system that Spark reaches, and commits written files safely when tasks are
repeated.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text
from webkpi.llm.frequent import with_facts
from webkpi.sources.workspace import stage

#: How a gzip member begins: its magic number and the only compression method.
MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Spark unpacks files by the longest known ending that sorts next to their own. One that sorts just before .warc.gz
#: and does not fit shields these archives, so that they are split into byte ranges.
_AS_THEY_ARE = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | dict.fromkeys(
    # The second name is that of the Hadoop client which comes with Spark.
    ["io.compress.passthrough.extension", "org.apache.hadoop.shaded.io.compress.passthrough.extension"], ".varc.gz")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD = pa.schema({
    "record_id": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    "file": pa.string(), "block": pa.int64(), "part": pa.int64(), "piece": pa.binary(),
})
_RECORD_SQL = ("record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary, file string, block long, part long, piece binary")


def _member(page: dict, date: str) -> bytes:
    """The gzip member that holds a page's record."""
    revisit, url = page["refers_to"], page["url"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % page["size"]
    block = http if revisit is not None else http + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if revisit is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m.group()):02X}", url))
    if revisit is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{revisit}>"]
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    if member[-1]:  # only of 16 MB and more; an empty member follows, so that the last byte is 0 as in all others
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += packer.flush()
    return member


def write_warc(pages: DataFrame, path: str, least_revisit: int = 1000, date: str | None = None) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of ``least_revisit`` bytes or more, the one with the largest
    ``page_id`` is written as response and the others as revisits that refer
    to it; rows that repeat that id are responses too. Pages with a null id
    only serve as response for each other. An empty table writes an archive
    without records.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(whole_text(F.col("html")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha1(html).alias("digest"),
                        F.octet_length(html).alias("size"))
    first = (
        rows.where(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    )
    revisit = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    rows = with_facts(rows, stage(first, "warc"), "digest", "copies", pages.count()).withColumn("refers_to", revisit).drop("first_id", "copies")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                made = [_member(page, date)[:-1] for page in batch.slice(at, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    # A member ends with a zero byte, which the text writer adds as its line separator.
    rows.mapInArrow(members, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").text(path)


def _page_id(uri: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri)
    return int(found[1]) if found else None


def _record(data: bytes, payloads: bool) -> dict | None:
    """The fields of a decompressed record, or None if it is not one of a page."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    record_id = fields.get("warc-record-id", "")
    record = {"record_id": record_id.strip("<>") or None, "page_id": _page_id(record_id), "url": fields.get("warc-target-uri"), "record_type": kind,
              "refers_to": _page_id(fields.get("warc-refers-to", ""))}
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return record | {"payload_bytes": int(length[1]) if length else None,
                         "payload_digest": base64.b32decode(digest).hex()}
    return record | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                     "payload": payload if payloads else None}


class _Member:
    """A gzip member that is decompressed piece by piece."""

    def __init__(self):
        self.unpacker, self.data, self.pieces = zlib.decompressobj(31), b"", []

    def add(self, part: int, piece: bytes) -> bool:
        """Take the next piece; False if it cannot belong to a WARC record."""
        try:
            data = self.data + self.unpacker.decompress(piece)
        except zlib.error:
            return False
        if data[:5] != b"WARC/"[: len(data)]:
            return False
        self.data = data
        self.pieces.append((part, piece))
        return True


def _joined(pieces: Iterable[tuple[str, int, int, bytes]], payloads: bool, last: bool) -> Iterator[dict]:
    """Records from pieces in order, given as file, block, part and bytes.

    A piece runs from one magic number to the next. Those that may belong to a
    record which begins or ends in another block come back as they are, unless
    this is the ``last`` attempt, which sees the blocks of a file together.
    """
    block, member, owns = None, None, False

    def left_over(parts: list[tuple[int, bytes]]) -> Iterator[dict]:
        for part, piece in parts if not last else ():
            yield {"file": block[0], "block": block[1], "part": part, "piece": piece}

    for file, start, part, piece in pieces:
        if block != (file, start) and not last:
            yield from left_over(member.pieces if member else [])
            member, owns = None, False
        block = file, start
        if not (member and member.add(part, piece)):
            strays = member.pieces if member and len(member.data) < 5 else []
            member = _Member()
            if not member.add(part, piece):
                member, strays = None, [*strays, (part, piece)]
            if not owns:  # before its first own record, a block may hold the rest of the one before
                yield from left_over(strays)
        if member and member.unpacker.eof:
            if member.data:
                owns = True
                if record := _record(member.data, payloads):
                    yield record
            member = None
    yield from left_over(member.pieces if member else [])


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The page records of the archives in ``path``, in tasks that each read a byte range.

    Returns ``record_id, page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``: the size and the SHA-1 (hexadecimal) of the full
    payload, also for revisits, whose own ``payload`` is null. It is null for
    all when ``payloads`` is false. ``page_id`` and ``refers_to`` are null in
    archives that were not written by :func:`write_warc`. Damaged members and
    records of other types are skipped. File names may end in ``.warc.gz``;
    with any other ending in ``.gz``, Spark would unpack the file first, so
    such a name is an error.
    """
    files = spark.read.options(**_AS_THEY_ARE).option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    lines = (
        files.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"))
    )

    unpacked = [name for name in files.inputFiles() if name.endswith(".gz") and not name.endswith(".warc.gz")]
    if unpacked:
        raise ValueError(f"rename {unpacked[0]} to end in .warc.gz")

    def batched(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in records:
            rows.append(record)
            size += len(record.get("payload") or b"") + 100
            if size > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
        at, part = None, 0
        for batch in batches:
            for piece, file, block in zip(*(batch[c] for c in ("piece", "file", "block")), strict=True):
                file, block = file.as_py(), block.as_py()
                part = part + 1 if (file, block) == at else 0
                at = file, block
                if block or part:  # what stands before the first magic number of a file is no member
                    yield file, block, part, MAGIC + piece.as_py()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(_joined(numbered(batches), payloads, last=False))

    def mended(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("block", "ascending"), ("part", "ascending")]).select(["file", "block", "part", "piece"])
        rows = (tuple(row.values()) for row in pieces.to_pylist())
        return pa.Table.from_batches(batched(_joined(rows, payloads, last=True)), RECORD)

    found = stage(lines.mapInArrow(scanned, _RECORD_SQL), "warc")
    whole = found.where("piece is null")
    # Only records that a false magic number and the end of a block cut come here.
    mended_rows = found.where("piece is not null").groupBy("file").applyInArrow(mended, _RECORD_SQL)
    return whole.unionByName(mended_rows).drop("file", "block", "part", "piece")
