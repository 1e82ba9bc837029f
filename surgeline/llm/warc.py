"""WARC archives of web pages: one gzip member for each record, written and read in parallel.

Writing. Equal payloads are stored once, as the *response* with the smallest page id; the others
are *revisit* records that refer to it. Spark's text writer puts the members behind each other,
so archives can lie on any file system that Spark writes to.

Reading. Files are split by bytes. A task scans its range for the gzip magic and owns the
members that start inside, also where their end lies in the next range. Each candidate is
decoded: it is a record if it starts with a WARC header. A magic that turns up by chance inside
a member continues that member; if a range starts or ends amid such a member, its parts are put
together afterwards.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What each record starts with once it is unpacked.
VERSION = b"WARC/1."
RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own. Headers that are None are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _row(member: bytes) -> bytes:
    # the writer puts a zero byte behind each row; a member under 16 MB ends in one, behind
    # others it is padding that readers pass over
    return member[:-1] if member[-1] == 0 else member


def _records(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
        yield pa.RecordBatch.from_arrays([pa.array([_row(_record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))])], ["member"])
        for batch in batches:
            members = []
            for page in batch.to_pylist():
                payload = page["payload"]
                digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                revisit = page["refers_to"] is not None
                headers = {
                    "WARC-Record-ID": _record_id(page["page_id"], digest),
                    "WARC-Date": date,
                    "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Profile": SAME_PAYLOAD if revisit else None,
                    "WARC-Refers-To": _record_id(page["refers_to"], digest) if revisit else None,
                    "Content-Type": "application/http;msgtype=response",
                    "X-Page-Id": page["page_id"],
                    "X-Refers-To-Page-Id": page["refers_to"],
                    "X-Payload-Length": len(payload),
                }
                members.append(_row(_record("revisit" if revisit else "response", headers, HTTP_HEAD + (b"" if revisit else payload))))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    return run


def write_warc(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC archives into the new folder ``path``.

    The payload is the html in UTF-8; null html is an empty payload. Payloads of
    ``least_revisit_bytes`` or more are stored once. A page without an id is a response, unless
    a page with an id has its payload; repeated rows of the smallest id are all responses.
    Characters that can't stand in a URI are percent-encoded; a null url has no header.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = pages.where(F.length("payload") >= least_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = pages.join(firsts.where("n > 1"), "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))
    members = rows.mapInArrow(_records(date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name. Values may be empty, have any white space around them, or go on in an indented line."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(record: bytes) -> dict[str, object]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    number = lambda name: int(fields[name]) if re.fullmatch(r"-?\d+", fields.get(name, "")) else None
    kind, size = fields.get("warc-type", ""), number("content-length")
    block = block if size is None else block[:size]
    payload = None
    if kind == "response" and block.startswith(b"HTTP/"):
        payload = block.partition(b"\r\n\r\n")[2]
    elif kind in ("response", "resource", "conversion"):
        payload = block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if payload is not None:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "page_id": number("x-page-id"), "url": fields.get("warc-target-uri", "").strip("<>") or None, "record_type": kind,
        "refers_to": number("x-refers-to-page-id"), "payload_digest": digest or None,
        "payload_bytes": number("x-payload-length") if payload is None else len(payload), "payload": payload,
    }


class _Members:
    """Puts the parts between gzip magics together to members, in file order."""

    def __init__(self) -> None:
        self.held = b""
        self.unpack = None
        self.text = b""

    def add(self, part: bytes) -> tuple[bytes | None, bytes | None]:
        """``(record, stray)``: a record that ``part`` completes, or ``part`` itself if no member here holds it."""
        data = MAGIC + part
        if self.unpack is None:
            self.unpack, self.held, self.text = zlib.decompressobj(31), b"", b""
        try:
            text = self.text + self.unpack.decompress(data)
        except zlib.error:
            text = b""
        if not text.startswith(b"WARC/"[: max(len(text), 1)]):
            self.unpack = None
            return None, data
        self.held, self.text = self.held + data, text
        if not self.unpack.eof:
            return None, None
        self.unpack = None
        return text, None


def _scan(loose: bool):
    """Records of the ranges, or with ``loose`` the parts of members that two ranges share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members, count = None, _Members(), 0
        left: list[dict[str, object]] = []

        def close() -> None:
            if at and members.unpack is not None:
                left.append({"file": at[0], "start": at[1], "number": count, "part": members.held})

        for batch in batches:
            records = []
            for part, *here in zip(*(batch.column(c).to_pylist() for c in ("part", "file", "start"))):
                if here != at:
                    close()
                    at, members, count = here, _Members(), 0
                    if here[1] == 0:
                        continue  # what stands before the first magic of a file
                count += 1
                record, stray = members.add(part)
                if record is not None:
                    records.append(record)
                if stray is not None:
                    left.append({"file": at[0], "start": at[1], "number": count, "part": stray})
            if not loose and records:
                yield pa.RecordBatch.from_pylist([_parse(r) for r in records], _schema())
        close()
        if loose and left:
            yield pa.RecordBatch.from_pylist(left)

    return run


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in RECORD_FIELDS.split(", "))])


def _rejoin(parts: pd.DataFrame) -> pd.DataFrame:
    members, found = _Members(), []
    for part in parts.sort_values(["start", "number"])["part"]:
        for piece in part.split(MAGIC)[1:]:
            record, _ = members.add(piece)
            if record is not None:
                found.append(_parse(record))
    return pd.DataFrame(found, columns=[f.split()[0] for f in RECORD_FIELDS.split(", ")])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of unpacked archives, given as the parts between versions. A version inside a record goes on with it."""
    file, record = None, b""
    for batch in batches:
        records = []
        for part, here in zip(batch.column("part").to_pylist(), batch.column("file").to_pylist()):
            if here != file:
                file, record = here, b""
                continue  # what stands before the first version of a file
            record += VERSION + part
            head, end, block = record.partition(b"\r\n\r\n")
            if end and len(block) >= int(_fields(head).get("content-length") or 0):
                records.append(_parse(record))
                record = b""
        if records:
            yield pa.RecordBatch.from_pylist(records, _schema())


def _parts(spark: SparkSession, path: str, names: str, separator: bytes) -> DataFrame:
    """The bytes between separators in files whose names match the glob ``names``."""
    options = {"lineSep": separator.decode("latin-1"), "encoding": "ISO-8859-1", "pathGlobFilter": names}
    return spark.read.options(**options).text(path).select(
        F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: page id, url, type, what a revisit refers to, digest, size and payload.

    Archives must have a gzip member for each record, as the format asks for. Spark unpacks files
    whose names end in ``.gz`` itself, so one task reads through such an archive; others are split. Records of
    other crawlers have no page id. A revisit has the digest of the full payload, its size if
    the record tells, and a null payload.
    """
    parts = _parts(spark, path, "{*[!z],*[!g]z}", MAGIC)
    whole = parts.mapInArrow(_scan(loose=False), RECORD_FIELDS)
    shared = parts.mapInArrow(_scan(loose=True), "file string, start long, number long, part binary")
    unpacked = _parts(spark, path, "*.gz", VERSION).mapInArrow(_unpacked, RECORD_FIELDS)
    records = whole.unionByName(shared.groupBy("file").applyInPandas(_rejoin, RECORD_FIELDS)).unionByName(unpacked)
    return records.where("record_type != 'warcinfo'")
