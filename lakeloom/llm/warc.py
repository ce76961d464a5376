"""Web archives: writing pages as WARC records and reading damaged archives.

Archives hold one gzip member per record, so a reader can start at any of them.
A page whose payload another page has already is written as a short revisit
record. The reader checks every member's checksum, every record's length and
digest. Where a check fails it looks for the next member or version line is valid again, goes on there, and logs the bytes in between as a gap. What a
damaged member yields before the damage is kept where the record's own digest
vouches for it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed, fresh_dir
from lakeloom.sources.tables import read_table

GZIP_START = b"\x1f\x8b\x08"
VERSION = re.compile(rb"(?:^|(?<=\n))WARC/[01]\.\d+\r\n")
RECORD = re.compile(rb"WARC/[01]\.\d+\r\n((?:[^\r\n]+\r\n)*)\r\n")
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
READ_SCHEMA = """archive string, byte_start bigint, byte_end bigint, gap string, record_id string, record_type string,
                 target_uri string, refers_to string, payload_digest string, payload binary"""


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary or string column, as archives state it."""
    hexed = F.sha1(data)
    fifths = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*fifths), *BASE32)


def plan_records(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Decide per page whether it is stored in full.

    Takes ``page_id``, ``url``, ``payload`` (binary, null: empty). Of equal
    payloads of at least ``revisit_bytes``, the page with the smallest id is a
    ``response`` and the others are ``revisit`` records that refer to it; rows
    repeating that id are responses too, as are rows whose group has no id.
    """
    body = F.coalesce("payload", F.lit(b""))
    rows = pages.select("page_id", "url", body.alias("payload"), sha1_base32(body).alias("payload_digest"))
    # One small row per payload; a payload that very many pages share is grouped before the shuffle.
    firsts = rows.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where(
        "n > 1").drop("n")
    again = (F.octet_length("payload") >= revisit_bytes) & ~F.col("first").eqNullSafe(F.col("page_id"))
    again = F.coalesce(again & F.col("first").isNotNull(), F.lit(False))
    return rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload_digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))


def record_bytes(page_id, url, digest, record_type, refers_to, payload) -> bytes:
    """One WARC 1.1 record."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload or b'')}"]
    if uri:
        head.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines = "\r\n".join(["WARC/1.1", *head, "", ""])
    return lines.encode("utf-8", "surrogatepass") + (payload or b"") + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, records_per_file: int = 20_000, level: int = 4) -> None:
    """Write planned records as archives of at most ``records_per_file`` records into the new folder ``path``.

    Spark's text writer puts the bytes down, so any store that Spark writes to
    will do and failed tasks leave nothing behind. It ends every row with a
    separator, which here is the zero byte that ends a gzip member anyway (the
    top byte of the length); records of 16 MB and more get an empty member
    after them, which ends in zero as well.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                member = gzip.compress(record_bytes(*row), level, mtime=0)
                out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    columns = ["page_id", "url", "payload_digest", "record_type", "refers_to", "payload"]
    (records.select(*columns).mapInArrow(members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, or None if it is damaged."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(data[at:at + (1 << 16)]))
            at += 1 << 16
    except zlib.error:
        return None
    return (b"".join(parts), min(at, len(data)) - len(unpack.unused_data)) if unpack.eof else None


def _readable_part(data: memoryview, start: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What a damaged gzip member at ``start`` yields up to the damage.

    Also returns steps ``(content length, place)``: so much content came from the bytes before the place.
    """
    unpack, parts, size, steps = zlib.decompressobj(31), [], 0, []
    step, at = 1 << 16, start
    while at < len(data):
        before = unpack.copy() if step > 1 else None
        try:
            part = unpack.decompress(data[at:at + step])
        except zlib.error:
            part = None
        if before and (part is None or at + step >= len(data)):
            unpack, step = before, 1  # the damage lies in this piece: go on byte by byte
            continue
        if part is None:
            break
        at += step
        if part:
            parts.append(part)
            size += len(part)
            steps.append((size, at))
    return b"".join(parts), steps


def _own_digest(fields: dict[str, str]) -> str:
    """The digest that a record states of the bytes it holds, or an empty string."""
    digest = fields.get("warc-block-digest", "")
    if fields.get("warc-type") != "revisit" and fields.get("content-type", "").startswith("text/html"):
        digest = digest or fields.get("warc-payload-digest", "")
    return digest if digest.startswith("sha1:") else ""


def _rescued(data: memoryview, start: int) -> tuple[list[tuple], int]:
    """Records of a damaged member that their digests vouch for, gaps between them, and where the last one ends."""
    content, steps = _readable_part(data, start)
    if content.startswith(GZIP_START):
        return [], start
    inner = [x if x[2] is not None or _own_digest(x[3]) else (*x[:2], "record without a digest", {}, None)
             for x in salvage(content)]
    while inner and inner[-1][2] is not None:
        inner.pop()
    return inner, next(place for size, place in steps if size >= inner[-1][1]) if inner else start


def _record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the record at ``start``, or None if a check fails."""
    head = RECORD.match(data, start)
    if not head:
        return None
    fields = {}
    for line in head[1].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    end = head.end() + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    body, digest = data[head.end():end], _own_digest(fields)
    if digest and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest[5:]:
        return None
    return fields, body, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes | None]]:
    """Records and gaps of one archive as ``(start, end, gap reason, headers, payload)``.

    Works on archives of gzip members, on plain ones, and on mixtures. The
    ranges follow each other and cover all bytes; a range of a record is that
    of its member, with places inside a member that holds several counted once.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    member_at = version_at = 0  # next candidates after a gap's start, searched again only once passed
    while at < len(data):
        found, end, problem = [], at, "no record starts here"
        if data[at:at + 3] == GZIP_START:
            problem = "damaged gzip member"
            if member := _member(view, at):
                problem, (content, end) = "member without records", member
                inner = [*salvage(content)] if not content.startswith(GZIP_START) else []
                found = [x for x in inner if x[2] is None]
                lost = [x for x in inner if x[2] is not None]
                found += [(0, 0, f"inside member: {x[2]}", {}, None) for x in lost]
                if not content:
                    found = [(0, 0, "", {}, None)]
            else:
                inner, end = _rescued(view, at)
                found = [(*x[:2], x[2] and f"inside member: {x[2]}", *x[3:]) for x in inner]
        elif record := _record(data, at):
            fields, body, end = record
            found = [(at, end, None, fields, body)]
        elif data.startswith(b"WARC/", at):
            problem = "record fails its checks"
        if found:
            if gap is not None:
                yield gap, at, reason, {}, None
                gap = None
            yield from ((at, end, x[2], x[3], x[4]) for x in found if x[2] != "")
            at = end
            if problem == "damaged gzip member" and at < len(data):
                gap, reason = at, problem  # what follows the last good record of the member
            continue
        if gap is None:
            gap, reason = at, problem
        if member_at <= at:
            member_at = data.find(GZIP_START, at + 1)
            member_at = len(data) if member_at < 0 else member_at
        if version_at <= at:
            version = VERSION.search(data, at + 1)
            version_at = version.start() if version else len(data)
        at = min(member_at, version_at)
    if gap is not None:
        yield gap, len(data), reason, {}, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; rows with ``gap`` set are quarantined byte ranges.

    One task reads an archive as a whole, so archives should stay at or below
    the customary gigabyte. Empty archives give no rows.
    """
    def plain(urn: str | None) -> str | None:
        return urn.removeprefix("<urn:page:").removesuffix(">") or None if urn else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for start, end, gap, fields, body in salvage(content.as_py() or b""):
                    rows.append({
                        "archive": name.as_py(), "byte_start": start, "byte_end": end, "gap": gap,
                        "record_id": plain(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
                        "target_uri": fields.get("warc-target-uri"), "refers_to": plain(fields.get("warc-refers-to")),
                        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "payload": body})
                    size += len(body or b"")
                    if size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_READ)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_READ)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, READ_SCHEMA)


ARROW_READ = pa.schema([
    (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
    for name, kind in (column.split() for column in READ_SCHEMA.split(","))])


def page_archive_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    path = fresh_dir(spark, "archives")
    write_archives(plan_records(pages), path)
    records = checkpointed(read_archives(spark, path).where("gap IS NULL").select(
        F.col("record_id").cast("bigint").alias("page_id"), F.octet_length("payload").cast("bigint").alias("bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")))
    full = records.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.first("bytes").alias("payload_bytes"))
    return records.join(full, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
