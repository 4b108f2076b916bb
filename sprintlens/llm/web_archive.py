"""Web archives (WARC): written with one gzip member for each record, read by byte ranges.

Spark moves the bytes on both sides, so archives can lie in any store that it reaches. The writer hands
finished members to Spark's text writer; what that puts between two values is an empty gzip member.
The reader lets Spark cut the files into byte ranges at the first bytes of a gzip member. Each task
owns the members that begin in its ranges and accepts one only if it unpacks to the head of a WARC
record, as the same bytes also occur by chance inside a member. A member that such a chance cut at the
end of a range is put together afterwards.

Files named `.gz` are read by one task each, as Spark never cuts those.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.session import new_run_folder

# Payloads of so many bytes or more are stored once.
LEAST_BYTES = 0
# Text of the records that the reader hands on together.
BATCH_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BYTES = {"encoding": "ISO-8859-1"}
# Hands `.gz` files over as they are. Hadoop's shaded client, which Spark brings along, has its own name for the last setting.
_AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD_TYPES = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
_FIELDS = [x.split()[0] for x in RECORD_TYPES.split(", ")]


def mark_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """`records` (record_id, target_uri, payload) with `sha1` and `refers_to`.

    Of records with equal payloads of `least_bytes` or more, the one with the largest record_id holds
    the payload; the others refer to it. A null payload counts as empty. A record without an id
    refers to others, but none refers to it; rows that repeat the largest id all hold the payload.
    """
    payload = F.coalesce(records["payload"].cast("binary"), F.lit(b""))
    whole = records.select(records["record_id"].alias("record_id"), records["target_uri"].alias("target_uri"), payload.alias("payload"))
    whole = whole.withColumn("sha1", F.sha1("payload"))
    folder = new_run_folder(records.sparkSession, "repeated-payloads")
    repeated = whole.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("record_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that a small table is sent to the payloads and not the other way round.
    repeated.write.parquet(folder)
    known = records.sparkSession.read.parquet(folder)
    refers_to = F.when(~F.col("record_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return whole.join(known, "sha1", "left").select("record_id", "target_uri", "payload", "sha1", refers_to.alias("refers_to"))


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if uri is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda x: f"%{ord(x[0]):02X}", uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + _END + block + _END


def write_archives(marked: DataFrame, folder: str, date: str, id_prefix: str = "urn:page:") -> None:
    """Write what `mark_revisits` gives as archives in `folder`, one file for each partition.

    Record ids become URIs that begin with `id_prefix`; `date` (like 2025-11-03T00:00:00Z) is the
    date of all records.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for key, uri, payload, sha1, other in zip(*batch.columns):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                name = lambda x: id_prefix + ("" if x.as_py() is None else str(x.as_py()))
                record = record_bytes(name(key), uri.as_py(), payload.as_py(), digest, name(other) if other.is_valid else None, date)
                packed.append(gzip.compress(record, 6, mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    members = marked.select("record_id", "target_uri", "payload", "sha1", "refers_to").mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string")).write.options(lineSep=EMPTY_MEMBER.decode("latin-1"), **_BYTES).text(folder)


def read_record(record: bytes) -> tuple:
    """The columns of RECORD_TYPES of one record."""
    head, _, rest = record.partition(_END)
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[: int(fields.get("content-length", len(rest)))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            payload, size = None, int(stated[1]) if stated else None
    uri = lambda x: fields[x].strip("<>") if x in fields else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return fields.get("warc-type"), uri("warc-record-id"), uri("warc-target-uri"), uri("warc-refers-to"), digest, size, payload


class _Member:
    """A gzip member that is being put together."""

    def __init__(self):
        self.raw, self.text = [], []
        self._unpack = zlib.decompressobj(31)

    def add(self, piece: bytes) -> bool:
        """Take the next bytes; False if they can't belong to this member."""
        try:
            self.text.append(self._unpack.decompress(piece))
        except zlib.error:
            return False
        self.raw.append(piece)
        return True

    @property
    def ended(self) -> bool:
        return self._unpack.eof

    def is_record(self) -> bool:
        """Whether the text begins like a WARC record, as far as it is known."""
        start = b"".join(self.text[:2])[:5]
        return start == b"WARC/" if self.ended or len(start) == 5 else b"WARC/".startswith(start)


def _members(pieces: Iterable[bytes]) -> Iterator[tuple[str, bytes]]:
    """('record', text) of every whole record; ('cut', bytes) of what began or ends elsewhere."""
    member, found = None, False
    for piece in pieces:
        if member is None or not member.add(piece):
            if member is not None and not found:
                yield from (("cut", x) for x in member.raw)
            # What broke off is no record; these bytes may begin the next one.
            member = _Member()
            if not member.add(piece) or not member.is_record():
                if not found and not member.ended:
                    yield "cut", piece
                member = None
                continue
        if member.ended:
            if member.is_record():
                found = True
                yield "record", b"".join(member.text)
            member = None
    if member is not None:
        yield from (("cut", x) for x in member.raw)


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """File, start and pieces of every byte range; each piece begins like a gzip member."""
    rows = ((f.as_py(), s.as_py(), v.as_py()) for b in batches for f, s, v in zip(*b.columns))
    row = next(rows, None)

    def pieces(file: str, start: int) -> Iterator[bytes]:
        nonlocal row
        first = start == 0  # bytes before the first member of a file
        while row and row[:2] == (file, start):
            if not first:
                yield MAGIC + row[2]
            first, row = False, next(rows, None)

    while row:
        file, start, _ = row
        own = pieces(file, start)
        yield file, start, own
        for _ in own:
            pass


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All records in the archives at `paths`, with the columns of RECORD_TYPES.

    `payload` is null for revisits, and payload_bytes is then the size that the record states.
    Damaged members are left out; a folder without files gives no rows.
    """
    lines = spark.read.options(lineSep=MAGIC.decode("latin-1"), recursiveFileLookup="true", **_BYTES, **_AS_STORED).text(paths)
    raw = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for _, _, pieces in _ranges(batches):
            for kind, text in _members(pieces):
                if kind == "record":
                    records.append(read_record(text))
                    size += len(text)
                    if size >= BATCH_BYTES:
                        yield _batch(records)
                        records, size = [], 0
        if records:
            yield _batch(records)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, pieces in _ranges(batches):
            parts = [x for kind, x in _members(pieces) if kind == "cut"]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(parts)), pa.array([start] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                    ["file", "start", "place", "piece"])

    def mended(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = rows.sort_values(["start", "place"])["piece"]
        return pd.DataFrame([read_record(x) for kind, x in _members(pieces) if kind == "record"], columns=_FIELDS)

    found = raw.mapInArrow(whole, RECORD_TYPES)
    ends = raw.mapInArrow(cut, "file string, start long, place int, piece binary")
    return found.union(ends.groupBy("file").applyInPandas(mended, RECORD_TYPES))


def _batch(records: list[tuple]) -> pa.RecordBatch:
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*records), types)], _FIELDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all crawled pages, equal ones once, and list what the archives hold."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    folder = new_run_folder(spark, "web-archive")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    write_archives(mark_revisits(records), folder, f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    number = lambda uri: F.substring_index(uri, ":", -1).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
