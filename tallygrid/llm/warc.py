"""Web pages as WARC archives: writing, normalising and reading them back.

Spark's text writer compresses a whole file as one gzip stream, so a reader that wants one
record has to inflate everything before it. ``normalise`` mends such archives. Each file is
inflated once, as a stream; every record is compressed again as a gzip member of its own, and
an index names each record's offset and length. Standard tools read the result like the file
it came from, and a reader with the index inflates only what it needs.

All files are written and read by Spark's own data sources, so archives may lie in any store
that Spark reaches. Its text writer puts a separator after each row. Here that is a zero byte,
and a gzip member ends in its size, whose last byte is zero up to 16 MB: members are handed to
the writer without that byte. A larger record is followed by an empty member, which readers skip.

Of records with equal payloads the one with the smallest id holds it; the others are revisits
that name it and hold none.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.llm.storage import stored
from tallygrid.operators.sizing import bounded_broadcast

# Payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0

# Normalised archives hold about this many compressed bytes, unless one record is larger.
ARCHIVE_BYTES = 16 << 20

# How hard members are compressed, from 1 to 9.
LEVEL = 6

# Records that tasks hand on at a time.
_BATCH_BYTES = 4 << 20

# Compressed bytes that are inflated at a time.
_CHUNK = 1 << 16

_VERSION, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_MEMBER = "source string, archive int, number long, member binary"
_MEMBERS = pa.schema([("source", pa.string()), ("archive", pa.int32()), ("number", pa.int64()), ("member", pa.binary())])
_PLACE = "archive string, number long, offset long, length long, record string"
_PLACES = pa.schema([("archive", pa.string()), ("number", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("record", pa.string())])
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _base32(digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal as 32 letters and digits of the base-32 alphabet."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files, each one gzip stream, below ``path``.

    A null html is an empty payload, and a null url is left out. Line breaks in a url are
    written as spaces. Rows without an id are records without one; they refer to others but
    are not referred to. Other columns are ignored.
    """
    body = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"], pages["html"], F.octet_length(body).cast("long").alias("size"), F.sha1(body).alias("digest"))
    equal = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Few payloads repeat in most crawls; then the pages themselves need not be shuffled.
    first = bounded_broadcast(stored(equal.where("n > 1").drop("n"), "equal_payloads"))
    rows = rows.join(first, ["digest", "size"], "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number, F.lit(">"))

    record = F.concat(
        F.lit(_VERSION.decode()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Target-URI", F.translate("url", "\r\n", "  ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("digest")))),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))),
    )
    rows.select(record.alias("value")).write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=schema)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class _Splitter:
    """Cuts a stream of bytes into records by the lengths that their heads name."""

    def __init__(self) -> None:
        self.rest = bytearray()

    def feed(self, data: bytes) -> Iterator[bytes]:
        self.rest += data
        at = 0
        while (head := self.rest.find(_END, at)) >= 0:
            size = int(_fields(bytes(self.rest[at:head]))["content-length"])
            stop = head + len(_END) + size + len(_END)
            if stop > len(self.rest):
                break
            yield bytes(self.rest[at:stop])
            at = stop
        del self.rest[:at]

    def close(self) -> None:
        if self.rest.strip():
            raise ValueError(f"an archive ends within a record of which {len(self.rest)} bytes are there")


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    if member[-1]:
        empty = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        member += empty.flush()
    return member


def _members(archive_bytes: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, splitter, rows, held = None, _Splitter(), [], 0
        archive = number = offset = 0
        for batch in batches:
            names = batch["source"].to_pylist()
            lines = batch["value"].cast(pa.binary()).to_pylist()
            first = 0
            while first < len(names):
                last = first + 1
                while last < len(names) and names[last] == names[first]:
                    last += 1
                if names[first] != source:
                    splitter.close()
                    source, splitter, archive, number, offset = names[first], _Splitter(), 0, 0, 0
                for record in splitter.feed(b"\n".join(lines[first:last]) + b"\n"):
                    member = _member(record)
                    if offset and offset + len(member) > archive_bytes:
                        archive, offset = archive + 1, 0
                    rows.append((source, archive, number, member[:-1]))
                    number, offset, held = number + 1, offset + len(member), held + len(member)
                    if held > _BATCH_BYTES:
                        yield _batch(rows, _MEMBERS)
                        rows, held = [], 0
                first = last
        splitter.close()
        if rows:
            yield _batch(rows, _MEMBERS)

    return split


def normalise(spark: SparkSession, source: str, target: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite the WARC files below ``source`` with one gzip member per record, and index them.

    ``target/records`` holds the archives and ``target/index`` one row per record: its id, the
    archive, and where in it the record's member begins and how long it is. A file that ends
    within a record fails the job. A file is inflated by one task, which also writes all of its
    archives, so records are neither shuffled nor stored in between. The index is taken from the
    archives as they were written.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select("value", F.col("_metadata.file_path").alias("source"))
    members = lines.mapInArrow(_members(archive_bytes), _MEMBER)
    archive = F.concat(F.md5(F.col("source").cast("binary")), F.lit("-"), F.col("archive"))
    (
        members.select(archive.alias("archive"), "number", F.col("member").cast("string").alias("value"))
        .sortWithinPartitions("archive", "number")
        .select("archive", "value")
        .write.option("lineSep", "\0")
        .partitionBy("archive")
        .text(f"{target}/records")
    )
    _archives(spark, target).mapInArrow(_index, _PLACE).write.parquet(f"{target}/index")


def _archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives at ``path`` as ``(archive, content)``; none if nothing was archived."""
    files = spark.read.format("binaryFile").load(f"{path}/records")
    if "archive" not in files.columns:
        return spark.createDataFrame([], "archive string, content binary")
    return files.select("archive", "content")


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn else None


def _all_members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Each member's start, end and inflated content, one after the other."""
    at = 0
    while at < len(data):
        start, member, parts = at, zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("an archive ends within a record")
            parts.append(member.decompress(data[at : at + _CHUNK]))
            at = min(at + _CHUNK, len(data)) - len(member.unused_data)
        yield start, at, b"".join(parts)


def _each_member(data: memoryview, places: list[dict] | None) -> Iterator[bytes]:
    """Inflate the members at ``places``, or all members."""
    if places is None:
        yield from (content for _, _, content in _all_members(data))
        return
    for place in places:
        yield zlib.decompressobj(31).decompress(data[place["offset"] : place["offset"] + place["length"]])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List where each record of an archive lies, with the empty member that may follow it."""
    for batch in batches:
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"], strict=True):
            rows = []
            for start, end, record in _all_members(memoryview(content.as_buffer())):
                if record:
                    rows.append((archive, len(rows), start, end - start, _fields(record[: record.find(_END)]).get("warc-record-id")))
                else:
                    rows[-1] = (*rows[-1][:3], end - rows[-1][2], rows[-1][4])
            if rows:
                yield _batch(rows, _PLACES)


def _record(member: bytes) -> tuple:
    head, _, rest = member.partition(_END)
    fields, payload = _fields(head), rest[: -len(_END)]
    kind, digest, size = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["x-payload-length"])
    if kind == "response" and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
    return _page(fields.get("warc-record-id")), fields.get("warc-target-uri"), size, digest, kind, _page(fields.get("warc-refers-to")), payload


def _inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, places in zip(batch["content"], batch["places"].to_pylist(), strict=True):
            rows, held = [], 0
            for member in filter(None, _each_member(memoryview(content.as_buffer()), places)):
                rows.append(_record(member))
                held += len(member)
                if held > _BATCH_BYTES:
                    yield _batch(rows, _RECORDS)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _RECORDS)


def read_archives(spark: SparkSession, path: str, page_ids: list[int] | None = None) -> DataFrame:
    """The records of normalised archives at ``path``: all of them, or those of a few pages.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.
    Size and digest are those of the full payload, which a revisit itself does not hold. A
    payload that does not match its digest fails the read. With ``page_ids`` the index tells which
    archives to open and which of their members to inflate.
    """
    index = spark.read.schema(_PLACE).parquet(f"{path}/index")
    files = _archives(spark, path)
    if page_ids is None:
        places = F.lit(None).cast("array<struct<offset: long, length: long>>")
        return files.select("content", places.alias("places")).mapInArrow(_inflate, _RECORD)
    wanted = index.where(F.col("record").isin([f"<urn:page:{i}>" for i in page_ids]))
    places = wanted.groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
    # One row per archive that holds one of the listed pages, so never more than these.
    return files.join(F.broadcast(places), "archive").select("content", "places").mapInArrow(_inflate, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, normalise the archives and list what they hold."""
    base = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{base}/written")
    normalise(spark, f"{base}/written", f"{base}/normalised")
    return read_archives(spark, f"{base}/normalised").drop("url", "payload")
