"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` plans one partition per archive file and returns records of all
types; a filter on ``record_type`` chooses among them. Comparisons of the
record type, or of any header column, with constants are pushed down: the reader parses a
record's headers first and, unless the record passes and its payload is asked for, jumps
over the payload without decoding it. Each record is its own gzip member that names its
compressed length in an extra field, so the jump is a seek; archives by other writers, with
plain gzip members or none, are read through instead.

``df.write.format("warc")`` writes one file per task and then a list of the files of
finished tasks; readers follow the list, so what a lost or repeated task left is not read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from bazaar.llm.storage import table
from bazaar.session import ship_package, work_dir

SCHEMA = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
          "refers_to bigint, payload binary")
COLUMNS = ("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to")
FILE_LIST = "_archives"
ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 14


def payload_digest(payload: bytes) -> str:
    """Base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def base32_sha1(payload: Column) -> Column:
    """The same digest as a column: 40 bits at a time become eight digits of base 32."""
    sha1 = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record_bytes(page_id, url, record_type: str, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One record. Revisits carry the full payload's size and digest but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if record_type == "revisit":
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{ID}{refers_to}>"]
    block = http + payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 1) -> bytes:
    """A gzip member whose extra field SL holds the member's whole length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHQ", 12, b"SL", 8, size) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class Record:
    """One record at the current place of a file: headers first, the rest on request."""

    def __init__(self, file, start: int):
        self._file, self._start = file, start
        file.seek(start)
        head = file.read(CHUNK)
        self._packed = head[:2] == b"\x1f\x8b"
        self.member = 0
        if self._packed:
            if head[3] & 4 and head[12:14] == b"SL":
                self.member = struct.unpack_from("<Q", head, 16)[0]
            self._unpacker = zlib.decompressobj(31)
            self._data = self._unpacker.decompress(head)
        else:
            self._data = head
        split = self._until(b"\r\n\r\n", 0)
        self.headers = _fields(self._data[:split])
        self.body = split + 4
        self.length = int(self.headers.get("content-length", 0))

    def _more(self) -> bool:
        if self._packed and self._unpacker.eof:
            return False
        new = self._file.read(CHUNK * 16)
        self._data += self._unpacker.decompress(new) if self._packed else new
        return bool(new)

    def _until(self, mark: bytes, start: int) -> int:
        while (at := self._data.find(mark, start)) < 0:
            if not self._more():
                raise ValueError(f"the record at byte {self._start} ends inside its headers")
        return at

    def http(self) -> tuple[dict, int]:
        """Fields of the HTTP header block and where the payload begins."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.body
        end = self._until(b"\r\n\r\n", self.body)
        return _fields(self._data[self.body:end]), end + 4

    def payload(self) -> bytes:
        _, start = self.http()
        end = self.body + self.length
        while len(self._data) < end and self._more():
            pass
        return self._data[start:end]

    def end(self) -> int:
        """Where the next record begins."""
        if self.member:
            return self._start + self.member
        if not self._packed:
            return self._start + self.body + self.length + 4
        while not self._unpacker.eof and self._more():
            self._data = b""
        return self._file.tell() - len(self._unpacker.unused_data)


def _fields(block: bytes) -> dict:
    """Header fields by lower-case name."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _number(uri: str | None) -> int | None:
    found = re.search(r"(-?\d+)>?$", uri or "")
    return int(found[1]) if found else None


def header_row(record: Record) -> tuple:
    """The header columns of a record, in the order of COLUMNS."""
    h = record.headers
    http, start = record.http()
    digest = h.get("warc-payload-digest", "").partition(":")[2] or None
    size = int(http["content-length"]) if "content-length" in http else record.length - (start - record.body)
    url = h.get("warc-target-uri")
    if url is not None and "%" in url:
        url = re.sub(r"%(20|25|7F|[01][0-9A-F])", lambda m: chr(int(m[1], 16)), url)
    return _number(h.get("warc-record-id")), url, h.get("warc-type"), size, digest, _number(h.get("warc-refers-to"))


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self._path, self._payload, self._wanted = path, payload, []

    def pushFilters(self, filters: list) -> Iterator:
        """Take comparisons of header columns with constants; leave the rest to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in COLUMNS:
                self._wanted.append((COLUMNS.index(f.attribute[0]), f.value if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        from pyarrow import fs

        files, path = _filesystem(self._path)
        if files.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(path)]
        listed = files.get_file_info(f"{path}/{FILE_LIST}")
        if listed.type == fs.FileType.File:
            with files.open_input_stream(listed.path) as f:
                return [ArchiveFile(f"{path}/{name}") for name in f.read().decode().split()]
        found = files.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(x.path) for x in found if re.search(r"\.warc(\.gz)?$", x.path)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        files, _ = _filesystem(self._path)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [*COLUMNS, "payload"]
        with files.open_input_file(partition.path) as file:
            size, at, rows, held = file.size(), 0, [], 0
            while at < size:
                record = Record(file, at)
                row = header_row(record)
                if all(row[i] in values for i, values in self._wanted):
                    payload = record.payload() if self._payload and row[2] != "revisit" else None
                    rows.append((*row, payload))
                    held += len(payload or b"") + 200
                at = record.end()
                if held > 8 << 20 or at >= size and rows:
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, held = [], 0


class Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceWriter):
    """Writes rows with the columns of SCHEMA; payload is the full payload, or null for revisits."""

    def __init__(self, path: str, names: list[str]):
        self._path, self._names = path, names
        self._date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> Written:
        files, path = _filesystem(self._path)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at = [self._names.index(c) for c in (*COLUMNS, "payload")]
        file = None
        for row in iterator:
            file = file or files.open_output_stream(f"{path}/{name}", compression=None)
            page_id, url, kind, size, digest, refers_to, payload = (row[i] for i in at)
            file.write(gzip_member(record_bytes(page_id, url, kind, bytes(payload or b""), size, digest, refers_to,
                                                self._date)))
        if file is None:
            return Written(None)
        file.close()
        return Written(name)

    def commit(self, messages: list) -> None:
        files, path = _filesystem(self._path)
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{FILE_LIST}") as f:
            f.write("\n".join(m.name for m in messages if m and m.name).encode())


class WarcSource(DataSource):
    """Options: path (file or folder), payload (false: leave the payload column null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], schema.names)


def register(spark: SparkSession) -> None:
    """Make format "warc" known to a session and let Spark hand filters to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows for the writer from pages (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id is the response and the others revisit it; shorter payloads and pages without an
    id are always responses, and so is every row that repeats the response's id. A null
    html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = pages.select("page_id", base32_sha1(payload).alias("sum"), F.octet_length(payload).alias("size"))
    groups = (sums.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("sum")
              .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last"))
    # Only pages with a twin are listed, so that whole pages meet a short table.
    again = (sums.join(groups, "sum").where("page_id > refers_to")
             .select(F.col("page_id").alias("again"), F.col("sum").alias("again_sum"), "refers_to").distinct())
    same = (F.col("page_id") == F.col("again")) & (F.col("sum") == F.col("again_sum"))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("sum")).join(again, same, "left")
    revisit = F.col("refers_to").isNotNull()
    return rows.select("page_id", "url", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                       F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("sum").alias("payload_digest"),
                       "refers_to", F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write all pages as WARC files into a new folder."""
    register(pages.sparkSession)
    with_revisits(pages, least_bytes).write.format("warc").mode("append").option("path", path).save()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data folder and list the records from the archives' headers."""
    path = work_dir(spark, "warc")
    archive_pages(table(spark, data_dir, "pages"), path)
    return (spark.read.format("warc").option("path", path).option("payload", "false").load()
            .where(F.col("record_type").isin("response", "revisit"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
