"""Web archives as a Spark data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Each task writes one file of separately compressed records; a file counts only once
its job has committed, so reruns after a lost executor leave no half or double
records. On reading, each file is a partition. A record's headers are parsed first;
records that pushed-down filters exclude are skipped without inflating their
payload, by the compressed length in the header of their gzip member.
"""

from __future__ import annotations

import io
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
COMMITTED = "_committed"
MEMBER = struct.Struct("<4sIBBH2sHII")  # gzip header with one extra field: the member's lengths
BATCH_BYTES = 8 << 20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(headers: dict[str, str | None], length: int, payload: bytes | None) -> bytes:
    """One compressed record: its headers, the response headers and the payload, if it has its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    body = http + (payload or b"")
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in headers.items() if v is not None)
    head = f"WARC/1.1\r\n{lines}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    record = head + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    size = MEMBER.size + len(data) + 8
    known = size < 1 << 32 and len(record) < 1 << 32
    member = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size if known else 0, len(record) % (1 << 32))
    return member + data + struct.pack("<II", zlib.crc32(record), len(record) % (1 << 32))


class _Record:
    """A gzip member at the file's position: the headers at once, the rest when asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        first = file.read(MEMBER.size)
        self.size = MEMBER.unpack(first)[7] if len(first) == MEMBER.size and first[3] == 4 and first[12:14] == b"sl" else 0
        file.seek(self.start)
        self.inflate, self.text = zlib.decompressobj(31), b""
        while b"\r\n\r\n" not in self.text and self._more(4096):
            pass
        head, _, self.text = self.text.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        self.headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def _more(self, n: int) -> bool:
        data = b"" if self.inflate.eof else self.file.read(n)
        self.text += self.inflate.decompress(data)
        return bool(data)

    def skip(self) -> None:
        """Go to the next record."""
        if not self.size:
            while not self.inflate.eof and (data := self.file.read(1 << 16)):
                self.inflate.decompress(data)
        self.file.seek(self.start + self.size if self.size else self.file.tell() - len(self.inflate.unused_data))

    def body(self) -> bytes:
        """The record's block, after which the file stands at the next record."""
        parts = [self.text]
        while not self.inflate.eof and (data := self.file.read(1 << 16)):
            parts.append(self.inflate.decompress(data))
        self.file.seek(self.file.tell() - len(self.inflate.unused_data))
        return b"".join(parts)[: int(self.headers.get("content-length", 0))]


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.tests = path, with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality, membership and prefix tests on header columns."""
        for f in filters:
            path = getattr(f, "attribute", ())  # negations and the like have none
            column = path[0] if len(path) == 1 and path[0] in HEADERS else None
            if column and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                value = f.value if not isinstance(f, IsNotNull) else None
                self.tests.append((type(f).__name__, HEADERS[column].lower(), value))
            else:
                yield f

    def partitions(self) -> list[_File]:
        """One partition per committed file, or per .warc.gz file of a foreign folder."""
        store, root = _filesystem(self.path)
        manifests = [x.path for x in store.get_file_info(fs.FileSelector(root)) if x.base_name.startswith(COMMITTED)]
        if manifests:
            names = [n for m in sorted(manifests) for n in store.open_input_stream(m).read().decode().split()]
        else:
            names = sorted(x.base_name for x in store.get_file_info(fs.FileSelector(root)) if x.base_name.endswith(".warc.gz"))
        return [_File(posixpath.join(self.path, n)) for n in names]

    def _wanted(self, headers: dict[str, str]) -> bool:
        kinds = {
            "EqualTo": lambda x, v: x == v, "In": lambda x, v: x in v,
            "StringStartsWith": lambda x, v: x is not None and x.startswith(v), "IsNotNull": lambda x, v: x is not None,
        }
        return all(kinds[kind](headers.get(name), value) for kind, name, value in self.tests)

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        store, path = _filesystem(partition.path)
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), *[pa.binary()] * self.with_payload]
        names = [*HEADERS, "payload_length", *["payload"] * self.with_payload]
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        rows, held = [], 0
        with store.open_input_file(path) as raw:
            file, end = io.BufferedReader(raw, 1 << 18), raw.size()
            while file.tell() < end:
                record = _Record(file)
                if not self._wanted(record.headers):
                    record.skip()
                    continue
                own = record.headers.get("warc-type") != "revisit"
                block = record.body() if self.with_payload else record.text
                if not self.with_payload:
                    record.skip()
                if record.headers.get("content-type", "").lower().startswith("application/http"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = next((int(x[15:]) for x in http.decode("latin-1").lower().split("\r\n") if x.startswith("content-length:")), None)
                else:
                    payload, length = block, int(record.headers.get("content-length", 0))
                rows.append([*[record.headers.get(h.lower()) for h in HEADERS.values()], length, *[payload if own else None] * self.with_payload])
                held += len(block) + 500
                if held > BATCH_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
        if rows:
            yield batch(rows)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = _filesystem(self.path)
        store.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(posixpath.join(root, name), compression=None) as out:
            for batch in iterator:
                columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
                for row in range(batch.num_rows):
                    value = {n: c[row].as_py() for n, c in columns.items()}
                    out.write(record_bytes({h: value.get(c) for c, h in HEADERS.items()}, value["payload_length"], value.get("payload")))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        """Name the files that count; those of failed attempts are not among them."""
        store, root = _filesystem(self.path)
        store.create_dir(root)
        with store.open_output_stream(posixpath.join(root, f"{COMMITTED}-{uuid.uuid4().hex}")) as out:
            out.write("\n".join(m.name for m in messages if m).encode())


class WarcDataSource(DataSource):
    """Options: path, a folder; payload, "false" to leave payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA if self._payload() else SCHEMA.rpartition(",")[0]

    def _payload(self) -> bool:
        return str(self.options.get("payload", "true")).lower() != "false"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self._payload())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append and a new folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_shared: int = 100,
) -> None:
    """Write a record per page to archives in the folder `path`.

    Of pages with equal payloads of `least_shared` bytes or more, the one with the
    smallest id is a response with the payload; the others are revisits that refer
    to it. Null pages have an empty payload. Pages with a null id are responses.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    marked = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_length"), F.sha2(payload, 256).alias("digest"),
    )
    first = (
        marked.where(F.col("payload_length") >= least_shared).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    )
    again = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    marked.join(first, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name(F.col("id")).alias("record_id"), "target_uri",
        F.lit("1970-01-01T00:00:00Z").alias("date"), F.when(again, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length", F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)
