"""Legacy web archives (ARC) converted to WARC, and WARC archives read.

An ARC file starts with a version block that names the fields of its record
headers; each record's header ends with its length.  WARC adds identifiers,
ISO times, record types and digests.  A capture whose payload was seen before
becomes a revisit that refers to the first one.

Spark deals out archives, not records: a task streams one archive, so memory
holds one record at a time.  Folders may lie on any file system that both
Spark and pyarrow open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.rows import with_package
from starmart.sources.fs import FileSystem

#: Header fields of ARC records by version of the format.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Description of those fields in a version block.
ARC_HEADS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
ARCHIVE_BYTES = 32_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
COMPRESSION = 3


class ArcRecord(NamedTuple):
    number: int
    fields: dict[str, str]
    data: bytes


def open_uri(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark writes it."""
    scheme, colon, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if colon and not rest.startswith("/") else path)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an uncompressed ARC stream, after its version block."""
    names, number = None, 0
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        length = int(values[-1])
        data = stream.read(length)
        if len(data) != length:
            raise ValueError(f"record {number} declares {length} bytes and has {len(data)}")
        if names is None:
            version = data.split(b" ", 1)[0].decode()
            names = ARC_FIELDS.get(version)
            if not line.startswith(b"filedesc://") or names is None:
                raise ValueError(f"no ARC version block, or version {version!r} is unknown")
            continue
        if len(values) != len(names):
            raise ValueError(f"record {number} has {len(values)} header fields instead of {len(names)}")
        yield ArcRecord(number, dict(zip(names, values, strict=True)), data)
        number += 1


def split_http(data: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with its empty line, and the payload."""
    end = data.find(b"\r\n\r\n")
    return (data[: end + 4], data[end + 4 :]) if data.startswith(b"HTTP/") and end >= 0 else (b"", data)


def http_field(header: bytes, name: str) -> str | None:
    """A field of an HTTP or WARC header."""
    for line in header.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.decode("latin-1").lower() == name.lower():
            return value.decode("utf-8", "replace").strip()
    return None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(archive: str, record: ArcRecord) -> str:
    """The same identifier whenever the same archive is converted."""
    name = archive.rsplit("/", 1)[-1]
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{record.number} {record.fields['date']} {record.fields['url']}')}>"


def iso_time(date: str) -> str:
    """A WARC time from the 14 digits of an ARC date."""
    return datetime.strptime(date, "%Y%m%d%H%M%S").replace(tzinfo=UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def read_warc(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        length = int(http_field(head, "Content-Length") or 0)
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a WARC record is cut short")
        yield head, block


def _member(head: str, data: bytes) -> bytes:
    """One ARC record as a gzip member of its own."""
    return gzip.compress(f"{head} {len(data)}\n".encode() + data + b"\n", COMPRESSION, mtime=0)


class _ArcWriter:
    """Archives of bounded size in a folder, of one version after the other.

    They keep hidden names until their task has finished.
    """

    def __init__(self, folder: str, date: str):
        self._system, self._place = open_uri(folder)
        self._date, self._out, self._size, self._version = date, None, 0, "2"
        self.names: list[str] = []

    def _extra(self) -> str:
        return f" 200 - - {self._size} {self.names[-1]}" if self._version == "2" else ""

    def write(self, url: str, kind: str, data: bytes) -> None:
        if self._out is None or self._size >= ARCHIVE_BYTES:
            self.close()
            self._version, self._size = "1" if self._version == "2" else "2", 0
            self.names.append(f"{uuid.uuid4().hex}.arc.gz")
            self._out = self._system.open_output_stream(f"{self._place}/.{self.names[-1]}", compression=None)
            head = f"{self._version} 0 archive\n{ARC_HEADS[self._version]}\n\n".encode()
            self._out.write(_member(f"filedesc://{self.names[-1]} 0.0.0.0 {self._date} text/plain{self._extra()}", head))
        self._out.write(_member(f"{url} 0.0.0.0 {self._date} {kind}{self._extra()}", data))
        self._size += len(data)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


def _write_pages(folder: str, date: str, document_field: str):
    def work(batches):
        out = _ArcWriter(folder, date)
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, html = (batch.column(c)[i].as_py() for c in range(3))
                payload = (html or "").encode()
                header = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + (f"{document_field}: {page}\r\n" if page is not None else "")
                address = "%20".join((url or "about:blank").split()) or "about:blank"
                out.write(address, "text/html", f"{header}Content-Length: {len(payload)}\r\n\r\n".encode() + payload)
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array(out.names, pa.string())], names=["name"])

    return work


def _show(folder: str):
    """Gives the archives of finished tasks their final names."""

    def work(batches):
        system, place = open_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                if system.get_file_info(f"{place}/.{name}").type.name == "File":
                    system.move(f"{place}/.{name}", f"{place}/{name}")
            yield batch

    return work


def write_arc_archives(pages: DataFrame, folder: str, document_field: str, date: str) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as an ARC
    record in the new ``folder``.

    The page id goes to the HTTP field ``document_field``, and ``date`` (14
    digits) is that of every record.  Null html has an empty payload, a null
    url becomes ``about:blank`` and a null id leaves the field out.  Repeated
    rows are written each; a table without rows leaves an empty folder.
    """
    FileSystem(pages.sparkSession).mkdirs(folder)
    rows = with_package(pages.select("page_id", "url", "html"))
    written = rows.mapInArrow(_write_pages(folder, date, document_field), "name string").checkpoint()
    written.mapInArrow(_show(folder), "name string").write.format("noop").mode("overwrite").save()


def archive_paths(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """One row per archive in ``folder``; no content is read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", f"*{ending}").load(folder).select("path")


def _stream(path: str) -> BinaryIO:
    system, name = open_uri(path)
    return gzip.GzipFile(fileobj=system.open_input_stream(name, compression=None))


INDEX = "archive string, number long, id string, url string, date string, document string, payload_bytes long, payload_digest string"


def _index(document_field: str):
    def work(batches):
        names = [x.split()[0] for x in INDEX.split(", ")]
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = []
                for record in read_arc(_stream(archive)):
                    header, payload = split_http(record.data)
                    rows.append(
                        (archive, record.number, record_id(archive, record), record.fields["url"], record.fields["date"], http_field(header, document_field), len(payload), sha1_base32(payload))
                    )
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names).cast(_schema(INDEX))

    return work


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in text.split(", "))])


def _convert(target: str):
    def work(table: pa.Table) -> pa.Table:
        rows = {r["number"]: r for r in table.to_pylist()}
        archive = table.column("archive")[0].as_py()
        name = archive.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc") + ".warc.gz"
        system, place = open_uri(target)
        system.create_dir(place)
        temporary = f"{place}/.{name}.{uuid.uuid4().hex}"
        with system.open_output_stream(temporary, compression=None) as out:
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", "WARC-Date": iso_time(rows[0]["date"])}
            out.write(warc_record(info | {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.0\r\n"))
            for record in read_arc(_stream(archive)):
                row = rows[record.number]
                header, payload = split_http(record.data)
                revisit = row["first_id"] is not None
                fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row["id"], "WARC-Date": iso_time(row["date"]), "WARC-Target-URI": row["url"]}
                fields |= {"WARC-IP-Address": record.fields["ip"], "WARC-Payload-Digest": f"sha1:{row['payload_digest']}"}
                if revisit:
                    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": row["first_id"], "WARC-Refers-To-Date": iso_time(row["first_date"])}
                    fields["WARC-Refers-To-Target-URI"] = row["first_url"]
                block = header if revisit else header + payload
                fields |= {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Type": "application/http; msgtype=response" if header else record.fields["type"]}
                out.write(warc_record(fields, block))
        system.move(temporary, f"{place}/{name}")  # a repeated task writes the same bytes
        return pa.table({"archive": [name], "records": pa.array([len(rows)], pa.int64())})

    return work


def convert_archives(spark: SparkSession, source: str, target: str, document_field: str, least_bytes: int = 0) -> DataFrame:
    """Write a WARC archive in ``target`` for each ``*.arc.gz`` in ``source``.

    Of records with the same payload of ``least_bytes`` or more, the one with
    the smallest document number stays a response: the number that its server
    sent in the HTTP field ``document_field``.  Records without a number come
    last, then date, archive and position decide.  A payload may be empty and
    archives may repeat records.  Without archives ``target`` stays empty.  Returns ``archive`` and ``records`` written.
    """
    FileSystem(spark).mkdirs(target)
    archives = archive_paths(spark, source, ".arc.gz")
    index = with_package(archives).mapInArrow(_index(document_field), INDEX).checkpoint()
    number = F.expr("try_cast(document AS bigint)")
    order = F.struct(number.isNull(), number, "date", "archive", "number", "id", "url")
    long_enough = F.col("payload_bytes") >= least_bytes
    first = index.where(long_enough).groupBy("payload_digest", "payload_bytes").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = first.where("copies > 1").select("payload_digest", "payload_bytes", F.col("first.id").alias("first_id"), F.col("first.date").alias("first_date"), F.col("first.url").alias("first_url"))
    decided = index.join(first, ["payload_digest", "payload_bytes"], "left")
    other = F.col("first_id") != F.col("id")
    decided = decided.withColumns({c: F.when(other, F.col(c)) for c in ("first_id", "first_date", "first_url")})
    # The rows are few bytes, but each archive is work for a task of its own.
    decided = decided.repartition(max(1, archives.count()), "archive")
    return decided.groupBy("archive").applyInArrow(_convert(target), "archive string, records long")


RECORDS = "id string, type string, url string, document string, payload_bytes long, payload_digest string, refers_to_id string"


def _records(document_field: str):
    def work(batches):
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = []
                for head, block in read_warc(_stream(archive)):
                    kind = http_field(head, "WARC-Type")
                    if kind not in ("response", "revisit"):
                        continue
                    header, payload = split_http(block)
                    digest = (http_field(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    size = len(payload) if kind == "response" else int(http_field(header, "Content-Length") or 0)
                    if kind == "response" and sha1_base32(payload) != digest:
                        raise ValueError(f"a payload in {archive} does not have its digest")
                    rows.append((http_field(head, "WARC-Record-ID"), kind, http_field(head, "WARC-Target-URI"), http_field(header, document_field), size, digest, http_field(head, "WARC-Refers-To")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names).cast(_schema(RECORDS))

    return work


def read_archives(spark: SparkSession, folder: str, document_field: str) -> DataFrame:
    """One row per response and revisit of the ``*.warc.gz`` in ``folder``.

    Length and digest are those of the full payload, also for revisits, and
    ``refers_to`` is the document number of the response that one repeats.
    An empty folder has no rows.
    """
    records = with_package(archive_paths(spark, folder, ".warc.gz")).mapInArrow(_records(document_field), RECORDS).checkpoint()
    named = records.where("type = 'response'").select(F.col("id").alias("refers_to_id"), F.col("document").alias("refers_to"))
    referred = records.where("type = 'revisit'").join(named, "refers_to_id", "left")
    plain = records.where("type = 'response'").withColumn("refers_to", F.lit(None).cast("string"))
    return plain.unionByName(referred).drop("refers_to_id")
