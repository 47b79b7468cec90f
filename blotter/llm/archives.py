"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record
headers; each record is one header line, whose last field declares the
record's length, and that many bytes. The converter writes a WARC record for
each, with an identifier, a timestamp, a type and a payload digest made from
what the ARC record holds. Of records with equal payloads one stays a response;
the others become revisits that refer to it and do without the payload.

Records stream through gzip members one at a time, so archives may be larger
than memory. Identifiers depend only on the records, so a repeated task writes
the same archive again.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import filesystem, staged

#: Fields after the URL in a record header, by the version that the file declares.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
#: Smaller payloads are stored again, since a reference to them saves nothing.
LEAST_SHARED_PAYLOAD = 100
#: Tasks that archives are dealt out to; with more archives, each task takes several in turn.
MOST_TASKS = 10_000
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    url: str
    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """The HTTP response's head, with the blank line that ends it, and its payload. Old servers end lines with a bare line feed."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        gap = _BLANK_LINE.search(self.block)
        end = gap.end() if gap else len(self.block)
        return self.block[:end], self.block[end:]

    def record_id(self) -> str:
        head, _ = self.http_parts()
        digest = sha256("\n".join((self.url, *self.fields.values())).encode() + head).digest()
        return f"urn:uuid:{uuid.UUID(bytes=digest[:16], version=4)}"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an uncompressed ARC stream, without the version block; a cut last record raises EOFError."""
    fields = ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        header = line.decode("utf-8", "replace").rstrip("\r\n")
        first = header.startswith("filedesc://")
        url, *values = header.rsplit(" ", len(ARC_FIELDS["1"] if first else fields))
        named = dict(zip(ARC_FIELDS["1"] if first else fields, values))
        block = stream.read(int(named["length"]))
        if len(block) < int(named["length"]):
            raise EOFError(f"record of {url} ends early")
        if first:
            fields = ARC_FIELDS[block.split(None, 1)[0].decode()]
        else:
            yield ArcRecord(url, named, block)


def _head_value(head: bytes, name: str) -> str | None:
    for line in head.decode("latin-1").split("\n"):
        key, colon, value = line.partition(":")
        if colon and key.strip().lower() == name.lower():
            return value.strip()
    return None


def warc_record(record: ArcRecord, refers_to: str | None) -> bytes:
    """One gzip member holding the WARC record, a revisit if ``refers_to`` names another."""
    head, payload = record.http_parts()
    date = record.fields["date"].ljust(14, "0")
    kind = "revisit" if refers_to else "response" if head else "resource"
    block = head if refers_to else record.block
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record.record_id()}>", "WARC-Target-URI": record.url,
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-IP-Address": record.fields["ip"], "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response" if head else record.fields["content_type"], "Content-Length": str(len(block))}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8").partition(":")
            fields[key] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def _rows(batches: Iterator[pa.RecordBatch], read, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What ``read`` yields for each archive of the ``path`` column, in small batches."""
    for batch in batches:
        for row in batch.to_pylist():
            system, path = filesystem(row["path"])
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                held = []
                for found in read(row, stream):
                    held.append(found)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)


def _dealt(archives: DataFrame, count: int) -> DataFrame:
    """One archive a task. Without a number, Spark would merge the tasks, as it sees paths and not what they name."""
    return archives.repartition(min(max(1, count), MOST_TASKS))


def _map_archives(archives: DataFrame, read, columns: dict[str, pa.DataType]) -> DataFrame:
    names = {pa.string(): "string", pa.int64(): "long"}
    schema = pa.schema(list(columns.items()))
    return _dealt(archives, archives.count()).mapInArrow(lambda batches: _rows(batches, read, schema), ", ".join(f"{k} {names[v]}" for k, v in columns.items()))


def arc_index(archives: DataFrame, key_header: str | None = None) -> DataFrame:
    """One row per ARC record: path, record_id, record_key, payload_digest and payload_bytes.

    ``archives`` has a column path of gzipped ARC files. record_key is the
    number that the HTTP header ``key_header`` gives, or null.
    """

    def read(row: dict, stream: BinaryIO) -> Iterator[dict]:
        for record in read_arc(stream):
            head, payload = record.http_parts()
            key = _head_value(head, key_header) if key_header else None
            yield {"path": row["path"], "record_id": record.record_id(), "record_key": int(key) if key else None, "payload_digest": sha256(payload).hexdigest(), "payload_bytes": len(payload)}

    return _map_archives(archives, read, {"path": pa.string(), "record_id": pa.string(), "record_key": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64()})


def convert_archives(archives: DataFrame, folder: str, key_header: str | None = None) -> DataFrame:
    """Write one gzipped WARC file for every ARC file; returns their paths in a column path.

    Of equal payloads of LEAST_SHARED_PAYLOAD bytes or more, the record with
    the smallest key (then identifier) is the response that the others revisit.
    """
    index = staged(arc_index(archives, key_header), "arc-index")
    large = index.where(F.col("payload_bytes") >= LEAST_SHARED_PAYLOAD)
    order = F.struct(F.col("record_key").isNull(), "record_key", "record_id")
    first = large.groupBy("payload_digest").agg(F.min(order)["record_id"].alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first.drop("n"), "payload_digest").where("record_id <> refers_to")
    by_file = revisits.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("record_id", "refers_to"))).alias("revisits"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                refers = dict(row["revisits"] or ())
                system, source = filesystem(row["path"])
                name = source.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc") + f"-{uuid.uuid4().hex[:8]}.warc.gz"
                target = f"{folder.rstrip('/')}/{name}"
                into, path = filesystem(target)
                into.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with system.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, into.open_output_stream(path, compression=None) as out:
                    for record in read_arc(stream):
                        out.write(warc_record(record, refers.get(record.record_id())))
                yield pa.record_batch({"path": [target]})

    files = archives.select("path").join(by_file, "path", "left")
    return staged(_dealt(files, archives.count()).mapInArrow(convert, "path string"), "warc-files")


def warc_records(archives: DataFrame, key_header: str | None = None) -> DataFrame:
    """One row per WARC record: record_id, record_key, record_type, payload_digest, payload_bytes, refers_to_id and url."""
    bare = lambda value: value.strip("<>") if value else None

    def read(row: dict, stream: BinaryIO) -> Iterator[dict]:
        for fields, block in read_warc(stream):
            key = _head_value(_BLANK_LINE.split(block, 1)[0], key_header) if key_header else None
            yield {"record_id": bare(fields["WARC-Record-ID"]), "record_key": int(key) if key else None, "record_type": fields["WARC-Type"],
                   "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2], "payload_bytes": int(fields["X-Payload-Length"]),
                   "refers_to_id": bare(fields.get("WARC-Refers-To")), "url": fields.get("WARC-Target-URI")}

    text = ("record_id", "record_type", "payload_digest", "refers_to_id", "url")
    return _map_archives(archives, read, {**dict.fromkeys(text, pa.string()), "record_key": pa.int64(), "payload_bytes": pa.int64()})
