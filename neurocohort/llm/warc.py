"""Writing web pages to WARC archives, and reading such archives in parallel.

An archive is a chain of gzip members, one per record, so a record can be read
without what comes before it. The reader cuts every file into byte ranges. The
task of a range scans for the gzip magic number, accepts a place only if what
it decodes there starts with a WARC header, then reads record after record
until one starts beyond its range. So every record is read once, by the task in
whose range it starts, and the size of a file does not limit the parallelism.

Pages whose payload another page already has are stored as revisit records that
name the first one instead of repeating it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.session import materialize, new_run_folder

MAGIC = b"\x1f\x8b\x08"
PIECE = 1 << 20  # bytes read from a file at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, local or remote, and the path in it."""
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else f"/{path}")


def encode_record(record: dict) -> bytes:
    """One record as a gzip member.

    ``record`` has the keys of ``RECORD_SCHEMA``; its payload is the body of an
    HTTP response, and a revisit stores the response's header only.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    revisit = record["record_type"] == "revisit"
    block = http.encode() + (b"" if revisit else record["payload"])
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _one_line(record["target_uri"]),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _one_line(text: str | None) -> str | None:
    return None if text is None else text.replace("\r", "%0D").replace("\n", "%0A")


def decode_record(data: bytes) -> dict:
    """The record that one unpacked gzip member holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": int(lengths[0]) if revisit and lengths else len(payload),
        "payload": None if revisit else payload,
    }


class _Window:
    """Forward reading of a file from a given place, with the bytes read but not used yet."""

    def __init__(self, source: pa.NativeFile, at: int):
        source.seek(at)
        self.source, self.at, self.data = source, at, b""

    def more(self) -> bool:
        piece = self.source.read(PIECE)
        self.data += piece
        return bool(piece)

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]


def _starts_record(window: _Window) -> bool:
    """Whether a gzip member with a WARC header starts where the window stands."""
    while True:
        try:
            start = zlib.decompressobj(31).decompress(window.data, 16)
        except zlib.error:
            return False
        if len(start) >= 5 or not window.more():
            return start.startswith(b"WARC/")


def _read_member(window: _Window) -> bytes:
    unpacker, parts = zlib.decompressobj(31), []
    while True:
        parts.append(unpacker.decompress(window.data))
        if unpacker.eof:
            window.skip(len(window.data) - len(unpacker.unused_data))
            return b"".join(parts)
        window.skip(len(window.data))
        if not window.more():
            raise EOFError(f"the archive ends inside a record, at byte {window.at}")


def read_range(path: str, start: int, stop: int) -> Iterator[dict]:
    """The records of an archive that start at ``start`` or later, but before ``stop``."""
    system, name = _file_system(path)
    with system.open_input_file(name) as source:
        window = _Window(source, start)
        while window.at < stop:
            if len(window.data) < len(MAGIC) and not window.more():
                return
            found = window.data.find(MAGIC)
            if found:  # not here: go on to the next candidate, or keep what may be its first bytes
                window.skip(found if found > 0 else max(1, len(window.data) - len(MAGIC) + 1))
            elif _starts_record(window):
                yield decode_record(_read_member(window))
            else:
                window.skip(1)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (columns of ``RECORD_SCHEMA``), one archive per partition, and return (path, bytes) of each.

    A task that runs twice writes two files; only the one whose task finished
    is in the returned table, which is stored so that nothing is written again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = _file_system(folder)
        system.create_dir(name, recursive=True)
        file, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{name}/{file}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    size += out.write(encode_record({k: batch.column(k)[i].as_py() for k in batch.schema.names}))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{file}"], "bytes": [size]})

    return materialize(records.mapInArrow(run, "path string, bytes long"), "warc-files")


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records (``RECORD_SCHEMA``) of the archives in ``files`` (path, bytes), read in ranges of ``range_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held, size = [], 0
                for record in read_range(path, start, start + range_bytes):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > PIECE:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    arrow_types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, arrow_types[kind]) for name, kind in (x.split() for x in RECORD_SCHEMA.split(", "))])
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, RECORD_SCHEMA)


def page_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int = 100) -> DataFrame:
    """A record (``RECORD_SCHEMA``) for every page; the record id is ``urn:page:`` and the page's id.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it. A null html is an
    empty payload. Pages are expected to have different ids.
    """
    name = lambda x: F.concat(F.lit("urn:page:"), F.col(x).cast("string"))
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    digests = pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = digests.join(first.where("n > 1").withColumnRenamed("digest", "_digest"), F.col("digest") == F.col("_digest"))
    revisits = copies.where("id > first").select(F.col("id").alias("_id"), "first")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("body"))
    rows = rows.join(revisits, F.col("id") == F.col("_id"), "left")
    return rows.select(
        name("id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        name("first").alias("refers_to"),
        F.sha2("body", 256).alias("payload_digest"),
        F.octet_length("body").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("body")).alias("payload"),
    )


def archive_pages(
    spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write all pages to archives in a new folder beside the checkpoints; returns (path, bytes) of each file."""
    return write_archives(page_records(pages, id_col, url_col, html_col), new_run_folder(spark, "warc"))
