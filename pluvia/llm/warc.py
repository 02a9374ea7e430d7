"""WARC archives written and read as tables of payload chunks.

A payload never has to fit a single buffer of the archive code: it travels as
rows of (record, chunk number), each with the digest and length up to its end.
Files go to a folder that all executors share, through the file systems that
pyarrow can open (local or mounted paths, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.tables import read_table, run_folder, written
from pluvia.operators.joins import left_join_nonnull

CHUNK_CHARS = 1 << 18
CHUNK_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
CHUNKS = (
    "record string, page_id long, record_type string, refers_to string, chunk long, "
    "end_bytes long, digest string, last boolean, payload binary"
)


def payload_chunks(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One row per chunk of each page's html, in order within a page, with its record's header values.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id is the response and the others are revisits, which carry no payload.
    Null html is empty.  Rows that repeat the largest page_id are all responses.
    """
    body = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    copies = (
        body.where(F.octet_length("html") >= min_bytes).groupBy(F.col("sha1").alias("same"))
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def record(page_id):
        h = F.md5(F.concat_ws(":", page_id.cast("string"), "sha1"))
        return F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))

    marked = body.join(copies, F.col("sha1") == F.col("same"), "left").withColumn(
        "revisit", F.col("same").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    )
    parts = F.when(F.col("revisit") | (F.col("html") == ""), F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("html", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    )
    return marked.select(
        record(F.col("page_id")).alias("record"), "page_id", "url", "sha1",
        F.when(F.col("revisit"), record(F.col("first"))).alias("refers_to"),
        F.when(F.col("revisit"), 0).otherwise(F.octet_length("html")).cast("long").alias("size"),
        F.size(parts).alias("n_chunks"), F.posexplode(parts).alias("chunk", "text"),
    )


def _header(row: dict) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    url = "".join((row["url"] or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row['refers_to'] else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{row['record']}>",
        f"WARC-Date: {DATE}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        *([f"WARC-Refers-To: <urn:uuid:{row['refers_to']}>",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if row["refers_to"] else []),
        *([f"X-Page-ID: {row['page_id']}"] if row["page_id"] is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + row['size']}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write ``chunks`` as gzip WARC files into ``folder``; returns the table of (path, records).

    Every attempt of a task has a file of its own, and only files of attempts that
    finished are listed, so a lost executor leaves no half file in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        name, records, sink = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                sink = sink or store.open_output_stream(f"{root}/{name}", compression=None)
                if row["chunk"] == 0:  # each record is a gzip member of its own
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    sink.write(member.compress(_header(row)))
                    records += 1
                sink.write(member.compress(row["text"].encode()))
                if row["chunk"] == row["n_chunks"] - 1:
                    sink.write(member.compress(b"\r\n\r\n") + member.flush())
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return written(chunks.mapInArrow(write, "path string, records long"), "warc-files")


class _Inflated:
    """Bytes of a file of gzip members, or of a plain file, read piece by piece."""

    def __init__(self, source):
        self.source, self.member, self.held, self.plain = source, None, bytearray(), None

    def _more(self) -> bool:
        raw = self.member.unused_data if self.member and self.member.eof else b""
        raw = raw or self.source.read(CHUNK_BYTES)
        if not raw:
            return False
        if self.plain is None:
            self.plain = raw[:2] != b"\x1f\x8b"
        if self.plain:
            self.held += raw
            return True
        if self.member is None or self.member.eof:
            self.member = zlib.decompressobj(31)
        self.held += self.member.decompress(raw)
        return True

    def head(self) -> bytes:
        """Up to and without the next empty line; empty at the end of the file."""
        while (at := self.held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return b""
        out = bytes(self.held[:at])
        del self.held[: at + 4]
        return out

    def next_record(self) -> bytes:
        """The header of the next record, past the line ends between records; empty at the end of the file."""
        while not self.held.lstrip(b"\r\n"):
            if not self._more():
                return b""
        self.held = self.held.lstrip(b"\r\n")
        return self.head()

    def take(self, most: int) -> bytes:
        """At least one and at most ``most`` bytes."""
        while not self.held:
            if not self._more():
                raise EOFError("the archive ends inside a record")
        out = bytes(self.held[:most])
        del self.held[:most]
        return out


def _fields(head: bytes) -> dict[str, str]:
    """Header values by lower-case name."""
    parts = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in parts if colon}


def _record_id(value: str) -> str | None:
    return value.strip("<>").removeprefix("urn:uuid:") or None


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The chunk table of WARC files listed in ``files`` (path); the last chunk of a record has its full digest.

    ``end_bytes`` and ``digest`` (SHA-1, base32) cover the payload from its start to the end of the chunk.
    Only responses and revisits are read, from archives of any origin; the payload is what
    follows the HTTP header, as stored.  ``page_id`` is null where the archive names none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                data, rows, held = _Inflated(source), [], 0
                while head := data.next_record():
                    f = _fields(head)
                    left = int(f["content-length"])
                    if f["warc-type"] not in ("response", "revisit"):
                        while left:
                            left -= len(data.take(min(left, CHUNK_BYTES)))
                        continue
                    if left and f.get("content-type", "").startswith("application/http"):
                        left = max(left - len(data.head()) - 4, 0)
                    digest, chunk, end = hashlib.sha1(), 0, 0
                    page = int(f["x-page-id"]) if "x-page-id" in f else None
                    record, refers = _record_id(f["warc-record-id"]), _record_id(f.get("warc-refers-to", ""))
                    while left or not chunk:
                        part = data.take(min(left, CHUNK_BYTES)) if left else b""
                        digest.update(part)
                        left, end, held = left - len(part), end + len(part), held + len(part)
                        rows.append((record, page, f["warc-type"], refers, chunk, end,
                                     base64.b32encode(digest.digest()).decode(), not left, part if with_payload else None))
                        chunk += 1
                        if len(rows) >= 5000 or held >= 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    # a stated number keeps adaptive execution from merging the short list of paths into one task
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(parts, "path").mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list the records with their full payload's size and digest."""
    files = write_archives(payload_chunks(read_table(spark, folder, "pages")), run_folder(spark, "warc"))
    records = written(read_archives(files, with_payload=False).where("last").drop("payload", "last", "chunk"), "warc-records")
    payloads = records.where("refers_to IS NULL").dropDuplicates(["record"]).select(
        F.col("record").alias("refers_to"), F.col("page_id").alias("origin"),
        F.col("end_bytes").alias("origin_bytes"), F.col("digest").alias("origin_digest"),
    )
    return left_join_nonnull(records, payloads, ["refers_to"]).select(
        "page_id",
        F.coalesce("origin_bytes", "end_bytes").alias("payload_bytes"),
        F.coalesce("origin_digest", "digest").alias("payload_digest"),
        "record_type", F.col("origin").alias("refers_to"),
    )
