"""Web archive files (WARC 1.1) written and read as tables of chunks.

An oversized payload becomes several records, a first one and continuations, so
that neither side ever holds a whole payload of an archive: the reader returns a
row per record and chunk number, with the digest of the payload so far."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.common import settle
from limnoframe.session import new_work_dir, read_table, ship_package

CHUNK_BYTES = 1 << 16
#: Equal payloads are stored once from this size on.
LEAST_SHARED = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_ROWS, _BATCH_BYTES = 5000, 1 << 23


def _name(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields that are null are left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields))


def write_archive(pages: DataFrame, path: str, key: str, url: str, payload: str,
                  chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record per row of ``pages`` to gzip files in the folder ``path``.

    Of equal payloads of at least :data:`LEAST_SHARED` bytes, the one with the
    largest ``key`` is stored as a response and the others refer to it. A null
    payload is empty; a null address becomes the record's own name. Repeated rows
    are written each.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    # Stored first: Spark can then split the partition of a payload that a large
    # part of the rows share.
    keepers = settle(rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
                     .agg(F.max("key").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("digest", "keeper"), "payloads")
    revisit = F.col("keeper").isNotNull() & ~F.col("key").eqNullSafe(F.col("keeper"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _lines(("Content-Length", F.col("size"))), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload"))).cast("binary")
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.octet_length("block") - 1) / chunk_bytes).cast("int")),
        lambda i: F.substr(F.col("block"), i * chunk_bytes + 1, F.lit(chunk_bytes)))
    parts = (rows.join(keepers, "digest", "left")
             .select("key", "url", "digest", revisit.alias("revisit"), "keeper", block.alias("block"))
             .select("key", "url", "digest", "revisit", "keeper", F.octet_length("block").alias("total"),
                     F.posexplode(cut).alias("i", "part")))
    first, several = F.col("i") == 0, F.col("total") > chunk_bytes
    last = (F.col("i") + 1) * chunk_bytes >= F.col("total")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, _name(F.col("key"))).otherwise(
            F.concat(F.lit("<urn:segment:"), F.col("i").cast("string"), F.lit(":"),
                     F.substr(_name(F.col("key")), F.lit(2))))),
        ("WARC-Date", F.lit(now)),
        ("WARC-Target-URI", F.when(address != "", address).otherwise(F.regexp_replace(_name(F.col("key")), "[<>]", ""))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(first & F.col("revisit"), _REVISIT)),
        ("WARC-Refers-To", F.when(first & F.col("revisit"), _name(F.col("keeper")))),
        ("WARC-Segment-Origin-ID", F.when(~first, _name(F.col("key")))),
        ("WARC-Segment-Number", F.when(several, F.col("i") + 1)),
        ("WARC-Segment-Total-Length", F.when(several & last, F.col("total"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length("part"))), F.lit("\r\n"))
    # The writer ends each row with the line feed that closes the record.
    record = F.concat(header.cast("binary"), F.col("part"), F.lit("\r\n\r").cast("binary"))
    parts.select(record.cast("string").alias("value")).write.text(path, compression="gzip", lineSep="\n")


class _Reader:
    """Turns the lines of an archive into rows of :func:`read_archive`."""

    def __init__(self, chunk_bytes: int, with_data: bool):
        self.chunk_bytes, self.with_data = chunk_bytes, with_data
        self.fields: dict[str, str] | None = None
        self.left, self.record = 0, None
        self.rows: list[tuple] = []
        self.held = 0

    def line(self, line: bytes) -> None:
        if self.left:
            line += b"\n"
            self._body(line[:self.left] if len(line) > self.left else line)
        elif self.fields is None:
            if line.startswith(b"WARC/"):
                self.fields = {}
        elif line in (b"\r", b""):
            self._begin()
        else:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.fields[name.strip().lower()] = value.strip()

    def _begin(self) -> None:
        fields = self.fields
        if fields.get("warc-type") != "continuation":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            self.record = {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
                           "uri": fields.get("warc-target-uri"), "refers": fields.get("warc-refers-to"),
                           "declared": digest, "sha1": hashlib.sha1(), "size": 0, "chunk": 0,
                           "http": fields.get("content-type", "").startswith("application/http")}
            self.parts, self.part_size = [], 0
        self.ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        self.left = int(fields.get("content-length", 0))
        if not self.left:
            self._end()

    def _body(self, data: bytes) -> None:
        self.left -= len(data)
        own = self.record
        if own["http"]:
            if data.lower().startswith(b"content-length:"):
                own["length"] = int(data.split(b":")[1])
            own["http"] = data != b"\r\n"
        else:
            own["sha1"].update(data)
            own["size"] += len(data)
            self.part_size += len(data)
            if self.with_data:
                self.parts.append(data)
        if not self.left:
            self._end()
        elif self.part_size >= self.chunk_bytes:
            self._emit(False)

    def _end(self) -> None:
        self.fields = None
        self._emit(self.ends)

    def _emit(self, last: bool) -> None:
        own = self.record
        size, digest = own["size"], own["sha1"].hexdigest()
        if own["type"] == "revisit":
            size, digest = own.get("length", 0), own["declared"]
        self.rows.append((own["id"], own["chunk"], own["type"], own["uri"], own["refers"], size, digest, last,
                          digest == own["declared"] if last and own["declared"] else None,
                          b"".join(self.parts) if self.with_data else None))
        self.held += self.part_size
        own["chunk"] += 1
        self.parts, self.part_size = [], 0


_SCHEMA = ("record_id string, chunk int, record_type string, uri string, refers_to string, "
           "bytes_so_far long, sha1_so_far string, last boolean, intact boolean, data binary")
_TYPES = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(),
          pa.bool_(), pa.binary()]


def read_archive(spark: SparkSession, path: str, with_data: bool = True,
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read gzip archives as one row per record and chunk.

    ``bytes_so_far`` and ``sha1_so_far`` cover the payload up to and with this
    chunk; on the row marked ``last`` they are the payload's own, and ``intact``
    tells whether the digest is the declared one. A revisit has one row without
    data and repeats what its header declares. Continuations must follow their
    first record in the same file, as :func:`write_archive` places them.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(chunk_bytes, with_data)

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*reader.rows), _TYPES)],
                                               [f.split()[0] for f in _SCHEMA.split(", ")])
            reader.rows, reader.held = [], 0
            return batch

        for batch in batches:
            for line in batch.column(0).to_pylist():
                reader.line(line)
                if len(reader.rows) >= _BATCH_ROWS or reader.held >= _BATCH_BYTES:
                    yield out()
        if reader.rows:
            yield out()

    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(parse, _SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archives back and report each page's
    payload and whether it is stored or refers to an equal one."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    key = lambda c: F.nullif(F.regexp_extract(c, "^<urn:record:(.*)>$", 1), F.lit("")).cast("long")
    return read_archive(spark, path, with_data=False).where("last").select(
        key("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"), "record_type", key("refers_to").alias("refers_to"), "intact")
