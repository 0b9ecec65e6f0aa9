"""WARC archives written and read as a stream of records and payload chunks.

Equal payloads are stored once: the page with the smallest id keeps the
response, the others become revisit records that refer to it. A payload longer
than a chunk is written as a segmented record. Spark's text files carry the
archives, since every WARC record ends with the same two line breaks; they work
on any store that Spark can write. Reading never holds a whole payload: each
chunk becomes a row with the digest of the payload so far.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read, record_batches
from tablewright.session import work_path

END = "\r\n\r\n"
CHUNK_BYTES = 1 << 20
#: Shorter payloads are not worth a reference.
MIN_REVISIT_BYTES = 100
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def _headers(fields: dict[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files below ``path``.

    A null html counts as an empty payload. Line breaks in a URL become blanks. Rows
    that repeat a ``page_id`` each get a record, under the same record id; rows that
    repeat both id and payload are all responses.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("body"), F.sha2(body, 256).alias("digest"),
                         F.octet_length(body).cast("long").alias("bytes"))
    first = (pages.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    rows = pages.join(first, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("bytes") >= MIN_REVISIT_BYTES) & (F.col("page_id") != F.col("first_id")), F.lit(False)))
    last = F.when(F.col("revisit") | (F.col("bytes") == 0), 0).otherwise(F.floor((F.col("bytes") - 1) / chunk_bytes))
    rows = rows.withColumn("last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), "last")))

    record = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    own, head = record(F.col("page_id")), F.col("chunk") == 0
    part = F.when(F.col("revisit"), F.lit("")).otherwise(
        F.substring("body", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)).cast("string"))
    block = F.when(head & ~F.col("revisit"), F.concat(F.lit(HTTP_HEAD + END), part)).otherwise(part)
    text = F.concat(_headers({
        "WARC-Type": F.when(~head, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(head, own).otherwise(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"),
                                                              F.lit(":"), F.col("chunk").cast("string"), F.lit(">"))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Payload-Length": F.when(head, F.col("bytes").cast("string")),
        "WARC-Refers-To": F.when(F.col("revisit"), record(F.col("first_id"))),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": F.when(F.col("last") > 0, (F.col("chunk") + 1).cast("string")),
        "WARC-Segment-Origin-ID": F.when(~head, own),
        "WARC-Segment-Total-Length": F.when(~head & (F.col("chunk") == F.col("last")), F.col("bytes").cast("string")),
        "Content-Type": F.when(head, "application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }), F.lit(END), block)
    rows.select(text).write.option("lineSep", END).option("compression", "gzip").text(path)


class Stream:
    """Bytes that arrive in pieces of any size."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.held = iter(pieces), b""

    def more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def head(self) -> dict[str, str] | None:
        """The fields up to the next empty line, or None at the end. Line breaks between records don't count."""
        while not (held := self.held.lstrip(b"\r\n")):
            if not self.more():
                return None
        self.held = held
        while (end := self.held.find(END.encode())) < 0:
            if not self.more():
                raise ValueError("an archive ends within a record")
        lines, self.held = self.held[:end].decode("utf-8", "replace"), self.held[end + 4:]
        return dict(line.split(": ", 1) for line in lines.split("\r\n")[1:] if ": " in line)

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.more():
                raise ValueError("an archive ends within a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            if part:
                yield part


def chunks(pieces: Iterable[bytes], content: bool = True) -> Iterator[dict]:
    """A row per record or segment, with size and SHA-256 of the payload up to there."""
    stream, digest, size, row, http = Stream(pieces), hashlib.sha256(), 0, {}, len(HTTP_HEAD + END)
    while (fields := stream.head()) is not None:
        length, kind = int(fields["Content-Length"]), fields["WARC-Type"]
        if kind == "continuation":
            row = row | {"chunk": row["chunk"] + 1}
        else:
            digest, size = hashlib.sha256(), 0
            row = {"record_id": fields["WARC-Record-ID"], "record_type": kind, "refers_to": fields.get("WARC-Refers-To"),
                   "chunk": 0, "payload_bytes": int(fields["WARC-Payload-Length"])}
            if kind == "response":
                for _ in stream.body(http):
                    pass
                length -= http
        parts = []
        for part in stream.body(length):
            digest.update(part)
            size += len(part)
            if content:
                parts.append(part)
        for _ in stream.body(len(END)):
            pass
        full = kind == "revisit" or size == row["payload_bytes"]
        yield row | {"content": b"".join(parts) if content else None, "bytes_so_far": size, "complete": full,
                     "sha256": fields["WARC-Payload-Digest"].removeprefix("sha256:") if kind == "revisit" else digest.hexdigest()}


def read_archives(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """The chunk table of the archives that :func:`write_archives` wrote below ``path``.

    ``complete`` marks the row that ends a payload; its ``sha256`` is that of the
    whole payload. A revisit has no content and the digest of what it refers to.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("chunk", pa.int32()), ("content", pa.binary()), ("payload_bytes", pa.int64()),
                        ("bytes_so_far", pa.int64()), ("sha256", pa.string()), ("complete", pa.bool_())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (x.as_py() + END.encode() for batch in batches for x in batch.column(0))
        yield from record_batches(chunks(pieces, content), schema, 500)

    return (spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(parsed, "record_id string, record_type string, refers_to string, chunk int, content binary, "
                                "payload_bytes long, bytes_so_far long, sha256 string, complete boolean"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's record says."""
    path = work_path(spark, "llm", f"warc-{uuid.uuid4().hex}")
    write_archives(read(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path, content=False).where("complete").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("sha256").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
