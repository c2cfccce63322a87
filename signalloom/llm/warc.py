"""Write and read WARC 1.1 archives through a DataFrame of payload chunks.

Payloads move between Spark and the files as rows keyed by record and chunk number. Tasks compress,
decompress and hash them one chunk at a time, so memory usage is independent of record size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    posexplode,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalloom.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    estimate_task_count,
    sanitize_text,
)
from signalloom.llm.task_files import (
    created,
    listed,
    create_empty_folder,
    open_input_stream,
)
from signalloom.operators.skew import join_lookup
from signalloom.session import written

CHUNK_SCHEMA = (
    "record_id string, chunk_no long, data binary, bytes_so_far long, digest_so_far string, is_last boolean, "
    "record_type string, page_id long, url string, refers_to string, declared_digest string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reserved URI characters and the percent sign, which are never percent-encoded.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
MAX_HEADER_BYTES = 16 << 20
ROWS_PER_BATCH = 4_096
HEADER_ROW = -1
RECORD_KEYS = ("page_id", "version")

Row = dict[str, Any]


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    level: int = 3,
) -> None:
    """Write one record per page to ``*.warc.gz`` files, with each record in a separate gzip member.

    Identical payloads are deduplicated: the page with the smallest id is written as a response and the rest as
    revisit records. A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``urn:page:<id>``.
    Rows with a null id are dropped. Duplicate rows produce one record, while distinct pages that share an id
    produce one each. An empty DataFrame produces a folder with no captures.

    Args:
        pages: A DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: A new or empty folder accessible to all executors.
        min_revisit_bytes: Payloads below this size are always stored as responses.
        captured_at: The capture timestamp of the records. Defaults to the current time.
        chunk_bytes: The maximum payload size of each row sent to a writer task.
        level: The gzip compression level.
    """
    create_empty_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("version", xxhash64("url", "payload"))
    page_metadata = written(
        payloads.select(
            *RECORD_KEYS,
            "url",
            length("payload").cast("long").alias("size"),
            unhex(sha1("payload")).alias("digest"),
            # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
            unhex(sha2("payload", 256)).alias("content"),
        ).distinct()
    )

    chunk_indices = sequence(
        lit(0), expr(f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})")
    )
    chunks = transform(
        chunk_indices,
        lambda index: substring("payload", index * chunk_bytes + 1, lit(chunk_bytes)),
    )
    bodies = payloads.select(*RECORD_KEYS, posexplode(chunks).alias("chunk_no", "data"))
    headers = _with_originals(page_metadata, min_revisit_bytes).withColumn(
        "chunk_no", lit(HEADER_ROW)
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
        rows = (
            row for batch in split_batches(batches, "data") for row in batch.to_pylist()
        )
        with created(folder, filename) as stream:
            _write_gzip_member(stream, _info_record(filename, date), level)
            for _, record_rows in groupby(
                rows, lambda row: (row["page_id"], row["version"])
            ):
                _write_gzip_member(stream, _page_record(record_rows, date), level)
        yield pa.record_batch({"file": [filename]})

    n_files = estimate_task_count(
        pages, page_metadata.agg(F.sum(col("size") + length("url"))).first()[0] or 0
    )
    combined_df = headers.unionByName(bodies, allowMissingColumns=True)
    sorted_df = combined_df.repartition(n_files, *RECORD_KEYS).sortWithinPartitions(
        *RECORD_KEYS, "chunk_no"
    )
    sorted_df.mapInArrow(write_archive, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream a folder's ``*.warc`` and ``*.warc.gz`` files into a DataFrame with one row per payload chunk.

    For HTTP messages, the payload is the body after the headers. An empty payload produces one empty chunk.
    A truncated or invalid WARC file fails the job with an error that names the file.

    Returns:
        ``record_id``, the zero-based ``chunk_no`` and ``data``; ``bytes_so_far`` and ``digest_so_far``, the
        cumulative size and base32 SHA-1 of the payload through this chunk; ``is_last``; and the header fields
        ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id) and ``declared_digest``.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive_chunks(path, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"])
                if buffered_bytes >= CHUNK_BYTES or len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return listed(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        read_archives, CHUNK_SCHEMA
    )


def describe_captures(payload_chunks: DataFrame) -> DataFrame:
    """Summarize the output of :func:`read_chunks` as one row per response or revisit record.

    Returns:
        ``page_id``; the computed ``payload_bytes`` and ``payload_digest`` (for a revisit, those of the referenced
        response, or null if it is missing); ``record_type``; ``refers_to``, the page id of that response; ``url``;
        and ``digest_ok``, whether the digest declared in the header matches the computed one.
    """
    last_chunks = payload_chunks.where(
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    is_revisit = col("record_type") == "revisit"
    payload_record_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    records = written(
        last_chunks.drop("data", "chunk_no", "is_last").withColumn(
            "stored_in", payload_record_id
        )
    )
    payloads = records.where(~is_revisit).selectExpr(
        "stored_in",
        "page_id AS original",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    return join_lookup(records, payloads, ["stored_in"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("original")).alias("refers_to"),
        "url",
        (col("declared_digest") == concat(lit("sha1:"), "payload_digest")).alias(
            "digest_ok"
        ),
    )


def _with_originals(page_metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column that links each duplicate to the canonical page with the same payload."""
    groups = page_metadata.where(col("size") >= min_revisit_bytes).groupBy("content")
    originals = groups.agg(
        F.min(struct(*RECORD_KEYS, "url")).alias("original"), F.count("*").alias("n")
    )
    joined = join_lookup(
        page_metadata, written(originals.where("n > 1").drop("n")), ["content"], "left"
    ).drop("content")
    return joined.withColumn(
        "original",
        when(col("original") != struct(*RECORD_KEYS, "url"), col("original")),
    )


def _write_gzip_member(
    stream: pa.NativeFile, chunks: Iterable[bytes], level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _info_record(filename: str, date: str) -> Iterator[bytes]:
    block = b"software: signalloom\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
    }
    fields |= {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    yield _format_header("WARC/1.1", fields) + block


def _page_record(rows: Iterator[Row], date: str) -> Iterator[bytes]:
    """Serialize a WARC record from a header row followed by its chunk rows."""
    page = next(rows)
    original = page["original"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["version"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(page['digest'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else page["size"]),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["version"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    yield _format_header("WARC/1.1", fields) + http_header
    if not original:
        yield from (
            next(duplicates)["data"]
            for _, duplicates in groupby(rows, lambda row: row["chunk_no"])
        )


def _format_header(first_line: str, fields: Row) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _target_uri(page: Row) -> str:
    return quote(page["url"], safe=URI_SAFE_CHARS) or f"urn:page:{page['page_id']}"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[Row]:
    with open_input_stream(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"{line[:40]!r} does not start a record")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Row]:
    """Yield the payload chunks of a record. The stream must be positioned just after the record's version line."""
    fields, _ = _read_fields(stream, MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdigit():
        raise ValueError("a record has no length")
    size = int(fields["content-length"])
    if fields.get("content-type", "").lower().startswith("application/http"):
        size -= _read_fields(stream, min(size, MAX_HEADER_BYTES))[1]
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
    }
    hasher = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError("the file ends inside a record")
        hasher.update(data)
        bytes_read += read_size
        progress = {
            "bytes_so_far": bytes_read,
            "digest_so_far": _base32(hasher.digest()),
            "is_last": bytes_read == size,
        }
        yield {**record, "chunk_no": chunk_no, "data": data, **progress}
        if bytes_read == size:
            return


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``. Return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {"": ""}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read
