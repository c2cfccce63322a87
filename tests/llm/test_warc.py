"""Round-trip tests for WARC archives. The pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from signalloom.llm.queries import archived_pages, read_table
from signalloom.llm.warc import describe_captures, read_chunks, write_pages
from signalloom.session import create_small_df
from tests.building import collect_rows
from tests.llm.corpus import make_text, with_clashing_columns

METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
THIRD_PARTY_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:///a\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def make_pages(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_metadata(
    rows: list[tuple[int, str | None]], min_revisit_bytes: int = 0
) -> list[tuple]:
    first_id_by_payload, metadata = {}, []
    for page_id, html in rows:
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.get(payload)
            if len(payload) >= min_revisit_bytes
            else None
        )
        first_id_by_payload.setdefault(payload, page_id)
        record_type = "response" if original_id is None else "revisit"
        metadata.append(
            (page_id, len(payload), digest(payload), record_type, original_id)
        )
    return metadata


def test_sample_pages_round_trip(spark, sample_dir):
    expected = reference_metadata(
        collect_rows(read_table(spark, sample_dir, "pages"), "page_id", "html")
    )
    assert (
        collect_rows(archived_pages(spark, sample_dir), *METADATA_COLUMNS) == expected
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_and_duplicate_pages_round_trip(
    spark, as_if_huge, tmp_path, min_revisit_bytes
):
    htmls = [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n",
        "é😀" * 20,
        make_text(1, 20_000),
        *["<p>copy</p>"] * 30,
    ]
    urls = [
        None,
        "",
        "http://example.com/\r\nWARC-Type: fake",
        "http://example.com/é b",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(htmls)]
    pages_df = make_pages(
        spark, [*reversed(rows), rows[3], rows[4], (None, None, "lost")]
    )
    write_pages(
        pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes, chunk_bytes=101
    )
    metadata_df = describe_captures(
        read_chunks(spark, str(tmp_path), chunk_bytes=997)
    ).where("digest_ok")
    assert collect_rows(metadata_df, *METADATA_COLUMNS) == reference_metadata(
        list(enumerate(htmls)), min_revisit_bytes
    )


def test_chunks_have_bounded_size_and_running_digest(spark, tmp_path):
    payload = make_text(2, 300).encode()
    captured_at = datetime(2025, 3, 1, tzinfo=UTC)
    write_pages(
        make_pages(spark, [(1, "http://example.com/", payload.decode())]),
        str(tmp_path),
        captured_at=captured_at,
    )
    chunks_df = read_chunks(spark, str(tmp_path), chunk_bytes=100).where("page_id = 1")
    assert collect_rows(chunks_df, "chunk_no", "data", "digest_so_far", "is_last") == [
        (
            start // 100,
            payload[start : start + 100],
            digest(payload[: start + 100]),
            start + 100 >= len(payload),
        )
        for start in range(0, len(payload), 100)
    ]
    content = gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and content.endswith(payload + b"\r\n\r\n")
    assert content.count(b"WARC-Date: 2025-03-01T00:00:00Z\r\n") == 2


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    (tmp_path / "other one.warc").write_bytes(THIRD_PARTY_RECORD)
    chunks_df = read_chunks(spark, str(tmp_path))
    assert collect_rows(chunks_df, "record_type", "url", "data") == [
        ("resource", "file:///a", b"hello")
    ]


@pytest.mark.parametrize(
    ("content", "end"),
    [(THIRD_PARTY_RECORD[:-6], None), (THIRD_PARTY_RECORD, -9), (b"text", None)],
)
def test_corrupt_archive_raises_error_with_filename(spark, tmp_path, content, end):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content)[:end])
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_pages(make_pages(spark, []), str(tmp_path / "new"))
    assert describe_captures(read_chunks(spark, str(tmp_path / "new"))).collect() == []
