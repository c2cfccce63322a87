"""Tests that token shards round-trip and that their query results match a full scan."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalloom.llm.queries import TOKENIZER, read_table, sharded_tokens
from signalloom.llm.task_files import created
from signalloom.llm.token_shards import Shard, TokenShards
from signalloom.llm.tokens import tokenizer_path
from signalloom.llm.wavelet import WaveletMatrix
from tests.building import collect_rows
from tests.llm.corpus import documents, make_text


def reference_encode(texts: list[tuple[int, str]]) -> list[tuple[int, int, int, bytes]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    start = 0
    rows = []
    for doc_id, text in sorted(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


@pytest.mark.parametrize(
    ("length", "n_ids"), [(1, 1), (512, 2), (513, 3), (5000, 257), (150_000, 100_000)]
)
def test_deserialised_wavelet_matrix_queries_match_source_sequence(length, n_ids):
    ids = np.random.default_rng(length).integers(n_ids, size=length).astype(np.uint32)
    matrix = Shard.from_bytes(
        Shard(np.array([7]), np.array([length]), WaveletMatrix.of(ids)).to_bytes()
    ).tokens
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(np.arange(length)[-2000:]).tolist() == ids[-2000:].tolist()
    for token in [*ids[:20].tolist(), n_ids]:
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == (ids == token).sum()


def test_sample_corpus_round_trips_using_under_two_bytes_per_token(
    spark, data_dir, tmp_path
):
    corpus_dir = str(data_dir / "sf0.001")
    expected = reference_encode(
        collect_rows(read_table(spark, corpus_dir), "doc_id", "text")
    )
    assert collect_rows(sharded_tokens(spark, corpus_dir, str(tmp_path))) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
    assert sum(file.stat().st_size for file in tmp_path.glob("*.wm")) < 1.5 * sum(
        row[2] for row in expected
    )


def test_edge_case_rows_round_trip_and_are_searchable_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("signalloom.llm.batches.TASK_BYTES", 50_000)
    texts = {
        -5: make_text(0, 20_000),
        0: "",
        1: "",
        2: "a",
        **{seed: make_text(seed, 50) for seed in range(3, 40)},
    }
    docs_df = documents(
        spark,
        [*reversed({**texts, 0: None}.items()), (2, "a"), (2, "b"), (None, "lost")],
    )
    shards = TokenShards(spark, f"file://{tmp_path}").write(
        docs_df, tokenizer_path(TOKENIZER), 2, shard_tokens=500
    )
    expected = reference_encode(list(texts.items()))
    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()

    assert len(list(tmp_path.glob("*.wm"))) > 5
    assert collect_rows(shards.documents()) == expected
    assert (
        collect_rows(shards.tokens_between(len(ids) - 2000, len(ids) + 9))
        == list(enumerate(ids))[-2000:]
    )
    assert collect_rows(shards.counts([2, 50_000])) == [(2, len(texts)), (50_000, 0)]
    assert collect_rows(shards.occurrences(2)) == [
        (start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in expected
    ]
    with pytest.raises(FileExistsError):
        shards.write(docs_df, tokenizer_path(TOKENIZER), 2)


def test_failed_task_leaves_no_visible_file(tmp_path):
    with pytest.raises(OSError, match="lost"), created(
        str(tmp_path), "shard.wm"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.glob("*.wm"))
    for _ in range(2):
        with created(str(tmp_path), "shard.wm") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.wm")] == [b"whole"]


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = TokenShards(spark, str(tmp_path)).write(
        documents(spark, []), tokenizer_path(TOKENIZER), 2
    )
    assert shards.documents().collect() == []
