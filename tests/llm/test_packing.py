"""Tests that sequence packing preserves every token and leaves little unused capacity."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_sequences,
    pack_by_sum_of_squares,
)
from signalloom.llm.queries import TOKENIZER, packed_pieces, read_table
from signalloom.llm.tokens import tokenizer_path
from signalloom.session import create_small_df
from tests.building import collect_rows
from tests.llm.corpus import documents, make_text


def assert_packed(pieces, texts: dict[int, str], capacity: int) -> list[int]:
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the sorted sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        expected_bytes = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        ).tobytes()
        assert (
            piece.ids == expected_bytes
            if "ids" in piece
            else piece.ids_crc32 == zlib.crc32(expected_bytes)
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
        and max(sequence_lengths.values()) <= capacity
    )
    return sorted(sequence_lengths.values())


def test_each_bin_assignment_minimises_sum_of_squares():
    sizes = np.random.default_rng(0).integers(1, 21, 300).tolist()
    bin_loads = defaultdict(int)

    def placement_cost(bin_id: int, size: int) -> int:
        counts = Counter(
            {**bin_loads, bin_id: bin_loads.get(bin_id, 0) + size}.values()
        )
        return sum(count**2 for load, count in counts.items() if load < 20)

    for size, bin_id in zip(sizes, pack_by_sum_of_squares(sizes, 20), strict=True):
        candidates = [
            len(bin_loads),
            *(candidate for candidate, load in bin_loads.items() if load + size <= 20),
        ]
        assert bin_id in candidates and placement_cost(bin_id, size) == min(
            placement_cost(candidate, size) for candidate in candidates
        )
        bin_loads[bin_id] += size


def test_packing_without_top_up_keeps_short_documents_unsplit_with_high_utilisation():
    lengths = np.random.default_rng(1).integers(1, 100, 5000).tolist()
    sequences = plan_sequences(lengths, 128, top_up=False)
    assert sorted(
        piece.length for sequence in sequences for piece in sequence
    ) == sorted(lengths)
    assert sum(lengths) > 0.98 * 128 * len(sequences)


def test_sample_corpus_fills_all_but_one_sequence(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    texts = dict(collect_rows(read_table(spark, corpus_dir), "doc_id", "text"))
    assert set(
        assert_packed(packed_pieces(spark, corpus_dir).collect(), texts, 2048)[1:]
    ) == {2048}


@pytest.mark.parametrize("top_up", [False, True])
def test_edge_case_packing_is_independent_of_partitioning(spark, as_if_huge, top_up):
    texts = {
        -1: make_text(0, 20_000),
        0: "",
        1: "",
        2: "a",
        **{seed: make_text(seed, seed) for seed in range(3, 60)},
    }
    docs_df = documents(
        spark, [*{**texts, 0: None}.items(), (2, "a"), (2, "b"), (None, "lost")]
    )
    pieces, repartitioned_pieces = (
        sorted(
            pack_documents(
                df, tokenizer_path(TOKENIZER), 1, 64, top_up=top_up, shard_bytes=30_000
            ).collect()
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert pieces == repartitioned_pieces
    assert_packed(pieces, texts, 64)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [5]), (0, 0, [3, 4]), (1, 0, [6, 7])]
    encoded = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in rows
    ]
    pieces_df = create_small_df(
        spark, encoded, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    sequences = [
        np.frombuffer(ids, "<u4").tolist()
        for *_, ids in collect_rows(assemble_sequences(pieces_df, 9, capacity=5))
    ]
    assert sequences == [[3, 4, 5, 9, 9], [6, 7]]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(TOKENIZER), 1).collect()
        == []
    )
