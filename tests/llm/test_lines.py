"""Tests that winnowing removes the same duplicate lines as a brute-force comparison of all line runs."""

from __future__ import annotations

import random

import duckdb
import pytest

from signalloom.llm.lines import dedup_lines, drop_repeated_lines
from signalloom.llm.queries import deduplicated_lines
from signalloom.plain_sql import get_sql_path
from tests.building import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_paragraphs


def reference_deduplicate(texts: list[str], min_run: int) -> list[str]:
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        removed = set()
        for start in range(len(lines) - min_run + 1):
            if (run := tuple(lines[start : start + min_run])) in seen:
                removed.update(range(start, start + min_run))
            seen.add(run)
        results.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
    return results


@pytest.mark.parametrize("min_run", [1, 3, 4])
def test_finds_all_duplicate_runs_of_high_frequency_lines(
    spark, as_if_huge, monkeypatch, min_run
):
    monkeypatch.setattr("signalloom.llm.lines.PLACES_PER_SALT", 1)
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices("aaabcdef", k=rng.randint(1, 14))) for _ in range(60)
    ]
    actual = collect_rows(
        dedup_lines(documents(spark, enumerate(texts)), min_run), "doc_id", "text"
    )
    assert actual == list(enumerate(reference_deduplicate(texts, min_run)))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            get_sql_path(deduplicated_lines).read_text()
        ).to_arrow_table()
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(deduplicated_lines(spark, sample_dir).toArrow(), expected)


def test_deduplicates_two_line_runs_and_long_frequent_or_sole_lines(spark, any_size):
    long_line = make_paragraphs(1, 1, 60)
    texts = [
        f"a\nb\n{long_line}\nrare\nmenu",
        "c\na\nb",
        f"d\n{long_line}\ne",
        "\n rare\n",
        "f\nrare",
    ]
    texts += [f"menu\n{index}" for index in range(4)]
    expected = list(enumerate([texts[0], "c", "d\ne", "", "f\nrare", *"0123"]))
    docs_df = documents(spark, enumerate(texts))
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        sql_rows = (
            connection.sql(get_sql_path(deduplicated_lines).read_text())
            .select("doc_id, text")
            .fetchall()
        )
    assert (
        collect_rows(dedup_lines(docs_df), "doc_id", "text")
        == sorted(sql_rows)
        == expected
    )
    with_duplicates_df = documents(spark, [*enumerate(texts), *[(4, texts[4])] * 5])
    assert set(
        collect_rows(drop_repeated_lines(with_duplicates_df), "doc_id", "text")
    ) == {row for row in expected if row[1]}


def test_handles_edge_case_rows(spark):
    long_text = make_paragraphs(1, 20_000, 2)
    padded_text = "\n \nnew\n\n a\r\n\nb\nc \n\nend\n"
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, padded_text),
        (3, None),
        (4, ""),
        (5, "\n\n\n\n"),
    ]
    assert collect_rows(
        dedup_lines(documents(spark, [*rows, (6, long_text), (7, f"top\n{long_text}")]))
    ) == [
        (None, 3, 0, "a\nb\nc"),
        (1, 3, 0, "a\nb\nc"),
        (1, 3, 0, "a\nb\nc"),
        (2, 5, 3, "\n \nnew\n\nend\n"),
        (3, 0, 0, None),
        (4, 0, 0, ""),
        (5, 0, 0, "\n\n\n\n"),
        (6, 20_000, 0, long_text),
        (7, 20_001, 20_000, "top"),
    ]


def test_drops_only_fully_duplicated_documents_and_preserves_other_columns(spark):
    deduped_df = drop_repeated_lines(
        documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "a\nb\nc\nd"), (4, None)])
    )
    assert sorted(deduped_df.collect()) == sorted(
        documents(spark, [(1, "a\nb\nc"), (3, "d"), (4, None)]).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
