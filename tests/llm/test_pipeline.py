"""Tests that each corpus pipeline stage takes effect and preserves clean documents and their schema."""

from __future__ import annotations

from pyspark.sql.functions import length

import corpus_pipeline
from signalloom.session import create_small_df, written
from tests.building import collect_rows
from tests.llm.corpus import documents, replace_random_words, make_paragraphs, make_text

BENCHMARK_ITEM = f"{make_text(900, 25)}? {make_text(901, 4)}."


def write_test_corpus(spark, corpus_dir, rows) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = {seed: make_paragraphs(seed, 8) for seed in range(20)} | {
        20: make_paragraphs(20, 3000).replace("\n", " ")
    }
    dirty_texts = {
        30: f"{make_paragraphs(30, 6)}\n{clean_texts[1]}",
        40: clean_texts[2].replace(" ", " | "),
        41: None,
        42: "",
        50: clean_texts[3],
        60: replace_random_words(clean_texts[20], 1, 9),
        70: f"{make_paragraphs(70, 8)} {BENCHMARK_ITEM}",
    }
    corpus_dir = write_test_corpus(
        spark,
        tmp_path,
        [
            *clean_texts.items(),
            *dirty_texts.items(),
            (0, clean_texts[0]),
            (None, make_paragraphs(80, 8)),
        ],
    )
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES

    expected_ids = {*clean_texts, *dirty_texts, None}
    for (name, stage), dropped_ids in zip(
        filters, [{40, 41, 42}, {50}, {60, None}, {70}], strict=True
    ):
        docs_df, expected_ids = (
            written(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert ({row.doc_id for row in docs_df.collect()}, docs_df.dtypes) == (
            expected_ids,
            input_df.dtypes,
        ), name
    expected_texts = clean_texts | {30: make_paragraphs(30, 6)}
    assert collect_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert {
        piece.doc_id for piece in pack(spark, docs_df, corpus_dir).collect()
    } == expected_ids


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [])).collect()
        == []
    )
