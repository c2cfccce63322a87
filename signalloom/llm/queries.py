"""Predefined jobs over a folder with the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    crc32,
    size,
    struct,
    transform,
)

from signalloom.llm import warc
from signalloom.llm.decontamination import find_leaks, split_items
from signalloom.llm.jaccard import cluster_similar_documents
from signalloom.llm.language_model import score_documents
from signalloom.llm.lines import dedup_lines
from signalloom.llm.packing import pack_documents
from signalloom.llm.passages import dedup_passages
from signalloom.llm.quality import rate_quality
from signalloom.llm.token_shards import TokenShards
from signalloom.llm.tokens import tokenizer_path
from signalloom.llm.toxicity import score_toxicity
from signalloom.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
SHARD_END_ID = 2


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one Parquet table from the corpus."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def benchmark_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark and split its items into questions and answers."""
    return split_items(read_table(spark, corpus_dir, "benchmark"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for fold membership: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    deduped_df = dedup_passages(read_table(spark, corpus_dir))
    return deduped_df.select(
        "doc_id",
        (size("passages") > 0).alias("has_repeats"),
        size("passages").cast("long").alias("n_passages"),
        "n_removed_words",
        array_min("passages.source_id").alias("source_doc_id"),
        "text",
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_similar_documents(read_table(spark, corpus_dir))


def quality_ratings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality measures, rule votes, and whether it is kept."""
    return (
        rate_quality(read_table(spark, corpus_dir)).select("*", "votes.*").drop("votes")
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicates of earlier runs of lines, and duplicate lines that are long, frequent or the only line."""
    return dedup_lines(read_table(spark, corpus_dir))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, corpus_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its ``ids`` and their CRC-32."""
    packed_df = pack_documents(docs, tokenizer_path(TOKENIZER), PACKING_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sharded_tokens(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read them back and return each document's position and checksum."""
    shards = TokenShards(spark, output_dir or new_scratch_path(spark, "token-shards"))
    shards.write(read_table(spark, corpus_dir), tokenizer_path(TOKENIZER), SHARD_END_ID)
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and summarise each page's record."""
    folder = output_dir or new_scratch_path(spark, "warc")
    warc.write_pages(read_table(spark, corpus_dir, "pages"), folder)
    return warc.describe_captures(warc.read_chunks(spark, folder))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on 90% of the documents."""
    return score_documents(read_table(spark, corpus_dir), held_out=in_fold(0, 10))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and its overlap with the best-matching item."""
    best_match = array_max(
        transform("leaks", lambda leak: struct(leak.score, leak.alias("leak")))
    ).leak
    leaks_df = find_leaks(
        read_table(spark, corpus_dir), benchmark_items(spark, corpus_dir)
    )
    summary_df = leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match.alias("best"),
    )
    return summary_df.select("*", "best.*").drop("best")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of two thirds of the documents."""
    is_held_out = in_fold(1, 3)
    scores_df = score_toxicity(
        read_table(spark, corpus_dir),
        read_table(spark, corpus_dir, "labels").where(~is_held_out),
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
