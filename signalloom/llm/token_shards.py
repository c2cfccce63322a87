"""Sharded storage for a tokenised corpus that can be read back, or searched without decoding.

A folder contains shard files in ascending ``doc_id`` order and the Parquet table ``manifest``, which is written
last. The manifest lists each shard's ``file``, its global token offset ``start``, and its ``n_tokens``.

Shard files are little-endian. The header (``HEADER_FORMAT``) holds the magic bytes, document count, distinct token
id count and body size. The body follows as one Zstandard frame: the document ids and their token counts
(64 bits each), the alphabet (32 bits each), and the bit planes of the wavelet matrix.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalloom.llm.batches import (
    split_batches,
    dedup_consecutive_ids,
    lengths_to_offsets,
    pack_binary,
    estimate_task_count,
    count_text_bytes,
    select_texts,
)
from signalloom.llm.task_files import created, create_empty_folder, open_input_stream
from signalloom.llm.tokens import ENCODE_BYTES, TOKEN_TYPE, Encoder, broadcast_tokenizer
from signalloom.llm.wavelet import BitPlane, WaveletMatrix, plane_bytes
from signalloom.session import get_shuffle_partitions, written

MAGIC = b"TOKWAVE1"
HEADER_FORMAT = "<8sQQQ"
MANIFEST_SCHEMA = "file string, start long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and concatenated tokens of consecutive documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        arrays = [
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<i8"),
            self.tokens.alphabet,
        ]
        body = b"".join(
            section.tobytes()
            for section in [*arrays, *(plane.data for plane in self.tokens.planes)]
        )
        header = struct.pack(
            HEADER_FORMAT,
            MAGIC,
            len(self.doc_ids),
            len(self.tokens.alphabet),
            len(body),
        )
        return header + pa.compress(body, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise a shard from the output of :meth:`to_bytes`."""
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        _, n_docs, n_distinct, body_size = struct.unpack_from(HEADER_FORMAT, content)
        body = np.frombuffer(
            pa.decompress(content[struct.calcsize(HEADER_FORMAT) :], body_size, "zstd"),
            np.uint8,
        )
        doc_ids, lengths, alphabet, bits = np.split(
            body, np.cumsum([8 * n_docs, 8 * n_docs, 4 * n_distinct])
        )
        n_tokens = int(lengths.view("<i8").sum())
        planes = [
            BitPlane(data, n_tokens) for data in bits.reshape(-1, plane_bytes(n_tokens))
        ]
        return cls(
            doc_ids.view("<i8"),
            lengths.view("<i8"),
            WaveletMatrix(alphabet.view(TOKEN_TYPE), planes),
        )


class TokenShards:
    """Reader and writer for the shards in one folder. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 4 << 20,
    ) -> TokenShards:
        """Tokenise documents and write them as shards to the folder, which must be new or empty.

        A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and rows that share an
        id are deduplicated, keeping the text that sorts first. Empty input produces an empty manifest.

        Args:
            docs: The documents to tokenise.
            tokenizer_file: Path to a ``tokenizers`` JSON file.
            end_id: The token id appended to every document.
            shard_tokens: The token count at which a shard is flushed. Documents are never split across shards.
        """
        create_empty_folder(self.spark, self.folder)
        folder = self.folder
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_file)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            start = 0
            for index, shard in enumerate(
                _build_shards(batches, Encoder(tokenizer.value, end_id), shard_tokens)
            ):
                file = f"shard-{partition_id:07d}-{index:05d}.wm"
                n_tokens = int(shard.lengths.sum())
                with created(folder, file) as stream:
                    stream.write(shard.to_bytes())
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "file": [file],
                        "start": [start],
                        "n_tokens": [n_tokens],
                    }
                )
                start += n_tokens

        texts_df = select_texts(docs).where(col("doc_id").isNotNull())
        partitioned_df = texts_df.repartitionByRange(
            estimate_task_count(texts_df, count_text_bytes(texts_df)), "doc_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        shards_df = written(
            sorted_df.mapInArrow(write_shards, f"part long, {MANIFEST_SCHEMA}")
        )
        # The running total's unpartitioned window only processes one row per non-empty partition.
        partitions_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partitions_df = partitions_df.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
        )
        manifest_df = shards_df.join(partitions_df, "part").selectExpr(
            "file", "before + start AS start", "n_tokens"
        )
        manifest_df.write.parquet(f"{folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

        def decode_shard(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(shard.lengths)
            columns = {
                "doc_id": shard.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": shard.lengths,
            }
            return split_batches(
                [
                    pa.record_batch(
                        {**columns, "ids": pack_binary(shard.tokens.decode(), offsets)}
                    )
                ],
                "ids",
            )

        return self._ask(
            self.manifest(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, begin: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[begin, end)``. Only overlapping shards are read."""

        def read_range(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
            local_positions = np.arange(
                max(begin - start, 0), min(end - start, shard.lengths.sum())
            )
            for positions in np.array_split(
                local_positions, len(local_positions) // 16_384 + 1
            ):
                tokens = shard.tokens.access(positions).astype(np.int64)
                yield pa.record_batch({"position": start + positions, "token": tokens})

        overlapping_df = self.manifest().where(
            (col("start") < end) & (col("start") + col("n_tokens") > begin)
        )
        return self._ask(overlapping_df, read_range, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested ``token`` with its ``count`` in the corpus."""

        def count_tokens(shard: Shard, _: int) -> Iterator[pa.RecordBatch]:
            for token in set(tokens):
                yield pa.record_batch(
                    {"token": [token], "count": [shard.tokens.count(token)]}
                )

        shard_counts_df = self._ask(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
            positions = shard.tokens.positions(token)
            offsets = lengths_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            yield pa.record_batch(
                {
                    "position": start + positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": positions - offsets[doc_indices],
                }
            )

        return self._ask(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _ask(
        self,
        shards_df: DataFrame,
        query_fn: Callable[[Shard, int], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_input_stream(f"{folder}/{entry['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from query_fn(shard, entry["start"])

        return shards_df.repartition(
            get_shuffle_partitions(self.spark), "file"
        ).mapInArrow(query_partition, schema)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> Shard:
        doc_ids, ids, lengths = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        return Shard(doc_ids, lengths, WaveletMatrix.of(ids))

    for chunk in split_batches(
        dedup_consecutive_ids(batches), size=min(shard_tokens, ENCODE_BYTES)
    ):
        buffer.append(
            (chunk["doc_id"].to_numpy().copy(), *encoder.encode(chunk["text"]))
        )
        if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()
