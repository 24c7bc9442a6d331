"""Storage for tokenised documents as wavelet matrix files that can be searched without decoding.

A store is a directory. Each file in ``shards`` is one shard: a compressed, single-row Parquet file
with the matrix's bit-planes and rank directories, the document IDs and their end offsets.
Spark handles the I/O, so any file system is supported and failed tasks leave no partial
output. ``starts`` holds the global token offset of each writer task's first shard.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablefeed.llm.frames import (
    map_batches,
    broadcast_per_worker,
    read_vocabulary,
    select_texts,
)
from tablefeed.llm.pretokens import (
    ENCODED_BYTES,
    ChunkEncoder,
    ids_to_ragged,
    uses_split_pattern,
)
from tablefeed.llm.ragged import RaggedArray, slice_batches, numbers
from tablefeed.llm.wavelet import WaveletMatrix
from tablefeed.plans.staging import get_shuffle_partitions

SHARD_TOKENS = 2**21

_SHARD_SCHEMA = "writer int, start long, n_tokens long, doc_ids array<long>, ends array<long>, planes array<binary>"
_WRITER_STARTS_SCHEMA = "writer int, writer_start long"
_CHUNKS_PER_CALL = 256


class Shard(NamedTuple):
    """A wavelet matrix of complete documents. ``start`` is the global position of its first token."""

    matrix: WaveletMatrix
    doc_ids: np.ndarray
    offsets: np.ndarray
    start: int

    @classmethod
    def of_row(cls, row: pa.RecordBatch | pa.Table) -> Shard:
        matrix = WaveletMatrix.of_planes(
            row["planes"][0].as_py(), row["n_tokens"][0].as_py()
        )
        doc_ids, ends = (numbers(row[name][0].values) for name in ("doc_ids", "ends"))
        return cls(matrix, doc_ids, np.append(0, ends), row["start"][0].as_py())

    @classmethod
    def open(cls, file: str) -> Shard:
        """Read a shard file without Spark. The returned ``start`` is relative to the writer task's first token."""
        return cls.of_row(pq.read_table(file))


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write in ascending document ID order.

    A shard is closed after the document that brings it to ``shard_tokens``. Null or empty text is stored
    as just ``end_id``. Rows with duplicate IDs are all stored, ordered by text hash, and rows with a null
    ID are dropped. Other columns are ignored, and empty input produces an empty store. ``path`` must
    not already exist. The texts are shuffled once.
    """
    if end_id < 0 or not 0 < shard_tokens <= 2**28:
        raise ValueError(
            "end_id must not be negative, and shard_tokens must be from 1 to 2**28"
        )
    spark = docs.sparkSession
    get_encoder = broadcast_per_worker(
        spark, _build_library_encoder, read_vocabulary(tokenizer_file)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (numbers(batch["doc_id"]), get_encoder()(batch["text"]))
            for batch in slice_batches(batches, ENCODED_BYTES)
        )
        start = 0
        for doc_ids, token_rows in _group_into_shards(encoded, end_id, shard_tokens):
            yield _build_shard_row(
                TaskContext.get().partitionId(), start, doc_ids, token_rows
            )
            start += len(token_rows.values)

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = select_texts(docs, id_column, text_column).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    shards = map_batches(
        texts.sortWithinPartitions(*sort_keys), build_shards, _SHARD_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        f"{path}/shards"
    )

    # The unpartitioned window is safe because it only processes one row per writer task.
    totals_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("writer")
        .agg(F.sum("n_tokens").alias("size"))
    )
    writer_start = F.sum("size").over(Window.orderBy("writer")) - F.col("size")
    totals_df.select("writer", writer_start.alias("writer_start")).write.parquet(
        f"{path}/starts"
    )
    return TokenStore(spark, path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for :func:`write_tokens` output. Positions are global and zero-based. No method shuffles shards."""

    spark: SparkSession
    path: str

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids``. If ``packed``, ``ids`` is binary (little-endian int32 values)."""

        def decode_documents(shard: Shard) -> Iterator[dict]:
            token_rows = RaggedArray(shard.matrix.ids().astype("<i4"), shard.offsets)
            ids = (
                token_rows.to_binary().cast(pa.binary())
                if packed
                else token_rows.to_lists()
            )
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "ids": ids,
            }

        ids_type = "binary" if packed else "array<int>"
        return _map_shards(
            self._shards(), decode_documents, f"doc_id long, start long, ids {ids_type}"
        )

    def access(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` for ``[start, stop)``, reading only overlapping shards' bit-planes."""

        def read_range(shard: Shard) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            for chunk in np.array_split(positions, len(positions) // 2**16 + 1):
                yield {
                    "position": shard.start + chunk,
                    "token": shard.matrix.access(chunk).astype(np.int32),
                }

        return _map_shards(
            self._shards_between(start, stop), read_range, "position long, token int"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token``, using two rank queries per bit-plane of each shard."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            shard_counts = np.array(
                [shard.matrix.count(token) for token in tokens], np.int64
            )
            yield {"token": np.array(tokens, np.int32), "occurrences": shard_counts}

        counts_df = _map_shards(
            self._shards(), count_tokens, "token int, occurrences long"
        )
        return counts_df.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``doc_id``, ``position`` and the ``offset`` within the document for each occurrence of ``token``."""

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            offsets = positions - shard.offsets[doc_indices]
            yield {
                "doc_id": shard.doc_ids[doc_indices],
                "position": shard.start + positions,
                "offset": offsets,
            }

        return _map_shards(
            self._shards(), find_occurrences, "doc_id long, position long, offset long"
        )

    def _shards(self) -> DataFrame:
        starts = self.spark.read.schema(_WRITER_STARTS_SCHEMA).parquet(
            f"{self.path}/starts"
        )
        shards = (
            self.spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{self.path}/shards")
            .join(F.broadcast(starts), "writer")
        )
        return shards.withColumn("start", F.col("writer_start") + F.col("start"))

    def _shards_between(self, start: int, stop: int) -> DataFrame:
        """Return shards overlapping ``[start, stop)``, pruning the scan with bounds read from the metadata columns."""
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")
        starts = F.broadcast(
            self.spark.read.schema(_WRITER_STARTS_SCHEMA).parquet(f"{self.path}/starts")
        )
        writer = F.col("writer")
        local_start = F.col("start")
        global_start = F.col("writer_start") + F.col("start")
        overlapping_df = shards.join(starts, "writer").where(
            (global_start < stop) & (global_start + F.col("n_tokens") > start)
        )
        first, last = overlapping_df.agg(
            F.min(F.struct(writer, local_start)), F.max(F.struct(writer, local_start))
        ).first()
        if first is None or stop <= start:
            return shards.limit(0)
        lower_bound_filter = (writer > first.writer) | (
            (writer == first.writer) & (local_start >= first.start)
        )
        upper_bound_filter = (writer < last.writer) | (
            (writer == last.writer) & (local_start <= last.start)
        )
        return (
            shards.where(lower_bound_filter & upper_bound_filter)
            .join(starts, "writer")
            .withColumn("start", global_start)
        )


def _map_shards(
    shards: DataFrame, func: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from map(
                    pa.record_batch, func(Shard.of_row(batch[index : index + 1]))
                )

    return map_batches(shards, process_batches, schema)


def _build_library_encoder(vocabulary: bytes) -> Callable[[pa.Array], RaggedArray]:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> RaggedArray:
        encoded = tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return ids_to_ragged(encoding.ids for encoding in encoded)

    symbols = tokenizer.get_vocab(with_added_tokens=False)
    if not uses_split_pattern(json.loads(vocabulary)) or not all(
        map(symbols.__contains__, ByteLevel.alphabet())
    ):
        return encode_full_texts
    length_by_id = {token_id: len(symbol) for symbol, token_id in symbols.items()}
    length_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_chunks(chunks: list[str]) -> RaggedArray:
        """Encode chunks in batches to reduce call overhead, recovering chunk boundaries from token byte lengths."""
        batches = (
            [chunks[start : start + _CHUNKS_PER_CALL]]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = ids_to_ragged(encoding.ids for (encoding,) in encoded).values
        chunk_offsets = RaggedArray.of_bytes(
            pa.array(chunks, pa.large_string())
        ).offsets
        return RaggedArray(
            ids, np.searchsorted(byte_lengths[ids].cumsum(), chunk_offsets, "right")
        )

    return ChunkEncoder(encode_chunks).encode


def _group_into_shards(
    encoded: Iterator[tuple[np.ndarray, RaggedArray]], end_id: int, shard_tokens: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Group encoded documents into shards, appending ``end_id`` to each document."""
    doc_ids, token_rows, num_tokens = [], [], 0

    def build_shard() -> tuple[np.ndarray, RaggedArray]:
        unterminated = RaggedArray.of_lengths(
            np.concatenate(token_rows), list(map(len, token_rows))
        )
        values = np.insert(unterminated.values, unterminated.offsets[1:], end_id)
        return np.array(doc_ids), RaggedArray.of_lengths(
            values, unterminated.lengths + 1
        )

    for batch_ids, batch_rows in encoded:
        for doc_id, row in zip(batch_ids, batch_rows.rows()):
            doc_ids.append(doc_id)
            token_rows.append(row)
            num_tokens += len(row) + 1
            if num_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, token_rows, num_tokens = [], [], 0
    if token_rows:
        yield build_shard()


def _build_shard_row(
    writer_id: int, start: int, doc_ids: np.ndarray, token_rows: RaggedArray
) -> pa.RecordBatch:
    planes = [
        plane.to_bytes() for plane in WaveletMatrix.of_ids(token_rows.values).planes
    ]
    metadata = {
        "writer": pa.array([writer_id], pa.int32()),
        "start": [start],
        "n_tokens": [len(token_rows.values)],
    }
    return pa.record_batch(
        {
            **metadata,
            "doc_ids": [doc_ids],
            "ends": [token_rows.offsets[1:]],
            "planes": [planes],
        }
    )
