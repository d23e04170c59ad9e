"""Token-id files: every id in the fewest bits its vocabulary needs.

A token file is a folder of Parquet parts written and committed by Spark, so a
lost executor leaves no half-written part. Each row is one block of whole
documents: their ids back to back in ``width`` bits each, the documents' ids,
and where each document ends. A document's ids are found without reading the
rest: ``unpack`` starts at any position, as position times width is its bit.

Nulls and empty texts become documents that hold only the end id. A null
``doc_id`` sorts first; equal ones stand side by side in order of their text's
hash. An empty table gives an empty file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.llm.textblocks import bounded_blocks
from edgelytics.llm.tokens import default_tokenizer, word_encoder
from edgelytics.session import fresh_state_path

BLOCK_SCHEMA = (
    "shard int, first long, n_ids long, width int, doc_ids array<long>, ends array<long>, packed binary"
)


def bits_needed(vocabulary_size: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary_size - 1``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` on, read from their own bytes only."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, start * width // 8).astype(np.uint32)
    first, last = start * width // 8, -(-(start + count) * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, last - first, first), bitorder="little")
    skip = start * width - first * 8
    bits = bits[skip : skip + count * width].reshape(count, width).astype(np.uint32)
    return (bits << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_token_file(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending id order.

    Rows are range-partitioned by id, and by text among equal ids, so a part
    holds one stretch of the order whatever the ids' distribution.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = bits_needed(max(encoder.vocabulary_size, end_id + 1))
        shard, first = TaskContext.get().partitionId(), 0
        for block in bounded_blocks(batches, "text"):
            ids, counts = encoder.encode(block["text"].to_pylist())
            ends = np.cumsum(counts + 1)
            full = np.insert(ids, np.cumsum(counts), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([first]),
                    pa.array([len(full)]),
                    pa.array([width], pa.int32()),
                    pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())),
                    pa.array([pack(full, width)], pa.binary()),
                ],
                ["shard", "first", "n_ids", "width", "doc_ids", "ends", "packed"],
            )
            first += len(full)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"]).astype("<u4")
                ends = np.array(row["ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first"] + starts),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["shard", "doc_id", "first", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per part of the file, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    found = blocks.mapInArrow(decode, "shard int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "shard").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """Random access: the token ids of a few documents, reading only the blocks that hold them."""
    wanted = F.array(*[F.lit(i).cast("long") for i in doc_ids])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path).where(F.arrays_overlap("doc_ids", wanted))
    found = {}
    for row in blocks.toLocalIterator():
        for k, doc in enumerate(row.doc_ids):
            if doc in doc_ids:
                start = row.ends[k - 1] if k else 0
                found[doc] = unpack(bytes(row.packed), row.width, start, row.ends[k] - start)
    return found


def corpus_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as a token file in the shared folder and describe every document read back from it."""
    path = fresh_state_path(spark, "token-file")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path, default_tokenizer(), end_id=2)
    return read_documents(spark, path)
