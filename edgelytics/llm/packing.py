"""Pack documents into fixed-length training sequences, best fit first.

Longest documents go first. Each goes to the open sequence that it fills most
tightly among those it may join: no sequence takes two documents of one
duplicate cluster, nor more of a source once that source fills over half of
it. Open sequences are kept in order of free space; where the tightest one is
barred, the search moves on to the next larger space until one fits.

Rows are dealt evenly over shards of bounded size that are packed independently.
Documents longer than a sequence fill whole sequences, and the rest is placed
like any document. Documents without tokens (null or empty texts) get one row
without a sequence. Null sources and clusters never conflict with each other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a training sequence.
SEQUENCE_WORDS = 4096
#: Documents packed together, about.
SHARD_ROWS = 20_000

PLACEMENT = "doc_id long, piece int, sequence string, position int, n_tokens int, source string"


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


class OpenSequences:
    """Sequences by free space, with bitmaps of the clusters they hold and the source each is closed to."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.spaces: list[int] = []  # free spaces that some sequence has, ascending
        self.at: dict[int, dict[int, list[int]]] = {}  # free space -> source closed to (-1: none) -> sequences
        self.clusters: list[int] = []
        self.by_source: list[dict[int, int]] = []

    def _file(self, sequence: int, space: int) -> None:
        closed = next((s for s, n in self.by_source[sequence].items() if s >= 0 and 2 * n > self.capacity), -1)
        if space not in self.at:
            self.at[space] = {}
            insort(self.spaces, space)
        self.at[space].setdefault(closed, []).append(sequence)

    def _take(self, length: int, source: int, bit: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence that the document may join, and its free space."""
        for k in range(bisect_left(self.spaces, length), len(self.spaces)):
            space = self.spaces[k]
            for closed, sequences in self.at[space].items():
                if closed == source and source >= 0:
                    continue
                for i in range(len(sequences) - 1, -1, -1):
                    if not self.clusters[sequences[i]] & bit:
                        found = sequences.pop(i)
                        if not sequences:
                            del self.at[space][closed]
                            if not self.at[space]:
                                del self.at[space]
                                self.spaces.pop(k)
                        return found, space
        return None

    def place(self, length: int, source: int, bit: int) -> tuple[int, int]:
        """Put a document into the best sequence, or a new one; returns it and the position inside."""
        found = self._take(length, source, bit)
        if found is None:
            found = len(self.clusters), self.capacity
            self.clusters.append(0)
            self.by_source.append({})
        sequence, space = found
        self.clusters[sequence] |= bit
        held = self.by_source[sequence]
        held[source] = held.get(source, 0) + length
        self._file(sequence, space - length)
        return sequence, self.capacity - space


def pack_rows(rows: pd.DataFrame, capacity: int, shard: str) -> pd.DataFrame:
    """Pack one shard: columns ``doc_id``, ``source``, ``cluster``, ``n_tokens``."""
    rows = rows.sort_values(["n_tokens", "cluster", "doc_id"], ascending=[False, True, True], kind="stable")
    sources = pd.factorize(rows["source"])[0]
    repeated = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
    clusters = pd.factorize(repeated)[0]  # only clusters met twice need a bit; -1: none
    bins, placed = OpenSequences(capacity), []
    facts = zip(rows["doc_id"], rows["source"], rows["n_tokens"], sources, clusters, strict=True)
    for doc, name, length, source, cluster in facts:
        if not length:
            placed.append((doc, 0, None, None, 0, name))
            continue
        bit = 1 << int(cluster) if cluster >= 0 else 0
        for piece, start in enumerate(range(0, int(length), capacity)):
            size = min(capacity, int(length) - start)
            sequence, position = bins.place(size, int(source), bit)
            placed.append((doc, piece, f"{shard}-{sequence}", position, size, name))
    found = pd.DataFrame(placed, columns=["doc_id", "piece", "sequence", "position", "n_tokens", "source"])
    return found.astype({"doc_id": "Int64", "position": "Int64"})


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_WORDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Place every document (``doc_id``, ``source``, ``cluster``, ``n_tokens``) in a sequence.

    Returns one row per piece: its ``sequence``, ``position`` inside, and ``n_tokens``.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A partition is one shard of about ``shard_rows`` short rows.
        parts = [f for f in frames if len(f)]
        if parts:
            yield pack_rows(pd.concat(parts), capacity, str(TaskContext.get().partitionId()))

    shards = max(1, -(-documents.count() // shard_rows))
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "cluster", "n_tokens")
    return rows.repartition(shards).mapInPandas(pack, PLACEMENT)


def packing_input(documents: DataFrame) -> DataFrame:
    """Lengths in words, with equal texts as one duplicate cluster."""
    return documents.select(
        "doc_id", "source", F.xxhash64("text").alias("cluster"), word_count(F.col("text")).alias("n_tokens")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(packing_input(spark.read.parquet(f"{data_dir}/documents.parquet")))
