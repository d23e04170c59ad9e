"""Documents whose word n-gram sets are nearly equal, and the classes they form.

All n-grams share one global order, rare ones first. Two sets as alike as asked
must share an n-gram in the first few of that order, so only documents that
meet there are compared. Any fixed order gives all links, so it needn't be exact
throughout: n-grams in a fixed part of the hash range, half as large again as needed,
are ordered by their number of documents; then come all others, and last those
that a noticeable part of all documents holds. The order is cut into fragments;
each pair's overlap is counted per fragment and summed.

Only what decides the classes is compared. Documents with equal sets count as
one. Those that meet at an n-gram are first compared with a single one of them;
then every remaining pair whose members are still in different classes is
compared too. So no link between classes is missed, while a group of thousands
of near copies costs one comparison per copy, not one per pair. Where very many
sets meet, those with too many n-grams of their own to be like any other there
are left out first.

Null and empty texts have empty sets and link with nothing. A text with fewer
words than an n-gram is one n-gram as a whole. Sets are held as 64-bit hashes,
compared on 48 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.llm.components import connected_components
from edgelytics.llm.steps import stored
from edgelytics.llm.textblocks import LOWER, bounded_blocks, mix, ngram_hashes, text_bytes, words_of
from edgelytics.session import bound_batches, fresh_state_path

#: Counters that tell which n-grams more than one in ``COMMON`` documents holds. They only choose the order.
COUNTERS = 1 << 18
COMMON = 200
_CELLS = 1024
#: Where more sets than this meet at an n-gram, all their n-grams are counted before they are paired.
CROWD = 64
#: Fragments of the order, and how many of them are counted before pairs that can't be alike any more are let go.
FRAGMENTS, FIRST_FRAGMENTS = 8, 2


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, back to back, and the offsets of the texts."""
    data, offsets = text_bytes(column)
    words = words_of(LOWER[data], offsets)
    counts = np.bincount(words.row, minlength=len(offsets) - 1)
    hashes, rows = ngram_hashes(words, n), words.row[: max(0, len(words.row) - n + 1)]
    whole = words.row[n - 1 :] == rows
    parts, owners = [hashes[whole]], [rows[whole]]
    firsts = np.cumsum(counts) - counts
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        parts.append(ngram_hashes(words, size)[firsts[short]] + np.uint64(size))
        owners.append(short)
    hashes, rows = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019)), out=total[1:])
    return mix(np.diff(total[offsets]) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def count_ngrams(documents: DataFrame, n: int) -> np.ndarray:
    """Hashed counts of all n-grams of all documents; the result has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for block in bounded_blocks(batches, "text"):
            hashes, _ = ngram_sets(block["text"], n)
            total += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        cells = total.reshape(-1, _CELLS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells), dtype=np.int32)), pa.array([c.tobytes() for c in cells], pa.binary())],
            ["cell", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for cell, counts in zip(batch["cell"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[cell] = total.get(cell, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
            ["cell", "counts"],
        )

    schema = "cell int, counts binary"
    found = documents.select("text").mapInArrow(count, schema).repartition("cell").mapInArrow(add, schema)
    total = np.zeros((COUNTERS // _CELLS, _CELLS), dtype=np.int64)
    for row in found.toLocalIterator():
        total[row.cell] += np.frombuffer(row.counts, np.int64)
    return total.ravel()


def prefix_length(size, percent: int, hundredths_up=lambda x: -(-x // 100)):
    """How many of a set's first n-grams must hold one that any set as alike as asked has among its own."""
    return size - hundredths_up(size * percent) + 1


def first_ngrams(documents: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """What each set's first n-grams can be, before the numbers of documents are known.

    ``ngram, node`` (the set's key), ``size``, ``sent`` (how many rows the set
    has here) and ``tier``: 0 for n-grams that
    are ordered by their number of documents, 1 for others, 2 for ``common``
    ones. The last two are sent only by sets that have too few before them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(common))
    counted_to = np.uint64(min((1 << 64) - 1, (1 << 64) * 3 * (100 - percent) // 200))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(shared.value)
        seen: set[int] = set()  # sets this task has sent already
        for block in bounded_blocks(batches, "text"):
            hashes, offsets = ngram_sets(block["text"], n)
            keys, sizes = set_keys(hashes, offsets), np.diff(offsets)
            fresh = np.zeros(len(keys), dtype=bool)
            for k, key in enumerate(keys.tolist()):
                if sizes[k] and key not in seen:
                    seen.add(key)
                    fresh[k] = True
            row = np.repeat(np.arange(len(sizes)), sizes)
            chosen = fresh[row]
            hashes, row = hashes[chosen], row[chosen]
            order = mix(hashes)
            tier = np.where(order < counted_to, 0, 1)
            tier[is_common[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)] > 0] = 2
            by_order = np.lexsort((order, tier, row))
            hashes, row, tier = hashes[by_order], row[by_order], tier[by_order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            sent = (tier == 0) | (place < prefix_length(sizes, percent)[row])
            count = np.bincount(row[sent], minlength=len(sizes))
            row = row[sent]
            columns = [hashes[sent].view(np.int64), keys[row]]
            columns += [c.astype(np.int32) for c in (sizes[row], count[row], tier[sent])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FIRST)

    return documents.select("text").mapInArrow(find, "ngram long, node long, size int, sent int, tier int")


_FIRST = ["ngram", "node", "size", "sent", "tier"]


def meeting_points(first: DataFrame, percent: int) -> DataFrame:
    """The first n-grams of every set that other sets hold too: ``ngram``, ``node`` and ``size``.

    N-grams of one set alone come first in its order and take up places there.
    Rows of common n-grams are dealt out by set, as their numbers don't matter.
    """
    deal = F.when(F.col("tier") == 2, F.pmod("node", F.lit(1024))).otherwise(0)
    holders = Window.partitionBy("ngram", "deal")
    counted = first.withColumn("deal", deal).withColumns(
        {
            "holders": F.count(F.lit(1)).over(holders),
            "several": F.min("node").over(holders) != F.max("node").over(holders),
            "copy": F.coalesce(F.lag("node").over(holders.orderBy("node")) == F.col("node"), F.lit(False)),
        }
    )
    shared = counted.where((F.col("several") | (F.col("tier") == 2)) & ~F.col("copy"))
    held = F.when(F.col("tier") == 0, F.col("holders")).otherwise(0)
    needed = prefix_length(F.col("size"), percent, lambda x: F.ceil(x / 100))
    mine = Window.partitionBy("node")
    placed = shared.withColumns(
        {"place": F.row_number().over(mine.orderBy("tier", held, "ngram")), "left": F.count(F.lit(1)).over(mine)}
    )
    return placed.where(F.col("place") <= needed - F.col("sent") + F.col("left")).select("ngram", "node", "size")


def set_fragments(documents: DataFrame, n: int) -> DataFrame:
    """Each set cut at fixed places of the hash range: ``node``, ``fragment``, ``ngrams`` (6 bytes each)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            hashes, offsets = ngram_sets(block["text"], n)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            part = (hashes >> np.uint64(64 - (FRAGMENTS - 1).bit_length())).astype(np.int64)
            cuts = np.searchsorted(row * FRAGMENTS + part, np.arange((len(offsets) - 1) * FRAGMENTS + 1))
            short = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, 2:]).reshape(-1)
            packed = pa.Array.from_buffers(
                pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 6).astype(np.int32)), pa.py_buffer(short)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(set_keys(hashes, offsets), FRAGMENTS)),
                    pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(offsets) - 1)),
                    packed,
                ],
                ["node", "fragment", "ngrams"],
            )

    return documents.select("text").mapInArrow(cut, "node long, fragment int, ngrams binary")


def widen(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of packed fragments back to back, and how many each has."""
    data, offsets = text_bytes(column)
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = data.reshape(-1, 6)
    return wide.view(np.uint64).ravel(), np.diff(offsets) // 6


def lone_ngrams(fragments: DataFrame, nodes: DataFrame) -> DataFrame:
    """``lone``: how many n-grams each of the given sets shares with no other of them."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                values, sizes = widen(part["ngrams"])
                owners = np.repeat(part["node"].to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(owners)], ["ngram", "node"])

    rows = fragments.join(nodes, "node").select("node", "ngrams").mapInArrow(unpack, "ngram long, node long")
    alone = rows.groupBy("ngram").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    return alone.groupBy("node").agg(F.count("*").cast("int").alias("lone"))


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlap and sizes of the two fragments in each row (``a``, ``b``, ``left``, ``right``)."""

    for batch in batches:
        for first in range(0, len(batch), 2000):
            part = batch.slice(first, 2000)
            keys, lengths = [], []
            for side in ("left", "right"):
                values, sizes = widen(part[side])
                lengths.append(pa.array(sizes))
                # A row's number in the top bits keeps the rows of a slice apart.
                row = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                keys.append((mix(values) & np.uint64((1 << 52) - 1)) | (row << np.uint64(52)))
            both = np.sort(np.concatenate(keys))
            shared = both[1:][both[1:] == both[:-1]]
            counts = np.bincount((shared >> np.uint64(52)).astype(np.int64), minlength=len(part))
            columns = [part["a"], part["b"], pa.array(counts), *lengths]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "shared", "of_a", "of_b"])


def overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``shared`` n-grams of each pair in the given fragments, and how many each side has there."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("ngrams").alias("left"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("ngrams").alias("right"))
    rows = pairs.select("a", "b").join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "left", "right")
    counted = rows.mapInArrow(count_shared, "a long, b long, shared long, of_a long, of_b long")
    return counted.groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("shared", "of_a", "of_b")))


def similar_pairs(pairs: DataFrame, fragments: DataFrame, percent: int, path: str) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``, ``size_a``, ``size_b``) whose sets are as alike as asked.

    The first fragments already show that most pairs can't reach the overlap
    they need, even if they agreed on everything that is left.
    """

    def alike(overlap: Column) -> Column:
        return overlap * 100 >= (F.col("size_a") + F.col("size_b") - overlap) * percent

    first = overlaps(pairs, fragments.where(F.col("fragment") < FIRST_FRAGMENTS))
    most = F.col("shared") + F.least(F.col("size_a") - F.col("of_a"), F.col("size_b") - F.col("of_b"))
    possible = pairs.join(first, ["a", "b"]).where(alike(most)).drop("of_a", "of_b")
    possible = stored(possible.withColumnRenamed("shared", "before"), f"{path}-possible")
    rest = overlaps(possible, fragments.where(F.col("fragment") >= FIRST_FRAGMENTS))
    return stored(possible.join(rest, ["a", "b"]).where(alike(F.col("before") + F.col("shared"))).select("a", "b"), path)


def pairs_of(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose sizes alone do not rule them out."""
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return rows.where((F.col("a") != F.col("b")) & close).select("a", "b", "size_a", "size_b").distinct()


def similarity_classes(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that reach each other by links of at least ``percent`` Jaccard similarity.

    Returns for each row ``doc_id``, ``n_shingles`` (its set's size) and
    ``component_id`` (the smallest ``doc_id`` of its class).
    """
    spark = documents.sparkSession
    bound_batches(spark)
    path = fresh_state_path(spark, "similar-documents")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            hashes, offsets = ngram_sets(block["text"], n)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(set_keys(hashes, offsets)), pa.array(np.diff(offsets).astype(np.int64))],
                ["doc_id", "node", "n_shingles"],
            )

    sets = stored(texts.mapInArrow(describe, "doc_id long, node long, n_shingles long"), f"{path}/sets")

    common = count_ngrams(texts, n) * COMMON > sets.count() + 64 * COMMON
    points = stored(meeting_points(first_ngrams(texts, common, n, percent), percent), f"{path}/points")
    # Counted before the join, which can split an n-gram that a large part of the corpus shares.
    several = points.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1").select("ngram")
    meetings = stored(points.join(stored(several, f"{path}/several"), "ngram"), f"{path}/meetings")

    # The texts of all sets that meet another, one document for each.
    chosen = sets.join(meetings.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    needed = texts.join(stored(chosen.select("doc_id").distinct(), f"{path}/chosen"), "doc_id")
    fragments = stored(set_fragments(needed, n).dropDuplicates(["node", "fragment"]), f"{path}/fragments")

    first = stored(pairs_of(pairs_with_centre(meetings), percent), f"{path}/first")
    near = similar_pairs(first, fragments, percent, f"{path}/near")
    classes = stored(connected_components(near), f"{path}/classes")
    rest = stored(remaining_pairs(meetings, classes, fragments, percent, f"{path}/mixed"), f"{path}/rest")
    across = similar_pairs(rest, fragments, percent, f"{path}/across")
    final = stored(connected_components(near.unionByName(across)), f"{path}/final")

    classed = sets.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return classed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce(alone, "component_id").alias("component_id")
    )


def pairs_with_centre(meetings: DataFrame) -> DataFrame:
    """Pair the members of each n-gram with the one that meets others most often.

    The text that copies were made from holds all the n-grams they share, while
    every copy has some of its own, so this pairs copies with their source.
    """
    met = meetings.groupBy("node").agg(F.count("*").alias("met"))
    centres = meetings.join(met, "node").groupBy("ngram").agg(F.max(F.struct("met", "node", "size")).alias("centre"))
    return meetings.join(centres, "ngram").select(
        F.col("centre.node").alias("a"),
        F.col("node").alias("b"),
        F.col("centre.size").alias("size_a"),
        F.col("size").alias("size_b"),
    )


def remaining_pairs(meetings: DataFrame, classes: DataFrame, fragments: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs that meet at an n-gram while in different classes.

    At each n-gram one side of such a pair lies outside the largest class
    there, so only those members are paired with all others. ``most`` is the
    largest overlap that a set can have with any other at the same n-gram.
    """
    members = meetings.join(classes, "node", "left").select(
        "ngram", "node", "size", F.coalesce("component", "node").alias("class")
    )
    sizes = members.groupBy("ngram", "class").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    largest = sizes.groupBy("ngram").agg(
        F.max(F.struct("n", "class")).alias("top"),
        F.count("*").alias("classes"),
        F.sum("n").alias("members"),
        F.min("least").alias("least"),
    )
    mixed = stored(members.join(largest.where("classes > 1"), "ngram"), path)
    crowded = F.col("members") > CROWD
    lone = stored(lone_ngrams(fragments, mixed.where(crowded).select("node").distinct()), f"{path}-lone")
    most = F.col("size") - F.when(crowded, F.coalesce("lone", F.lit(0))).otherwise(0)

    def alike(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * 100 >= (size_a + size_b - overlap) * percent

    mixed = mixed.join(lone, "node", "left").withColumn("most", most)
    mixed = mixed.where(alike(F.col("most"), F.col("size"), F.greatest("least", "most")))
    outside = mixed.where("class != top.class").select(
        "ngram",
        F.col("node").alias("a"),
        F.col("size").alias("size_a"),
        F.col("class").alias("class_a"),
        F.col("most").alias("most_a"),
    )
    other = mixed.select("ngram", F.col("node").alias("b"), F.col("size").alias("size_b"), "class", "most")
    close = alike(F.least("most_a", "most"), F.col("size_a"), F.col("size_b"))
    pairs = outside.join(other, "ngram").where(close & (F.col("class_a") != F.col("class")))
    small = F.col("a") < F.col("b")
    found = pairs.select(
        "ngram",
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.when(small, F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
        F.when(small, F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"),
    )
    # What two sets share lies among the n-grams counted here or in the rest of one of them.
    counted = found.distinct().groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("met"))
    rest = F.ceil(F.greatest("size_a", "size_b") * percent / F.lit(100)) - 1
    most = F.least(F.col("met") + rest, "size_a", "size_b")
    return pairs_of(counted.where(most * 100 >= (F.col("size_a") + F.col("size_b") - most) * percent), percent)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85% of their distinct 4-word runs."""
    return similarity_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
