"""Remove text that occurs elsewhere in the corpus, byte for byte, with a suffix array.

A repeat is a string of ``length`` bytes or more that starts at two places or
more, in one text or several. Every window of ``length`` bytes is filed under
the hash of one short string inside it, chosen by its content alone, so equal
windows always meet. Neighbouring windows mostly agree on that string; each run
of them is one segment, and only segments whose string occurs again are looked
at further, equal ones once.

Their windows form an enhanced suffix array: sorted suffixes and the common
prefix of each with the next. A scan with a stack yields its common-prefix
intervals, and those whose suffixes follow different bytes are the maximal
repeats, each with all its places. What they cover is removed; repeats are
judged on the input, not on what is left.

Where a large part of the corpus shares a passage, the text around it differs,
so very many different segments contain the same short string. Too many for one
suffix array, they are split further: the hashes of all their windows are
counted, and windows that recur are removed. Both ways remove the same bytes.

Null texts are empty. Texts shorter than ``length`` stay whole. Texts are taken
as UTF-8 bytes, so a removed run may begin inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.steps import stored
from edgelytics.llm.textblocks import BLOCK_BYTES, bounded_blocks, mix, powers, prefix_hashes, span_hashes, text_bytes
from edgelytics.session import bound_batches, fresh_state_path

REPEAT_BYTES = 200
#: Bytes of the short string that stands for a window.
ANCHOR_BYTES = 32
#: Segments around one short string that a single suffix array may hold.
MOST_SEGMENTS = 5000
_PLACE = np.uint64((1 << 31) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor: row, first window in the row, number of windows, and two hashes."""
    nothing = {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "anchor", "body")}
    if len(data) < length:
        return nothing
    prefix = prefix_hashes(data)
    count = len(data) - ANCHOR_BYTES + 1
    hashes = mix((prefix[ANCHOR_BYTES:] - prefix[:-ANCHOR_BYTES]) * powers(len(prefix))[1][:count])
    chosen = sliding_minimum((hashes & ~_PLACE) | np.arange(count, dtype=np.uint64), length - ANCHOR_BYTES + 1)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)[: len(chosen)]
    whole = np.arange(len(chosen)) + length <= offsets[row + 1]
    change = np.ones(len(chosen) + 1, dtype=bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1], cuts[1:]
    first, last = first[whole[cuts[:-1]]], last[whole[cuts[:-1]]]
    if not len(first):
        return nothing
    anchor = (chosen[first] & _PLACE).astype(np.int64)
    return {
        "row": row[first],
        "start": first - offsets[row[first]],
        "windows": last - first,
        "anchor": span_hashes(prefix, anchor, anchor + ANCHOR_BYTES).view(np.int64),
        "body": span_hashes(prefix, first, last + length - 1).view(np.int64),
    }


def corpus_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments of all texts (``doc``, ``text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            found = segments(*text_bytes(block["text"]), length)
            columns = [pa.array(found[n]) for n in ("anchor", "body", "start", "windows")]
            columns[2:] = [c.cast(pa.int32()) for c in columns[2:]]
            docs = block["doc"].take(pa.array(found["row"]))
            yield pa.RecordBatch.from_arrays([docs, *columns], ["doc", "anchor", "body", "start", "windows"])

    return texts.mapInArrow(cut, "doc long, anchor long, body long, start int, windows int")


def common_prefixes(prefix: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, at most ``most``, by binary search on hashes."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(prefix, left, left + middle) == span_hashes(prefix, right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def maximal_repeats(prefixes: list[int], before: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of a suffix array that are maximal repeats: length, first and last suffix.

    ``prefixes[i]`` is the common prefix of suffixes i and i + 1. ``before``
    tells what precedes each suffix; -1 differs from everything. An interval
    whose suffixes all follow the same byte is part of a longer repeat.
    """
    mixed = -1
    open_intervals: list[list[int]] = []  # common prefix, first suffix, what precedes all suffixes so far
    for i in range(len(prefixes) + 1):
        common = prefixes[i] if i < len(prefixes) else 0
        first, kind = i, before[i]
        while open_intervals and open_intervals[-1][0] > common:
            size, first, seen = open_intervals.pop()
            kind = seen if seen == kind else mixed
            if kind == mixed:
                yield size, first, i
        if open_intervals and open_intervals[-1][0] == common:
            if open_intervals[-1][2] != kind:
                open_intervals[-1][2] = mixed
        elif common >= length:
            open_intervals.append([common, first, kind])


def repeats_among(
    bodies: pa.Array, windows: np.ndarray, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats among segments: the segment, place and length of every occurrence.

    A segment with copies is a repeat as a whole.
    """
    data, offsets = text_bytes(bodies)
    prefix = prefix_hashes(data)
    segment = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[segment] + place
    values = span_hashes(prefix, start, start + length)
    order = np.argsort(values, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = values[order][1:] != values[order][:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    # What precedes a window is told by the group of the window before it.
    before = np.concatenate([[-1], group[:-1]])
    before[place == 0] = -1
    cuts = np.flatnonzero(new)
    least, most = np.minimum.reduceat(before[order], cuts), np.maximum.reduceat(before[order], cuts)
    several = np.diff(np.append(cuts, len(order))) > 1
    chosen = np.flatnonzero((several & ((least != most) | (least < 0)))[group])

    raw = data.tobytes()
    ends = offsets[segment[chosen] + 1]
    suffixes = [raw[a:b] for a, b in zip(start[chosen].tolist(), ends.tolist(), strict=True)]
    array = chosen[sorted(range(len(chosen)), key=suffixes.__getitem__)]
    left, right = array[:-1], array[1:]
    room = np.minimum(offsets[segment[left] + 1] - start[left], offsets[segment[right] + 1] - start[right])
    prefixes = common_prefixes(prefix, start[left], start[right], room)
    longest = np.zeros(len(array), dtype=np.int64)
    groups = sorted(maximal_repeats(prefixes.tolist(), before[array].tolist(), length)) if len(array) else []
    for size, first, last in groups:
        longest[first : last + 1] = size
    array, longest = array[longest > 0], longest[longest > 0]
    copied = np.flatnonzero(copies > 1)
    return (
        np.concatenate([copied, segment[array]]),
        np.concatenate([np.zeros_like(copied), place[array]]),
        np.concatenate([windows[copied] + length - 1, longest]),
    )


def find_repeats(candidates: DataFrame, length: int) -> DataFrame:
    """Occurrences of maximal repeats in candidate segments, which lie sorted by anchor: ``body``, ``place``, ``size``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in anchor_groups(batches):
            windows, copies = (group[n].to_numpy().astype(np.int64) for n in ("windows", "copies"))
            segment, place, size = repeats_among(group["bytes"].combine_chunks(), windows, copies, length)
            bodies = group["body"].combine_chunks().take(pa.array(segment))
            columns = [bodies, pa.array(place, pa.int32()), pa.array(size, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["body", "place", "size"])

    ordered = candidates.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(search, "body long, place int, size int")


def find_recurring_windows(candidates: DataFrame, length: int, path: str) -> DataFrame:
    """What recurs of each candidate segment, from counts of window hashes: ``body``, ``place``, ``size``.

    All windows of a segment contain its anchor, so those that recur cover one
    unbroken span, from the first of them to the last.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "bytes"):
            data, offsets = text_bytes(block["bytes"])
            windows = block["windows"].to_numpy().astype(np.int64)
            segment = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = offsets[segment] + place
            values = span_hashes(prefix_hashes(data), start, start + length).view(np.int64)
            row = pa.array(segment)
            columns = [block["body"].take(row), block["copies"].take(row), pa.array(place, pa.int32()), pa.array(values)]
            yield pa.RecordBatch.from_arrays(columns, ["body", "copies", "place", "window"])

    windows = stored(candidates.mapInArrow(expand, "body long, copies long, place int, window long"), f"{path}/windows")
    # Counted before the join, which can split a window that a large part of the corpus shares.
    counted = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    again = stored(counted, f"{path}/recurring")
    first, last = F.min("place"), F.max("place")
    spans = windows.join(again, "window").groupBy("body").agg(first.alias("place"), (last - first + length).alias("size"))
    return spans.select("body", "place", F.col("size").cast("int"))


def anchor_groups(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Gather batches into tables of about ``limit`` bytes that never part an anchor's rows."""
    held: list[pa.RecordBatch] = []
    size = 0
    for block in bounded_blocks(batches, "bytes", limit // 2):
        held.append(block)
        size += block.nbytes
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def remove_spans(text: np.ndarray, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the given spans, and how many separate runs they make."""
    gone = np.zeros(len(text) + 1, dtype=np.int64)
    for span in spans:
        gone[span["start"]] += 1
        gone[span["start"] + span["size"]] -= 1
    inside = np.cumsum(gone[:-1]) > 0
    return text[~inside].tobytes(), int((inside & ~np.r_[False, inside[:-1]]).sum())


def repeated_spans(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """All rows plus ``spans``: the byte ranges (``start``, ``size``) of repeats in their ``text``.

    Spans may overlap; texts without repeats have null.
    """
    bound_batches(documents.sparkSession)
    path = fresh_state_path(documents.sparkSession, "repeated-text")
    keyed = documents.withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_doc").alias("doc"), F.col("text").cast("string").alias("text"))
    # Counted before the join, which can split an anchor that a large part of the corpus shares.
    every = stored(corpus_segments(texts, length), f"{path}/segments")
    counted = every.groupBy("anchor").count().where("count > 1")
    again = stored(counted.select("anchor", (F.col("count") > MOST_SEGMENTS).alias("crowded")), f"{path}/anchors")
    shared = stored(every.join(again, "anchor"), f"{path}/shared")

    first = F.min(F.struct("doc", "start", "windows")).alias("first")
    distinct = shared.groupBy("anchor", "body", "crowded").agg(F.count("*").alias("copies"), first)
    wanted = distinct.groupBy(F.col("first.doc").alias("doc"), "crowded").agg(
        F.collect_list(F.struct("anchor", "body", "copies", "first.start", "first.windows")).alias("wanted")
    )
    read = "anchor long, body long, copies long, windows int, bytes binary"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            rows = []
            for text, segs in zip(block["text"].to_pylist(), block["wanted"].to_pylist(), strict=True):
                raw = text.encode()
                for s in segs:
                    body = raw[s["start"] : s["start"] + s["windows"] + length - 1]
                    rows.append((s["anchor"], s["body"], s["copies"], s["windows"], body))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "body", "copies", "windows", "bytes"])

    wanted = stored(wanted, f"{path}/wanted")

    def holders(crowded: bool) -> DataFrame:
        # Equal rows share their key; one of them is enough here.
        chosen = wanted.where(F.col("crowded") == crowded).drop("crowded")
        return texts.join(chosen, "doc").mapInArrow(extract, read)

    repeats = stored(find_repeats(holders(False), length), f"{path}/repeats")
    if not again.where("crowded").isEmpty():
        recurring = stored(find_recurring_windows(holders(True), length, path), f"{path}/crowded-repeats")
        repeats = repeats.unionByName(recurring)
    places = shared.join(repeats, "body").select("doc", (F.col("start") + F.col("place")).alias("start"), "size")
    spans = places.distinct().groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.struct("start", "size")).alias("spans")
    )
    return keyed.join(stored(spans, f"{path}/spans"), "_doc", "left").drop("_doc")


def remove_repeated_text(documents: DataFrame, length: int = REPEAT_BYTES, as_text: bool = False) -> DataFrame:
    """All rows plus ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and ``kept``.

    ``kept`` holds the remaining bytes, or with ``as_text`` their text, without
    characters that a cut has broken. These names replace columns of the same name.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    names = [c for c in documents.columns if c not in (*results, "spans")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            data, offsets = text_bytes(block["text"])
            kept, runs = [], []
            for k, spans in enumerate(block["spans"].to_pylist()):
                left, count = remove_spans(data[offsets[k] : offsets[k + 1]], spans or [])
                kept.append(left)
                runs.append(count)
            sizes = np.diff(offsets)
            removed = sizes - np.fromiter(map(len, kept), np.int64, len(kept))
            last = pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary())
            found = [pa.array(sizes), pa.array(removed), pa.array(runs, pa.int64()), last]
            yield pa.RecordBatch.from_arrays([*(block[n] for n in names), *found], [*names, *results])

    rows = repeated_spans(documents.select(*names), length)
    types = dict(zip(results, ("long", "long", "long", "string" if as_text else "binary"), strict=True))
    schema = rows.select(*names).withColumns({c: F.lit(None).cast(t) for c, t in types.items()}).schema
    return rows.select(*names, "spans").mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once text repeated over 200 bytes or more is removed."""
    left = remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
