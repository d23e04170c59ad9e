"""Repetition rules: how much of a text sits in repeated word runs and lines.

Hashes of runs of several lengths come from one pass over the bytes of many
documents at once. A run of n + 1 words can repeat only where a run of n words
does, so each length looks only at what the one before it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.textblocks import (
    IS_SPACE,
    Words,
    bounded_blocks,
    mix,
    ngram_hashes,
    prefix_hashes,
    span_hashes,
    text_bytes,
    words_of,
)

#: Run lengths in words, and the largest share of a text's word characters that may lie in runs seen earlier in it.
RUN_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: The largest share of word characters in lines that equal an earlier line.
LINE_LIMIT = 0.30

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars")


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks lie in each span between neighbouring offsets."""
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[offsets])


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    again = later.copy()
    again[order[:-1]] |= same
    return again, later


def covered_words(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Words inside any run of ``length`` words that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All repetition measures of a block of texts, one value per text."""
    rows = len(offsets) - 1
    words: Words = words_of(data, offsets)
    n_words = np.bincount(words.row, minlength=rows)
    solid = ~IS_SPACE[data]
    letter = solid & ((data & 0xC0) != 0x80)  # the first byte of each code point
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(letter, out=letters[1:])
    length = letters[words.end] - letters[words.start]
    found = {
        "n_words": n_words,
        "word_chars": np.diff(letters[offsets]),
        "n_symbols": per_row(IS_SYMBOL[data], offsets),
    }

    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line_start, line_end = cuts[:-1], cuts[1:].copy()
    line_end -= (line_end > line_start) & (data[line_end - 1] == 0x0A)
    before = np.searchsorted(words.start, cuts)
    full = np.diff(before) > 0
    line_start, line_end = line_start[full], line_end[full]
    line_row = np.searchsorted(offsets, line_start, "right") - 1
    hashes = span_hashes(prefix_hashes(data), line_start, line_end)
    _, later = repeats(mix(hashes + line_row.astype(np.uint64)))
    found["n_dup_lines"] = np.bincount(line_row[later], minlength=rows)
    found["line_chars"] = np.bincount(
        line_row, weights=np.where(later, letters[line_end] - letters[line_start], 0), minlength=rows
    ).astype(np.int64)

    candidates = np.arange(len(words.row), dtype=np.int64)
    for n in sorted(RUN_LIMITS):
        candidates = candidates[candidates + n <= len(words.row)]
        candidates = candidates[words.row[candidates] == words.row[candidates + n - 1]]
        hashes = ngram_hashes(words, n)[candidates] + words.row[candidates].astype(np.uint64)
        again, later = repeats(mix(hashes))
        inside = covered_words(candidates[later], n, len(words.row))
        found[f"run_{n}"] = np.bincount(words.row, weights=length * inside, minlength=rows).astype(np.int64)
        if n == 5:
            inside = covered_words(candidates[again], n, len(words.row))
            found["n_repeat_words"] = np.bincount(words.row[inside], minlength=rows)
        candidates = candidates[again]
    return found


def repetition_measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text.

    Per document: ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols`` (markup-like characters); ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``line_chars`` (their characters);
    ``n_repeat_words`` (words in 5-word runs found twice or more); ``run_N``
    (characters in N-word runs seen earlier in the text). Null and empty texts
    measure zero throughout.
    """
    names = [*_COLUMNS, *(f"run_{n}" for n in RUN_LIMITS)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bounded_blocks(batches, "text"):
            found = measure(*text_bytes(block["text"]))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *(pa.array(found[n].astype(np.int64)) for n in names)], ["doc_id", *names]
            )

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, ", ".join([f"doc_id {kind}", *(f"{n} long" for n in names)]))


def judge_repetition(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``.

    ``kept`` also asks that repeated runs of each length and repeated lines
    stay within their share of the text's characters.
    """
    base = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    within = F.col("line_chars") <= F.col("word_chars") * LINE_LIMIT
    for n, limit in RUN_LIMITS.items():
        within = within & (F.col(f"run_{n}") <= F.col("word_chars") * limit)
    return measures.withColumns({"base_failed": base, "kept": ~base & within})


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_repetition(repetition_measures(documents))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "line_chars", *(f"run_{n}" for n in RUN_LIMITS))
