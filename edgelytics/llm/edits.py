"""Keep token counts current under edits without encoding whole texts again.

A text is cut before white space into segments of about 512 characters, whose
token counts are the leaves of a sum tree. An edit re-encodes only the segments
it touches, plus the one before where it meets their boundary, and updates the
sums above them. The tree is a plain array column: store it with the text and
later edits start from it.

Null texts have no segments and no tokens. Edits are character ranges of the
text as it stands; they may touch but not overlap, and null or missing edits
leave a text as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.textblocks import bounded_blocks
from edgelytics.llm.tokens import WordEncoder, default_tokenizer, word_encoder

SEGMENT_CHARS = 512
EDITS = "array<struct<start:int,stop:int,replacement:string>>"

#: What is masked before release, and with what. A pattern is tried only on texts that hold its hint.
MASKS = [
    ("@", re.compile(r"[^\s@<>,;:]+@[^\s@<>,;:]+\.\w+"), "[email]"),
    ("AKIA", re.compile(r"AKIA[0-9A-Z]{16}"), "[key]"),
    ("ghp_", re.compile(r"ghp_[0-9A-Za-z]{20,}"), "[key]"),
    ("+", re.compile(r"\+\d[\d ().-]{6,}\d"), "[phone]"),
]


def segment_ends(text: str, size: int = SEGMENT_CHARS) -> list[int]:
    """Where each segment ends; all but the first begin with a space."""
    ends, at = [], 0
    while at < len(text):
        cut = text.find(" ", at + size)
        at = cut if cut > 0 else len(text)
        ends.append(at)
    return ends


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Tree with the root at 1, node i's children at 2i and 2i + 1, and leaves in the second half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, dtype=np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return tree


def set_leaf(tree: np.ndarray, leaf: int, value: int) -> None:
    """Change one leaf and the sums on its path to the root."""
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def apply_edits(
    encoder: WordEncoder, text: str, ends: list[int], tree: np.ndarray, edits: list[dict]
) -> tuple[str, list[int], int]:
    """Edit the text and update its tree in place; returns the new text, segment ends and characters encoded."""
    starts = [0, *ends[:-1]]
    pieces = [text[a:b] for a, b in zip(starts, ends, strict=True)]
    regions: list[list] = []  # first segment, last segment, edits
    for edit in sorted(edits, key=lambda e: (e["start"], e["stop"])):
        first = max(0, int(np.searchsorted(starts, edit["start"], "right")) - 1)
        last = max(first, int(np.searchsorted(starts, edit["stop"], "left")) - 1)
        if edit["start"] == starts[first] and first:
            first -= 1  # its last word may now run on
        if regions and first <= regions[-1][1]:
            regions[-1][1] = max(last, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, last, [edit]])
    encoded = 0
    for first, last, changes in regions:
        parts, at = [], starts[first]
        for edit in changes:
            parts += [text[at : edit["start"]], edit["replacement"] or ""]
            at = edit["stop"]
        region = "".join([*parts, text[at : ends[last]]])
        encoded += len(region)
        pieces[first] = region
        set_leaf(tree, first, int(encoder.count([region])[0]))
        for k in range(first + 1, last + 1):
            pieces[k] = ""
            set_leaf(tree, k, 0)
    return "".join(pieces), np.cumsum([len(p) for p in pieces]).tolist(), encoded


def with_count_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``segment_ends`` and ``count_tree`` to rows with a ``text``."""
    names = [n for n in documents.columns if n not in ("segment_ends", "count_tree")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for block in bounded_blocks(batches, "text"):
            texts = [t or "" for t in block["text"].to_pylist()]
            ends = [segment_ends(t) for t in texts]
            counts = encoder.count([t[a:b] for t, e in zip(texts, ends, strict=True) for a, b in zip([0, *e], e)])
            firsts = np.cumsum([0, *map(len, ends)])
            trees = [sum_tree(counts[a:b]) for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(block[n] for n in names), pa.array(ends, pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int64()))],
                [*names, "segment_ends", "count_tree"],
            )

    rows = documents.select(*names)
    empty = {"segment_ends": F.lit(None).cast("array<int>"), "count_tree": F.lit(None).cast("array<bigint>")}
    return rows.mapInArrow(build, rows.limit(0).withColumns(empty).schema)


def recount_edited(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply the ``edits`` of each row of :func:`with_count_trees`.

    Returns ``doc_id``, the edited ``text`` with its new ``segment_ends`` and
    ``count_tree``, ``n_tokens_before``, ``n_tokens``, ``n_edits`` and
    ``n_chars_encoded`` (characters that had to be encoded again).
    """
    schema = (
        "doc_id long, text string, segment_ends array<int>, count_tree array<long>, "
        "n_tokens_before long, n_tokens long, n_edits int, n_chars_encoded long"
    )

    def recount(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for frame in frames:
            rows = []
            for doc, text, ends, tree, edits in frame.itertuples(index=False):
                tree = np.array(tree, dtype=np.int64)
                before, encoded, count = int(tree[1]), 0, 0 if edits is None else len(edits)
                if text and count:
                    text, ends, encoded = apply_edits(encoder, text, list(ends), tree, list(edits))
                rows.append((doc, text, ends, tree, before, int(tree[1]), count, encoded))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    chosen = counted.select(F.col("doc_id").cast("long"), "text", "segment_ends", "count_tree", "edits")
    return chosen.mapInPandas(recount, schema)


def masking_edits(texts: pd.Series) -> pd.Series:
    """Edits that mask addresses, phone numbers and access keys in a text."""

    def find(text: str | None) -> list[dict]:
        found, free = [], 0
        spans = [(m.span(), word) for hint, p, word in MASKS if text and hint in text for m in p.finditer(text)]
        for (start, stop), word in sorted(spans):
            if start >= free:
                found.append({"start": start, "stop": stop, "replacement": word})
                free = stop
        return found

    return texts.map(find)


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after masking personal data and keys."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = with_count_trees(documents, default_tokenizer())
    counted = counted.withColumn("edits", F.pandas_udf(masking_edits, EDITS)("text"))
    return recount_edited(counted, default_tokenizer()).select(
        "doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_chars_encoded"
    )
