"""Language identification with string kernels.

Two texts are alike if they hold the same byte n-grams, whatever their counts:
the kernel is the number of 1-, 2- and 3-grams present in both, over the
geometric mean of how many each has. Nyström landmarks turn it into a few
hundred features, on which one ridge regression per language is fitted. All
texts of a block are scored by two matrix products.

Training uses a bounded, hash-chosen sample of the labelled rows; every text is
scored whole. Null texts and texts without a letter are ``und`` with score 0. A
table without labelled rows gives ``und`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.textblocks import LOWER, bounded_blocks, text_bytes
from edgelytics.session import bound_batches

#: Hashed n-grams told apart.
DIMENSIONS = 8192
#: Texts of each language the classifier is fitted on, about.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 192
#: Texts scored at once, at 40 KB each.
BLOCK_TEXTS = 256
RIDGE = 0.05
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages, normalised landmark n-grams, and the weights of each landmark per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def ngram_presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed 1- to 3-grams each text holds, scaled to unit length."""
    rows = len(offsets) - 1
    present = np.zeros(rows * DIMENSIONS, dtype=bool)
    codes = LOWER[data].astype(np.uint32)
    base = np.repeat(np.arange(rows, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[offsets] = True
    gram, inside = codes, np.ones(len(data), dtype=bool)
    for n in (1, 2, 3):
        if n > 1:
            gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :]
            inside = inside[:-1] & ~starts[n - 1 : len(data)]
        slot = ((gram + np.uint32(n << 28)) * np.uint32(2654435761)) >> np.uint32(19)
        present[(base[: len(gram)] + slot)[inside]] = True
    found = present.reshape(rows, DIMENSIONS).astype(np.float32)
    size = found.sum(axis=1, keepdims=True)
    return found / np.sqrt(np.maximum(size, 1))


def fit_language_model(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit on the given texts, with landmarks drawn evenly from them."""
    languages = sorted(set(labels))
    rows = ngram_presence(*text_bytes(pa.array(texts, pa.string())))
    order = np.lexsort((np.arange(len(labels)), np.array(labels)))
    chosen = order[np.unique(np.linspace(0, len(labels) - 1, min(LANDMARKS, len(labels))).astype(int))]
    landmarks = rows[chosen]
    kernel = (rows @ landmarks.T).astype(np.float64)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    useful = values > values.max() * 1e-6
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    features = np.hstack([kernel @ whiten, np.ones((len(rows), 1))])
    codes = np.searchsorted(languages, labels)
    target = np.where(codes[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = 1.0 / np.bincount(codes, minlength=len(languages))[codes]
    weighted = features * weight[:, None]
    penalty = np.eye(features.shape[1]) * RIDGE * weight.sum() / features.shape[1]
    penalty[-1, -1] = 1e-9
    solution = np.linalg.solve(features.T @ weighted + penalty, weighted.T @ target)
    return LanguageModel(languages, landmarks, (whiten @ solution[:-1]).astype(np.float32), solution[-1])


def score_languages(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language's number for each text and its score from 0 to 1."""
    values = (ngram_presence(data, offsets) @ model.landmarks.T) @ model.weights + model.offset
    best = values.argmax(axis=1)
    return best, np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1)


def training_sample(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` different texts (``text``, ``lang``) of each language, chosen by a hash of the text.

    Copies count once, so that a text with very many can't outweigh the others or the driver's memory.
    """
    counts = labelled.groupBy("lang").agg(F.greatest(F.approx_count_distinct("text"), F.lit(1)).alias("n"))
    share = F.lit(float(per_language)) / F.col("n")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, of which the model holds a column each.
    chosen = labelled.join(F.broadcast(counts), "lang").where(chance < share)
    return chosen.select("text", "lang").distinct()


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to all rows; the text is the only column looked at."""
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [n for n in documents.columns if n not in ("lang_pred", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*shared.value.languages, UNDETERMINED])
        for block in bounded_blocks(batches, "text", rows=BLOCK_TEXTS):
            best, value = score_languages(shared.value, *text_bytes(block["text"]))
            letters = pc.fill_null(pc.match_substring_regex(block["text"], r"\p{L}"), False)
            known = letters.to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block[n] for n in names),
                    languages.take(pa.array(np.where(known, best, len(languages) - 1))),
                    pa.array(np.where(known, value, 0.0).astype(np.float64)),
                ],
                [*names, "lang_pred", "score"],
            )

    rows = documents.select(*names)
    schema = rows.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(score, schema)


def is_held_out(doc_id: Column) -> Column:
    """The fixed quarter of all documents that no classifier is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(documents: DataFrame) -> LanguageModel | None:
    """Fit on labelled texts outside the held-out quarter."""
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~is_held_out(F.col("doc_id"))
    rows = sorted(training_sample(documents.where(usable)).collect())
    return fit_language_model([r.text for r in rows], [r.lang for r in rows]) if rows else None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    found = predict_languages(rows, fit_on_documents(documents))
    return found.select("doc_id", "held_out", "lang_pred", "score")
