"""Turn raw documents into packed training sequences, one stage after another.

Every stage is written before the next reads it, so a failed run resumes from
whole tables and a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.language import UNDETERMINED, fit_on_documents, predict_languages
from edgelytics.llm.mixing import mix_sources
from edgelytics.llm.packing import pack_documents, packing_input
from edgelytics.llm.repeated_text import remove_repeated_text
from edgelytics.llm.similar_documents import similarity_classes
from edgelytics.session import fresh_state_path

#: Texts that no language's classifier claims with at least this score are not prose in a known language.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told.

    Without a single labelled text nothing can be learned, which is an error
    unless the table is empty: every document would be dropped.
    """
    model = fit_on_documents(docs)
    if model is None and not docs.isEmpty():
        raise ValueError("no document has both a text and a language label to learn from")
    found = predict_languages(docs, model)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80% of their 5-word runs, keep the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by id and text, and
    exactly one row of each class is kept.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = similarity_classes(keyed.select(F.col("_row").alias("doc_id"), "text"), n=5, percent=80)
    members = classes.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = keyed.select("_row", "doc_id").distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    chosen = members.join(ids, "_row").groupBy("component_id").agg(F.min(rank).alias("first")).select("first._row")
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text repeated over 200 bytes or more, and documents of which nothing is left."""
    left = remove_repeated_text(docs, as_text=True).withColumn("text", F.col("kept"))
    return left.withColumn("n_chars", F.length("text").cast("long")).where("trim(text) != ''").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources up to twice, so that large ones weigh less."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(packing_input(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated text removal", remove_repeats),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    path = fresh_state_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
