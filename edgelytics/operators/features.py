"""Feature encoding for clustering: category vocabularies, one-hot blocks,
population moments and standardization.

The vocabulary, the moments and the fitted centroids are *models*: their size
is set by the number of categories and dimensions, not by the row count, so
they are the only things brought to the driver. Rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.session import stored

# --------------------------------------------------------------------------
# Vocabularies
# --------------------------------------------------------------------------


def distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, category``: each column's different values."""
    named = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in columns]
    return df.select(F.inline(F.array(*named))).where(F.col("category").isNotNull()).distinct()


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, category, idx``: each column's distinct values, indexed from 0
    in ascending code-point order (Spark orders strings by their UTF-8 bytes,
    which is code-point order).

    Values are dealt to partitions by range and numbered there; the number of
    values in the partitions before is added, so no task holds a whole feature.
    """
    ranged = distinct_categories(df, columns).repartitionByRange("feature", "category")
    # Written, so that both passes below see the same ranges.
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "vocabulary")
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("feature", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("feature", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("feature", "part").orderBy("category"))
    numbered = ranged.withColumn("within", within).join(F.broadcast(offsets), ["feature", "part"])
    return numbered.select("feature", "category", (F.col("offset") + F.col("within") - 1).cast("int").alias("idx"))


@dataclass
class Vocabulary:
    """Categories per feature, in index order."""

    labels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """The vocabulary of some columns' values, numbered as in :func:`category_vocabulary`."""
        return cls._of(distinct_categories(df, columns).orderBy("feature", "category"))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        return cls._of(table.orderBy("feature", "idx"))

    @classmethod
    def _of(cls, ordered: DataFrame) -> "Vocabulary":
        rows = ordered.select("feature", "category").collect()
        labels: dict[str, list[str]] = {}
        for r in rows:
            labels.setdefault(r["feature"], []).append(r["category"])
        return cls(labels)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, c, i) for f, cats in self.labels.items() for i, c in enumerate(cats)]
        return spark.createDataFrame(rows, "feature string, category string, idx int")

    def width(self, feature: str) -> int:
        return len(self.labels.get(feature, []))


def one_hot_encoder(
    vocab: Vocabulary,
    categorical: Sequence[str],
    like: DataFrame,
    numeric_before: Sequence[str] = (),
    numeric_after: Sequence[str] = (),
) -> PipelineModel:
    """A fitted pipeline turning categories into one-hot blocks.

    Output ``features`` is ``numeric_before``, one block per categorical
    column as wide as its vocabulary, then ``numeric_after`` (double or
    vector columns). A value outside the vocabulary leaves its block all
    zero: the indexer gives it the extra last index and the encoder drops
    that level. ``like`` is any frame with the input columns; only its
    schema is read.
    """
    # One indexer per column: a multi-column indexer pads shorter label lists
    # to a common length, which would widen their blocks.
    # The encoder names its attributes after the labels and takes no empty name,
    # so every category and label gets the same first character.
    keys = ", ".join(f"concat('=', cast(`{c}` as string)) as `_{c}_key`" for c in categorical)
    keyed = SQLTransformer(statement=f"select *, {keys} from __THIS__")
    indexers = [
        StringIndexerModel.from_labels(
            [f"={label}" for label in vocab.labels.get(c, [])],
            inputCol=f"_{c}_key",
            outputCol=f"_{c}_idx",
            handleInvalid="keep",
        )
        for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in categorical],
        outputCols=[f"_{c}_vec" for c in categorical],
        dropLast=True,
    )
    # The encoder's sizes come from the indexers' column metadata, so fitting
    # it on an empty slice reads no rows.
    indexed = PipelineModel(stages=[keyed, *indexers]).transform(like.limit(0))
    fitted_encoder = encoder.fit(indexed)
    assembler = VectorAssembler(
        inputCols=[*numeric_before, *[f"_{c}_vec" for c in categorical], *numeric_after],
        outputCol="features",
    )
    return PipelineModel(stages=[keyed, *indexers, fitted_encoder, assembler])


def encode(df: DataFrame, model: PipelineModel, keep: Sequence[str]) -> DataFrame:
    """Apply an encoder and keep ``keep`` plus the ``features`` vector."""
    return model.transform(df).select(*keep, "features")


# --------------------------------------------------------------------------
# Connections and traps
# --------------------------------------------------------------------------

CONNECTION_CATEGORIES = ("protocol", "service", "tcp_state")
TRAP_CATEGORIES = ("device_type", "device_name", "market")


def connection_inputs(connections: DataFrame) -> DataFrame:
    """The first measure and the other measures as separate encoder inputs."""
    return connections.withColumns(
        {
            "_first": F.get(F.col("numeric"), 0),
            "_rest": array_to_vector(F.slice(F.col("numeric"), 2, F.size(F.col("numeric")) - 1)),
        }
    )


def connection_encoder(vocab: Vocabulary, like: DataFrame) -> PipelineModel:
    """Encoder for :func:`connection_inputs` rows."""
    return one_hot_encoder(vocab, CONNECTION_CATEGORIES, like, ["_first"], ["_rest"])


def trap_encoder(vocab: Vocabulary, like: DataFrame) -> PipelineModel:
    return one_hot_encoder(vocab, TRAP_CATEGORIES, like)


# --------------------------------------------------------------------------
# Moments and standardization
# --------------------------------------------------------------------------


@dataclass
class Moments:
    """Row count, mean and population standard deviation per dimension."""

    n: int
    mean: list[float]
    stddev: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features_col: str = "features") -> "Moments":
        """One distributed pass; partial sums merge exactly across partitions."""
        summary = df.select(
            Summarizer.metrics("count", "mean", "variance").summary(F.col(features_col)).alias("s")
        ).first()
        if summary is None or summary["s"] is None:
            return cls(0, [], [])
        s = summary["s"]
        n = int(s["count"])
        mean = [float(x) for x in s["mean"]]
        scale = (n - 1) / n if n > 0 else 0.0
        std = [max(float(v) * scale, 0.0) ** 0.5 for v in s["variance"]]
        return cls(n, mean, std)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, self.n, m, s) for i, (m, s) in enumerate(zip(self.mean, self.stddev))]
        return spark.createDataFrame(rows, "pos int, n bigint, mean double, stddev double")

    @classmethod
    def from_table(cls, table: DataFrame) -> "Moments":
        rows = table.orderBy("pos").collect()
        n = int(rows[0]["n"]) if rows else 0
        return cls(n, [float(r["mean"]) for r in rows], [float(r["stddev"]) for r in rows])


def feature_moments(df: DataFrame, features_col: str = "features") -> DataFrame:
    """``pos, n, mean, stddev`` per dimension, population deviation."""
    s = df.select(
        Summarizer.metrics("count", "mean", "variance").summary(F.col(features_col)).alias("s")
    ).select(
        F.col("s.count").alias("n"),
        vector_to_array(F.col("s.mean")).alias("mean"),
        vector_to_array(F.col("s.variance")).alias("variance"),
    )
    exploded = s.select(
        "n", F.posexplode(F.arrays_zip("mean", "variance")).alias("pos", "mv")
    )
    scale = F.when(F.col("n") > 0, (F.col("n") - 1) / F.col("n")).otherwise(F.lit(0.0))
    return exploded.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("n").cast("bigint").alias("n"),
        F.col("mv.mean").alias("mean"),
        F.sqrt(F.greatest(F.col("mv.variance") * scale, F.lit(0.0))).alias("stddev"),
    )


def scaler(moments: Moments, input_col: str = "features", output_col: str = "_scaled"):
    """Divide each coordinate by its deviation (1 where it is 0), keeping
    sparse vectors sparse.

    Standardizing also subtracts the mean, which makes one-hot vectors dense.
    Euclidean k-means and its distances do not change when every row moves
    by the same vector, so clustering can run on these scaled vectors and
    report centres shifted by :func:`scaled_shift`.
    """
    from pyspark.ml.feature import ElementwiseProduct
    from pyspark.ml.linalg import Vectors

    inv = [1.0 / s if s > 0 else 1.0 for s in moments.stddev]
    return ElementwiseProduct(scalingVec=Vectors.dense(inv), inputCol=input_col, outputCol=output_col)


def scaled_shift(moments: Moments) -> list[float]:
    """``scaled - standardized`` per coordinate: the mean over the deviation."""
    return [m / s if s > 0 else m for m, s in zip(moments.mean, moments.stddev)]


def standardize_array(features: Column, moments: Moments) -> Column:
    """``(x - mean) / stddev`` per coordinate, or ``x - mean`` where stddev is 0."""
    mean = F.array(*[F.lit(float(m)) for m in moments.mean])
    inv = F.array(*[F.lit(1.0 / s if s > 0 else 1.0) for s in moments.stddev])
    centred = F.zip_with(features, mean, lambda x, m: x - m)
    return F.zip_with(centred, inv, lambda x, k: x * k)


def standardize(df: DataFrame, moments: Moments, features_col: str = "features") -> DataFrame:
    """Replace a ``features`` vector with its standardized ``array<double>``."""
    return df.withColumn(features_col, standardize_array(vector_to_array(F.col(features_col)), moments))
