"""Euclidean k-means, nearest-centroid assignment, clustering scores and
distance-based anomaly detection.

Fitting uses ``pyspark.ml.clustering.KMeans`` (distributed Lloyd iterations
over cached vectors). Centroids are a model of ``k x d`` numbers: they are
brought to the driver, saved, and shipped to tasks either inside the plan
(small models) or as a broadcast join (large ones), never joined pairwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Models with more numbers than this are sent to the tasks as a matrix instead
# of travelling inside the plan as literals.
INLINE_MODEL_NUMBERS = 200_000
# Above this size a centroid table is joined by shuffle rather than broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass
class Centroids:
    """Cluster centres, indexed from 0."""

    centers: list[list[float]]

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def dims(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, [float(x) for x in c]) for i, c in enumerate(self.centers)],
            "cluster int, center array<double>",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centroids":
        return cls([list(r["center"]) for r in table.orderBy("cluster").collect()])


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _nearest_inline(df: DataFrame, centroids: Centroids, features_col: str) -> DataFrame:
    """Nearest centre by scanning a literal array of centres; ties to the lower index."""
    centers = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.array(*[F.lit(float(x)) for x in c]).alias("c"))
            for i, c in enumerate(centroids.centers)
        ]
    )
    dists = F.transform(
        centers,
        lambda s: F.struct(
            squared_distance(F.col(features_col), s["c"]).alias("d2"), s["i"].alias("i")
        ),
    )
    best = F.array_min(dists)
    return df.withColumns(
        {"cluster": best["i"].cast("int"), "distance": F.sqrt(best["d2"])}
    )


def _nearest_by_matrix(df: DataFrame, centroids: Centroids, features_col: str) -> DataFrame:
    """Nearest centre by comparing batches of rows with one centre after another; ties to the lower index."""
    shared = df.sparkSession.sparkContext.broadcast(np.array(centroids.centers, dtype=np.float64))

    @F.pandas_udf("cluster int, distance double")
    def nearest(features: pd.Series) -> pd.DataFrame:
        rows = np.array(features.tolist(), dtype=np.float64).reshape(len(features), shared.value.shape[1])
        best, cluster = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int32)
        for i, center in enumerate(shared.value):
            squared = ((rows - center) ** 2).sum(axis=1)
            nearer = squared < best
            best[nearer], cluster[nearer] = squared[nearer], i
        return pd.DataFrame({"cluster": cluster, "distance": np.sqrt(best)})

    found = df.withColumn("_nearest", nearest(F.col(features_col)))
    return found.withColumns({"cluster": F.col("_nearest.cluster"), "distance": F.col("_nearest.distance")}).drop("_nearest")


def assign_clusters(df: DataFrame, centroids: Centroids, features_col: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower index) and the
    unsquared Euclidean ``distance`` to it, for centres given as numbers.

    ``features_col`` is ``array<double>``. Small models travel inside the
    plan; beyond ``INLINE_MODEL_NUMBERS`` numbers tasks get them as a matrix.
    """
    if centroids.k * max(centroids.dims, 1) > INLINE_MODEL_NUMBERS:
        return _nearest_by_matrix(df, centroids, features_col)
    return _nearest_inline(df, centroids, features_col)


def centroid_table(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """The centres as a table, broadcast when its size allows."""
    table = centroids.to_table(spark)
    if 8 * centroids.k * max(centroids.dims, 1) <= BROADCAST_BYTES:
        return F.broadcast(table)
    return table


def assign_with_model(
    df: DataFrame,
    model: KMeansModel,
    centroids: Centroids,
    features_col: str = "features",
    model_col: str | None = None,
) -> DataFrame:
    """Nearest centre by the fitted model, and the distance to that centre.

    The model picks the cluster from ``model_col`` (a vector column in the
    space it was fitted in; by default ``features_col`` as a vector). Spark
    ships the model's centres to the tasks. The centre in ``features_col``'s
    space comes from an equi-join on the cluster id, so each row meets
    exactly one centre.
    """
    if model_col is None:
        vectors = df.withColumn("_v", array_to_vector(F.col(features_col)))
        model_col = "_v"
    else:
        vectors = df
    predicted = (
        model.copy()
        .setFeaturesCol(model_col)
        .setPredictionCol("cluster")
        .transform(vectors)
        .withColumn("cluster", F.col("cluster").cast("int"))
    )
    if model_col == "_v":
        predicted = predicted.drop("_v")
    centers = centroid_table(df.sparkSession, centroids).withColumnRenamed("center", "_center")
    joined = predicted.join(centers, "cluster", "left")
    return joined.withColumn(
        "distance", F.sqrt(squared_distance(F.col(features_col), F.col("_center")))
    ).drop("_center")


def label_mean_centroids(df: DataFrame, label_col: str = "label", features_col: str = "features") -> tuple[list[str], Centroids]:
    """One centre per distinct label: the mean of its rows, in ascending label order.

    One aggregation with a vector mean per label; partial sums merge across
    tasks, so a label holding most rows is no hot spot.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Summarizer

    means = df.groupBy(label_col).agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col(features_col)))).alias("m")
    )
    rows = means.orderBy(label_col).collect()
    return [r[label_col] for r in rows], Centroids([list(map(float, r["m"])) for r in rows])


def fit_kmeans(
    df: DataFrame,
    k: int,
    tol: float = 1e-4,
    seed: int = 42,
    max_iter: int = 300,
    restarts: int = 1,
    features_col: str = "features",
) -> tuple[KMeansModel, Centroids]:
    """Euclidean k-means on an ``array<double>`` column.

    Spark returns fewer than ``k`` centres when there are fewer distinct
    points. With ``restarts > 1`` the fit with the lowest cost wins.
    """
    vectors = df.select(array_to_vector(F.col(features_col)).alias("_v"))
    return fit_kmeans_vectors(vectors, k, tol, seed, max_iter, restarts, "_v")


def fit_kmeans_vectors(
    vectors: DataFrame,
    k: int,
    tol: float = 1e-4,
    seed: int = 42,
    max_iter: int = 300,
    restarts: int = 1,
    features_col: str = "features",
) -> tuple[KMeansModel, Centroids]:
    """Euclidean k-means on a vector column (sparse vectors stay sparse).

    Pass a frame that is not itself persisted (its inputs may be): k-means
    then caches its own training vectors.
    """
    best = None
    for r in range(max(restarts, 1)):
        model = KMeans(
            k=k, tol=tol, seed=seed + r, maxIter=max_iter, featuresCol=features_col, initMode="k-means||"
        ).fit(vectors.select(features_col))
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    return model, Centroids([list(map(float, c)) for c in model.clusterCenters()])


def cluster_sizes(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """``cluster, center, size``: rows nearest to each centre (0 if none)."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centers = centroids.to_table(assigned.sparkSession)
    return (
        centers.join(sizes, "cluster", "left")
        .select("cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))
    )


def cluster_label_counts(assigned: DataFrame, label_col: str = "label") -> DataFrame:
    return (
        assigned.groupBy("cluster", label_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("cluster", label_col)
    )


def mean_distance_score(assigned: DataFrame) -> DataFrame:
    return assigned.agg(F.avg("distance").alias("score"))


def entropy_score(assigned: DataFrame, label_col: str = "label") -> DataFrame:
    """``-sum n_cl * ln(n_cl / n_c) / N`` over clusters and labels."""
    counts = assigned.groupBy("cluster", label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster")
    terms = counts.withColumn("n_c", F.sum("n").over(w)).select(
        (F.col("n") * F.log(F.col("n") / F.col("n_c"))).alias("t"), "n"
    )
    return terms.agg((-F.sum("t") / F.sum("n")).alias("score"))


def anomaly_threshold(assigned: DataFrame, top: int = 100) -> DataFrame:
    """The ``top``-th largest distance, repeats counted; the smallest with
    fewer rows. Spark keeps only ``top`` rows per task for the top-k."""
    return assigned.select("distance").orderBy(F.desc("distance")).limit(top).agg(
        F.min("distance").alias("threshold")
    )


def threshold_value(assigned: DataFrame, top: int = 100) -> float:
    row = anomaly_threshold(assigned, top).first()
    v = row["threshold"] if row else None
    return float(v) if v is not None else math.inf


def flag_anomalies(assigned: DataFrame, threshold: float) -> DataFrame:
    """Rows strictly farther than the threshold from their centre."""
    return assigned.where(F.col("distance") > F.lit(threshold))
