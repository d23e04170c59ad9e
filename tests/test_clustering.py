"""Encoding, moments, centroid assignment, scores and anomaly thresholds,
worked by hand, plus k-means laws on planted clusters. All rows here are
made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from edgelytics.operators import clustering as C
from edgelytics.operators import features as FT
from edgelytics.operators import records as RC
from edgelytics.sources.tables import LINE_FILE_SCHEMA

CSV = ["0,tcp,http,SF,1,5,normal", "0,udp,dns,SF,2,5,normal", "0,tcp,http,REJ,3,5,attack"]


@pytest.fixture(scope="module")
def connections(spark):
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(CSV)], LINE_FILE_SCHEMA)
    return RC.parse_connections(lines)


def encoded(connections):
    vocab = FT.Vocabulary.fit(connections, FT.CONNECTION_CATEGORIES)
    inputs = FT.connection_inputs(connections)
    return FT.encode(inputs, FT.connection_encoder(vocab, inputs), ["line_no", "label"]), vocab


def test_vocabulary_is_alphabetical(connections):
    vocab = FT.Vocabulary.fit(connections, FT.CONNECTION_CATEGORIES)
    assert vocab.labels == {"protocol": ["tcp", "udp"], "service": ["dns", "http"], "tcp_state": ["REJ", "SF"]}


def test_encode_first_row(connections):
    enc, _ = encoded(connections)
    row = enc.where("line_no = 1").select(vector_to_array("features").alias("f")).first().f
    assert row == [0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 1.0, 1.0, 5.0]


def test_unseen_category_is_an_all_zero_block(spark, connections):
    enc_model_vocab = FT.Vocabulary({"protocol": ["tcp"], "service": ["http"], "tcp_state": ["SF"]})
    inputs = FT.connection_inputs(connections)
    model = FT.connection_encoder(enc_model_vocab, inputs)
    row = FT.encode(inputs, model, ["line_no"]).where("line_no = 2").select(vector_to_array("features").alias("f"))
    assert row.first().f == [0.0, 0.0, 0.0, 1.0, 2.0, 5.0]


def test_population_moments_and_standardization(connections):
    enc, _ = encoded(connections)
    moments = FT.Moments.fit(enc)
    assert moments.n == 3
    std = FT.standardize(enc, moments)
    col = [r.f[7] for r in std.orderBy("line_no").select(F.col("features").alias("f")).collect()]
    assert col == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    constant = [r.f[8] for r in std.select(F.col("features").alias("f")).collect()]
    assert constant == [0.0, 0.0, 0.0]
    table = {r.pos: r for r in FT.feature_moments(enc).collect()}
    assert table[7].stddev == pytest.approx(math.sqrt(2 / 3))


def test_entropy_of_one_cluster(spark, connections):
    assigned = connections.withColumn("cluster", F.lit(0))
    assert C.entropy_score(assigned).first().score == pytest.approx(0.636514, abs=1e-6)


def test_distances_mean_and_threshold(spark):
    points = spark.createDataFrame([([x],) for x in (0.0, 1.0, 4.0, 10.0, 13.0)], "features array<double>")
    assigned = C.assign_clusters(points, C.Centroids([[0.0], [10.0]]))
    got = sorted((r.features[0], r.cluster, r.distance) for r in assigned.collect())
    assert got == [(0.0, 0, 0.0), (1.0, 0, 1.0), (4.0, 0, 4.0), (10.0, 1, 0.0), (13.0, 1, 3.0)]
    assert C.mean_distance_score(assigned).first().score == pytest.approx(1.6)
    threshold = C.threshold_value(assigned, top=2)
    assert threshold == 3.0
    assert [r.features[0] for r in C.flag_anomalies(assigned, threshold).collect()] == [4.0]
    assert C.threshold_value(assigned, top=100) == 0.0


def test_ties_go_to_the_lower_cluster(spark):
    points = spark.createDataFrame([([5.0],)], "features array<double>")
    assert C.assign_clusters(points, C.Centroids([[0.0], [10.0]])).first().cluster == 0


def test_planted_clusters_are_found(spark):
    rng = random.Random(7)
    centres = [(0.0, 0.0), (20.0, 0.0), (0.0, 20.0)]
    rows = [([cx + rng.gauss(0, 1), cy + rng.gauss(0, 1)], i) for i, (cx, cy) in enumerate(centres) for _ in range(60)]
    df = spark.createDataFrame(rows, "features array<double>, truth int").cache()
    model, cents = C.fit_kmeans(df, 3, tol=1e-6, seed=3)
    assigned = C.assign_with_model(df, model, cents).cache()
    # Each planted group lands in one cluster of its own.
    pairs = assigned.groupBy("truth").agg(F.countDistinct("cluster").alias("c"), F.first("cluster").alias("k")).collect()
    assert all(p.c == 1 for p in pairs) and len({p.k for p in pairs}) == 3
    # Every centre is the mean of its nearest rows, and sizes add up.
    means = assigned.groupBy("cluster").agg(
        F.avg(F.col("features")[0]).alias("x"), F.avg(F.col("features")[1]).alias("y"), F.count("*").alias("n")
    ).collect()
    for m in means:
        cx, cy = cents.centers[m.cluster]
        assert abs(cx - m.x) < 1e-3 and abs(cy - m.y) < 1e-3
    assert sum(m.n for m in means) == 180
    # The same seed gives the same centres.
    _, again = C.fit_kmeans(df, 3, tol=1e-6, seed=3)
    for a, b in zip(again.centers, cents.centers):
        assert a == pytest.approx(b)


def test_fewer_centres_than_k_for_few_distinct_points(spark):
    df = spark.createDataFrame([([1.0, 1.0],)] * 5 + [([2.0, 2.0],)] * 5, "features array<double>")
    _, cents = C.fit_kmeans(df, 5, tol=1e-6)
    assert cents.k <= 2


def test_large_models_assign_like_small_ones(spark, monkeypatch):
    points = spark.createDataFrame([([0.0, 1.0],), ([5.0, 5.0],), ([9.0, 8.0],)], "features array<double>")
    centres = C.Centroids([[0.0, 0.0], [10.0, 10.0], [10.0, 10.0]])
    small = C.assign_clusters(points, centres).collect()
    monkeypatch.setattr(C, "INLINE_MODEL_NUMBERS", 1)
    assert C.assign_clusters(points, centres).collect() == small


def test_categories_are_numbered_across_partitions(spark):
    names = [f"{chr(97 + i % 26)}{i}é" for i in range(3000)]
    rows = spark.createDataFrame([(n, n[:1] if i % 7 else None) for i, n in enumerate([*names, "", "Ω"])], "name string, letter string")
    table = FT.category_vocabulary(rows.union(rows), ["name", "letter"])
    expected = {"name": sorted([*names, "", "Ω"]), "letter": sorted({r.letter for r in rows.collect() if r.letter is not None})}
    found = {(r.feature, r.category): r.idx for r in table.collect()}
    assert found == {(f, c): i for f, labels in expected.items() for i, c in enumerate(labels)}
    assert table.count() == len(found)
    assert FT.Vocabulary.from_table(table).labels == FT.Vocabulary.fit(rows, ["name", "letter"]).labels == expected
    assert FT.category_vocabulary(rows.limit(0), ["name"]).count() == 0
