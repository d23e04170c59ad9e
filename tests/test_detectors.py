"""Anomaly detectors: distances against dense vectors, later rows, and the saved model as rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgelytics.operators import clustering as C
from edgelytics.operators import features as FT
from edgelytics.plans.records import stored_connections


def dense_assignment(detector, rows, encoder):
    """Distances over full standardized vectors."""
    encoded = encoder(detector.vocabulary, rows).transform(rows)
    return C.assign_clusters(FT.standardize(encoded, detector.moments), detector.centroids)


def by_line(df):
    return {(r.file_name, r.line_no): (r.cluster, r.distance) for r in df.collect()}


def test_records_of_one_file_are_dealt_out(spark, tmp_path):
    """One file with one row group still gives every task of a fit its share of the rows."""
    lines = spark.range(2000).selectExpr("'a.csv' file_name", "id line_no", "concat(id, ',tcp,http,SF,', id % 7, ',x') value")
    lines.coalesce(1).write.parquet(f"{tmp_path}/connection_records.parquet")
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")
    try:
        rows, fields = stored_connections(spark, str(tmp_path))
    finally:
        spark.conf.unset(smallest)
    assert (fields, rows.count()) == (6, 2000)
    assert rows.select(F.input_file_name()).distinct().count() > 1
