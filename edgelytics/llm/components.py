"""Connected components of a link table, by alternating star contractions.

Each round points every node's neighbours at the smallest node around it, so
long chains shrink quickly and a component ends as a star around its smallest
node. Rounds are written to the shared state folder, which cuts the lineage:
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelytics.session import fresh_state_path


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    ``links`` point from larger (``a``) to smaller (``b``) nodes. With
    ``larger_only``, each node moves its larger neighbours; else its smaller.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Nodes without links do not appear. Repeated, reversed and self links are harmless.
    """
    spark = links.sparkSession
    path = fresh_state_path(spark, "components")
    schema = "a long, b long"
    tidy = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tidy.distinct().write.parquet(f"{path}/0")
    mark = None
    for turn in range(1, 1000):
        current = spark.read.schema(schema).parquet(f"{path}/{turn - 1}")
        contracted = _contract(_contract(current, True), False).where("a != b").distinct()
        contracted.write.parquet(f"{path}/{turn}")
        stored = spark.read.schema(schema).parquet(f"{path}/{turn}")
        found = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark:
            break
        mark = found
    roots = stored.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
