"""Near-duplicate embeddings, found with a pruned neighbour graph.

Vectors are dealt to the shards of their nearest cluster centres, so that
shards overlap. Each shard links its vectors to diverse neighbours (robust
pruning), and every vector's lists from all its shards are united. A greedy
search then walks from the shard's medoid towards each vector, and where it
meets vectors within range it expands through their neighbours until no more
are found. Pairs are verified in double precision.

A large group of similar vectors spreads over many shards. Each vector is
therefore also looked up in shards it does not belong to, where a sampled
vector shows that its group goes on. The partners found for a bounded set of
vectors are compared with brute force. If recall falls short, the search is
repeated with a wider beam in every shard that can hold a partner at all; if
that is not enough either, it is an error. An empty table gives an empty
result.

No task grows with the table: a shard with very many members, whether centres
are few for the table or its vectors nearly equal, is cut at random into parts
with a graph each, and every vector is looked up in all of them.

Equal vectors count as one in the graph, with their number as weight. Vectors
that are null, zero, of another length than most, or hold null or non-finite
components link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.llm.components import connected_components
from edgelytics.session import fresh_state_path

MIN_COSINE = 0.95
#: Vectors in a shard before overlap, about, and the shards that each vector joins.
SHARD_ROWS = 2000
OVERLAP = 3
#: The centres are fitted on this many vectors at most; every vector is indexed.
FIT_ROWS = 20_000
MAX_CENTRES = 4096
#: Neighbours kept per vector and shard, candidates they are pruned from, and how much nearer a detour must be.
DEGREE, POOL, STRETCH = 24, 56, 1.2
#: Beam widths tried in turn until the audited recall is reached, and whether all possible shards are searched.
SEARCHES = ((24, False), (96, True))
#: Members that one graph holds, about; a shard with more is cut into parts, and vectors are looked up in each.
PART_ROWS = 16_000
#: Vectors looked up in one task, about; a shard that more vectors visit is searched by several tasks.
TASK_ROWS = 20_000
MIN_RECALL = 0.97
AUDIT_ROWS = 500
_BLOCK = 256


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as a unit-length double matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def vector_key(embedding: Column) -> Column:
    """A hash that equal vectors share; none for those with null or non-finite entries, which a hash may skip."""
    sound = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.xxhash64(embedding.cast("array<double>")))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector: ``node`` (smallest id), ``copies``, ``embedding``, and its ``key``."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where(vector_key(F.col("embedding")).isNotNull())
    rows = rows.where(F.expr("exists(embedding, x -> x != 0)"))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = rows.where(F.size("embedding") == (lengths.n if lengths else 0))
    return same.groupBy(vector_key(F.col("embedding")).alias("key")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )


def fit_centres(distinct: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster centres of a bounded, hash-chosen sample, and the sample."""
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(FIT_ROWS).select("embedding").toArrow()
    points = matrix(sample["embedding"])
    wanted = max(1, min(MAX_CENTRES, count // SHARD_ROWS, len(points)))
    centres = points[np.linspace(0, len(points) - 1, wanted).astype(int)]
    for _ in range(12):
        nearest = (points @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-12), centres)
    return centres, points


def deal_to_shards(distinct: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add to each vector ``shards``, the shards it belongs to."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)
    joined = min(OVERLAP, len(centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(matrix(batch["embedding"]) @ shared.value.T), axis=1)[:, :joined]
                lists = pa.array(list(np.sort(order, axis=1).astype(np.int32)), pa.list_(pa.int32()))
                columns = [batch["node"], batch["copies"], batch["embedding"], lists]
                yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "embedding", "shards"])

    rows = distinct.select("node", "copies", "embedding")
    return rows.mapInArrow(deal, "node long, copies long, embedding array<double>, shards array<int>")


def shards_in_reach(
    points: np.ndarray, centres: np.ndarray, sample: np.ndarray, min_cosine: float, everywhere: bool
) -> np.ndarray:
    """Which shards (columns) to search for partners of each vector (rows).

    These are the shards of sampled vectors so near that both can share a
    partner. With ``everywhere``, they are all shards whose centre can be the
    nearest one of a partner.
    """
    near = points @ centres.T
    if everywhere:
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        # A partner lies at most this far beyond the plane halfway between two centres.
        margin = np.sqrt(1 - min_cosine**2) if min_cosine > 0 else 1.0
        return near.max(axis=1, keepdims=True) - near <= margin * apart[home] + 1e-9
    reach = np.zeros(near.shape, dtype=bool)
    row, met = np.nonzero(points.astype(np.float32) @ sample.T.astype(np.float32) >= 2 * min_cosine**2 - 1)
    reach[row, (sample @ centres.T).argmax(axis=1)[met]] = True
    return reach


def find_visits(
    dealt: DataFrame, centres: np.ndarray, sample: np.ndarray, min_cosine: float, everywhere: bool
) -> DataFrame:
    """Per vector ``visits``: the shards to search for its partners besides those it belongs to."""
    shared = dealt.sparkSession.sparkContext.broadcast((centres, sample))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _BLOCK * 4):
                block = batch.slice(first, _BLOCK * 4)
                reach = shards_in_reach(matrix(block["embedding"]), *shared.value, min_cosine, everywhere)
                np.put_along_axis(reach, np.array(block["shards"].to_pylist()), False, axis=1)
                lists = pa.array([np.flatnonzero(r).astype(np.int32) for r in reach], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([block["node"], lists], ["node", "visits"])

    return dealt.select("node", "embedding", "shards").mapInArrow(visit, "node long, visits array<int>")


def prune(points: np.ndarray, mine: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Robust pruning: keep near candidates that no kept one lies much nearer to. Missing neighbours are -1."""
    near = np.einsum("pd,pcd->pc", points[mine], points[pool])
    order = np.argsort(-near, axis=1, kind="stable")
    pool, near = np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1)
    distance = np.sqrt(np.maximum(2 - 2 * near, 0))
    vectors = points[pool]
    between = np.sqrt(np.maximum(2 - 2 * (vectors @ vectors.transpose(0, 2, 1)), 0))
    alive = pool != mine[:, None]
    kept = np.full((len(mine), DEGREE), -1)
    rows = np.arange(len(mine))
    for k in range(DEGREE):
        best = alive.argmax(axis=1)
        found = alive[rows, best]
        if not found.any():
            break
        kept[found, k] = pool[rows, best][found]
        alive &= ~((STRETCH * between[rows, best] <= distance) & found[:, None])
        alive[rows, best] = False
    return kept


def shard_parts(dealt: DataFrame) -> DataFrame:
    """``shard`` and ``parts``, the number of graphs its members are cut into. There are as many rows as centres."""
    members = dealt.select(F.explode("shards").alias("shard")).groupBy("shard").count()
    return members.select("shard", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))


def part_of(node: str) -> Column:
    """The part of its shard that a member belongs to."""
    return F.pmod(F.xxhash64(node, F.lit(2)), F.col("parts")).cast("int")


def build_graph(table: pa.Table) -> pa.Table:
    """Pruned neighbour lists of one part of a shard: nearest candidates plus far ones that keep the graph walkable."""
    points, nodes = matrix(table["embedding"]), table["node"].to_numpy()
    n = len(points)
    far = np.random.default_rng(7).integers(0, n, (n, 24))
    lists = []
    for first in range(0, n, _BLOCK):
        mine = np.arange(first, min(n, first + _BLOCK))
        near = points[mine] @ points.T
        width = min(POOL, n)
        pool = np.argpartition(-near, width - 1, axis=1)[:, :width]
        lists += [nodes[k[k >= 0]] for k in prune(points, mine, np.hstack([pool, far[mine]]))]
    return pa.table({"node": nodes, "neighbours": pa.array(lists, pa.list_(pa.int64()))})


def walk(points: np.ndarray, graph: np.ndarray, target: np.ndarray, start: int, beam: int) -> np.ndarray:
    """Greedy search for all of ``target`` at once; returns the best vectors met by each."""
    rows = np.arange(len(target))
    seen = np.zeros((len(target), len(points)), dtype=bool)
    seen[:, start] = True
    held = np.full((len(target), beam), -1)
    held[:, 0] = start
    near = np.full((len(target), beam), -2.0, dtype=points.dtype)
    near[:, 0] = target @ points[start]
    done = np.zeros((len(target), beam), dtype=bool)
    while True:
        waiting = np.where(done | (held < 0), -3.0, near)
        best = waiting.argmax(axis=1)
        live = np.flatnonzero(waiting[rows, best] > -3.0)
        if not len(live):
            return held
        done[live, best[live]] = True
        step = graph[held[live, best[live]]]
        row, place = np.nonzero((step >= 0) & ~seen[live[:, None], step])
        fresh, asking = step[row, place], live[row]
        seen[asking, fresh] = True
        step, found = np.full(step.shape, -1), np.full(step.shape, -2.0, dtype=points.dtype)
        step[row, place] = fresh
        found[row, place] = np.einsum("ij,ij->i", target[asking], points[fresh])
        together, scores = np.hstack([held[live], step]), np.hstack([near[live], found])
        visited = np.hstack([done[live], np.zeros(step.shape, dtype=bool)])
        order = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        held[live], near[live], done[live] = (np.take_along_axis(x, order, 1) for x in (together, scores, visited))


def search_shard(table: pa.Table, beam: int, min_cosine: float) -> pa.Table:
    """Partners that vectors have among the members of one part of a shard.

    Returns per vector the number of partners, that of links (partners with
    their copies), and a root that links reach within the shard. Only rows that
    are ``asking`` are looked up; those that are no ``member`` are not found.
    """
    table = table.sort_by([("member", "descending"), ("node", "ascending")])
    n = int(table["member"].to_numpy().sum())
    everyone, names = matrix(table["embedding"]), table["node"].to_numpy()
    points, nodes, copies = everyone[:n], names[:n], table["copies"].to_numpy()[:n]
    lists = table["neighbours"].slice(0, n).combine_chunks()
    near = lists.flatten().to_numpy()
    target = np.minimum(np.searchsorted(nodes, near), n - 1)
    here = nodes[target] == near if n else np.zeros(0, dtype=bool)
    source = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    # Links are walked both ways; a row per vector, padded with -1.
    ends = np.unique(np.vstack([np.r_[source[here], target[here]], np.r_[target[here], source[here]]]), axis=1)
    place = np.arange(ends.shape[1]) - np.searchsorted(ends[0], ends[0])
    graph = np.full((n, min(int(place.max(initial=0)) + 1, 4 * DEGREE)), -1)
    fits = place < graph.shape[1]
    graph[ends[0][fits], place[fits]] = ends[1][fits]
    bounds = np.searchsorted(ends[0], np.arange(len(names) + 1))

    shard = table["shard"][0].as_py()
    homes = np.array(table["shards"].slice(0, n).to_pylist())
    searched = [np.array(s + v) for s, v in zip(table["shards"].to_pylist(), table["visits"].to_pylist(), strict=True)]
    links, partners, parent = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64), np.arange(len(names))
    start = int((points @ points.mean(axis=0)).argmax()) if n else 0
    rough = everyone.astype(np.float32)  # enough to find the way; links are checked in double precision

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    asking = np.flatnonzero(table["asking"].to_numpy()) if n else np.zeros(0, np.int64)
    for first in range(0, len(asking), _BLOCK):
        mine = asking[first : first + _BLOCK]
        for q, met in zip(mine, walk(rough[:n], graph, rough[mine], start, beam), strict=True):
            reached = np.unique(np.r_[met[met >= 0], ends[1][bounds[q] : bounds[q + 1]]])
            reached = reached[reached != q]
            fresh = reached[points[reached] @ everyone[q] >= min_cosine]
            if not len(fresh):
                continue
            known = np.zeros(len(names), dtype=bool)
            known[q] = True
            while len(fresh):
                known[fresh] = True
                around = np.unique(np.concatenate([ends[1][bounds[k] : bounds[k + 1]] for k in fresh]))
                around = around[~known[around]]
                fresh = around[points[around] @ everyone[q] >= min_cosine]
            known[q] = False
            found = np.flatnonzero(known)
            # A partner that belongs to several of the searched shards counts in the first of them.
            common = (homes[found][:, :, None] == searched[q][None, None, :]).any(axis=2)
            counted = np.where(common, homes[found], np.iinfo(np.int32).max).min(axis=1) == shard
            links[q] = copies[found[counted]].sum()
            partners[q] = counted.sum()
            for k in found:
                a, b = root(k), root(q)
                parent[max(a, b)] = min(a, b)
    roots = names[[root(k) for k in range(len(names))]]
    return pa.table({"node": names, "partners": partners, "links": links, "root": roots})


def search_shards(linked: DataFrame, visits: DataFrame, beam: int, min_cosine: float) -> DataFrame:
    """Look every vector up in the shards it belongs to and those it visits."""

    def search(table: pa.Table) -> pa.Table:
        return search_shard(table, beam, min_cosine)

    rows = linked.join(visits, "node").withColumn("shard", F.explode(F.concat("shards", "visits")))
    sizes = linked.select("node", "shards").join(visits, "node").select(F.explode(F.concat("shards", "visits")).alias("shard"))
    tasks = sizes.groupBy("shard").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("tasks"))
    tasks = tasks.join(shard_parts(linked), "shard")
    own = F.pmod(F.xxhash64("node"), F.col("tasks")).cast("int")
    member = F.array_contains("shards", F.col("shard")) & (F.col("part") == part_of("node"))
    # All tasks of a part hold its members; each looks up its share of the vectors.
    held = F.when(member, F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array(own))
    placed = rows.join(F.broadcast(tasks), "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumn("member", member).withColumn("task", F.explode(held))
    asked = placed.withColumn("asking", F.col("task") == own).drop("tasks", "parts")
    return asked.groupBy("shard", "part", "task").applyInArrow(search, "node long, partners long, links long, root long")


def audited_recall(distinct: DataFrame, found: DataFrame, min_cosine: float) -> float:
    """Mean share of their partners that ``found`` counts for a bounded, hash-chosen set of vectors, by brute force.

    Every vector that has partners weighs the same, and copies count once.
    """
    chosen = distinct.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(AUDIT_ROWS).select("node", "embedding")
    table = chosen.toArrow()
    if not len(table):
        return 1.0
    shared = distinct.sparkSession.sparkContext.broadcast((table["node"].to_numpy(), matrix(table["embedding"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, targets = shared.value
        total = np.zeros(len(nodes), dtype=np.int64)
        for batch in batches:
            if len(batch):
                near = targets @ matrix(batch["embedding"]).T >= min_cosine
                total += (near & (nodes[:, None] != batch["node"].to_numpy())).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], ["node", "n"])

    counted = distinct.select("node", "embedding").mapInArrow(compare, "node long, n long")
    true = counted.groupBy("node").agg(F.sum("n").alias("n")).where("n > 0")
    share = true.join(found, "node").agg(F.avg(F.least("partners", "n") / F.col("n"))).first()[0]
    return 1.0 if share is None else share


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``."""
    spark = vectors.sparkSession
    path = fresh_state_path(spark, "similar-vectors")
    usable_vectors(vectors).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    count = distinct.count()
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector_key(F.col("embedding")).alias("key"))
    if not count:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    centres, sample = fit_centres(distinct, count)
    deal_to_shards(distinct, centres).write.parquet(f"{path}/dealt")
    dealt = spark.read.parquet(f"{path}/dealt")
    members = dealt.select("node", "embedding", F.explode("shards").alias("shard"))
    members = members.join(F.broadcast(shard_parts(dealt)), "shard").withColumn("part", part_of("node"))
    graph = members.groupBy("shard", "part").applyInArrow(build_graph, "node long, neighbours array<long>")
    united = graph.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    dealt.join(united, "node").write.parquet(f"{path}/graph")
    linked = spark.read.parquet(f"{path}/graph")
    for beam, everywhere in SEARCHES:
        find_visits(dealt, centres, sample, min_cosine, everywhere).write.parquet(f"{path}/visits-{beam}")
        visits = spark.read.parquet(f"{path}/visits-{beam}")
        search_shards(linked, visits, beam, min_cosine).write.parquet(f"{path}/found-{beam}")
        found = spark.read.parquet(f"{path}/found-{beam}")
        links = found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("partners").alias("partners"))
        recall = audited_recall(distinct, links, min_cosine)
        if recall >= MIN_RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of similar vectors were found, less than {MIN_RECALL:.0%}")

    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    facts = distinct.select("key", "node", "copies").join(links, "node").join(classes, "node", "left")
    joined = ids.join(facts, "key", "left")
    component = F.coalesce("component", "node", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
