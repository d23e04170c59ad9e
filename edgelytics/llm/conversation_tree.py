"""The tree of shared beginnings of conversations.

Every distinct beginning of a conversation is a node. Conversations are sorted
by their turns, so a run of neighbours shares its beginnings with other runs
only along its first and its last conversation. Each run is packed into a
double-array trie of its own and walked there; the few nodes on those two
paths are merged over all runs afterwards. A very common first turn is thus
spread over as many runs as it needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelytics.llm.steps import stored
from edgelytics.session import fresh_state_path

#: Turns that one trie holds, but for a longer conversation, which has its own.
TRIE_TURNS = 1 << 18
#: Ids that differ only in this many last bits are joined to one piece of text before they are hashed.
ID_BITS = 16

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"conv_id long, depth long, parent_conv_id long, {_COUNTS}, ends string"
_PART = f"k1 long, k2 long, p1 long, p2 long, bytes long, {_NODE}"


class DoubleArray:
    """A trie in two arrays: the child of node ``s`` by id ``c`` is ``BASE[s] + c`` where ``CHECK`` of that place is ``s``.

    Built from sequences of dense ids, equal beginnings next to each other:
    ``ids`` back to back, and the ``offsets`` where each sequence begins.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.base = np.zeros(64, dtype=np.int64)
        self.check = np.full(64, -1, dtype=np.int64)
        self.check[0] = 0  # the root
        self._free = self._top = 1
        state = np.zeros(len(offsets) - 1, dtype=np.int64)
        for rows, key in levels(ids, offsets):
            parent = state[rows]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (key[1:] != key[:-1])
            slots = self._place(parent[new], key[new])
            state[rows] = slots[np.cumsum(new) - 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _next_free(self, count: int) -> np.ndarray:
        """The next ``count`` free places; there always are that many after the last used one."""
        self._grow(self._top + count)
        end = self._free + 2 * count
        while len(free := np.flatnonzero(self.check[self._free : end] < 0)) < count:
            end = self._free + 2 * (end - self._free)
        self._free += int(free[0])  # everything before it is taken
        return free[:count] - free[0] + self._free

    def _place(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Give the children of each parent (its ids are neighbours) a place, and return the places."""
        slots = np.empty(len(ids), dtype=np.int64)
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        counts = np.diff(np.append(first, len(ids)))
        for start, count in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = ids[start : start + count]
            least, span = int(own.min()), int(own.max() - own.min()) + 1
            starts = self._next_free(max(1, min(256, (1 << 20) // count)))
            self._grow(max(self._top, int(starts[-1])) + span + 1)
            fits = (self.check[(starts - least)[:, None] + own] < 0).all(axis=1)
            if fits.any():
                base = int(starts[fits.argmax()]) - least
            else:
                # Give up a few holes, so that later searches don't try them again and again.
                base = self._top - least
                self._free = int(starts[min(len(starts) - 1, 4 * count)])
            self._take(parents[start], base, base + own)
            slots[start : start + count] = base + own
        only = first[counts == 1]
        if len(only):
            free = self._next_free(len(only))
            self._take(parents[only], free - ids[only], free)
            slots[only] = free
            self._free = int(free[-1]) + 1
        return slots

    def _take(self, parents, base, places: np.ndarray) -> None:
        self.base[parents] = base
        self.check[places] = parents
        self._top = max(self._top, int(places.max()) + 1)

    def walk(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The node that each position of the sequences leads to, or -1 from where the trie lacks it."""
        found = np.full(len(ids), -1, dtype=np.int64)
        state = np.zeros(len(offsets) - 1, dtype=np.int64)
        for depth, (rows, key) in enumerate(levels(ids, offsets)):
            place = self.base[state[rows]] + key
            inside = (state[rows] >= 0) & (place > 0) & (place < len(self.check))
            inside &= self.check[np.where(inside, place, 0)] == state[rows]
            state[rows] = np.where(inside, place, -1)
            found[offsets[rows] + depth] = state[rows]
        return found


def levels(ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth: the sequences that are longer, and their ids there."""
    lengths = np.diff(offsets)
    rows, depth = np.flatnonzero(lengths > 0), 0
    while len(rows):
        yield rows, ids[offsets[rows] + depth]
        depth += 1
        rows = rows[lengths[rows] > depth]


def dense_ids(a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number the turns, told apart by two hashes, in the order of their first depth and sequence.

    Turns that follow the same beginning so get neighbouring numbers, and
    their places in the trie lie close together.
    """
    order = np.lexsort((b, a))
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    ids = np.empty(len(a), dtype=np.int64)
    ids[order] = np.cumsum(new) - 1
    depth = np.arange(len(a)) - np.repeat(offsets[:-1], np.diff(offsets))
    by_depth = np.argsort(depth, kind="stable")
    _, first = np.unique(ids[by_depth], return_index=True)
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[ids]


def add_up(depth: np.ndarray, parent: np.ndarray, movable: np.ndarray, *totals: np.ndarray) -> None:
    """Add each movable node's totals to its parent's, from the deepest level up."""
    order = np.argsort(-depth[movable], kind="stable")
    nodes = np.flatnonzero(movable)[order]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        for total in totals:
            np.add.at(total, parent[level], total[level])


def path_keys(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Two 64-bit keys for each beginning of one conversation, the empty one first."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *np.column_stack([a, b]).astype("<i8")]:
        state.update(bytes(turn))
        keys.append(tuple(np.frombuffer(state.copy().digest(), "<i8").tolist()))
    return keys


def nodes_of_run(run: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of a run of sorted, distinct conversations.

    Nodes on the paths of the first and the last one may continue in other
    runs. They have keys (``k1, k2``), and their totals leave out their own
    share and that of such children. Their other children name them
    (``p1, p2``).
    """
    path = run["path"]
    offsets = path.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    turns = path.flatten()
    a, b, size = (turns.field(i).to_numpy() for i in range(3))
    members, smallest = run["members"].to_numpy(), run["smallest"].to_numpy()
    ids = dense_ids(a, b, offsets)
    trie = DoubleArray(ids, offsets)
    places = trie.walk(ids, offsets)

    used = np.flatnonzero(trie.check >= 0)
    node_at = np.searchsorted(used, places)
    sequence = np.repeat(np.arange(len(run)), np.diff(offsets))
    parent = np.searchsorted(used, trie.check[used])
    depth, length, convs = (np.zeros(len(used), dtype=np.int64) for _ in range(3))
    depth[node_at] = np.arange(len(ids)) - offsets[sequence] + 1
    length[node_at] = size
    np.add.at(convs, node_at, members[sequence])
    least = np.full(len(used), np.iinfo(np.int64).max)
    np.minimum.at(least, node_at, smallest[sequence])
    convs[0], least[0] = members.sum(), smallest.min()
    last = np.where(np.diff(offsets) > 0, node_at[offsets[1:] - 1] if len(ids) else 0, 0)
    ends = np.full(len(used), None, dtype=object)
    ends[last] = run["ends"].to_numpy(zero_copy_only=False)

    keys: dict[int, tuple[int, int]] = {}
    for i in (0, len(run) - 1):
        own = slice(offsets[i], offsets[i + 1])
        keys |= zip([0, *node_at[own].tolist()], path_keys(a[own], b[own]))
    shared = np.zeros(len(used), dtype=bool)
    shared[list(keys)] = True
    children = np.bincount(parent[~shared], minlength=len(used))
    leaves = np.where(shared | (children > 0), 0, 1)
    saved = np.where(shared, 0, (convs - 1) * length)
    add_up(depth, parent, ~shared, leaves, saved)

    def keyed(nodes: np.ndarray, known: np.ndarray) -> list[pa.Array]:
        pairs = [keys[node] if ok else (None, None) for node, ok in zip(nodes.tolist(), known.tolist())]
        return [pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)]

    below = shared[parent]
    below[0] = False
    parent_conv = pa.array(least[parent], mask=below | (depth == 0))
    columns = [*keyed(np.arange(len(used)), shared), *keyed(parent, below), pa.array(length), pa.array(least)]
    columns += [pa.array(depth), parent_conv, *map(pa.array, (convs, children, leaves, saved)), pa.array(ends, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PART.split(", ")])


def _runs(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into runs of at most ``limit`` turns, or one longer conversation."""
    held: list[pa.RecordBatch] = []
    turns = 0
    for batch in batches:
        ends = np.cumsum(np.diff(batch["path"].offsets.to_numpy().astype(np.int64)) + 1)
        first = 0
        while first < len(batch):
            done = int(ends[first - 1]) if first else 0
            last = int(np.searchsorted(ends, done + limit - turns, "right"))
            if last <= first and held:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, turns = [], 0
                continue
            last = max(last, first + 1)
            held.append(batch.slice(first, last - first))
            turns += int(ends[last - 1]) - done
            first = last
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's ids, comma-joined; only the state of the hash is held, however large the group."""
    current, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch[name].to_pylist() for name in ("k1", "k2", "ids"))):
            if (k1, k2) == current:
                state.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, state.hexdigest()))
            current, state = (k1, k2), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("k1", "k2", "ends"), row)) for row in done], _ENDS)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(("k1", "k2", "ends"), (*current, state.hexdigest())))], _ENDS)


_ENDS = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends", pa.string())])


def _finish_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the merged nodes that several runs share: all of them, as they form one tree."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    held = pa.Table.from_batches(held)
    column = {name: held[name].to_numpy() for name in held.column_names if name not in ("ends", "p1", "p2")}
    index = {key: i for i, key in enumerate(zip(column["k1"].tolist(), column["k2"].tolist()))}
    depth = column["depth"]
    parents = zip(held["p1"].to_pylist(), held["p2"].to_pylist())
    parent = np.array([index.get(key, 0) for key in parents], dtype=np.int64)
    inner = depth > 0
    children, leaves, saved = (column[name].copy() for name in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[inner], 1)
    leaves += children == 0
    saved += (column["n_convs"] - 1) * column["bytes"]
    add_up(depth, parent, inner, leaves, saved)
    least = column["conv_id"]
    arrays = [column["k1"], column["k2"], least, depth]
    yield pa.RecordBatch.from_arrays(
        [
            *map(pa.array, arrays),
            pa.array(least[parent], mask=~inner),
            *map(pa.array, (column["n_convs"], children, leaves, saved)),
            held["ends"].combine_chunks(),
        ],
        ["k1", "k2", *(field.split()[0] for field in _NODE.split(", "))],
    )


def conversation_tree(turns: DataFrame, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``position`` (their order, each once in a
    conversation), ``role`` and ``text``; null role or text count as empty. A
    row without position only names a conversation, which may have no turns.
    Rows without ``conv_id`` belong to none and are left out, and so are other
    columns. An empty table gives no rows.

    Per node: ``conv_id`` (the smallest of its members, the conversations that
    begin so), ``depth`` in turns, ``parent_conv_id`` (null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included), ``saved_tokens`` (bytes of turns that a cache of
    shared beginnings saves in its subtree) and ``ends_sha256`` (SHA-256 of the
    ids, ascending and comma-joined, of the members that end there).

    A task holds one trie of ``trie_turns`` turns, or the longest conversation
    at about 100 bytes a turn. One task completes the shared nodes: two paths
    for each trie at most.
    """
    spark = turns.sparkSession
    path = fresh_state_path(spark, "conversation-tree")
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # Two hashes of 64 bits tell turns apart; texts themselves are not shuffled.
    turn = F.struct(
        F.col("position").cast("long").alias("position"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    members = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["bytes"])).alias("path"))
        .withColumns({"k1": F.xxhash64("path"), "k2": F.xxhash64(F.lit(1), "path")})
    )
    members = stored(members, f"{path}/members")
    ends = (
        members.groupBy("k1", "k2", F.shiftright("conv_id", ID_BITS).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("k1", "k2")
        .sortWithinPartitions("k1", "k2", "piece")
        .select("k1", "k2", "ids")
        .mapInArrow(_hash_members, "k1 long, k2 long, ends string")
    )
    distinct = members.groupBy("path", "k1", "k2").agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest"))
    runs = (
        distinct.join(ends, ["k1", "k2"])
        .select("path", "members", "smallest", "ends")
        .repartitionByRange("path")
        .sortWithinPartitions("path")
    )
    parts = stored(runs.mapInArrow(lambda batches: map(nodes_of_run, _runs(batches, trie_turns)), _PART), f"{path}/parts")

    merged = (
        parts.where("k1 is not null")
        .groupBy("k1", "k2")
        .agg(
            *(F.max(name).alias(name) for name in ("p1", "p2", "bytes", "depth", "ends")),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.min("conv_id").alias("conv_id"),
        )
        .repartition(1)
    )
    upper = stored(merged.mapInArrow(_finish_shared, f"k1 long, k2 long, {_NODE}"), f"{path}/upper")
    columns = [field.split()[0] for field in _NODE.split(", ")]
    own = parts.where("k1 is null")
    below = own.where("p1 is not null").drop("parent_conv_id")
    above = upper.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        own.where("p1 is null").select(*columns)
        .unionByName(below.join(above, ["p1", "p2"]).select(*columns))
        .unionByName(upper.select(*columns))
    )
    return nodes.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")
