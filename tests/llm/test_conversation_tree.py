"""The conversation tree against a plain dictionary of beginnings. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from edgelytics.llm import conversation_tree as tree

SCHEMA = "conv_id long, position long, role string, text string, depth string"


def by_dictionary(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        cost = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += cost
    return sorted(
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(convs),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def rows_of(found):
    assert found.columns == [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ]
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


def made_up_conversations(rng):
    words = ["hi", "", "é", "well then", "ok", "a" * 40]
    found = {}
    for conv in range(0, 1200, 3):
        turns = [("user", "the same first turn")] * rng.randint(0, 1)
        turns += [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randint(0, 5))]
        found[conv] = turns
    copied = [("user", "copied"), ("bot", "copied too")]
    found |= {conv: copied for conv in range(70000, 70200)}
    found |= {conv: copied for conv in (65535, 65536, 131072)}  # on both sides of where pieces of ids part
    found[5] = [("user", f"long {i}") for i in range(300)]
    found[8] = found[5][:200] + [("user", "leaves")]
    found |= {conv: [("user", "the same first turn"), ("bot", f"own {conv}")] for conv in range(80000, 80300)}
    return found


@pytest.mark.parametrize("held", [7, 250, 1 << 18])
def test_nodes_equal_a_dictionary(spark, held):
    conversations = made_up_conversations(random.Random(held))
    rows = [(c, 10 * i - 5, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, None) for c, turns in conversations.items() if not turns or c % 2]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "")], SCHEMA).repartition(4)
    assert rows_of(tree.conversation_tree(table, held)) == by_dictionary(conversations)


def test_null_role_and_text_are_empty(spark):
    table = spark.createDataFrame([(1, 0, None, "a", ""), (1, 1, "b", None, ""), (2, 0, "", "a", ""), (2, 1, "b", "", "")], SCHEMA)
    same = [("", "a"), ("b", "")]
    assert rows_of(tree.conversation_tree(table)) == by_dictionary({1: same, 2: same})


def test_an_empty_table_has_no_nodes(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_double_array_holds_exactly_its_sequences(seed):
    rng = random.Random(seed)
    known = sorted({tuple(rng.choices(range(rng.choice([2, 40])), k=rng.randint(0, 6))) for _ in range(400)})
    prefixes = {s[:d] for s in known for d in range(len(s) + 1)}

    def flat(sequences):
        return np.array([i for s in sequences for i in s], dtype=np.int64), np.cumsum([0, *map(len, sequences)])

    trie = tree.DoubleArray(*flat(known))
    assert (trie.check >= 0).sum() == len(prefixes)
    asked = known + [tuple(rng.choices(range(41), k=rng.randint(1, 7))) for _ in range(400)]
    places = trie.walk(*flat(asked)).tolist()
    seen = {}
    for s in asked:
        for d in range(1, len(s) + 1):
            place = places.pop(0)
            assert (place >= 0) == (s[:d] in prefixes)
            assert place < 0 or seen.setdefault(place, s[:d]) == s[:d]
