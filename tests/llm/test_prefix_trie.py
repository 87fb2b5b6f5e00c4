import random
from collections import defaultdict
from hashlib import sha256

from bonusgrid.llm import ordering
from bonusgrid.llm.prefix_trie import prefix_tree


def tree(conversations):
    """The same from a table of all beginnings: {conv_id: [(role, text), ...]}."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    for node, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        yield (min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
               leaves[node], saved[node], sha256(ends.encode()).hexdigest())


def rows(conversations):
    for conv_id, turns in conversations.items():
        yield conv_id, None, None, None
        yield from ((conv_id, k, role, text) for k, (role, text) in enumerate(turns, 1))


SCHEMA = "conv_id long, position int, role string, text string"


def made_up_conversations():
    """Invented chats that branch off each other, end early, repeat or have no turns."""
    draw = random.Random(5)
    chats = {0: [], 1: [], 2: [("user", "")], 3: [("", "é")], 4: [("", "é")]}
    for conv_id in range(5, 90):
        begun = draw.choice(list(chats.values())) if draw.random() < 0.8 else []
        chats[conv_id] = begun[: draw.randint(0, 9)] + [
            (draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "é", "", str(conv_id)])) for _ in range(draw.randint(0, 4))]
    return chats


def test_prefix_tree_matches_a_table_of_beginnings(spark):
    chats = made_up_conversations()
    given = [*rows(chats), (None, 1, "user", "no id"), (7, 1, *chats[7][0])] if chats[7] else [*rows(chats), (None, 1, "user", "no id")]
    found = prefix_tree(spark.createDataFrame(given, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(tree(chats), key=repr)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_groups_are_totalled_in_segments(spark):
    import pyspark.sql.functions as F

    table = spark.range(1, 200).select((F.col("id") % 3).alias("g"), "id", F.col("id").alias("v"))
    for backwards in (False, True):
        found = ordering.running(table, "g", "id", ["v"], F.sum, lambda a, b: a + b, backwards, segment=10).collect()
        assert len(found) == 199
        for r in found:
            same = [k for k in range(1, 200) if k % 3 == r.g and (k >= r.id if backwards else k <= r.id)]
            assert r.v == sum(same)
