"""The tree of shared beginnings equals one built in plain Python from small made-up conversations."""

import hashlib
import random

from demandlake.llm.conversation_trie import build
from demandlake.llm.running import running, turn_block


def by_hand(conversations):
    """Per node, as a tuple in the order of the columns."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(o) == len(other) + 1 and o[: len(other)] == other for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=str)


def frame(spark, conversations, extra=()):
    rows = [(conv, i, role, text, 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame([*rows, *extra], "conv_id long, turn long, role string, text string, depth int").repartition(5)


def built(spark, conversations, extra=()):
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    return sorted((tuple(r) for r in build(frame(spark, conversations, extra), ids).collect()), key=str)


def test_random_conversations(spark):
    choose = random.Random(4)
    turns = [("user", "a"), ("user", "é😀"), ("assistant", ""), ("a", "user"), ("", "")]  # made-up turns
    conversations = {i * 70000: [choose.choice(turns[: 2 + i % 4]) for _ in range(choose.choice([0, 1, 2, 3, 5, 9]))] for i in range(120)}
    conversations |= {-5 - i: conversations[70000 * 3] for i in range(60)}  # a large group of copies
    assert built(spark, conversations) == by_hand(conversations)


def test_long_conversation(spark):
    long = [("user", f"word {i}") for i in range(3000)]
    conversations = {1: long, 2: long[:2500], 3: [*long[:1500], ("user", "other")]}
    nodes = {(r.conv_id, r.depth): r for r in build(frame(spark, conversations)).collect()}
    assert len(nodes) == 3002
    assert [nodes[1, d].n_convs for d in (0, 1500, 1501, 2500, 2501)] == [3, 3, 2, 2, 1]
    assert (nodes[1, 1500].n_leaves, nodes[1, 1501].n_leaves, nodes[3, 1501].parent_conv_id) == (2, 1, 1)
    assert nodes[1, 0].saved == 2 * sum(len(t) for _, t in long[:1500]) + sum(len(t) for _, t in long[1500:2500])


def test_odd_rows(spark):
    extra = [(None, 1, "user", "lost", 1), (1, None, None, None, 1), (1, 7, "user", "twice", 1), (1, 7, "user", "twice", 1)]
    wanted = {1: [("", ""), ("user", "x"), ("user", "twice"), ("user", "twice")], 2: [("", "")]}
    found = build(frame(spark, {1: [("user", "x")], 2: [(None, None)]}, extra)).collect()
    assert sorted((tuple(r) for r in found), key=str) == by_hand(wanted)
    assert build(frame(spark, {})).collect() == []


def test_running_totals_over_blocks(spark):
    choose = random.Random(1)
    rows = [(g, t, choose.randrange(-9, 9)) for g in range(3) for t in choose.sample(range(-500, 9000), 400)]
    found = spark.createDataFrame(rows, "g int, t long, v long").withColumn("part", turn_block("t", 100))
    found = running(found, "g", "part", ["t"], total=("sum", found.v), mixed=("xor", found.v)).collect()
    assert len(found) == len(rows)
    for row in found:
        until = [v for g, t, v in rows if g == row.g and t <= row.t]
        mixed = 0
        for v in until:
            mixed ^= v
        assert (row.total, row.mixed) == (sum(until), mixed)
