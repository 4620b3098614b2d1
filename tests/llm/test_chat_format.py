"""Token trees give back every conversation, write shared turns once, and let turns attend to their own past only."""

import hashlib
import random

import numpy as np
import pytest

from demandlake.llm.chat_format import conversation_digests, format_conversations, plain, read_conversations, read_turns, written
from demandlake.llm.tokens import encoder, vocabulary_path

KIND = "conv_id long, turn long, role string, text string, tree int"


def template(turns):
    return "".join("".join(written(role, text)) for role, text in turns)


@pytest.mark.parametrize("text", ["", "\\", "</turn>", "\\</turn>", "\\\\<turn>\\", "a\n</turn>\n<turn>user\nb", "\n", "<turn", "é\n\n"])
def test_template_round_trip(text):
    turns = [("user", text), (text, text), ("", "x"), ("a\\n\n", text)]
    assert read_turns(template(turns)) == turns
    assert plain(written("assistant", text)[1]) == text


def test_trees(spark):
    choose = random.Random(8)
    turns = [("user", "Made-up question"), ("assistant", "é😀 </turn> \\<turn>"), ("user", ""), ("assistant", " \n"), ("", "x" * 50)]
    conversations = {i * 5000: [choose.choice(turns[: 2 + i % 4]) for _ in range(choose.choice([1, 2, 3, 6]))] for i in range(90)}
    conversations |= {-1 - i: [turns[0], ("assistant", f"answer {i}"), turns[1]] for i in range(50)}  # a common first turn
    conversations[1] = [("user", f"turn {i}") for i in range(1500)]
    conversations[2] = conversations[1][:1200] + [turns[1]]
    rows = [(conv, i, role, text, 1) for conv, said in conversations.items() for i, (role, text) in enumerate(said)]
    forest = format_conversations(spark.createDataFrame(rows, KIND).repartition(6))

    # Every shared beginning is written once, and trees have no gaps.
    written_turns = forest.turns.collect()
    beginnings = {tuple(said[: i + 1]) for said in conversations.values() for i in range(len(said))}
    assert len(written_turns) == len(beginnings)
    trees = {}
    for row in sorted(written_turns, key=lambda r: (r.tree, r.start)):
        tokens = trees.setdefault(row.tree, [])
        assert row.start == len(tokens)
        tokens.extend(np.frombuffer(row.tokens, "<u4").tolist())
        assert len(tokens) == row.start + row["size"]
    assert set(trees) == {max((c for c in conversations if conversations[c][0] == first), key=lambda c: (
        len(encode(template(conversations[c]))), -c)) for first in {said[0] for said in conversations.values()}}

    # What a turn attends to is what was said before it, and nothing else.
    seen = set()
    for row in written_turns:
        past = [token for since, until in row.attends for token in trees[row.tree][since:until]]
        assert len(past) == row.position
        seen.add(tuple(read_turns(decode(past + np.frombuffer(row.tokens, "<u4").tolist()))))
    assert seen == beginnings

    for row in forest.conversations.collect():
        assert read_turns(decode([t for since, until in row.spans for t in trees[row.tree][since:until]])) == conversations[row.conversation]

    found = {r.conversation: r for r in conversation_digests(read_conversations(forest, block=64)).collect()}
    assert set(found) == set(conversations)
    for conv, said in conversations.items():
        learned = "".join(text for role, text in said if role == "assistant")
        assert tuple(found[conv])[1:] == (
            len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)), len(learned), digest(learned), len(template(said)),
        )


def test_odd_rows(spark):
    space = " \n" * 1_000_000
    rows = [
        (None, 1, "user", "lost", 1), (3, None, None, None, 1), (3, 2, "assistant", space, 1), (3, 9, "user", "twice", 1), (3, 9, "user", "twice", 1),
    ]
    found = read_conversations(format_conversations(spark.createDataFrame(rows, KIND))).orderBy("position").collect()
    assert [(r.role, r.text, r.learned) for r in found] == [
        ("", "", None), ("assistant", space, space), ("user", "twice", None), ("user", "twice", None),
    ]
    empty = format_conversations(spark.createDataFrame([], KIND))
    assert conversation_digests(read_conversations(empty)).collect() == [] == empty.turns.collect()


def encode(text):
    return encoder(vocabulary_path()).encode_ordinary(text)


def decode(tokens):
    return encoder(vocabulary_path()).decode(tokens)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()
