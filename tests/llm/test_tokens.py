"""Encoding, edited counts and packing agree with plain encodings of whole texts."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandlake.llm.packing import checksums, evolve, pack, tokenize
from demandlake.llm.token_counts import PieceCounts, TokenTree, count_tokens
from demandlake.llm.tokens import encode, encoder, vocabulary_path

PLAIN = Tokenizer.from_file(vocabulary_path())
COUNTS = PieceCounts(vocabulary_path())
TEXTS = st.text(st.sampled_from("ab I'resd1\n\t  é,.!中 "), max_size=40)


@settings(max_examples=200, deadline=None)
@given(TEXTS | st.text(max_size=30))
def test_ids_equal_those_of_the_vocabulary_file(text):
    assert encoder(vocabulary_path()).encode(text, allowed_special="all") == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", " \n", "\x85", "\x1c"])
@pytest.mark.parametrize("before, after", [("", ""), ("a", "b"), ("é\n", "<|endoftext|>"), ("1", "'s"), ("!", "\n .")])
def test_long_white_space_keeps_its_ids(space, before, after):
    text = before + space * 1500 + after + space * 1200
    assert encode(encoder(vocabulary_path()), text, special=True) == PLAIN.encode(text, add_special_tokens=False).ids


def test_texts_of_millions_of_spaces(spark):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 2_000_000
    ids = encode(encoder(vocabulary_path()), text)
    assert encoder(vocabulary_path()).decode(ids) == text
    frame = spark.createDataFrame([(1, text, [(5, 3, "x")])], "doc_id long, text string, edits array<struct<start: int, length: int, replacement: string>>")
    assert tokenize(frame).agg({"length": "sum"}).first()[0] == len(ids) + 1
    edited = len(encode(encoder(vocabulary_path()), text[:5] + "x" + text[8:]))
    assert tuple(count_tokens(frame).first())[:3] == (1, len(ids), edited)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.lists(st.tuples(st.integers(0, 45), st.integers(0, 9), TEXTS), max_size=5))
def test_edited_counts_equal_encoding_anew(text, edits):
    tree = TokenTree(text, COUNTS)
    for start, length, new in edits:
        tree.edit(start, length, new)
        text = text[:start] + new + text[start + length :] if start <= len(text) else text + new
        assert tree.text() == text
        assert tree.tokens == len(encoder(vocabulary_path()).encode_ordinary(text))


def test_small_edits_encode_little():
    tree = TokenTree("some words and numbers 12 " * 5000, COUNTS)
    before = tree.encoded
    tree.edit(60000, 3, "x")
    assert tree.encoded - before < 100


def test_counts_of_a_table(spark):
    rows = [(1, "a b c", [(1, 2, None)]), (2, None, None), (3, "", [(0, 0, "new text")]), (4, "same", []), (4, "same", [])]
    kind = "doc_id long, text string, edits array<struct<start: int, length: int, replacement: string>>"
    found = sorted(tuple(r)[:3] for r in count_tokens(spark.createDataFrame(rows, kind)).collect())
    assert found == [(1, 3, 2), (2, 0, 0), (3, 0, 2), (4, 1, 1), (4, 1, 1)]
    assert count_tokens(spark.createDataFrame([], kind)).count() == 0


def test_packing_is_complete_gapless_and_tight(spark, monkeypatch):
    monkeypatch.setattr("demandlake.llm.packing.BLOCK_PIECES", 200)
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(["one", "two", "é", "<|endoftext|>"]) for _ in range(pick.randrange(90)))) for i in range(500)]
    rows += [(1000, None), (1001, ""), (1002, "word " * 1000), (1003, "a b" * 31 + " a"), (1004, "same"), (1005, "same")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, piece int")
    capacity = 64
    placed = pack(checksums(tokenize(documents, capacity=capacity)), capacity=capacity).collect()
    of, sequences = {}, {}
    for row in placed:
        of.setdefault(row["id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc_id, text in rows:
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for number, row in enumerate(sorted(of.pop(doc_id), key=lambda r: r["piece"])):
            assert (row["piece"], row["start"]) == (number, at)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : at].tobytes())
            assert row["length"] == capacity or number == 0
        assert at == len(ids)
    assert not of
    for parts in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(parts)]]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
    assert len(sequences) <= 1.02 * sum(r["length"] for r in placed) / capacity + 4


def test_evolution_improves_on_best_fit():
    sizes = sorted(([6, 5, 4, 3, 2] * 30), reverse=True)
    packing = evolve(sizes, 10, [], 1)
    for epoch in range(20):
        packing = evolve(sizes, 10, [packing], epoch)
    assert sorted(p for pieces in packing for p in pieces) == list(range(len(sizes)))
    assert all(sum(sizes[p] for p in pieces) <= 10 for pieces in packing) and len(packing) == 60


@pytest.mark.parametrize("rows", [[], [(1, "x")]])
def test_tiny_tables(spark, rows):
    assert pack(checksums(tokenize(spark.createDataFrame(rows, "doc_id long, text string")))).count() == len(rows)
