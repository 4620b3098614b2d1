"""Digests follow how much of a text is kept."""

import random

import numpy as np
import pyarrow as pa

from demandlake.llm.fingerprints import WINDOW, compare_texts, digests, entropy_bins, likeness, rarity_ranks

PICK = random.Random(2)


def made_up(size):
    return "".join(PICK.choice("abcdefgh ijklmnopé") for _ in range(size))


def test_entropy_equals_a_count_of_each_window():
    data = np.frombuffer(made_up(300).encode() + b"a" * 50, np.uint8)
    bins = entropy_bins(data)
    for at in (0, 1, 17, 200, len(data) - WINDOW):
        _, counts = np.unique(data[at : at + WINDOW], return_counts=True)
        share = counts / WINDOW
        assert abs(bins[at] / 255 - -(share * np.log2(share)).sum() / np.log2(WINDOW)) < 0.01


def test_likeness_follows_the_shared_part():
    ranks = np.arange(256)[::-1]
    for size in (40, 200, 3000, 60000):
        text, other = made_up(size), made_up(size)
        chains = digests(pa.RecordBatch.from_pydict({"t": [text, text[: size // 2] + other[size // 2 :], other, text]}), "t", ranks)
        assert likeness(chains[0], chains[3]) == 1
        assert likeness(chains[0], chains[2]) < 0.2 < likeness(chains[0], chains[1]) < 0.9


def test_columns_and_odd_texts(spark):
    rows = [(1, "k", None, ""), (2, "k", "", "x"), (3, "k", "abc", "abc"), (4, "k", "a" * 5000, "a" * 5000), (5, "k", made_up(900), None)]
    documents = spark.createDataFrame([*rows, rows[2]], "doc_id long, bin string, text string, other string")
    ranks = rarity_ranks(documents)
    assert sorted(ranks) == list(range(256))
    found = {r["doc_id"]: r for r in compare_texts(documents, ranks, "text", ["other"]).collect()}
    assert [found[i]["other_likeness"] for i in range(1, 6)] == [1, 0, 1, 1, 0]
    assert found[3]["text_digest"] == found[3]["other_digest"] and found[3]["bin"] == "k"
    assert compare_texts(documents.limit(0), rarity_ranks(documents.limit(0)), "text", ["other"]).count() == 0
