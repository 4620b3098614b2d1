"""Scores equal those of the formulas written out over plain counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.llm.ngrams import discounts, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def expected(rows):
    learned = [tokens(t) for i, t, train in rows if train]
    count = Counter(w for own in learned for w in own)
    pairs = Counter(p for own in learned for p in zip(["<s>", *own], own, strict=False))
    behind, total, size = Counter(w for _, w in pairs), sum(count.values()), len(count)
    taken = discounts(*[sum(c == n for c in pairs.values()) for n in (1, 2, 3, 4)])
    less = discounts(*[sum(c == n for c in behind.values()) for n in (1, 2, 3, 4)])
    begun = Counter()
    for (u, _), c in pairs.items():
        begun[u] += c
    out = {}

    def single(w):
        spare = sum(less[min(c, 3)] for c in behind.values())
        return (max(behind[w] - less[min(behind[w], 3)], 0) + spare / (size + 1)) / len(pairs)

    def chance(u, w):
        if not begun[u]:
            return single(w)
        spare = sum(taken[min(c, 3)] for (v, _), c in pairs.items() if v == u)
        return (max(pairs[u, w] - taken[min(pairs[u, w], 3)], 0) + spare * single(w)) / begun[u]

    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own)
        score = sum(math.log10(chance(u, w)) for u, w in zip(["<s>", *own], own, strict=False))
        out[i] = (len(own), sum(count[w] > 0 for w in own), total, base, score)
    vocabulary = [*count, "never seen"]
    for u in ("<s>", "a", "never seen"):
        assert abs(sum(chance(u, w) for w in vocabulary) - 1) < 1e-9
    return out


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("demandlake.llm.ngrams._BLOCK_BYTES", 500)
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices("abcdefghijklmn", range(1, 15), k=pick.randrange(60))), i % 5 != 0) for i in range(80)]
    rows += [(100, None, True), (101, "", False), (102, "A new\tword é", False), (103, "b " * 3000, True), (104, "A new\tword é", False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    found = {r["id"]: r for r in score_texts(documents, F.col("training")).collect()}
    wanted = expected(rows)
    assert found.keys() == wanted.keys()
    for i, row in found.items():
        assert tuple(row)[2:5] == wanted[i][:3]
        assert np.allclose([row["base_score"], row["score"]], wanted[i][3:], rtol=1e-9), i


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_without_training_documents(spark, rows):
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False))
    assert [r["score"] for r in scored.collect()] == [0.0] * len(rows)
