"""Passages found level by level equal those of a plain count of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from demandlake.llm.substrings import cut_repetitions, lengths_up_to, repetition_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length):
    lists = [WORD.findall(text or "") for _, text in rows]
    counts = Counter(tuple(w[i : i + length]) for w in lists for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), own in zip(rows, lists, strict=True):
        drop = {
            j for i in range(len(own) - length + 1) if counts[tuple(own[i : i + length])] > 1 for j in range(i, i + length)
        }
        kept = [w for i, w in enumerate(own) if i not in drop]
        out.append((doc_id, len(own), len(drop), kept))
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    made = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, " ".join(passage)), (6, "x " + "  ".join(passage[:35]) + "\ny"),
        (7, " ".join(passage[:34])), (8, "la " * 34), (9, "la " * 35), (10, "mi " * 36), (11, "é " * 5000),
        (12, " ".join(f"u{i}" for i in range(3000))), (13, " ".join(passage[20:] + passage[:36])), (14, "same text"), (15, "same text"),
    ]
    for doc_id in range(20, 60):
        made.append((doc_id, " ".join(pick.choice("abc") for _ in range(pick.randrange(200)))))
    return [*made, made[4], (None, " ".join(passage[5:45]))]


@pytest.mark.parametrize("length", [35, 7, 1, 70])
def test_repeated_passages_equal_a_plain_count(spark, rows, length):
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sorted(map(tuple, repetition_report(documents, length=length).collect()), key=str)
    assert found == sorted(
        ((i, n, d, hashlib.sha256(" ".join(k).encode()).hexdigest()) for i, n, d, k in expected(rows, length)), key=str
    )


def test_cutting_keeps_columns_and_untouched_texts(spark, rows):
    documents = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, text string, key string, starts int")
    cut = cut_repetitions(documents, length=35)
    assert cut.dtypes == documents.dtypes
    texts = sorted(((r["doc_id"], r["text"]) for r in cut.collect()), key=str)
    wanted = [(i, t if not d else None, k) for (i, t), (_, _, d, k) in zip(rows, expected(rows, 35), strict=True)]
    assert sorted(((i, WORD.findall(t or "")) for i, t in texts), key=str) == sorted(((i, k) for i, _, k in wanted), key=str)
    assert {t for _, t in texts if t} >= {t for _, t, _ in wanted if t}


def test_empty_table_and_levels(spark):
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert lengths_up_to(35) == [18, 35]
    assert lengths_up_to(100) == [25, 50, 100]
    for length in range(1, 200):
        levels = lengths_up_to(length)
        assert levels[-1] == length and all(a <= b <= 2 * a for a, b in zip(levels, levels[1:], strict=False))
