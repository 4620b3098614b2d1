"""Near-duplicate groups equal those of comparing all pairs."""

import random
import re

import numpy as np
import pytest

from demandlake.llm.neardup import components, keep_one_of_each, near_duplicates, signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    made = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "ONE  two"), (8, "one two three"), (9, None)]
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    for doc_id in range(100, 220):  # near copies with more and more changes
        words = list(base)
        for _ in range(pick.randrange(9)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
        made.append((doc_id, " ".join(words)))
    for doc_id in range(300, 340):
        made.append((doc_id, " ".join(f"r{pick.randrange(50)}" for _ in range(pick.randrange(1, 80)))))
    made.append((400, "long " + " ".join(f"l{i}" for i in range(20000))))
    made.append((401, " ".join(f"l{i}" for i in range(20000))))
    pick.shuffle(made)
    return made


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, rows, size, percent):
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int").repartition(4)
    found = near_duplicates(documents, shingle=size, percent=percent)
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found.collect()} == expected(rows, size, percent)


def test_one_of_each_group_stays(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in keep_one_of_each(documents).collect()}
    assert kept == {i for i, (_, top) in expected(rows, 5, 80).items() if i == top}


def test_signatures_estimate_the_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    both = np.concatenate((values[:2000], values[500:2500]))  # 1500 of 2500 in common
    one, other = signatures(both, np.array([0, 2000]), 2000)
    assert abs((one == other).mean() - 0.6) < 0.05


def test_components_and_empty_tables(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (2, 1), (8, 9)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
