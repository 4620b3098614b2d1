"""Benchmark passages are found like a plain scan of all windows finds them."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm.contamination import FmIndex, contaminated_spans, decontaminate, suffix_order

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, phrase in items:
        theirs = words(phrase)
        size = min(window, len(theirs))
        for at in range(len(theirs) - size + 1 if theirs else 0):
            for start in range(len(own) - size + 1):
                if own[start : start + size] == theirs[at : at + size]:
                    hit.update(range(start, start + size))
                    found.add(name)
    return len(own), hit, found


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_index_finds_and_locates_every_occurrence(text, pattern):
    text = np.array([*text, 0], dtype=np.int64)
    assert list(suffix_order(text)) == sorted(range(len(text)), key=lambda i: list(text[i:]))
    index = FmIndex(text, 4)
    low, high = index.search(np.array([pattern]), np.array([len(pattern)]))
    places = index.locate(np.arange(low[0], high[0]))
    expected = [i for i in range(len(text) - len(pattern) + 1) if list(text[i : i + len(pattern)]) == pattern]
    assert sorted(places) == expected


@pytest.fixture(scope="module")
def tables(spark):
    items = [
        ("a", "The quick brown fox jumps"), ("b", "lazy dog"), ("c", None), ("d", " ,;"), ("e", "quick brown fox jumps over"),
        ("f", "lazy dog"), (None, "état 9 lives"),
    ]
    texts = [
        "x the QUICK brown-fox jumps over y", "the quick brown", None, "", "lazy dog lazy dog dog", "clean text here",
        "lazy\ndog " * 500 + "the quick brown fox", "État 9 lives, état 9 lives", "clean text here", "dog", "lazy",
    ]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id string, text string"), rows, items,
    )


def test_spans_and_items_equal_a_plain_scan(tables):
    documents, benchmark, rows, items = tables
    found = {r["id"]: r for r in contaminated_spans(documents, benchmark, window=4).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        n_words, hit, names = brute_force(text, items, 4)
        row = found[doc_id]
        assert row["n_words"] == n_words
        assert {i for s in row["spans"] for i in range(s["first"], s["last"] + 1)} == hit
        assert set(row["items"]) == {name or "" for name in names}


def test_several_passes_give_the_same_spans(tables, monkeypatch):
    documents, benchmark, _, _ = tables
    once = {r["id"]: (r["spans"], sorted(r["items"])) for r in contaminated_spans(documents, benchmark, window=4).collect()}
    monkeypatch.setattr("demandlake.llm.contamination.PASS_BYTES", 1)
    many = {r["id"]: (r["spans"], sorted(r["items"])) for r in contaminated_spans(documents, benchmark, window=4).collect()}
    assert once == many


def test_several_passes_cut_and_report_like_one(spark, monkeypatch):
    items = [("a", "a b c d e f"), ("b", "d e f g h i"), ("c", "x y z u"), ("c", "x y z u")]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    texts = [(1, "0 a b c d e f g h i 1"), (1, "clean"), (None, "x y a b c d z u"), (None, "x y z u"), (None, "x y z u"), (2, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")

    def results():
        spans = contaminated_spans(documents, benchmark, window=4).collect()
        return sorted(map(str, spans)), sorted(map(str, decontaminate(documents, benchmark, window=4).collect()))

    once = results()
    assert "Row(doc_id=1, text='0 1')" in once[1] and "Row(doc_id=None, text='x y z u')" in once[1]
    monkeypatch.setattr("demandlake.llm.contamination.PASS_BYTES", 1)
    assert results() == once


def test_cutting_leaves_clean_texts_alone(tables):
    documents, benchmark, rows, items = tables
    cut = decontaminate(documents, benchmark, window=4)
    assert cut.schema == documents.schema
    after = {r["doc_id"]: r["text"] for r in cut.collect()}
    for doc_id, text, _ in rows:
        _, hit, _ = brute_force(text, items, 4)
        assert words(after[doc_id]) == [w for i, w in enumerate(words(text)) if i not in hit]
        if not hit:
            assert after[doc_id] == text


def test_empty_tables(tables):
    documents, benchmark, rows, _ = tables
    assert contaminated_spans(documents.limit(0), benchmark).count() == 0
    assert all(not r["spans"] for r in contaminated_spans(documents, benchmark.limit(0)).collect())
    assert decontaminate(documents, benchmark.limit(0)).count() == len(rows)
