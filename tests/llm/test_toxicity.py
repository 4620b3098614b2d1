"""The network finds marked words, also in new compounds, and its gradients are right."""

import random

import numpy as np
import pyarrow as pa
import pytest

from demandlake.llm.toxicity import _gradients, _sample, examples, fit, predict, score, train
from demandlake.llm.words import LOWER_CASE, find_words

PICK = random.Random(6)


def made_up(toxic):
    """Invented text; the toxic marker word part is invented as well."""
    words = ["".join(PICK.choice(["ba", "do", "ki", "lu", "me"]) for _ in range(PICK.randrange(1, 5))) for _ in range(PICK.randrange(20, 200))]
    for _ in range(3 if toxic else 0):
        words[PICK.randrange(len(words))] = "zorg" + PICK.choice(["ba", "do", "ki", "lu", "me"]) + PICK.choice(["ba", "do"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, made_up(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    rows += [(-1, None, 0), (-2, "", 1), (-3, "x", None)]
    return fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def test_held_out_documents_are_told_apart(spark, model):
    rows = [(i, made_up(i % 2 == 1), i % 2, "kept") for i in range(200)]
    rows += [(1000, None, 0, None), (1001, "", 0, ""), (1002, made_up(False) * 300 + " zorgluba zorgdodo zorgkiba", 1, "")]
    scored = score(spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string"), model).collect()
    assert len(scored) == len(rows) and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert {r["score"] for r in scored} == {"kept", None, ""}
    assert np.mean([(r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in scored]) > 0.97
    assert all(r["toxicity"] == 0 for r in scored if not r["text"])


def test_gradients_equal_small_steps():
    rng = np.random.default_rng(1)
    inputs, real = rng.normal(size=(64, 4, 2)).astype(np.float32), np.arange(64)[:, None] < np.array([64, 3, 20, 1])
    label = np.array([1, 0, 1, 0])
    weights = {k: v.astype(np.float64) for k, v in train(inputs, real, label, epochs=1).items()}

    def loss():
        found, _ = predict(inputs.astype(np.float64), real, weights)
        return -np.mean(np.where(label == 1, np.log(found), np.log(1 - found)))

    found, kept = predict(inputs, real, weights)
    grads = _gradients(inputs, label, weights, found, kept)
    for name, value in weights.items():
        place = tuple(0 for _ in value.shape)
        value[place] += 1e-3
        up = loss()
        value[place] -= 2e-3
        down = loss()
        value[place] += 1e-3
        assert abs((up - down) / 2e-3 - grads[name][place]) < 1e-3 + 0.05 * abs(grads[name][place]), name


def test_without_examples_nothing_is_toxic(spark):
    one_kind = spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic int")
    assert fit(one_kind) is None and fit(one_kind.limit(0)) is None
    assert score(one_kind, None).first()["toxicity"] == 0


def test_a_rare_label_is_in_the_sample_and_copies_count_once(spark):
    rows = [(f"clean {i}", 0) for i in range(3000)] + [("copy", 0)] * 500 + [(f"toxic {i}", 1) for i in range(3)]
    labelled = spark.createDataFrame([*rows, ("", 1), (None, 0)], "text string, toxic int")
    found = [(r["text"], r["toxic"]) for r in _sample(labelled, 20).collect()]
    assert len(found) == len(set(found)) == 20 and sum(toxic for _, toxic in found) == 3
    assert fit(labelled, documents=20) is not None
    few_clean = _sample(labelled.where("toxic = 1 or text = 'copy'"), 3).collect()
    assert sorted(r["toxic"] for r in few_clean) == [0, 1, 1]


def test_all_telling_words_are_remembered(spark):
    telling = " ".join(f"{i:x}" for i in range(250_000))  # invented words that only toxic documents hold
    rows = [(telling, 1), (telling + " end", 1)] + [(f"plain text {i}", 0) for i in range(30)]
    model = fit(spark.createDataFrame(rows, "text string, toxic int"))
    hashes = find_words(pa.array([telling]), fold=LOWER_CASE).hash
    assert (model.evidence[hashes] > 0).all()


def test_examples_are_labelled_texts_once_each(spark):
    documents = [(i, f"text {i}", "kept out") for i in range(40)] + [(40, "text 1", ""), (41, None, ""), (42, "", ""), (None, "unnamed", ""), (1, "text 1", "")]
    labels = [(i, int(i % 10 == 0), 1) for i in range(30)] + [(40, 0, 0), (41, 1, 0), (42, 1, 0), (None, 1, 0), (35, None, 0), (36, 7, 0), (3, 0, 0)]
    tables = (
        spark.createDataFrame(documents, "doc_id long, text string, toxic string"),
        spark.createDataFrame(labels, "doc_id long, toxic int, text int"),
    )
    everything = {(f"text {i}", int(i % 10 == 0)) for i in range(30)}
    found = [tuple(row) for row in examples(*tables).collect()]
    assert len(found) == 30 and set(found) == everything
    few = [tuple(row) for row in examples(*tables, most=10).collect()]
    assert len(few) == 10 and set(few) <= everything and sum(toxic for _, toxic in few) == 3
    assert examples(tables[0].limit(0), tables[1]).isEmpty() and fit(examples(tables[0], tables[1].limit(0))) is None
