"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The inputs of each word are what its spelling as a whole and its most telling run of five
characters (bytes, the space before it included) say about toxicity: the signed strength of
evidence, a likelihood ratio, over the labelled documents. The network reads overlapping
windows of words in both directions, attends to the words that matter and gives each window
a score; a document has that of its worst window.

Only labelled documents teach, at most ``EXAMPLES`` of them, each judged without its own contribution. Null and empty
texts score 0. With no labelled documents of one kind, every score is 0. An empty table
gives no rows. Further columns are kept.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from demandlake.llm.words import LOWER_CASE, Words, expand, find_words, mix, slices
from demandlake.session import cut_lineage

WINDOW, STRIDE = 64, 48
HIDDEN = 8
#: The model remembers all spellings and runs whose signed root of the likelihood ratio is this far from 0.
LEAST_EVIDENCE = 1
#: Labelled documents that teach, at most.
EXAMPLES = 30_000
#: Of these, the documents whose windows train the network; the evidence comes from all.
TRAINING_DOCUMENTS = 6000
#: Windows of each clean document among them, those with the most evidence.
CLEAN_WINDOWS = 4
#: Text and windows that a worker handles at once. Runs of characters take some twenty times the memory of their text.
_SLICE_BYTES, _AT_ONCE = 1 << 20, 512


class Evidence:
    """Evidence by the hash of a word or of a run of characters; 0 for others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.known = np.zeros(1 << 22, bool)
        self.known[keys >> np.uint64(42)] = True

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.float32)
        maybe = np.flatnonzero(self.known[keys >> np.uint64(42)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            out[maybe] = np.where(self.keys[place] == keys[maybe], self.values[place], 0)
        return out


@dataclass
class Model:
    """What spellings say, and the network's weights."""

    evidence: Evidence
    weights: dict[str, np.ndarray]


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five characters in all words, the first with the space before; and how many each has."""
    runs = np.maximum(words.end - words.start - 3, 0)
    at = expand(words.start, runs)
    folded = LOWER_CASE[words.data].astype(np.uint64)
    value = folded[np.maximum(at - 1, 0)]
    value[(np.cumsum(runs) - runs)[runs > 0]] = 0x20
    for step in range(4):
        value = (value << np.uint64(8)) | folded[at + step]
    return mix(value), runs


def evidence_of(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Signed root of the likelihood ratio that a feature's documents are more often toxic than others."""
    toxic, clean = np.maximum(toxic, 0).astype(np.float64), np.maximum(clean, 0).astype(np.float64)
    share, seen = all_toxic / (all_toxic + all_clean), toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(toxic / (seen * share)), 0)
        gain += np.where(clean > 0, clean * np.log(clean / (seen * (1 - share))), 0)
    return (np.sign(toxic - seen * share) * np.sqrt(2 * np.maximum(gain, 0))).clip(-16, 16).astype(np.float32) / 4


def _inputs(words: Words, evidence: Evidence) -> np.ndarray:
    """Two inputs per word: evidence of its spelling, and the strongest of its runs; then a word without any."""
    parts, runs = _features(words)
    out = np.zeros((len(runs) + 1, 2), np.float32)
    out[:-1, 0] = evidence[words.hash]
    long = np.flatnonzero(runs)
    if len(long):
        out[long, 1] = np.maximum.reduceat(evidence[parts], (np.cumsum(runs) - runs)[long])
    return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all overlapping windows."""
    counts = np.diff(words.first)
    number = np.where(counts > 0, -(-np.maximum(counts - WINDOW, 0) // STRIDE) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    start = np.minimum(expand(np.zeros(len(counts), np.int64), number) * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return text, start + words.first[text], np.minimum(counts[text], WINDOW)


def _gather(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows, word by word (time first), and the mask of real words."""
    step = np.arange(WINDOW)[:, None]
    real = step < length
    return inputs[np.where(real, start + step, len(inputs) - 1)], real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs: np.ndarray, weights: dict[str, np.ndarray], side: str) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what its gradient needs."""
    size = inputs.shape[1]
    hidden, states, kept = np.zeros((size, HIDDEN), np.float32), np.empty((WINDOW, size, HIDDEN), np.float32), []
    for step in range(WINDOW) if side == "ahead" else reversed(range(WINDOW)):
        given = inputs[step] @ weights[side + "_in"] + weights[side + "_bias"]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + hidden @ weights[side + "_gates"])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + (reset * hidden) @ weights[side + "_new"])
        kept.append((step, hidden, update, reset, new))
        hidden = hidden + update * (new - hidden)
        states[step] = hidden
    return states, kept


def predict(inputs: np.ndarray, real: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, tuple]:
    """Scores of windows."""
    (ahead, kept_ahead), (back, kept_back) = _read(inputs, weights, "ahead"), _read(inputs, weights, "back")
    states = np.concatenate((ahead, back), 2)
    weight = np.where(real, states @ weights["attention"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    return _sigmoid(pooled @ weights["out"] + weights["out_bias"][0]), (states, weight, pooled, kept_ahead, kept_back)


def _gradients(
    inputs: np.ndarray, label: np.ndarray, weights: dict[str, np.ndarray], score: np.ndarray, kept: tuple
) -> dict[str, np.ndarray]:
    states, weight, pooled, *sides = kept
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    error = ((score - label) / len(label)).astype(np.float32)
    grads["out"], grads["out_bias"] = pooled.T @ error, np.array([error.sum()], np.float32)
    to_pooled = error[:, None] * weights["out"]
    through = (states * to_pooled).sum(2)
    to_weight = weight * (through - (weight * through).sum(0))
    grads["attention"] = np.tensordot(to_weight, states, ((0, 1), (0, 1)))
    to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * weights["attention"]
    for side, steps, part in zip(("ahead", "back"), sides, (to_states[..., :HIDDEN], to_states[..., HIDDEN:]), strict=True):
        carried = np.zeros_like(part[0])
        for step, hidden, update, reset, new in reversed(steps):
            total = part[step] + carried
            to_new = total * update * (1 - new**2)
            to_mixed = to_new @ weights[side + "_new"].T
            to_gates = np.concatenate((
                total * (new - hidden) * update * (1 - update), to_mixed * hidden * reset * (1 - reset)
            ), 1)
            grads[side + "_new"] += (reset * hidden).T @ to_new
            grads[side + "_gates"] += hidden.T @ to_gates
            given = np.concatenate((to_gates, to_new), 1)
            grads[side + "_in"] += inputs[step].T @ given
            grads[side + "_bias"] += given.sum(0)
            carried = total * (1 - update) + to_mixed * reset + to_gates @ weights[side + "_gates"].T
    return grads


def train(inputs: np.ndarray, real: np.ndarray, label: np.ndarray, epochs: int = 12, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted to labelled windows by gradient descent with momentum and step sizes per weight."""
    rng = np.random.default_rng(seed)
    shapes = {"attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
    for side in ("ahead", "back"):
        shapes |= {
            side + "_in": (2, 3 * HIDDEN), side + "_bias": (3 * HIDDEN,), side + "_gates": (HIDDEN, 2 * HIDDEN),
            side + "_new": (HIDDEN, HIDDEN),
        }
    weights = {
        name: (np.zeros(shape) if "bias" in name else rng.normal(0, 0.4, shape)).astype(np.float32) for name, shape in shapes.items()
    }
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    step, batch = 0, min(128, max(8, len(label) // 8))
    rounds = max(epochs, -(-400 * batch // len(label)))  # small samples need as many steps
    for _ in range(rounds):
        order = rng.permutation(len(label))
        for begin in range(0, len(label), batch):
            at = order[begin : begin + batch]
            score, kept = predict(inputs[:, at], real[:, at], weights)
            step += 1
            for name, grad in _gradients(inputs[:, at], label[at], weights, score, kept).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.001 * (grad**2 - square[name])
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[name] = weights[name] - (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each word and run occurs."""
    for batch in slices(batches, "text", _SLICE_BYTES):
        words = find_words(batch.column("text"), fold=LOWER_CASE)
        parts, runs = _features(words)
        owner = words.owner()
        keys, place = np.unique(np.concatenate((words.hash, parts)), return_inverse=True)
        once = np.unique(np.concatenate((owner, np.repeat(owner, runs))) * len(keys) + place)
        toxic = batch.column("toxic").to_numpy()[once // max(len(keys), 1)] == 1
        total = [np.bincount(once[chosen] % max(len(keys), 1), minlength=len(keys)) for chosen in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, total)], ["feature", "toxic", "clean"])


def _ratio(share: float) -> Column:
    """The likelihood ratio of ``evidence_of``, for columns ``toxic`` and ``clean`` and the share of toxic documents."""
    toxic, clean = F.col("toxic"), F.col("clean")
    gain = [F.when(n > 0, n * F.log(n / ((toxic + clean) * part))).otherwise(0.0) for n, part in ((toxic, share), (clean, 1 - share))]
    return 2 * (gain[0] + gain[1])


def _choose(hashes: DataFrame, documents: int) -> DataFrame:
    """At most so many of the distinct ``toxic``, ``hash``: half of them toxic if there are enough, and more of one kind if the other has fewer.

    Those with the lowest hashes are taken, of each label apart, so a rare label is there.
    """
    sizes = {row["toxic"]: row["n"] for row in hashes.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic = min(sizes.get(1, 0), max(documents // 2, documents - sizes.get(0, 0)))
    clean, marked = (hashes.where(F.col("toxic") == k).orderBy("hash").limit(n) for k, n in ((0, documents - toxic), (1, toxic)))
    return clean.union(marked)


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.where(F.length("text") > 0).withColumn("hash", F.xxhash64("text"))


def _sample(rows: DataFrame, documents: int) -> DataFrame:
    """The chosen ones of labelled texts, each once."""
    hashed = _hashed(rows)
    wanted = F.broadcast(_choose(hashed.select("toxic", "hash").distinct(), documents))
    return hashed.join(wanted, ["toxic", "hash"], "left_semi").dropDuplicates(["toxic", "hash"]).select("text", "toxic")


def examples(
    documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = EXAMPLES
) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` distinct labelled texts, with all toxic ones up to half of them.

    Labels meet keys and hashes only; of the texts, just the chosen ones are exchanged. Labels
    other than 0 and 1, empty texts and null keys teach nothing.
    """
    hashed = _hashed(documents.select(F.col(key).alias("key"), F.col(text).alias("text")))
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    wanted = _choose(cut_lineage(hashed.select("key", "hash").join(marks, "key").select("toxic", "hash").distinct()), most)
    found = hashed.select("hash", "text").join(F.broadcast(wanted), "hash").dropDuplicates(["toxic", "hash"])
    return cut_lineage(found.select("text", "toxic"))


def fit(labelled: DataFrame, *, text: str = "text", label: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """A model of labelled documents (1 is toxic); the network learns from at most ``documents`` of them, in one task.

    Of a toxic document the window with the most evidence counts as toxic; those of clean ones are clean.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {row["toxic"]: row["n"] for row in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    counts = rows.mapInArrow(_count, "feature long, toxic long, clean long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 1")
    counts = counts.withColumn("ratio", _ratio(sizes[1] / (sizes[0] + sizes[1])))
    counts = counts.where(F.col("ratio") >= LEAST_EVIDENCE**2).toArrow()
    keys = counts["feature"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, toxic, clean = keys[order], counts["toxic"].to_numpy()[order], counts["clean"].to_numpy()[order]
    others = [  # what the other documents say to a clean and to a toxic one
        Evidence(keys, evidence_of(toxic, clean - 1, sizes[1], sizes[0] - 0.5)),
        Evidence(keys, evidence_of(toxic - 1, clean, sizes[1] - 0.5, sizes[0])),
    ]
    shared = labelled.sparkSession.sparkContext.broadcast(others)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            for kind in (0, 1):
                part = batch.filter(pa.array(batch.column("toxic").to_numpy() == kind))
                words = find_words(part.column("text"), fold=LOWER_CASE)
                if not len(words.hash):
                    continue
                owner, start, length = _windows(words)
                inputs, real = _gather(_inputs(words, shared.value[kind]), start, length)
                worth = np.maximum(inputs, 0).sum((0, 2))
                best = np.lexsort((worth, owner))
                behind = np.searchsorted(owner[best], owner[best], side="right") - np.arange(len(best))
                best = best[behind <= (1 if kind else CLEAN_WINDOWS)]
                packed = [inputs[:, i].tobytes() for i in best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed, pa.binary()), pa.array(length[best]), pa.array(np.full(len(best), kind))],
                    ["inputs", "length", "toxic"],
                )

    def learn(table: pa.Table) -> pa.Table:
        """Weights from all windows, in an order that does not depend on how they arrived."""
        rows = sorted(zip(*[table[name].to_pylist() for name in ("toxic", "length", "inputs")], strict=True))
        label_of, length = (np.array([row[i] for row in rows]) for i in (0, 1))
        inputs = np.stack([np.frombuffer(row[2], np.float32).reshape(WINDOW, 2) for row in rows], 1)
        both = 0 < label_of.sum() < len(label_of)
        weights = [pickle.dumps(train(inputs, np.arange(WINDOW)[:, None] < length, label_of))] if both else []
        return pa.table({"weights": pa.array(weights, pa.binary())})

    found = _sample(rows, documents).mapInArrow(windows, "inputs binary, length long, toxic long")
    weights = found.groupBy().applyInArrow(learn, "weights binary").first()
    if weights is None:
        return None
    return Model(Evidence(keys, evidence_of(toxic, clean, sizes[1], sizes[0])), pickle.loads(weights[0]))


def score(documents: DataFrame, model: Model | None, *, text: str = "text", name: str = "toxicity") -> DataFrame:
    """The documents with a score from 0 to 1 for their whole text."""
    if model is None:
        return documents.withColumn(name, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _SLICE_BYTES):
            words = find_words(batch.column(text), fold=LOWER_CASE)
            inputs = _inputs(words, shared.value.evidence)
            owner, start, length = _windows(words)
            worst = np.zeros(batch.num_rows)
            for begin in range(0, len(start), _AT_ONCE):
                part = slice(begin, begin + _AT_ONCE)
                found, _ = predict(*_gather(inputs, start[part], length[part]), shared.value.weights)
                np.maximum.at(worst, owner[part], found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(worst)], [*batch.schema.names, name])

    return documents.mapInArrow(judge, StructType([*documents.schema.fields]).add(name, DoubleType()))
