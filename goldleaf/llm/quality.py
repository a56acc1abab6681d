"""Text quality from word vectors pooled per document.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of its neighbours' random vectors.  A
document is the mean and spread of its words' vectors and how much each word
is like the next, which shows text that repeats itself; a two-layer network
turns that into a probability, and a temperature fitted on texts kept out of
training makes the probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm import textbytes as tb

BITS = 15
SIZE = 64
_ENTRIES = 4  # non-zero entries of a word's random vector
_REACH = 2    # neighbours on each side
_POOLED = 2 * SIZE + 2
_AT_ONCE = 1 << 16  # words of a text whose vectors are in memory together


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray  # word bucket x SIZE
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(self, pooled)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(model: QualityModel, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    active = np.tanh((pooled - model.mean) / model.spread @ model.hidden + model.hidden_bias)
    return active, active @ model.out + model.out_bias


def _words(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word or run of signs, case kept, and where each text's begin."""
    words = tb.split_words(texts, tb.LETTERS_AND_SIGNS)
    return tb.bucket(words.hashes, BITS), words.bounds


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every bucket's random vector."""
    seeds = tb.mix(np.arange(1, (_ENTRIES << BITS) + 1, dtype=np.uint64)).reshape(1 << BITS, _ENTRIES)
    return (seeds % np.uint64(SIZE)).astype(np.int64), np.where(seeds >> np.uint64(40) & np.uint64(1), 1, -1)


def _add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _random_vectors()
    total = np.zeros(SIZE << BITS)
    for batch in batches:
        for texts in tb.chunks(batch["text"], 8 << 20):
            words, bounds = _words(texts)
            text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for away in range(1, _REACH + 1):
                pairs = np.flatnonzero(text_of[:-away] == text_of[away:])
                for near in np.array_split(pairs, -(-len(pairs) // (32 * _AT_ONCE)) or 1):
                    left, right = words[near], words[near + away]
                    for word, neighbour in ((left, right), (right, left)):
                        total += np.bincount((word[:, None] * SIZE + places[neighbour]).ravel(),
                                             signs[neighbour].ravel(), minlength=SIZE << BITS)
    at = np.flatnonzero(total)
    yield pa.record_batch({"entry": pa.array(at, pa.int32()), "amount": total[at].astype(np.int64)})


def _pool(texts: tb.Texts, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, the mean cosine between
    neighbours and the share that are alike; an empty text has zeros."""
    words, bounds = _words(texts)
    out = np.zeros((len(texts), _POOLED), np.float32)
    for k in np.flatnonzero(np.diff(bounds)):
        count = bounds[k + 1] - bounds[k]
        mean, square, likeness, alike = np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0.0, 0
        for at in range(bounds[k], bounds[k + 1], _AT_ONCE):
            # One word more, so that the last one also meets its neighbour.
            own = vectors[words[at:min(at + _AT_ONCE + 1, bounds[k + 1])]]
            near = np.einsum("ij,ij->i", own[1:], own[:-1])
            likeness, alike = likeness + near.sum(), alike + (near > 0.99).sum()
            own = own[:_AT_ONCE]
            share = np.full(len(own), 1 / count, np.float32)
            mean += share @ own
            square += share @ (own * own)
        out[k, :SIZE] = mean
        out[k, SIZE:2 * SIZE] = np.sqrt(np.maximum(square - mean * mean, 0))
        if count > 1:
            out[k, 2 * SIZE:] = likeness / (count - 1), alike / (count - 1)
    return out


def _train(pooled: np.ndarray, label: np.ndarray, vectors: np.ndarray, units: int, steps: int, decay: float) -> QualityModel:
    rng = np.random.default_rng(11)
    order = rng.permutation(len(label))
    kept_out, used = order[:len(order) // 5], order[len(order) // 5:]
    x, y = pooled[used], label[used].astype(np.float64)
    share = np.clip(y.mean(), 0.01, 0.99)
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, rng.normal(0, 0.1, (x.shape[1], units)),
                         np.zeros(units), rng.normal(0, 0.1, units), float(np.log(share / (1 - share))), 1.0)
    parts = [model.hidden, model.hidden_bias, model.out, np.array([model.out_bias])]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    scaled = (x - model.mean) / model.spread
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(y), min(len(y), 512))
        active = np.tanh(scaled[batch] @ parts[0] + parts[1])
        error = (_sigmoid(active @ parts[2] + parts[3][0]) - y[batch]) / len(batch)
        back = error[:, None] * parts[2] * (1 - active ** 2)
        gradients = [scaled[batch].T @ back + decay * parts[0], back.sum(axis=0), active.T @ error + decay * parts[2],
                     np.array([error.sum()])]
        for k, g in enumerate(gradients):
            first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
            parts[k] = parts[k] - 0.005 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, model.mean, model.spread, parts[0], parts[1], parts[2], float(parts[3][0]), 1.0)
    if not len(kept_out):
        return model
    scores, truth = _forward(model, pooled[kept_out])[1], label[kept_out]
    temperatures = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(truth == 1, -scores, scores) / t).mean() for t in temperatures]
    return QualityModel(vectors, model.mean, model.spread, parts[0], parts[1], parts[2], float(parts[3][0]),
                        float(temperatures[int(np.argmin(losses))]))


def fit_quality(labelled: DataFrame, texts: DataFrame | None = None, *, text_column: str = "text", label_column: str = "label", units: int = 32,
                steps: int = 1500, decay: float = 1e-4) -> QualityModel:
    """Fit on a bounded sample of labelled texts (1: good, 0: poor).

    Word vectors need no labels: Spark sums them over all of ``texts`` (by
    default, the sample's own).  The driver gets those vectors (a fixed size)
    and one pooled vector per labelled text.  Without labelled texts the
    model gives every text 0.5.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    read = rows if texts is None else texts.select(F.col(text_column).alias("text"))
    sums = read.mapInArrow(_add_neighbours, "entry int, amount long").groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    vectors = np.zeros(SIZE << BITS, np.float32)
    vectors[sums["entry"].to_numpy()] = sums["amount"].to_numpy()
    vectors = vectors.reshape(1 << BITS, SIZE)
    places, signs = _random_vectors()  # a word's own vector stands in for neighbours it never had
    np.add.at(vectors, (np.arange(1 << BITS)[:, None], places), signs)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    known = np.unique(sums["entry"].to_numpy() // SIZE)
    if len(known):  # without the direction that all words share, different words differ
        vectors -= vectors[known].mean(axis=0)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.chunks(batch["text"]):
                yield pa.record_batch({"label": batch["label"].slice(texts.first, len(texts)),
                                       "pooled": pa.array([row.tobytes() for row in _pool(texts, vectors)], pa.binary())})

    sample = rows.mapInArrow(pool, "label int, pooled binary").toArrow().to_pandas().sort_values(["pooled", "label"])
    if sample.empty:
        flat = np.zeros(_POOLED)
        return QualityModel(vectors, flat, flat + 1, np.zeros((_POOLED, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    pooled = np.frombuffer(b"".join(sample.pooled), np.float32).reshape(len(sample), -1)
    return _train(pooled, sample.label.to_numpy(), vectors, units, steps, decay)


def score_quality(documents: DataFrame, model: QualityModel, *, text_column: str = "text",
                  output: str = "quality") -> DataFrame:
    """Add the probability that each whole text is good; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed 8 MiB of word vectors

    def score(text: pa.Array) -> pa.Array:
        own = shared.value
        parts = [own.probabilities(_pool(texts, own.vectors)) for texts in tb.chunks(text)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(output, F.arrow_udf(score, "double")(F.col(text_column)))
