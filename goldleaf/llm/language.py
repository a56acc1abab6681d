"""Language identification with error-correcting output codes.

Every language has a codeword; one binary n-gram classifier per bit tells
the languages with a 1 there from those with a 0.  A text's language is the
codeword nearest to the classifiers' margins, weighing each bit by how well
its classifier separates that language, so single wrong bits are outvoted.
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
GRAM = 3
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray        # language x bit, -1 or 1
    classifiers: np.ndarray  # n-gram bucket x bit, log odds of a 1
    trust: np.ndarray        # language x bit, weight of the bit's loss
    scale: np.ndarray        # bit, mean size of the margin


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """Distinct codewords of -1 and 1 far apart from each other.

    Up to six classes use every way to split the classes in two; more use
    the best of some seeded random codes.
    """
    if classes <= 1:
        return np.ones((classes, 1), np.int8)
    if classes <= 6:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1, -1).astype(np.int8)
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    best, apart = None, -1
    for _ in range(64):
        code = rng.choice(np.array([-1, 1], np.int8), (classes, length))
        mixed = np.abs(code.sum(axis=0)) < classes  # a bit that splits nothing teaches nothing
        distance = (length - code[:, mixed].astype(int) @ code[:, mixed].T) // 2 + length * np.eye(classes, dtype=int)
        if distance.min() > apart:
            best, apart = code[:, mixed], distance.min()
    return best


def _grams(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram of bytes, and where each text's n-grams begin."""
    at, grams = tb.byte_grams(tb.lower_ascii(texts), GRAM)
    return tb.bucket(grams, BITS), np.searchsorted(at, texts.offsets)


def _mean_odds(texts: tb.Texts, classifiers: np.ndarray) -> np.ndarray:
    """Each text's mean log odds per bit; long texts are added up piece by piece."""
    total, count = 0.0, 0
    for piece in tb.pieces(texts, GRAM):
        grams, bounds = _grams(piece)
        total, count = total + tb.text_sums(classifiers[grams], bounds), count + np.diff(bounds)
    return total / np.maximum(count, 1)[:, None]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        codes = batch["language"].dictionary_encode()
        names, index = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        for texts in (piece for run in tb.chunks(batch["text"]) for piece in tb.pieces(run, GRAM)):
            grams, bounds = _grams(texts)
            language = np.repeat(index[texts.first:texts.first + len(texts)], np.diff(bounds))
            found = np.bincount((language.astype(np.int64) << BITS) + grams, minlength=len(names) << BITS)
            for name, own in zip(names, found.reshape(len(names), -1)):
                counts[name] = counts.get(name, 0) + own
    for name, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.record_batch({"language": pa.array([name] * len(at), pa.string()),
                               "gram": pa.array(at, pa.int32()), "n": own[at].astype(np.int64)})


def fit_languages(documents: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn every non-NULL value of the language column from all its texts.

    N-grams are counted where the texts lie; the driver gets one count per
    language and n-gram bucket, however large the corpus is.
    """
    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    counts = (rows.where("language is not null and text is not null")
              .mapInArrow(_count_grams, "language string, gram int, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.language.unique())
    table = np.full((len(languages), 1 << BITS), 0.5)
    for k, name in enumerate(languages):
        own = counts[counts.language == name]
        table[k, own.gram] += own.n
    share = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((1 << BITS, 1), np.float32), np.ones(codes.shape), np.ones(1))
    one, zero = codes.T > 0, codes.T < 0
    odds = np.log((one @ share) / one.sum(axis=1)[:, None]) - np.log((zero @ share) / zero.sum(axis=1)[:, None])
    margins = share @ odds.T * codes  # expected margin of each language towards its own bit
    scale = np.abs(margins).mean(axis=0)
    trust = np.maximum(margins / scale, 0.05)
    return LanguageModel(languages, codes, odds.T.astype(np.float32), trust / trust.sum(axis=1, keepdims=True), scale)


def identify_languages(documents: DataFrame, model: LanguageModel, *, text_column: str = "text",
                       output: str = "language", clear_gap: float = 0.2) -> DataFrame:
    """Add a struct ``output`` with ``name``, ``score`` (0 to 1) and ``ambiguous``.

    ``ambiguous`` flags texts whose two nearest codewords lie closer than
    ``clear_gap`` in loss.  A NULL text, one without a letter, and any text
    under a model without languages is ``und`` with score 0.
    """
    languages, codes, trust = pa.array(model.languages, pa.string()), model.codes, model.trust
    classifiers, scale = model.classifiers, model.scale

    def decode(text: pa.Array) -> pa.Array:
        names, scores, unclear = [], [], []
        for texts in tb.chunks(text):
            margins = _mean_odds(texts, classifiers) / scale
            losses = (np.logaddexp(0, -2 * margins[:, None, :] * codes) * trust).sum(axis=2)
            order = np.sort(losses, axis=1)
            nearest = np.exp(-8 * (losses - order[:, :1]))
            names.append(languages.take(pa.array(losses.argmin(axis=1))))
            scores.append(1 / nearest.sum(axis=1))
            unclear.append(order[:, 1] - order[:, 0] < clear_gap if len(codes) > 1 else np.zeros(len(texts), bool))
        if not names:
            return pa.array([], pa.struct([("name", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(names), pa.array(np.concatenate(scores)), pa.array(np.concatenate(unclear))],
            ["name", "score", "ambiguous"])

    kind = "name string, score double, ambiguous boolean"
    undetermined = F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return documents.withColumn(output, undetermined)
    text = F.col(text_column)
    return documents.withColumn(output, F.when(text.rlike(r"\p{L}"), F.arrow_udf(decode, kind)(text)).otherwise(undetermined))
