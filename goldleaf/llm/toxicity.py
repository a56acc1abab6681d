"""Toxic text, learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: no document has to be confirmed
clean.  Unlabelled text is a mixture of both kinds, so the risk of calling it
clean is corrected by the class prior, and the correction is kept from
driving the risk below zero, which would reward memorising the examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm import textbytes as tb

BITS = 18
# A word counts whole and by its first bytes, which stand for its stem.
STEMS = (4, 5, 6, 7, 8, 1 << 30)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word or stem bucket that occurs in a text, and a bias."""

    weights: np.ndarray
    bias: float


def _text_buckets(texts: tb.Texts) -> np.ndarray:
    """Distinct ``text << BITS | bucket`` of the words and stems in each text."""
    texts = tb.lower_ascii(texts)
    words = tb.split_words(texts, tb.LETTERS)
    text_of = words.text_of << BITS
    return tb.distinct(np.concatenate([
        text_of + tb.bucket(tb.span_hashes(texts.data, words.starts, np.minimum(words.ends, words.starts + size)), BITS)
        for size in STEMS]))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each kind that hold a bucket; the last bucket counts all texts."""
    counts = np.zeros((2, (1 << BITS) + 1), np.int64)
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in tb.chunks(batch["text"]):
            own = toxic[texts.first:texts.first + len(texts)]
            keys = _text_buckets(texts)
            kind, at = own[keys >> BITS], keys & ((1 << BITS) - 1)
            for k in (0, 1):
                counts[k, :-1] += np.bincount(at[kind == k], minlength=1 << BITS)
                counts[k, -1] += int((own == k).sum())
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"bucket": pa.array(at, pa.int32()), "unlabelled": counts[0, at], "toxic": counts[1, at]})


class _Rows:
    """Texts as the chosen buckets that they hold; products with weights cost one pass over these."""

    def __init__(self, lists: pa.Array) -> None:
        self.size = len(lists)
        self.column = lists.flatten().to_numpy(zero_copy_only=False)
        self.row = np.repeat(np.arange(self.size), lists.value_lengths().to_numpy(zero_copy_only=False))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], minlength=self.size)

    def pull(self, by_row: np.ndarray, columns: int) -> np.ndarray:
        return np.bincount(self.column, by_row[self.row], minlength=columns)


def _positive_unlabelled_fit(toxic: _Rows, unlabelled: _Rows, columns: int, prior: float, decay: float, cost: float,
                             steps: int) -> np.ndarray:
    """Linear weights, then a bias, that minimise the non-negative risk with logistic loss (Adam).

    A word can only speak for toxicity, and each weight has a cost, so the
    many words that a long clean text shares with toxic ones by chance weigh
    nothing.
    """
    model = np.append(np.zeros(columns), -1.0)
    first, second = np.zeros(columns + 1), np.zeros(columns + 1)
    for step in range(1, steps + 1):
        scores, others = (rows.scores(model) + model[-1] for rows in (toxic, unlabelled))
        called_toxic, others_toxic = 1 / (1 + np.exp(-scores)), 1 / (1 + np.exp(-others))
        clean_risk = np.logaddexp(0, others).mean() - prior * np.logaddexp(0, scores).mean()
        as_clean, from_others = -prior * called_toxic / toxic.size, others_toxic / unlabelled.size
        if clean_risk >= 0:
            pull, push = as_clean - prior * (1 - called_toxic) / toxic.size, from_others
        else:  # the corrected risk fell below zero: step back
            pull, push = -as_clean, -from_others
        gradient = np.append(toxic.pull(pull, columns) + unlabelled.pull(push, columns) + decay * model[:-1] + cost, pull.sum() + push.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        model -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        model[:-1] = np.maximum(model[:-1], 0)
    return model


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, *, text_column: str = "text", evidence: float = 8.0,
                 shard: int = 12_000, decay: float = 2e-4, cost: float = 5e-5, steps: int = 250) -> ToxicityModel:
    """Fit on the texts of ``toxic`` (all confirmed, a bounded sample) and all of ``unlabelled``.

    Every word bucket counts that a text holds at least twice as often if it is
    toxic, with enough ``evidence`` (the number of toxic texts that hold it
    times the logarithm of the ratio).  The unlabelled texts are dealt into shards of about ``shard``
    texts; each trains a network against all toxic examples, and the shards'
    weights are averaged.  ``prior`` is the share of toxic texts among the
    unlabelled.  Without toxic examples the model scores every text 0.
    """
    text = F.col(text_column).alias("text")
    rows = toxic.select(text, F.lit(1).alias("toxic")).unionAll(unlabelled.select(text, F.lit(0).alias("toxic")))
    counts = (rows.mapInArrow(_count_buckets, "bucket int, unlabelled long, toxic long")
              .groupBy("bucket").agg(F.sum("unlabelled").alias("unlabelled"), F.sum("toxic").alias("toxic"))
              .where("toxic >= 2").toPandas())
    totals = counts[counts.bucket == 1 << BITS]
    if totals.empty:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -40.0)
    counts = counts[counts.bucket < 1 << BITS]
    lift = np.log((counts.toxic + 0.5) / (totals.toxic.iloc[0] + 1)
                  / ((counts.unlabelled + 0.5) / (totals.unlabelled.iloc[0] + 1)))
    chosen = np.sort(counts.bucket.to_numpy()[(lift >= np.log(2)) & (counts.toxic * lift >= evidence)])
    column = np.full(1 << BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def held(column_of_texts: pa.Array) -> pa.Array:
        """The chosen buckets in each text."""
        ends, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for texts in tb.chunks(column_of_texts):
            keys = _text_buckets(texts)
            own = column[keys & ((1 << BITS) - 1)]
            found.append(own[own >= 0])
            ends.append(np.bincount((keys >> BITS)[own >= 0], minlength=len(texts)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(ends)), pa.int32()), pa.array(np.concatenate(found)))

    buckets = F.arrow_udf(held, "array<int>")(text).alias("buckets")
    examples = pa.chunked_array(toxic.select(buckets).toArrow()["buckets"]).combine_chunks()

    def train(rows: pa.Table) -> pa.Table:
        others = _Rows(rows["buckets"].combine_chunks())
        model = _positive_unlabelled_fit(_Rows(examples), others, len(chosen), prior, decay, cost, steps)
        return pa.table({"at": pa.array(np.arange(len(model)), pa.int32()), "weight": model * others.size, "texts": np.full(len(model), others.size)})

    shards = max(1, round(int(totals.unlabelled.iloc[0]) / shard))
    dealt = unlabelled.select(buckets, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard"))
    trained = dealt.groupBy("shard").applyInArrow(lambda rows: train(rows), "at int, weight double, texts long")
    found = trained.groupBy("at").agg((F.sum("weight") / F.sum("texts")).alias("weight")).toPandas().sort_values("at").weight.to_numpy()
    if not len(found):  # nothing unlabelled
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = found[:-1]
    return ToxicityModel(weights, float(found[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text_column: str = "text",
                   output: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1, at least 0.5: toxic) of every whole text; NULL counts as empty."""
    weights, bias = model.weights, model.bias

    def score(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text))
        for texts in tb.chunks(text):
            keys = _text_buckets(texts)
            sums = np.bincount(keys >> BITS, weights[keys & ((1 << BITS) - 1)], minlength=len(texts))
            out[texts.first:texts.first + len(texts)] = 1 / (1 + np.exp(-np.clip(sums + bias, -40, 40)))
        return pa.array(out)

    return documents.withColumn(output, F.arrow_udf(score, "double")(F.col(text_column)))
