"""Language, quality and toxicity classifiers: accuracy on unseen rows, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import language, quality
from goldleaf.llm import textbytes as tb
from goldleaf.llm.language import codewords, fit_languages, identify_languages
from goldleaf.llm.quality import _words, fit_quality, score_quality
from goldleaf.llm.samples import labelled_texts, pick
from goldleaf.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.made_up import documents, odd_texts, sentence

# Made-up languages, each with syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["oux", "elle", "ment", "que"]}


def spoken(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_long_texts_are_read_in_pieces(monkeypatch):
    rng = random.Random(4)
    text = pa.array([" ".join(spoken(rng, name, 300) for name in SYLLABLES) + " " + "x" * 900])
    whole = next(tb.chunks(text))
    table, vectors = np.random.default_rng(1).normal(size=(1 << language.BITS, 3)), np.random.default_rng(2).normal(size=(1 << quality.BITS, quality.SIZE))
    before = language._mean_odds(whole, table), quality._pool(whole, vectors.astype(np.float32)), tb.split_words(whole).hashes
    monkeypatch.setattr(tb, "CHUNK_BYTES", 250)
    monkeypatch.setattr(quality, "_AT_ONCE", 7)
    assert len(list(tb.pieces(whole, 3))) > 10
    after = language._mean_odds(whole, table), quality._pool(whole, vectors.astype(np.float32)), tb.split_words(whole).hashes
    assert np.allclose(before[0], after[0]) and np.allclose(before[1], after[1], atol=1e-4) and (before[2] == after[2]).all()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    known = None
    for k, name in enumerate(SYLLABLES):
        rows = documents(spark, [spoken(rng, name, 40) for _ in range(20)], 100 * k, name)
        known = rows if known is None else known.unionAll(rows)
    model = fit_languages(known.unionAll(documents(spark, ["unlabelled"], 900, None)))
    assert model.languages == list(SYLLABLES)
    unseen = [(k, spoken(rng, name, 15)) for k, name in enumerate(SYLLABLES)]
    found = [r["language"] for r in identify_languages(documents(spark, unseen), model).orderBy("doc_id").collect()]
    assert [f["name"] for f in found] == list(SYLLABLES)
    assert all(0.5 < f["score"] <= 1 and not f["ambiguous"] for f in found)
    mixed = documents(spark, [spoken(rng, "aa", 20) + " " + spoken(rng, "bb", 12)])
    assert identify_languages(mixed, model, clear_gap=0.6).first()["language"]["ambiguous"]


def test_texts_without_letters_and_models_without_languages(spark):
    model = fit_languages(documents(spark, ["kalomine"] * 3))
    found = {r["doc_id"]: r["language"]["name"] for r in identify_languages(documents(spark, odd_texts()), model).collect()}
    assert [found[k] for k in range(5)] == ["und", "und", "und", "en", "und"]
    empty = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, ["word"]), empty).first()["language"]["name"] == "und"
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 20])
def test_codewords_differ_in_many_bits(classes):
    codes = codewords(classes).astype(int)
    apart = (codes.shape[1] - codes @ codes.T) // 2 + 10**6 * np.eye(classes, dtype=int)
    assert apart.min() >= max(1, codes.shape[1] // 4)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)

    def text(good: bool) -> str:
        return sentence(rng, 60, 200) if good else " ".join(f"w{rng.randrange(200)}{rng.choice(['%%%', '$$$'])}" for _ in range(60))

    labelled = spark.createDataFrame([(text(bool(k % 2)), k % 2) for k in range(200)] + [(None, 1), ("x", None)], "text string, label int")
    model = fit_quality(labelled, steps=400)
    unseen = documents(spark, [text(bool(k % 2)) for k in range(40)])
    scores = [r["quality"] for r in score_quality(unseen, model).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.5) == bool(k % 2) for k, s in enumerate(scores)]) > 0.9
    odd = [r["quality"] for r in score_quality(documents(spark, odd_texts()), model).collect()]
    assert len(odd) == len(odd_texts()) and all(0 <= s <= 1 for s in odd)
    unlearned = fit_quality(labelled.limit(0))
    assert {r["quality"] for r in score_quality(unseen, unlearned).collect()} == {0.5}


def test_word_vectors_are_learned_from_texts_without_labels(spark):
    labelled = spark.createDataFrame([("plain words", 1), ("other signs", 0)], "text string, label int")
    unlabelled = documents(spark, ["north wind blows", "south wind blows"] * 20)
    words, _ = _words(next(tb.chunks(pa.array(["north south"]))))
    alone, learned = (fit_quality(labelled, texts, steps=1).vectors[words] for texts in (None, unlabelled))
    assert alone[0] @ alone[1] < 0.7 < 0.9 < learned[0] @ learned[1]


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    # "vile" words are made up for the test and stand for insults.
    rng = random.Random(3)

    def text(toxic: bool) -> str:
        return sentence(rng, 80, 500, "calm") + (f" vileword{rng.choice('abc')}, vilest" if toxic else "")

    confirmed = documents(spark, [text(True) for _ in range(60)])
    unlabelled = documents(spark, [text(k % 5 == 0) for k in range(300)])
    model = fit_toxicity(confirmed, unlabelled, 0.2)
    unseen = documents(spark, [text(bool(k % 2)) for k in range(40)] + odd_texts())
    found = {r["doc_id"]: r["toxicity"] for r in score_toxicity(unseen, model).collect()}
    assert [found[k] >= 0.5 for k in range(40)] == [bool(k % 2) for k in range(40)]
    assert all(found[k] < 0.5 for k in range(40, len(found)))
    unlearned = fit_toxicity(confirmed.limit(0), unlabelled, 0.2)
    assert all(r["toxicity"] < 0.01 for r in score_toxicity(unseen, unlearned).collect())


def test_labelled_texts_are_bounded_and_free_of_contradictions(spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)] + [(1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    texts = documents(spark, [f"t{k}" for k in range(20)])
    found = labelled_texts(texts, labels, "quality", 5).collect()
    assert sorted(r["label"] for r in found) == [0] * 5 + [1] * 5
    assert "t1" not in {r["text"] for r in labelled_texts(texts, labels, "quality", 50).collect()}
    assert pick(texts, "doc_id", 7).collect() == pick(texts.repartition(5), "doc_id", 7).collect()


def test_sample_of_many_rows_is_the_head_of_the_whole_order(spark):
    rows = spark.range(20_000)
    whole = rows.orderBy(F.xxhash64("id"), "id").limit(3).collect()
    assert pick(rows, "id", 3).collect() == whole
    assert pick(rows.where("id < 0"), "id", 3).collect() == []
