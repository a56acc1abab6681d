"""Repeated runs and spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import jobs
from goldleaf.llm.periods import collapse_runs, periodic_runs
from goldleaf.llm.spelling import near_words, spelling_variants, vocabulary
from tests.llm.made_up import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def plain_runs(words: list[str], least_words: int = 24, least_periods: int = 3) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least_words, least_periods * q):
                found.setdefault((start, i + q), q)  # the smallest period comes first
            i += 1
    return sorted((start, q, stop - start) for (start, stop), q in found.items())


def repeating_texts(seed: int) -> list:
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            period = sentence(rng, rng.choice([1, 1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40, 64]), 4).split()
            length = rng.randrange(1, 6 * len(period) + 30)
            parts += sentence(rng, rng.randrange(0, 12)).split() + (period * (length // len(period) + 1))[:length]
        texts.append(" ".join(parts))
    return texts + [sentence(rng, 400, 2), "a b " * 13 + "a c " * 20] + odd_texts()[:-3]


@pytest.mark.parametrize("tile_words", [1 << 19, 1])
def test_runs_equal_brute_force_in_one_tile_or_many(spark, tile_words):
    texts = repeating_texts(tile_words)
    found = periodic_runs(documents(spark, texts), tile_words=tile_words)
    found = found.withColumn("left", collapse_runs(F.col("text"), F.col("runs")))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[k]["runs"]] == runs, k
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert rows[k]["left"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_repeated_and_missing_ids_and_of_a_very_long_text(spark):
    texts = [(1, "x y " * 20), (1, "z " * 30), (1, "x y " * 20), (None, "p q r " * 15), (None, "no repeats"), (2, "ab cd " * 700_000)]
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]]) for r in periodic_runs(documents(spark, texts)).collect())
    assert found == [(0, []), (0, [(0, 3, 45)]), (1, [(0, 1, 30)]), (1, [(0, 2, 40)]), (1, [(0, 2, 40)]), (2, [(0, 2, 1_400_000)])]
    assert periodic_runs(documents(spark, [])).count() == 0


def test_run_report_names_the_run_with_most_repeats(spark):
    text = "a b c " * 9 + "x " + "u v " * 15
    first, none = sorted(map(tuple, jobs.run_report(documents(spark, [text, None])).collect()))
    assert first[:6] == (0, 2, 28, 30, 2, 15_000)
    assert none[1:6] == (0, None, None, None, None)
    assert none[6] == none[7] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of nothing


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_meet_exactly_once(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 7))): rng.randrange(1, 50) for _ in range(150)}
    found = {r["word"]: (r["n_near"], tuple(r["best"])) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    expected = {}
    for word in counts:
        near = [other for other in counts if is_near(word, other)]
        if near:
            best = min(near, key=lambda other: (-counts[other], other))
            expected[word] = (len(near), (counts[best], best))
    assert found == expected


def test_variants_equal_brute_force(spark):
    rng = random.Random(6)
    stems = ["Straße", "häuser", "maison", "señores", "letters", "Ünder", "banana", "bananas"]
    texts = []
    for _ in range(120):
        words = [rng.choice(stems[:rng.randrange(1, 9)]) for _ in range(20)]
        k = rng.randrange(20)
        words[k] = words[k][:3] + rng.choice(["", "x", words[k][3] * 2]) + words[k][4:]
        texts.append(", ".join(words) + "1word2word")
    texts += odd_texts()
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in LETTERS.findall(t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [o for o in n if is_near(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = sorted(map(tuple, spelling_variants(documents(spark, texts)).collect()))
    assert found == sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)
    assert len(form) > 5
    assert spelling_variants(documents(spark, [None, ""])).count() == 0


def test_texts_made_by_an_arrow_function_are_counted_where_they_are_made(spark):
    doubled = F.arrow_udf(lambda column: pc.binary_join_element_wise(column, column, " "), "string")
    texts = documents(spark, ["Lemon lemon", None, "melon", ""]).withColumn("text", doubled("text"))
    words = vocabulary(texts, rarest=1)
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInArrow" not in plan
    assert sorted(map(tuple, words.collect())) == [("lemon", 4), ("melon", 2)]
