"""Tokens against a public encoder, vector search against brute force, and source budgets."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from goldleaf.llm.bitslices import top_k
from goldleaf.llm.bpe import SPLIT_PATTERN, ByteBpe, Encoder, parse_vocabulary
from goldleaf.llm.mixing import leaf_budgets, mix_sources
from tests.llm.made_up import documents, odd_texts, sentence

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(RANK_FILE), reason="TOKENIZER_DIR names no vocabulary")


@needs_vocabulary
def test_ids_equal_the_public_encoder_and_decode_back(spark):
    rng = random.Random(1)
    texts = odd_texts() + ["the" * 300, "!?" * 200, "".join(rng.choice("abcdeft") for _ in range(2000)), "It's   we'll \n\n x "]
    with open(RANK_FILE, "rb") as file:
        vocabulary = parse_vocabulary(file.read())
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.tokens, special_tokens={})
    bpe = ByteBpe(spark, RANK_FILE)
    rows = (documents(spark, texts).withColumn("ids", bpe.encode(F.col("text")))
            .withColumn("back", bpe.decode(F.col("ids"))).withColumn("both", bpe.round_trip(F.col("text")))
            .orderBy("doc_id").collect())
    for text, row in zip(texts, rows):
        assert row["ids"] == plain.encode_ordinary(text or "")
        assert bytes(row["back"]) == (text or "").encode()
        assert (row["both"]["ids"], row["both"]["decoded"]) == (row["ids"], row["back"])
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(bpe.decode(F.col("ids")).alias("b")).collect()
    assert [r["b"] for r in nothing] == [None, b""]


def test_merges_take_the_lowest_rank_from_the_left():
    import base64
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"aa", b"abc"]
    vocabulary = parse_vocabulary(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    ids, counts = Encoder(vocabulary)(["abcab", "aaa", "", None, "bcb"])
    assert ids.tolist() == [259, 256, 258, 97, 257, 98] and counts.tolist() == [2, 2, 0, 0, 2]


@pytest.mark.parametrize("index_rows", [100, 3])
def test_top_k_equals_brute_force(spark, index_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (700, 16))
    vectors[5], vectors[6], vectors[7] = vectors[4], vectors[4], 40 * vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 16), (950, [float("nan")] * 16), (951, [float("inf")] * 16), (None, [1.0] * 16), (1000, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found: dict[int, list] = {}
    for r in top_k(table, F.col("vec_id") % 50 == 0, 5, index_rows=index_rows, block_queries=4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = {}
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        expected[q] = [(int(k), int(scores[k])) for k in np.lexsort((np.arange(700), -scores)) if k != q][:5]
    assert found == expected
    few = table.where("vec_id < 3")
    assert [(r["rank"], r["vec_id"]) for r in top_k(few, F.col("vec_id") == 0, 5).orderBy("rank").collect()][-1][0] == 2
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_shortages_go_to_siblings_before_other_families():
    tokens = {("web", "en"): 1000.0, ("web", "de"): 10.0, ("books", "en"): 1000.0}
    budgets = leaf_budgets(tokens, 400, most_epochs=2)
    assert budgets == {("web", "en"): 180, ("web", "de"): 20, ("books", "en"): 200}
    scarce = leaf_budgets({("web", "en"): 30.0, ("web", "de"): 10.0, ("books", "en"): 1000.0}, 400, most_epochs=2)
    assert scarce == {("web", "en"): 60, ("web", "de"): 20, ("books", "en"): 320}
    assert leaf_budgets(tokens, 100, {("web",): 3, ("web", "de"): 0})[("web", "en")] == 75
    assert sum(leaf_budgets(tokens, 10**9, most_epochs=1).values()) == 2010


def test_each_source_gets_its_budget_within_one_document(spark):
    rng = random.Random(4)
    texts = documents(spark, [sentence(rng, rng.randrange(5, 60)) for _ in range(300)] + odd_texts()[:4])
    level = F.when(F.col("doc_id") % 10 == 0, "rare").when(F.col("doc_id") % 10 == 1, None).otherwise("common")
    taken = mix_sources(texts, [level], budget=6000, most_epochs=3)
    assert [c for c in taken.columns if c != "epoch"] == [c for c in texts.columns if c != "epoch"]
    words = F.size(F.split("text", " "))
    held = {r[0]: r[1] for r in texts.where("text like 'w%'").groupBy(level.alias("s")).agg(F.sum(words)).collect()}
    budgets = leaf_budgets({(k,): float(v) for k, v in held.items()}, 6000, most_epochs=3)
    got = {r[0]: r[1] for r in taken.where("text like 'w%'").groupBy(level.alias("s")).agg(F.sum(words)).collect()}
    assert all(budgets[(k,)] - 62 <= got[k] <= budgets[(k,)] + 2 for k in held)
    again = mix_sources(texts.repartition(7), [level], budget=6000, most_epochs=3)
    assert sorted(map(tuple, again.select("doc_id", "epoch").collect())) == sorted(map(tuple, taken.select("doc_id", "epoch").collect()))
    assert mix_sources(documents(spark, []), [F.col("lang"), F.col("source")]).count() == 0
