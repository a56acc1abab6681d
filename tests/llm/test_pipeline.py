"""The corpus pipeline over the smallest tables, and over odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from goldleaf.llm.components import stored
from tests.conftest import table_dir
from tests.llm.made_up import documents, odd_texts, sentence

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")


def test_each_stage_takes_effect(spark):
    folder = table_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        sizes.append(docs.count())
        assert name == "tokens" or docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.where(~F.col("intact")).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(1)
    one, other, third = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (2, one), (2, other), (None, third), (None, third)]
    left = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, one), (2, other), (None, third)}
    assert left.count() == 3


def test_texts_without_an_id_of_their_own_are_cut_and_kept(spark):
    rng = random.Random(2)
    one, other, third = (sentence(rng, 60) for _ in range(3))
    rows = documents(spark, [(1, one), (2, f"{one} end"), (2, other), (None, third), (None, f"{one} tail")])
    left = corpus_pipeline.cut_repeated_passages(spark, rows, "")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, one), (2, "end"), (2, other), (None, third), (None, "tail")}


def test_odd_rows_pass_every_stage(spark):
    folder = table_dir("sf0.001")
    docs = documents(spark, odd_texts() + [(None, "no id")]).withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
    assert docs.count() > 0
    empty = documents(spark, []).withColumn("n_chars", F.lit(None).cast("long"))
    for _, stage in corpus_pipeline.STAGES:
        empty = stored(stage(spark, empty, folder), "pipeline-test")
    assert empty.count() == 0
