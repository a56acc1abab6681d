"""A training corpus from raw documents, in five stages.

``run(spark, source_dir)`` filters toxic documents, keeps one of each group
of near copies, cuts passages that occur earlier, mixes the sources to their
weights and turns the texts into tokens.  Each stage takes ``(spark, docs,
source_dir)``; its result is written as Parquet in the shared folder and read
back as the next stage's documents, so a stopped executor costs no more than
the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import jobs, simhash, substrings, toxicity
from goldleaf.llm.bpe import ByteBpe
from goldleaf.llm.components import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.5."""
    model = jobs.fit_toxicity(docs, jobs.table(spark, source_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("toxicity < 0.5").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near copies: that of smallest id, or any if none has an id.

    Every row gets a key of its own, so an id that is repeated or missing
    neither saves a copy nor removes another text.
    """
    keyed = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")), "keyed")
    groups = simhash.simhash_groups(keyed, id_column="key", text_column="doc.text").select(F.col("id").alias("key"), "component")
    rows = keyed.select("key", F.col("doc.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = groups.join(rows, "key").groupBy("component").agg(first.alias("first")).select("first.key")
    copies = stored(rows.select("key").join(kept, "key", "left_anti"), "copies")
    return keyed.join(copies, "key", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without windows of 20 words that occur earlier; those with nothing left go.

    Rows without an id, or with one that several rows have, come after all others.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = stored(repeated.select("doc_id", F.lit(True).alias("again")), "repeated")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(others.alias("doc"), "doc_id", "text").join(repeated, "doc_id", "left")
    placed = rows.select("doc", "text", F.when(F.col("again").isNull(), F.col("doc_id")).alias("place"))
    left = substrings.remove_repeated_windows(placed, 20, tidy=False, id_column="place")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return (left.where("n_removed = 0 or n_removed < n_words")
            .select(*[(new[c] if c in new else F.col("doc").getField(c)).alias(c) for c in docs.columns]))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to the sources' weights; one drawn in two epochs appears twice."""
    return jobs.mix_documents(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), bpe.round_trip(text).alias("tokens"))
    return encoded.select("doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").alias("n_tokens"),
                          (F.col("tokens.decoded") == F.encode("text", "UTF-8")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir``."""
    docs = jobs.table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "pipeline")
    return docs
