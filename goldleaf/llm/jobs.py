"""Runnable corpus jobs, each ``(spark, source_dir)`` to a DataFrame.

Tables are read from ``source_dir`` with Spark: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import bitslices, language, mixing, order_minhash, paths, periods, quality, simhash, substrings, suffixes, toxicity
from goldleaf.llm.bpe import ByteBpe
from goldleaf.llm.samples import fold, labelled_texts

# Most labelled texts per label that a classifier is fitted on.
MOST_LABELLED = 6000


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(documents.where(~held_out))
    return (language.identify_languages(documents, model, output="found")
            .select("doc_id", held_out.alias("held_out"), F.col("found.name").alias("lang_pred"),
                    F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from all texts and two thirds of the labels."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = table(spark, source_dir, "labels").where(~held_out)
    model = quality.fit_quality(labelled_texts(documents, labels, "quality", MOST_LABELLED), documents)
    return (quality.score_quality(documents, model, output="score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model from the labels and all texts of four fifths of the documents."""
    learned = F.coalesce(fold(F.col("doc_id"), 5) != 0, F.lit(False))
    labels = labels.where(learned).where("toxic in (0, 1)")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = labelled_texts(documents, labels.where("toxic = 1"), "toxic", MOST_LABELLED)
    return toxicity.fit_toxicity(confirmed, documents.where(learned).select("text"), share)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, table(spark, source_dir, "labels"))
    return (toxicity.score_toxicity(documents, model, output="score")
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order MinHash of every document, of its half-replaced text, and their likeness."""
    return order_minhash.compare_fingerprints(table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.simhash_groups(table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of alike documents that each belongs to, and the one of each group to keep."""
    found = paths.similar_texts(table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact inner product."""
    return bitslices.top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_tokens(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    bpe = ByteBpe(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = F.col("tokens.ids")
    encoded = table(spark, source_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("tokens"))
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return suffixes.repeated_passages(table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its repeated runs, the one with most repeats, and a digest of the text without repeats.

    Among equal repeats, the run that starts first counts, then the one of
    shorter period.  A document without runs has NULLs there.
    """
    found = periods.periodic_runs(documents.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("repeats"), (-run.start).alias("before"), (-run.period).alias("shorter"), run.alias("run")))).run
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        run.start.cast("string"), F.lit(","), run.length.cast("string"), F.lit(","), run.period.cast("string"), F.lit("\n"))), "")
    return (found.select("doc_id", "text", "runs", best.alias("best"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
                    F.col("best.length").alias("length"), F.col("best.period").alias("period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2(periods.collapse_runs(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256")))


def without_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, those removed as repeats of earlier text, and a digest of the rest."""
    left = substrings.remove_repeated_windows(table(spark, source_dir, "documents"), 20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_form(text: Column) -> Column:
    """Domain of a document that names none: the form of its text, by length."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 1000, "note").when(length < 10000, "article").otherwise("book")


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents mixed with equal weight for each form, language and source, repeated at most once."""
    levels = [text_form(F.col("text")), F.col("lang"), F.col("source")]
    return mixing.mix_sources(documents, levels, most_epochs=2)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the mix takes, and in which epochs."""
    documents = table(spark, source_dir, "documents")
    return mix_documents(documents).select("doc_id", text_form(F.col("text")).alias("domain"), "lang", "source",
                                           mixing.word_count(F.col("text")).alias("n_tokens"), "epoch")
