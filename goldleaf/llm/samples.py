"""Bounded, repeatable samples of rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def pick(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """At most ``most`` rows, those whose ids hash lowest: the same on every run.

    ``rows`` has each id once.  Counted first, so that only ids whose hash
    lies in the lowest share, about twice as many as needed, are sorted.
    """
    place = F.xxhash64(id_column)
    share = (2 * most + 200) / max(1, rows.count())
    low = rows.where(place < int((2 * share - 1) * 2**63)) if share < 1 else rows
    return low.orderBy(place, id_column).limit(most)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, *,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts (``text``) with their 0/1 label (``label``), at most ``most`` per label.

    Rows without a label and ids whose labels contradict each other are left
    out.  The bound keeps the picked ids small enough to broadcast, so the
    texts are read once and never shuffled.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)")
             .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other").drop("other"))
    picked = pick(known.where("label = 1"), "id", most).unionAll(pick(known.where("label = 0"), "id", most))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(picked), "id").select("text", "label")
