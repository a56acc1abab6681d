"""Document fingerprints that follow the edit distance: Order MinHash.

A text's k-mers (runs of eight bytes) are numbered by occurrence, so repeats
count.  A hash deals them over the slots of the fingerprint; each slot keeps
its two k-mers of least hash, puts them back into the order in which they
stand in the text, and stores a hash of the two.  Moving a passage changes
that order, so unlike plain MinHash the fingerprint notices it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.textbytes import mix

SLOTS = 128
KMER = 8
_SLOT_BITS = SLOTS.bit_length() - 1
# Low bits of a sort key that hold the k-mer's place; the rest is its hash.
_PLACE_BITS = 26
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


def order_minhash(text: bytes) -> np.ndarray:
    """Fingerprint of a text: one non-zero 16-bit value per slot, 0 where no k-mer fell.

    A text shorter than a k-mer is padded to one; the empty text has none.
    """
    if not text:
        return np.zeros(SLOTS, np.uint16)
    text = text.ljust(KMER, b"\0")
    kmers = np.ndarray(len(text) - KMER + 1, "<u8", text, strides=(1,))
    place = np.arange(len(kmers), dtype=np.uint64) >> np.uint64(max(0, len(kmers).bit_length() - _PLACE_BITS))
    keys = mix(kmers) & ~_PLACE | place
    keys.sort()  # equal k-mers side by side, in text order
    value, place = keys & ~_PLACE, keys & _PLACE
    first = np.append(True, value[1:] != value[:-1])
    if not first.all():
        count = np.arange(len(value))
        value += (count - np.maximum.accumulate(np.where(first, count, 0))).astype(np.uint64)
    keys = mix(value) & ~_PLACE | place
    keys.sort()
    starts = np.searchsorted(keys, np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - _SLOT_BITS))
    ends = np.append(starts[1:], len(keys))
    filled = np.flatnonzero(ends > starts)
    least, second = keys[starts[filled]], keys[np.minimum(starts[filled] + 1, ends[filled] - 1)]
    turned = (least & _PLACE) > (second & _PLACE)
    least, second = least & ~_PLACE, second & ~_PLACE  # the place orders the two and is not stored
    earlier, later = np.where(turned, second, least), np.where(turned, least, second)
    out = np.zeros(SLOTS, np.uint16)
    out[filled] = mix(earlier * np.uint64(3) + later) % np.uint64(65535) + np.uint64(1)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """0 to 1: root of the share of equal slots, among those filled in either.

    Both k-mers of a slot must agree, so the root puts the share on the scale
    of common k-mers.  Two empty texts are alike.
    """
    filled = int(((one > 0) | (other > 0)).sum())
    return float(np.sqrt(((one == other) & (one > 0)).sum() / filled)) if filled else 1.0


def _half_replaced(text: str, following: str) -> str:
    """The last half of the code points replaced by as many of the following text, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next, over parts sorted by id and closed by a copy of the following part's first row."""
    before = None
    for batch in batches:
        out = []
        for part, closing, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "closing", "id", "text"))):
            if closing and (before is None or before[0] != part):
                continue  # only the first closing row follows a part
            text = text or ""
            own = order_minhash(text.encode())
            if before is not None and before[0] == part:
                _, last_id, last_text, last = before
                edited = _half_replaced(last_text, text).encode()
                changed = order_minhash(edited)
                out.append((last_id, len(last_text), hashlib.sha256(edited).hexdigest(), last.astype(">u2").tobytes().hex(),
                            changed.astype(">u2").tobytes().hex(), likeness(last, changed), likeness(last, own)))
            before = None if closing else (part, doc_id, text, own)
        columns = list(zip(*out)) or [()] * 7
        kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in RESULT.split(", ")])


def compare_fingerprints(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text, of its half-replaced text, and their likeness.

    The edited text ends with the start of the next document by id (the first
    follows the last).  ``near_edited`` and ``near_next`` compare a document
    with its edited text and with the next document.  NULL texts count as
    empty; rows with the same id follow each other by text; rows without an
    id are left out, having no place in the order.

    Rows are dealt into ranges of ids, so texts move once.  Each range also
    gets a copy of the row after it, and no task needs another's rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    ids = rows.select("id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts))

    def between(column: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, column.to_numpy().astype(np.float64), "right"), pa.int32())

    # Quantiles are rounded to doubles; a range has to begin with an id that exists.
    least = ids.groupBy(F.arrow_udf(between, "int")("id").alias("range")).agg(F.min("id").alias("least")).collect()
    bounds = sorted(r["least"] for r in least)
    if not bounds:
        return spark.createDataFrame([], RESULT)

    def place(column: pa.Array) -> pa.Array:
        """Range of each id, and the range that it closes: -1 if it begins none."""
        own = column.to_numpy()
        part = np.searchsorted(bounds, own, "right") - 1
        closes = np.where(np.array(bounds)[part] == own, (part - 1) % len(bounds), -1)
        return pa.StructArray.from_arrays([pa.array(part, pa.int32()), pa.array(closes, pa.int32())], ["part", "closes"])

    placed = rows.withColumn("place", F.arrow_udf(place, "part int, closes int")("id"))
    own = F.struct(F.col("place.part").alias("part"), F.lit(False).alias("closing"))
    copy = F.struct(F.col("place.closes").alias("part"), F.lit(True).alias("closing"))
    dealt = placed.select("id", "text", F.explode(F.when(F.col("place.closes") >= 0, F.array(own, copy)).otherwise(F.array(own))).alias("to"))
    return (dealt.select("to.part", "to.closing", "id", "text").repartitionById(len(bounds), F.col("part"))
            .sortWithinPartitions("part", "closing", "id", "text").mapInArrow(_compare_neighbours, RESULT))
