"""Repeated passages by a sparse suffix array.

Only suffixes that start at minimisers are kept: the place of least hash
among the first short runs of words of a window.  The choice depends on the
window's words alone, so copies of a window keep the same suffix.  The
suffixes are sorted over the whole corpus, and where several begin with the
same words, all windows that chose them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm import textbytes as tb

_GRAM = 4     # words hashed to choose minimisers
_SPREAD = 24  # runs of words of which the least is kept
_BLOCK = 8    # words per symbol of the sorted order
_BLOCKS = 3   # symbols that suffixes must share for their windows to be compared
_PREFIX = _BLOCK * _BLOCKS
# A passage this long holds a minimiser followed by a whole prefix.
SHORTEST = _SPREAD + _PREFIX + _GRAM - 2

_SUFFIXES = "part int, first long, second long, third long, id long, at int, windows binary"


def _least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the least value (the first of equals) in each run of ``size`` values."""
    def pick(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(values[other] < values[one], other, one)

    out, width = np.arange(len(values)), 1
    while width * 2 <= size:
        out, width = pick(out[:-width], out[width:]), width * 2
    return pick(out[:len(values) - size + 1], out[size - width:]) if width < size else out


def _suffixes(parts: int, min_words: int):
    """Kept suffixes, each with the first of the windows that chose it and the hashes of all of them."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for texts in tb.chunks(batch["text"]):
                words = tb.split_words(texts)
                first, hashes = tb.windows(words, min_words)
                if not len(first):
                    continue
                starts = np.arange(len(words.hashes) - _GRAM + 1)
                chosen = _least_places(tb.span_hashes(words.hashes, starts, starts + _GRAM), _SPREAD)[first]
                heads = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
                at, start = chosen[heads], first[heads]
                text_of = words.text_of[start]
                symbols = [tb.span_hashes(words.hashes, at + k, at + k + _BLOCK) for k in range(0, _PREFIX, _BLOCK)]
                # Parts follow the order of the first symbol, so together they are one sorted array.
                part = (symbols[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                bounds = (np.append(heads, len(first)) * 8).astype(np.int32)
                windows = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(hashes)])
                yield pa.record_batch([
                    pa.array(part.astype(np.int32)), *[pa.array(s.view(np.int64)) for s in symbols],
                    pa.array(ids[texts.first + text_of]), pa.array((start - words.bounds[text_of]).astype(np.int32)), windows],
                    names=[f.split()[0] for f in _SUFFIXES.split(", ")])
    return collect


def _windows_of(rows: pa.Table) -> pa.RecordBatch:
    """One row per window; ``step`` has the bit of its place among its suffix's windows."""
    packed = rows["windows"].to_pylist()
    counts = np.array([len(p) // 8 for p in packed], np.int64)
    steps = tb.runs(np.zeros(len(counts), np.int64), counts)
    return pa.record_batch({"window": np.frombuffer(b"".join(packed), np.int64), "id": np.repeat(rows["id"].to_numpy(), counts),
                            "at": np.repeat(rows["at"].to_numpy(), counts), "step": (1 << steps).astype(np.int32)})


def _shared_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the sorted suffixes that begin like the one before or after them."""
    last, follows = None, False  # the last suffix waits for the next one
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([last, batch] if last is not None else [batch])
        symbols = [rows[c].to_numpy() for c in ("first", "second", "third")]
        same = np.logical_and.reduce([s[1:] == s[:-1] for s in symbols])
        shared = np.flatnonzero(np.append(follows, same)[:-1] | same)
        if len(shared):
            yield _windows_of(rows.take(pa.array(shared)))
        last, follows = batch.slice(batch.num_rows - 1), bool(same[-1]) if len(same) else False
    if follows:
        yield _windows_of(pa.Table.from_batches([last]))


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of each window that stands at several, from rows sorted by window and id."""
    head, known = None, False  # first row of the last window, and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([head, batch] if head is not None else [batch])
        window, ids = rows["window"].to_numpy(), rows["id"].to_numpy()
        heads = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        sizes = np.diff(heads, append=len(window))
        other = np.repeat(heads, sizes)
        other[heads[sizes > 1]] += 1
        repeated = np.repeat(sizes > 1, sizes)
        repeated[0] &= not known
        at = np.flatnonzero(repeated)
        yield pa.record_batch({"id": ids[at], "at": rows["at"].to_numpy()[at], "step": rows["step"].to_numpy()[at],
                               "other_id": ids[other[at]]})
        head, known = rows.take(pa.array(heads[-1:])).combine_chunks().to_batches()[0], bool(sizes[-1] > 1)


def _stretches(min_words: int):
    """Words covered by each run of neighbouring windows of a suffix."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["steps"].to_numpy()[:, None] >> np.arange(_SPREAD) & 1
            edges = np.diff(steps, axis=1, prepend=0, append=0)
            (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
            at = batch["at"].to_numpy().astype(np.int64)[row]
            yield pa.record_batch({"id": batch["id"].to_numpy()[row], "low": at + begin, "high": at + end - 1 + min_words,
                                   "other_id": batch["other_id"].to_numpy()[row]})
    return join


def repeated_passages(documents: DataFrame, min_words: int = 50, *, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that occur more than once.

    A passage is a longest stretch of a document in which every run of
    ``min_words`` words also stands elsewhere; all of them are found, as long
    as ``min_words`` is no less than ``SHORTEST``.  One row per passage:
    ``id``, ``first_word`` (from 0), ``n_words`` and ``other_id``, the
    smallest id that such a run was matched with, which is the document's own
    for one repeated within it.  Words are separated by white space and
    compared exactly as written, by hash.  Rows without an id or text have no
    passages.
    """
    if min_words < SHORTEST:
        raise ValueError(f"passages under {SHORTEST} words may hold no kept suffix")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    suffixes = rows.where("id is not null and text is not null").mapInArrow(_suffixes(parts, min_words), _SUFFIXES)
    # Equal windows chose equal suffixes, so they are in one part and need no second exchange.
    matches = (suffixes.repartitionById(parts, F.col("part"))
               .sortWithinPartitions("first", "second", "third")
               .mapInArrow(_shared_suffixes, "window long, id long, at int, step int")
               .sortWithinPartitions("window", "id")
               .mapInArrow(_repeated_windows, "id long, at int, step int, other_id long"))
    stretches = (matches.groupBy("id", "at", "other_id").agg(F.bit_or("step").alias("steps"))
                 .mapInArrow(_stretches(min_words), "id long, low long, high long, other_id long"))
    # Windows that start at neighbouring words belong to one passage.
    order = Window.partitionBy("id").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("low") > reached - min_words + 1, F.lit(True)).cast("int")
    passage = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (stretches.withColumn("begins", begins).withColumn("passage", passage)
            .groupBy("id", "passage").agg(F.min("low").alias("first_word"), F.max("high").alias("last"), F.min("other_id").alias("other_id"))
            .select("id", "first_word", (F.col("last") - F.col("first_word")).alias("n_words"), "other_id"))
