"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
identical, and no neighbouring word continues it.  Runs of all periods are
found octave by octave: for periods from P to 2P, a text is cut into
overlapping tiles that are solved independently.  In a tile, boundaries lie P
words apart, and a run holds at least one of them with P words behind it that
come again one period later.  From there, the Z values of the boundary (how
far the text agrees with itself one period on, forwards and backwards) give
the run's part in this tile.

Tiles overlap by more than the shortest run, so the parts of a longer run
overlap too.  They are shuffled by document and period and stitched together.
A tile is solved where its text lies, which costs less than sending it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldleaf.llm import textbytes as tb

FIRST_BLOCK = 8  # boundaries for the periods below 16 lie this far apart
TILE_WORDS = 1 << 19
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_RUNS = "array<struct<start:long,period:long,length:long>>"


@lru_cache(maxsize=32)
def _smallest_factors(below: int) -> np.ndarray:
    """Smallest prime factor of each number from 2 on."""
    factor = np.arange(below)
    for k in range(2, int(below ** 0.5) + 1):
        if factor[k] == k:
            multiples = factor[k * k::k]
            multiples[multiples == np.arange(k * k, below, k)] = k
    return factor


def _own_period(words: np.ndarray, at: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Whether each ``period`` (below twice ``size``) words from ``at`` repeat no shorter stretch."""
    smallest, own, rest = _smallest_factors(2 * size), np.ones(len(at), bool), period.copy()
    while (rest > 1).any():
        open_ = np.flatnonzero(rest > 1)
        prime = smallest[rest[open_]]
        step = period[open_] // prime
        low, high = at[open_], at[open_] + period[open_]
        hashes = tb.span_hashes(words, np.append(low, low + step), np.append(high - step, high))
        own[open_[hashes[:len(open_)] == hashes[len(open_):]]] = False
        rest[open_] //= prime
        rest[~own] = 1
    return own


def _repeated_blocks(blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries whose block comes again one period later, with the period."""
    rows = -(-len(blocks) // size)
    padded = np.zeros((rows + 2) * size, np.uint64)
    padded[:len(blocks)] = blocks
    boundary = padded[:rows * size:size, None]
    row, column = np.nonzero(padded[size:(rows + 1) * size].reshape(rows, size) == boundary)
    at, period = row * size, column + size
    if size == FIRST_BLOCK:
        row, column = np.nonzero(padded[:rows * size].reshape(rows, size) == boundary)
        later = column > 0
        at, period = np.append(at, row[later] * size), np.append(period, column[later])
    inside = at + period < len(blocks)
    return at[inside], period[inside]


def _solve_tile(words: np.ndarray, blocks: np.ndarray, text_of: np.ndarray, size: int, least_words: int,
                least_periods: int) -> Iterator[tuple[int, int, int]]:
    """Period, first and last word (exclusive) of the runs' parts in one tile."""
    at, period = _repeated_blocks(blocks, size)
    alike = text_of[at] == text_of[at + period + size - 1]
    at, period = at[alike], period[alike]
    if not len(at):
        return
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Boundaries side by side with one period lie in one stretch; only its ends are looked at.
    heads = np.append(True, (period[1:] != period[:-1]) | (at[1:] != at[:-1] + size) | (text_of[at[1:]] != text_of[at[:-1]]))
    first, last = at[heads], at[np.append(np.flatnonzero(heads)[1:], len(at)) - 1]
    period = period[heads]
    least = np.maximum(least_words, least_periods * period)
    long_enough = last - first + 3 * size - 2 + period >= least
    first, last, period, least = first[long_enough], last[long_enough], period[long_enough], least[long_enough]
    own = _own_period(words, first, period, size)
    for a, b, q, shortest in zip(*(x[own].tolist() for x in (first, last, period, least))):
        text = text_of[a]
        low = max(a - size, int(np.searchsorted(text_of, text)))
        high = min(b + 2 * size, int(np.searchsorted(text_of, text, "right")) - q)
        back = np.flatnonzero(words[low:a] != words[low + q:a + q])
        on = np.flatnonzero(words[b + size:high] != words[b + size + q:high + q])
        start = low + int(back[-1]) + 1 if len(back) else low
        stop = (b + size + int(on[0]) if len(on) else high) + q
        if stop - start >= shortest:
            yield q, start, stop


def _parts(texts: tb.Texts, least_words: int, least_periods: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Text, period, first and last word of every part of a run in these texts."""
    words = tb.split_words(texts)
    text_of, longest = words.text_of, int(np.diff(words.bounds).max(initial=0))
    size, blocks = 1, words.hashes
    while longest >= max(least_words, 2 * size * least_periods if size >= FIRST_BLOCK else 0):
        while True:  # hashes of blocks twice as long
            blocks = tb.mix(blocks[:-size] * _STEP + blocks[size:])
            size *= 2
            if size >= FIRST_BLOCK:
                break
        overlap = max(least_words, least_periods * 2 * size)
        step = max(tile_words, overlap)
        for tile in range(0, max(1, len(text_of) - overlap), step):
            span = slice(tile, tile + step + overlap)
            own_blocks = blocks[tile:max(tile, min(tile + step + overlap, len(text_of)) - size + 1)]
            for period, start, stop in _solve_tile(words.hashes[span], own_blocks, text_of[span], size, least_words, least_periods):
                text = text_of[tile + start]
                yield texts.first + text, period, tile + start - words.bounds[text], tile + stop - words.bounds[text]


def run_parts(text: Column, least_words: int = 24, least_periods: int = 3, tile_words: int = TILE_WORDS) -> Column:
    """Parts (``period``, ``start``, ``stop``) of each text's runs, one for each tile that a run lies in."""
    def solve(column: pa.Array) -> pa.Array:
        found = [p for texts in tb.chunks(column) for p in _parts(texts, least_words, least_periods, tile_words)]
        table = np.array(sorted(found), np.int64).reshape(-1, 4)
        values = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in (1, 2, 3)], ["period", "start", "stop"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(table[:, 0], np.arange(len(column) + 1)), pa.int32()), values)

    return F.arrow_udf(solve, "array<struct<period:long,start:long,stop:long>>")(text)


def periodic_runs(documents: DataFrame, *, least_words: int = 24, least_periods: int = 3, id_column: str = "doc_id",
                  text_column: str = "text", output: str = "runs", tile_words: int = TILE_WORDS) -> DataFrame:
    """The documents with their runs: an array of ``start``, ``period`` and ``length``, in this order.

    A run has at least ``least_words`` words and ``least_periods`` periods.
    Words are runs of characters other than space and U+0009 to U+000D and are
    numbered from 0; equal 64-bit hashes count as equal words.  NULL, empty
    and short texts have an empty array.  Rows are told apart by id and text,
    so repeated or missing ids mix nothing up.  A column named ``output`` is
    replaced.
    """
    if least_periods < 3 or least_words < 3 * FIRST_BLOCK:
        raise ValueError("runs need at least 3 periods and 24 words")
    text, own = F.col(text_column), [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark")]
    parts = (documents.select(*own, F.explode(run_parts(text, least_words, least_periods, tile_words)).alias("part"))
             .select("id", "mark", "part.*"))
    # Parts of one run share at least a period; different runs of one period share less.
    before = W.partitionBy("id", "mark", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(W.unboundedPreceding, -1))
    parts = parts.withColumn("begins", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
    stitched = (parts.withColumn("run", F.sum("begins").over(before.rowsBetween(W.unboundedPreceding, 0)))
                .groupBy("id", "mark", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    run = F.struct("start", "period", (F.col("stop") - F.col("start")).alias("length"))
    runs = stitched.groupBy("id", "mark").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    rows = documents.select(F.struct(*[c for c in documents.columns if c != output]).alias("row"), *own)
    return (rows.join(runs, rows.id.eqNullSafe(runs.id) & (rows.mark == runs.mark), "left")
            .select("row.*", F.coalesce("runs", F.array().cast(_RUNS)).alias(output)))


def collapse_runs(text: Column, runs: Column) -> Column:
    """Each text's words without those that a run repeats after its first period, joined by one space."""
    def collapse(column: pa.Array, runs: pa.Array) -> pa.Array:
        out, counts = [], np.append(0, np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        start, length, period = (runs.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("start", "length", "period"))
        for texts in tb.chunks(column):
            words = tb.split_words(texts)
            of = np.repeat(np.arange(len(texts)), np.diff(counts[texts.first:texts.first + len(texts) + 1]))
            own = slice(counts[texts.first], counts[texts.first + len(texts)])
            edges = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edges, words.bounds[of] + start[own] + period[own], 1)
            np.add.at(edges, words.bounds[of] + start[own] + length[own], -1)
            out.append(tb.join_words(texts, words, np.cumsum(edges[:-1]) == 0)[0])
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return F.arrow_udf(collapse, "string")(text, runs)
