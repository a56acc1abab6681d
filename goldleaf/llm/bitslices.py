"""Exact top-k search by inner product over a bit-sliced index.

Vectors are indexed in blocks.  Every attribute is quantised to five bits,
and each bit is a bitmap over the block's rows.  A query adds the bitmaps of
its attributes' multiples with bitwise adders, for many queries at once,
which gives every row's approximate score, again as bitmaps.  The k-th best
score is read off from the most significant slice downward; only rows that
the quantisation leaves in doubt are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 5
_MULTIPLES = 8  # query components are quantised to -8 .. 8
_QUERIES_AT_ONCE = 128
_BLOCK_VALUES = 1 << 23  # most components of the rows in one block


def _add(total: list[np.ndarray], addend: list[np.ndarray]) -> list[np.ndarray]:
    """Sum of two numbers per row, each given as slices from the least bit up."""
    out, carry = [], None
    for k in range(max(len(total), len(addend))):
        a, b = (x[k] if k < len(x) else None for x in (total, addend))
        terms = [t for t in (a, b, carry) if t is not None]
        if len(terms) == 3:
            half = a ^ b
            out.append(half ^ carry)
            carry = (a & b) | (carry & half)
        elif len(terms) == 2:
            out.append(terms[0] ^ terms[1])
            carry = terms[0] & terms[1]
        else:
            out.append(terms[0])
            carry = None
    return out if carry is None else [*out, carry]


class BitSlices:
    """Index over the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, self.count = rows, len(rows)
        largest = int(np.abs(rows).max(initial=0))
        self.shift = max(0, (largest + 1).bit_length() - (_ROW_BITS - 1))
        half = 1 << (_ROW_BITS - 1)
        levels = np.clip((rows >> self.shift) + half, 0, 2 * half - 1).astype(np.uint8)
        pad = -len(rows) % 64
        levels = np.vstack([levels, np.zeros((pad, rows.shape[1]), np.uint8)]).T
        self.slices = [self._bitmaps(levels >> k & 1) for k in range(_ROW_BITS)]  # each: attribute x words
        middle = (levels.T[:self.count].astype(np.float64) - half + 0.5) * 2.0**self.shift
        self.rest = float(np.sqrt(((rows - middle) ** 2).sum(axis=1)).max(initial=0))
        self.size = float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)).max(initial=0))
        self.present = self._bitmaps(np.append(np.ones(self.count, np.uint8), np.zeros(pad, np.uint8))[None])[0]

    @staticmethod
    def _bitmaps(bits: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)

    def _multiples(self, attribute: int) -> np.ndarray:
        """Slices of the attribute's level times 0 to 8, and of its complement's, as (multiple, slice, word)."""
        width = _ROW_BITS + 3
        out = np.zeros((2 * _MULTIPLES + 1, width, self.slices[0].shape[1]), np.uint64)
        own = [s[attribute] for s in self.slices]
        for sign, base in ((1, own), (-1, [~s for s in own])):
            total: list[np.ndarray] = []
            for k in range(1, _MULTIPLES + 1):
                total = _add(total, base)
                out[_MULTIPLES + sign * k, :min(len(total), width)] = total[:width]
        return out

    def scores(self, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Approximate scores as slices (query x word), and how far, in their unit, each query's may be off."""
        largest = np.abs(queries).max(axis=1, initial=1).astype(np.float64)
        unit = np.maximum(largest, 1) / _MULTIPLES
        level = np.rint(queries / unit[:, None]).astype(np.int64)
        total: list[np.ndarray] = []
        for attribute in range(queries.shape[1]):
            chosen = self._multiples(attribute)[level[:, attribute] + _MULTIPLES]
            total = _add(total, list(chosen.transpose(1, 0, 2)))
            while len(total) > 1 and len(total) > _ROW_BITS + 3 + attribute.bit_length():
                total.pop()  # always zero: the sum cannot reach it
        left = np.linalg.norm(queries - level * unit[:, None], axis=1)
        off = unit * np.linalg.norm(level, axis=1) * self.rest + left * self.size
        return total, off / (unit * 2.0**self.shift)

    def candidates(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Bitmaps (query x word) that hold at least every query's best ``k`` rows among those in ``own``."""
        total, off = self.scores(queries)
        sure, open_ = np.zeros_like(own), own.copy()
        least = np.zeros(len(queries), np.int64)
        for place in range(len(total) - 1, -1, -1):
            high = open_ & total[place]
            enough = np.bitwise_count(sure | high).sum(axis=1, dtype=np.int64) >= k
            least += enough.astype(np.int64) << place
            sure = np.where(enough[:, None], sure, sure | high)
            open_ = np.where(enough[:, None], high, open_ & ~total[place])
        least = np.maximum(np.floor(least - 2 * off - 1e-6), 0).astype(np.int64)
        above, equal = np.zeros_like(own), own.copy()
        for place in range(len(total) - 1, -1, -1):
            one = (least >> place & 1).astype(bool)[:, None]
            above |= np.where(one, np.uint64(0), equal & total[place])
            equal &= np.where(one, total[place], ~total[place])
        return above | equal


def top_rows(index: BitSlices, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
             k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, row ids and exact scores of each query's best ``k`` rows; ties go to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        asked, asked_ids = queries[at:at + _QUERIES_AT_ONCE], query_ids[at:at + _QUERIES_AT_ONCE]
        own = np.repeat(index.present[None], len(asked), axis=0)
        low, high = (np.searchsorted(ids[by_id], asked_ids, side) for side in ("left", "right"))
        for q in np.flatnonzero(high > low):  # a query is no answer to itself
            for row in by_id[low[q]:high[q]]:
                own[q, row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for q, bitmap in enumerate(index.candidates(asked, own, k)):
            rows = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
            scores = index.rows[rows] @ asked[q]
            best = np.lexsort((ids[rows], -scores))[:k]
            yield int(asked_ids[q]), ids[rows[best]], scores[best]


def top_k(vectors: DataFrame, is_query, k: int = 5, *, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: int = 256, index_rows: int = 8192, block_queries: int = 32768) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that satisfies ``is_query``.

    Components become ``floor(scale * x)``, and products are summed exactly
    in 64 bits.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and fewer than ``k`` candidates all
    appear.  Rows whose id, vector or any component is NULL or not finite take
    no part; vectors are only compared with those of their own length.

    Rows lie in blocks and queries meet each block once; a block gives back
    ``k`` rows per query, so no task sees all vectors.  Blocks grow with the
    table up to a fixed size, which keeps copies of the queries few, and are
    searched by one index of ``index_rows`` rows after another.
    """
    value = F.col(vector_column)
    rows = (vectors.where(F.col(id_column).isNotNull() & value.isNotNull())
            .where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
                    F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    indexes = max(1, min(total // (64 * index_rows), _BLOCK_VALUES // (index_rows * max(1, longest or 1))))
    blocks, groups = max(1, -(-total // (indexes * index_rows))), max(1, -(-asking // block_queries))
    place = F.xxhash64("id")
    indexed = rows.select("id", "v", F.size("v").alias("length"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    queries = rows.where("asks").select("id", "v", F.size("v").alias("length"),
                                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                        F.pmod(F.shiftright(place, 20), F.lit(groups)).cast("int").alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            ids, matrix = _matrix(left)
            query_ids, asked = _matrix(right)
            for at in range(0, len(ids), index_rows):
                own = slice(at, at + index_rows)
                out += top_rows(BitSlices(matrix[own]), ids[own], asked, query_ids, k)
        counts = [len(found) for _, found, _ in out]
        found, scores = [np.concatenate([o[c] for o in out]) if out else np.zeros(0, np.int64) for c in (1, 2)]
        asker = np.repeat(np.array([o[0] for o in out], np.int64), counts)
        order = np.lexsort((found, -scores, asker))
        place = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        best = order[place < k]
        return pa.table({"query_id": asker[best], "vec_id": found[best], "score": scores[best]})

    keys = ("length", "block", "part")
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["v"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.reshape(rows.num_rows, -1)
