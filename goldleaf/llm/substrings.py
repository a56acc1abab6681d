"""Exact removal of passages that occur earlier in the corpus.

A window of words is repeated if the same words also start earlier: in a
document with a smaller id, or further up in the same one.  Every word of a
repeated window is removed.

Two equal windows hold a common block that is aligned in the earlier one.  So
the aligned blocks of all documents (side by side, none overlapping) are the
reference, and every rolling block of every document is looked up in it.
Around these hits, and only there, whole windows are compared: their first
occurrence is found exactly, and overlapping repeats join to maximal ones.

A corpus has as many rolling blocks as words, so they travel packed: one row
holds many of them, and block hashes are dealt over parts of bounded size.
What one task sees twice is settled there, which keeps the copies of a very
frequent passage from meeting in one part.  A large corpus has many parts,
and a few texts hold little for each: there, rows travel in two steps, by
groups of parts and then by part, so they stay well filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.llm import textbytes as tb
from goldleaf.llm.components import stored

# Bytes of text per part of documents and of hashes.
PART_BYTES = 8 << 20

# With more parts than this, rows go to groups of parts first.
FEW_PARTS = 1024

# Packed bytes that are dealt on from a group to its parts at once.
_GROUP_BYTES = 8 << 20

_PRIME, _FACTOR = (1 << 31) - 1, 1103515245

_PACKED = "part int, settled boolean, places binary, keys binary"


def _pack_places(ids: np.ndarray, at: np.ndarray) -> bytes:
    """Ids and ascending word positions, as runs of one id."""
    heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    steps = np.diff(at, prepend=0)
    steps[heads] = at[heads]
    return zstandard.compress(b"".join([np.int64(len(heads)).tobytes(), ids[heads].astype(np.int64).tobytes(),
                                        np.diff(heads, append=len(ids)).astype(np.uint32).tobytes(),
                                        steps.astype(np.uint32).tobytes()]), 1)


def _unpack_places(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(packed)
    runs = int(np.frombuffer(data, np.int64, 1)[0])
    ids = np.frombuffer(data, np.int64, runs, 8)
    lengths = np.frombuffer(data, np.uint32, runs, 8 + 8 * runs).astype(np.int64)
    steps = np.frombuffer(data, np.uint32, offset=8 + 12 * runs).astype(np.int64)
    total = np.cumsum(steps)
    heads = np.cumsum(lengths) - lengths
    return np.repeat(ids, lengths), total - np.repeat(total[heads] - steps[heads], lengths)


def _deal(part: np.ndarray, ids: np.ndarray, at: np.ndarray, keys: np.ndarray | None, settled: bool) -> Iterator[tuple]:
    """One packed row for each part, its places in the order given."""
    order = np.argsort(part.astype(np.uint16 if len(part) and part.max() < 1 << 16 else np.int64), kind="stable")
    part, ids, at = part[order], ids[order], at[order]
    bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)) if len(part) else [0]
    keys = None if keys is None else keys[order]
    for low, high in zip(bounds[:-1], bounds[1:]):
        yield (int(part[low]), settled, _pack_places(ids[low:high], at[low:high]),
               b"" if keys is None else keys[low:high].tobytes())


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                    names=["part", "settled", "places", "keys"])


def _least_first(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ordered by key and place, and where each key begins."""
    order = np.lexsort((at, ids, keys))
    return order, np.append(True, keys[order][1:] != keys[order][:-1]) if len(keys) else np.zeros(0, bool)


def _read_places(rows: pa.Table, kind: type) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Settled places, and the places and keys still to be compared."""
    settled, open_ = [(np.zeros(0, np.int64),) * 2], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))]
    for done, places, keys in zip(rows["settled"].to_pylist(), rows["places"].to_pylist(), rows["keys"].to_pylist()):
        ids, at = _unpack_places(places)
        if done:
            settled.append((ids, at))
        else:
            open_.append((ids, at, np.frombuffer(keys, kind)))
    return tuple(map(np.concatenate, zip(*settled))), tuple(map(np.concatenate, zip(*open_)))


class _Job:
    """The steps of one run, with its window length and number of parts."""

    def __init__(self, window: int, parts: int) -> None:
        self.window, self.block, self.parts = window, window // 2, parts
        self.group = 1 if parts <= FEW_PARTS else math.isqrt(parts)  # parts that share the first step

    def _by_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) % self.parts

    def _by_id(self, ids: np.ndarray) -> np.ndarray:
        """Part of each document; ids with a common step spread evenly too."""
        return ids % _PRIME * _FACTOR % _PRIME % self.parts

    def part_of(self, column: str) -> Column:
        """``_by_id`` of a column."""
        return F.pmod(F.pmod(F.pmod(column, F.lit(_PRIME)) * F.lit(_FACTOR).cast("long"), F.lit(_PRIME)), F.lit(self.parts)).cast("int")

    def by_part(self, rows: DataFrame, kind: type | None = None) -> GroupedData:
        """Packed rows grouped by part; ``kind`` is that of their keys, and None for places that go to documents."""
        if self.group > 1:
            rows = rows.repartition("part").sortWithinPartitions("part").mapInArrow(self._deal_on(kind), _PACKED)
        return rows.groupBy("part")

    def _deal_on(self, kind: type | None):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group = batch["part"].to_numpy()
                filled = np.cumsum(pc.add(pc.binary_length(batch["places"]), pc.binary_length(batch["keys"])).to_numpy()) // _GROUP_BYTES
                cuts = np.flatnonzero((group[1:] != group[:-1]) | (filled[1:] != filled[:-1])) + 1
                for low, high in zip([0, *cuts], [*cuts, len(group)]):
                    if high > low:
                        yield from self._to_parts(int(group[low]), batch.slice(low, high - low), kind).to_batches()
        return deal

    def _to_parts(self, group: int, rows: pa.RecordBatch, kind: type | None) -> pa.Table:
        (ids, at), (open_ids, open_at, keys) = _read_places(rows, np.uint64)
        order, open_order = np.lexsort((at, ids)), np.lexsort((open_at, open_ids))
        ids, at, keys = ids[order], at[order], keys[open_order]
        # Settled places only pass through the parts of hashes, so any part of the group will do.
        part = self._by_id(ids) if kind is None else np.minimum(group * self.group + self._by_id(ids) % self.group, self.parts - 1)
        return _table([*_deal(part, ids, at, None, True),
                       *_deal(self._by_hash(keys), open_ids[open_order], open_at[open_order], keys.astype(kind or np.uint64), False)])

    def _to_documents(self, places: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        """Places sent back to the parts that hold their documents."""
        ids, at = map(np.concatenate, zip(*places))
        order = np.lexsort((at, ids))
        return _table(list(_deal(self._by_id(ids[order]) // self.group, ids[order], at[order], None, True)))

    def probe_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every rolling block of every document, once per run of texts."""
        for batch in batches:
            doc_ids = batch["id"].to_numpy()
            for texts in tb.chunks(batch["text"]):
                words = tb.split_words(texts)
                first, hashes = tb.windows(words, self.block)
                text_of = words.text_of[first]
                ids, at = doc_ids[texts.first + text_of], first - words.bounds[text_of]
                order = np.argsort(hashes, kind="stable")
                heads = np.append(True, hashes[order][1:] != hashes[order][:-1]) if len(order) else np.zeros(0, bool)
                group = np.cumsum(heads) - 1
                several = np.bincount(group)[group] > 1 if len(order) else heads
                # A reference block stands for its equals here, if there is one.
                standing = np.flatnonzero(heads)
                aligned = np.flatnonzero(at[order] % self.block == 0)[::-1]
                standing[group[aligned]] = aligned
                sent, known = np.sort(order[standing]), np.sort(order[several])
                keys = hashes[sent] if self.group > 1 else hashes[sent].astype(np.uint32)
                rows = [*_deal(self._by_hash(hashes[sent]) // self.group, ids[sent], at[sent], keys, False),
                        *_deal(self._by_hash(hashes[known]) // self.group, ids[known], at[known], None, True)]
                yield from _table(rows).to_batches()

    def find_blocks(self, rows: pa.Table) -> pa.Table:
        """Places of blocks that equal a reference block elsewhere."""
        settled, (ids, at, keys) = _read_places(rows, np.uint32)
        order = np.argsort(keys, kind="stable")
        heads = np.append(True, keys[order][1:] != keys[order][:-1]) if len(order) else np.zeros(0, bool)
        group = np.cumsum(heads) - 1
        size = np.bincount(group) if len(order) else np.zeros(0, np.int64)
        referenced = np.bincount(group, at[order] % self.block == 0) if len(order) else size
        hit = order[((size > 1) & (referenced > 0))[group]]
        return self._to_documents([settled, (ids[hit], at[hit])])

    def _marks(self, texts: tb.Texts, words: tb.Words, doc_ids: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which words of these texts stand at one of the places (sorted by id)."""
        marks = np.zeros(len(words.starts) + 1, np.int64)
        own = doc_ids[texts.first:texts.first + len(texts)]
        low, high = np.searchsorted(ids, own, "left"), np.searchsorted(ids, own, "right")
        count = high - low
        marks[np.repeat(words.bounds[:-1], count) + at[tb.runs(low, count)]] = 1
        return marks[:-1]

    def compare_windows(self, documents: pa.Table, hits: pa.Table) -> pa.Table:
        """Whole windows around the hits; those repeated within a run of texts are settled at once."""
        (ids, at), _ = _read_places(hits, np.uint32)
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        doc_ids, rows = documents["id"].to_numpy(), []
        for texts in tb.chunks(documents["text"]) if len(ids) else ():
            words = tb.split_words(texts)
            hits_before = np.append(0, np.cumsum(self._marks(texts, words, doc_ids, ids, at)))
            first, hashes = tb.windows(words, self.window)
            near = hits_before[first + self.window - self.block + 1] > hits_before[first]
            first, hashes = first[near], hashes[near]
            text_of = words.text_of[first]
            own, place = doc_ids[texts.first + text_of], first - words.bounds[text_of]
            by_key, heads = _least_first(hashes, own, place)
            for chosen, keys, settled in ((by_key[heads], hashes, False), (self._later(by_key, heads, own, place), None, True)):
                chosen = chosen[np.lexsort((place[chosen], own[chosen]))]
                rows += _deal(self._by_hash(hashes[chosen]) // self.group, own[chosen], place[chosen],
                              None if keys is None else keys[chosen], settled)
        return _table(rows)

    @staticmethod
    def _later(order: np.ndarray, heads: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows that are not at the first place of their key (a row may be there twice)."""
        if not len(order):
            return order
        first = order[np.flatnonzero(heads)][np.cumsum(heads) - 1]
        return order[(ids[order] != ids[first]) | (at[order] != at[first])]

    def find_windows(self, rows: pa.Table) -> pa.Table:
        """Places of windows whose words also start earlier."""
        settled, (ids, at, keys) = _read_places(rows, np.uint64)
        later = self._later(*_least_first(keys, ids, at), ids, at)
        return self._to_documents([settled, (ids[later], at[later])])

    def remove(self, documents: pa.Table, repeats: pa.Table, tidy: bool) -> pa.Table:
        """Documents without the words that repeated windows cover."""
        (ids, at), _ = _read_places(repeats, np.uint64)
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        doc_ids, parts = documents["id"].to_numpy(), []
        for texts in tb.chunks(documents["text"]):
            words = tb.split_words(texts)
            starts = np.append(0, np.cumsum(self._marks(texts, words, doc_ids, ids, at)))
            here = np.arange(len(words.starts))
            # Windows stay within a document, so one that starts up to a window before covers this word.
            kept = starts[here + 1] == starts[np.maximum(here + 1 - self.window, words.bounds[words.text_of])]
            parts.append(tb.join_words(texts, words, kept))
        columns = [pa.concat_arrays(c) for c in zip(*parts)] or [pa.array([], k) for k in (pa.string(), pa.int64(), pa.int64())]
        text, total, removed = columns
        if not tidy:
            text = pc.if_else(pc.greater(removed, 0), text, documents["text"].combine_chunks())
        return pa.table([documents["row"], text, total, removed], names=["row", "text", "n_words", "n_removed"])


def _numbered(rows: DataFrame, first: int) -> DataFrame:
    """The rows with ids counted on from ``first``, written once so that they keep them."""
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "numbered")
    sizes = {r["task"]: r["count"] for r in rows.groupBy(F.shiftright("id", 33).alias("task")).count().collect()}
    counts = np.array([sizes.get(task, 0) for task in range(max(sizes) + 1)], np.int64)
    shift = first + np.cumsum(counts) - counts - (np.arange(len(counts)) << 33)

    def count_on(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        return pa.array(ids + shift[ids >> 33])

    return rows.withColumn("id", F.arrow_udf(count_on, "long")("id"))


def remove_repeated_windows(documents: DataFrame, window: int = 20, *, tidy: bool = True, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """The documents with repeated windows cut from their texts, ``n_words`` and ``n_removed``.

    Words are runs of characters other than space and U+0009 to U+000D; the
    kept ones are joined by one space.  With ``tidy=False``, texts that lose
    nothing stay as they were.  Windows are judged on the texts given, not on
    what is left of them.  NULL texts count as empty.  All other columns are
    kept, but for earlier ones named ``n_words`` and ``n_removed``.

    Ids must be integers and are meant to be unique: equal rows count as one
    document and keep their words, and places repeated in one of several
    texts with the same id are removed from all of them.  Rows without an id
    come after all others, each as a document of its own.

    Equal 64-bit hashes of whole windows count as equal words.
    """
    text = F.col(text_column).alias("text")
    own_id = F.col(id_column).cast("long")
    size, last, unnamed = documents.agg(F.sum(F.octet_length(text_column)), F.max(own_id), F.count_if(own_id.isNull())).first()
    job = _Job(window, -(-(size or 0) // PART_BYTES) + 1)
    others = [c for c in documents.columns if c != text_column]
    all_rows = documents.select(own_id.alias("id"), text, F.struct(*others).alias("row"))
    rows = all_rows.where("id is not null")
    if unnamed:
        rows = rows.unionAll(_numbered(all_rows.where("id is null"), 0 if last is None else last + 1))
    dealt = rows.withColumn("part", job.part_of("id"))
    blocks = rows.select("id", "text").mapInArrow(job.probe_blocks, _PACKED)
    hits = job.by_part(blocks, np.uint32).applyInArrow(lambda found: job.find_blocks(found), _PACKED)
    windows = dealt.groupBy("part").cogroup(job.by_part(hits)).applyInArrow(
        lambda texts, places: job.compare_windows(texts, places), _PACKED)
    repeats = job.by_part(windows, np.uint64).applyInArrow(lambda found: job.find_windows(found), _PACKED)
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    left = dealt.groupBy("part").cogroup(job.by_part(repeats)).applyInArrow(
        lambda texts, places: job.remove(texts, places, tidy), schema)
    kept = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c)
            for c in documents.columns if c not in ("n_words", "n_removed")]
    return left.select(*kept, "n_words", "n_removed")
