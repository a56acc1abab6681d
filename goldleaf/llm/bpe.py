"""Byte-level BPE encoding and decoding with an existing vocabulary.

A text is cut by the vocabulary's split pattern, and every distinct piece is
encoded once per task.  Pieces of similar length share a padded matrix; in
each round every row merges its leftmost pair of lowest rank, looked up in a
hash table of pairs, and closes the gap.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.textbytes import give_back_memory, runs

# Split pattern that the public byte-level rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)  # rank of a pair that never merges
_EMPTY = np.uint64(2**64 - 1)
_WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
_TEXTS_AT_ONCE = 256
_MOST_PIECES = 300_000  # distinct pieces a task remembers before starting anew


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(len(merged) * 3).bit_length())
        self.keys = np.full(1 << self.bits, _EMPTY)
        self.merged = np.full(1 << self.bits, _NONE)
        keys, slots = self._place(left, right)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == _EMPTY)
            _, first = np.unique(slots[free], return_index=True)
            taken = free[first]
            self.keys[slots[taken]], self.merged[slots[taken]] = keys[taken], merged[taken]
            rest = np.ones(len(keys), bool)
            rest[taken] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _place(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        return keys, (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair; a pair with padding (-1) or without a merge gives the highest value."""
        out = np.full(left.shape, _NONE)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slots = self._place(left.ravel()[at], right.ravel()[at])
        while len(at):
            found = self.keys[slots]
            hit = found == keys
            out.ravel()[at[hit]] = self.merged[slots[hit]]
            on = ~hit & (found != _EMPTY)
            at, keys, slots = at[on], keys[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[bytes, int]
    pairs: PairTable
    of_byte: np.ndarray     # id of each single byte
    data: np.ndarray        # bytes of all tokens, by id
    offsets: np.ndarray
    pattern: str = SPLIT_PATTERN


def parse_vocabulary(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Vocabulary from a rank file: a base64 token and its rank on each line."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    pairs = [(tokens[t[:k]], tokens[t[k:]], rank) for t, rank in tokens.items()
             for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens]
    left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
    by_id = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        by_id[rank] = token
    return Vocabulary(tokens, PairTable(left, right, merged), np.array([tokens[bytes([b])] for b in range(256)], np.int32),
                      np.frombuffer(b"".join(by_id), np.uint8), np.cumsum([0, *map(len, by_id)]), pattern)


def _merge_rows(rows: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge each row of ids, padded with -1, as far as it goes."""
    done, place = np.full_like(rows, -1), np.arange(len(rows))
    ranks = pairs(rows[:, :-1], rows[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1)
        row = np.arange(len(rows))
        lowest = ranks[row, at]
        ended = lowest == _NONE
        if ended.any():
            done[place[ended], :rows.shape[1]] = rows[ended]
            on = ~ended
            rows, ranks, place, at, lowest = rows[on], ranks[on], place[on], at[on], lowest[on]
            row = np.arange(len(rows))
            if not len(rows):
                break
        width = rows.shape[1] - 1
        if not width:
            break
        column = np.arange(width)
        rows[row, at] = lowest
        rows = np.take_along_axis(rows, column + (column > at[:, None]), axis=1)
        if width == 1:
            done[place, :1] = rows
            break
        column = np.arange(width - 1)
        ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
        for k in (at - 1, at):
            inner = np.flatnonzero((k >= 0) & (k < width - 1))
            ranks[inner, k[inner]] = pairs(rows[inner, k[inner]], rows[inner, k[inner] + 1])
    return done


def _merge_long(ids: list[int], pairs: PairTable) -> list[int]:
    """The same merges for one very long piece, with a heap instead of rounds."""
    n = len(ids)
    after, before, alive = [*range(1, n), -1], [*range(-1, n - 1)], [True] * n
    first = pairs(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
    heap = [(int(rank), k, ids[k], ids[k + 1]) for k, rank in enumerate(first) if rank != _NONE]
    heapq.heapify(heap)
    while heap:
        rank, k, left, right = heapq.heappop(heap)
        nxt = after[k]
        if not alive[k] or nxt < 0 or ids[k] != left or ids[nxt] != right:
            continue
        ids[k], alive[nxt], after[k] = rank, False, after[nxt]
        if after[k] >= 0:
            before[after[k]] = k
        for a in (before[k], k):
            if a >= 0 and after[a] >= 0:
                found = int(pairs(np.array([ids[a]], np.int32), np.array([ids[after[a]]], np.int32))[0])
                if found != _NONE:
                    heapq.heappush(heap, (found, a, ids[a], ids[after[a]]))
    return [i for i, on in zip(ids, alive) if on]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces, one after another, and how many each piece has."""
    found: list[np.ndarray | None] = [None] * len(pieces)
    by_width: dict[int, list[int]] = {}
    for k, piece in enumerate(pieces):
        whole = vocabulary.tokens.get(piece)
        if whole is not None:
            found[k] = np.array([whole], np.int32)
        elif len(piece) > _WIDTHS[-1]:
            ids = vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist()
            found[k] = np.array(_merge_long(ids, vocabulary.pairs), np.int32)
        else:
            by_width.setdefault(next(w for w in _WIDTHS if w >= len(piece)), []).append(k)
    for width, members in by_width.items():
        rows = np.full((len(members), width), -1, np.int32)
        for row, k in enumerate(members):
            rows[row, :len(pieces[k])] = vocabulary.of_byte[np.frombuffer(pieces[k], np.uint8)]
        for k, row in zip(members, _merge_rows(rows, vocabulary.pairs)):
            found[k] = row[row >= 0]
    return (np.concatenate(found) if found else np.zeros(0, np.int32)), np.array([len(f) for f in found], np.int64)


class _Pieces(dict):
    """Numbers pieces as they are first seen and keeps their encodings."""

    def __init__(self) -> None:
        self.new: list[str] = []
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def encode_new(self, vocabulary: Vocabulary) -> None:
        if self.new:
            ids, lengths = encode_pieces([p.encode() for p in self.new], vocabulary)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
            self.new = []


class Encoder:
    """Encodes batches of texts in one Python process."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.split, self.seen = vocabulary, regex.compile(vocabulary.pattern).findall, _Pieces()

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of ids of each text; None counts as empty."""
        if len(self.seen) > _MOST_PIECES:
            self.seen = _Pieces()
        numbers, counts = [], []
        for text in texts:
            pieces = self.split(text) if text else []
            numbers.append(np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces)))
            counts.append(len(pieces))
        self.seen.encode_new(self.vocabulary)
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        lengths = self.seen.lengths[number]
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *counts])]
        return self.seen.ids[runs(self.seen.starts[number], lengths)], np.diff(ends)


def _decode(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and not 0 <= values.min() <= values.max() < len(vocabulary.offsets) - 1:
        raise ValueError("a token id lies outside the vocabulary")
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    sizes = np.diff(vocabulary.offsets)[values]
    ends = np.append(0, np.cumsum(sizes))[np.cumsum(np.append(0, counts))]
    data = vocabulary.data[runs(vocabulary.offsets[values], sizes)]
    out = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pc.if_else(column.is_valid(), out, pa.scalar(None, pa.binary())) if column.null_count else out


class ByteBpe:
    """Column functions that encode and decode with one vocabulary.

    The rank file is read by the driver and its bytes (under 1 MB) go to the
    executors, which need no file of their own.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = spark.sparkContext.broadcast((Path(rank_file).read_bytes(), pattern))

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text, without special tokens; NULL and empty texts have none."""
        ranks = self._ranks

        def encode(column: pa.Array) -> pa.Array:
            encoder = _process_state(ranks)[0]
            return _in_parts(column, lambda part: _encode(part, encoder), pa.list_(pa.int32()))

        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Bytes of each list of ids; NULL gives NULL, and an id outside the vocabulary is an error."""
        ranks = self._ranks

        def decode(column: pa.Array) -> pa.Array:
            vocabulary = _process_state(ranks)[1]
            return _in_parts(column, lambda part: _decode(part, vocabulary), pa.binary())

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Token ids (``ids``) of each whole text and the bytes that these decode to (``decoded``).

        Equal to ``encode`` followed by ``decode``, but each task needs one
        Python process with one vocabulary, and the ids travel once.
        """
        ranks = self._ranks

        def both(column: pa.Array) -> pa.Array:
            encoder, vocabulary = _process_state(ranks)

            def convert(part: pa.Array) -> pa.Array:
                ids = _encode(part, encoder)
                return pa.StructArray.from_arrays([ids, _decode(ids, vocabulary)], names=["ids", "decoded"])

            return _in_parts(column, convert, pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.binary()}))

        return F.arrow_udf(both, "ids array<int>, decoded binary")(text)


def _encode(texts: pa.Array, encoder: Encoder) -> pa.Array:
    ids, counts = encoder(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))


def _in_parts(column: pa.Array, convert: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Convert a batch a few texts at a time and free what that took."""
    parts = [convert(column[at:at + _TEXTS_AT_ONCE]) for at in range(0, len(column), _TEXTS_AT_ONCE)]
    out = pa.concat_arrays(parts) if parts else pa.array([], kind)
    del parts
    give_back_memory()
    return out


_STATE: dict[int, tuple[Encoder, Vocabulary]] = {}


def _process_state(ranks) -> tuple[Encoder, Vocabulary]:
    """The encoder and vocabulary of this Python process, built on first use."""
    key = hash(ranks.value)
    if key not in _STATE:
        _STATE.clear()
        give_back_memory()  # what earlier stages left in this process
        vocabulary = parse_vocabulary(*ranks.value)
        _STATE[key] = Encoder(vocabulary), vocabulary
    return _STATE[key]
