"""Vectorised work on the UTF-8 bytes of many texts at once.

Every operator that needs words, windows of words or character n-grams uses
these functions inside a Spark task: an Arrow batch of texts is treated as one
byte array with document offsets, so the cost is a few array passes and no
Python work per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Classes of bytes: a word is a longest run of one class, and class 0 separates.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = 1
LETTERS_AND_SIGNS = np.where(LETTERS == 1, 1, 2 * BY_SPACE).astype(np.uint8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it merges nothing)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the base and its inverse, grown on demand."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            if n > 2 * CHUNK_BYTES:  # a very long text: not worth keeping
                return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWERS = _PowerTable()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``; equal spans hash equally."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + lengths)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of ascending spans, in stretches, so that a very long text needs little memory."""
    if len(data) <= 2 * CHUNK_BYTES:
        return span_hashes(data, starts, ends)
    cuts = [*distinct(np.searchsorted(starts, np.arange(0, len(data), CHUNK_BYTES))), len(starts)]
    return np.concatenate([np.zeros(0, np.uint64)] + [
        span_hashes(data[starts[low]:ends[high - 1]], starts[low:high] - starts[low], ends[low:high] - starts[low])
        for low, high in zip(cuts[:-1], cuts[1:]) if high > low])


@dataclass
class Texts:
    """Some texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # position of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """White-space separated words; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later stages, and what they hold on to
    would be missing there.
    """
    _POWERS.forget()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
        trim(0)


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """A batch's texts in runs of at most ``limit`` bytes; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], at)
        at = to
    if len(data) > limit:
        give_back_memory()


def pieces(texts: Texts, size: int) -> Iterator[Texts]:
    """The texts as they are, but a very long one piece by piece; each run of
    ``size`` bytes is in exactly one piece."""
    if len(texts) > 1 or len(texts.data) <= 2 * CHUNK_BYTES:
        yield texts
        return
    for at in range(0, len(texts.data) - size + 1, CHUNK_BYTES):
        data = texts.data[at:at + CHUNK_BYTES + size - 1]
        yield Texts(data, np.array([0, len(data)]), texts.first)


def lower_ascii(texts: Texts) -> Texts:
    return Texts(_LOWER[texts.data], texts.offsets, texts.first)


def split_words(texts: Texts, classes: np.ndarray = BY_SPACE) -> Words:
    """Words as longest runs of one class of bytes; by default, runs other
    than space and U+0009 to U+000D."""
    n = len(texts.data)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = classes[texts.data]
    own, changes = kind[1:-1], kind[1:] != kind[:-1]
    begins, stops = changes[:-1] & (own > 0), changes[1:] & (own > 0)
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    begins[inner] = own[inner] > 0
    stops[inner - 1] = own[inner - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), _word_hashes(texts.data, starts, ends))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``length`` words within one text."""
    text_of = words.text_of
    at = np.flatnonzero(text_of[:-length + 1 or None] == text_of[length - 1:]) if len(text_of) >= length else np.zeros(0, np.int64)
    return at, span_hashes(words.hashes, at, at + length)


def byte_grams(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and packed value of every run of ``size`` (up to 8) bytes within one text."""
    n = len(texts.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    packed = np.zeros(n, np.uint64)
    for k in range(size):
        packed |= texts.data[k:k + n].astype(np.uint64) << np.uint64(8 * k)
    inside = np.ones(n, bool)
    for k in range(1, size):
        cut = texts.offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(inside)
    return at, packed[at]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows ``bounds[i]:bounds[i + 1]`` of ``values`` for each text."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return out


def bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values into ``2 ** bits`` buckets."""
    return (mix(values) >> np.uint64(64 - bits)).astype(np.int64)


def join_words(texts: Texts, words: Words, kept: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The kept words of each text joined by one space, all its words, and those removed."""
    total = np.diff(words.bounds)
    chosen = np.flatnonzero(kept)
    counts = np.diff(np.searchsorted(chosen, words.bounds))
    lengths = (words.ends - words.starts)[chosen]
    gaps = np.ones(len(chosen), np.int64)
    gaps[(np.cumsum(counts) - 1)[counts > 0]] = 0  # no space after a text's last word
    ends = np.cumsum(lengths + gaps)
    out = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    out[runs(ends - lengths - gaps, lengths)] = texts.data[runs(words.starts[chosen], lengths)]
    offsets = np.append(0, ends)[np.append(0, np.cumsum(counts))]
    text = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    return text.cast(pa.binary()).cast(pa.string()), pa.array(total), pa.array(total - counts)
