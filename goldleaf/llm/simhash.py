"""Near-duplicate texts by SimHash fingerprints and Golay-code fuzzy keys.

Two fingerprints are linked if they differ in at most two bits.  The 64 bits
are cut into three segments: at least one of them is then equal in both, and
the segment after it differs in at most two bits.  The Golay code finds such
segments without trying errors: every 23-bit word lies within three bits of
exactly one codeword, and the codewords near two words that differ in two
bits or fewer always have one in common.  So a fingerprint gets a few keys,
made of an equal segment and the index of a nearby codeword, and fingerprints
that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.components import connected_components, local_roots, stored
from goldleaf.llm.textbytes import give_back_memory, mix

MOST_BITS = 2  # the keys below hold for this distance
_LENGTH = 23
_GENERATOR = 0b101011100011
_SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and length
_SMALL_GROUP = 64
_MIDPOINTS_AT_ONCE = 4_000_000


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are separated by space and U+0009 to U+000D.
    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[shingle:])])
    count = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 16):
        ones += np.unpackbits(np.frombuffer(hashes[at:at + (8 << 16)], np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial, by the code's generator."""
    words = words.copy()
    for bit in range(_LENGTH - 1, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words by byte, and for each syndrome the
    differences (up to six) between a word and the codewords near it.

    Near are the codewords within three bits of the word or of a word one bit
    away from it.
    """
    single = 1 << np.arange(_LENGTH)
    errors = np.array([0, *(sum(1 << b for b in bits) for n in (1, 2, 3) for bits in combinations(range(_LENGTH), n))])
    error_of = np.zeros(2048, np.int64)
    error_of[_syndromes(errors)] = errors
    one_away = error_of[np.arange(2048)[:, None] ^ _syndromes(single)] ^ single
    near = np.sort(np.hstack([error_of[:, None], one_away]), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)[:, :6]
    by_byte = np.stack([_syndromes((np.arange(256) << 8 * k) & ((1 << _LENGTH) - 1)) for k in range(3)])
    return by_byte, near


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits; -1 fills up) of the codewords near each 23-bit word.

    Two words that differ in at most two bits have one in common.
    """
    by_byte, near = _golay()
    syndrome = by_byte[0][words & 255] ^ by_byte[1][words >> 8 & 255] ^ by_byte[2][words >> 16]
    differences = near[syndrome]
    return np.where(differences < 0, -1, (words[:, None] ^ differences) >> 11)


def _keys(fingerprints: pa.Array) -> pa.Array:
    bits = fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)
    segments = [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    keys = []
    for k, equal in enumerate(segments):
        near = near_codewords(segments[(k + 1) % 3])
        keys.append(np.where(near < 0, -1, (k << 35) + (equal[:, None] << 12) + near))
    table = np.hstack(keys) if len(bits) else np.zeros((0, 18), np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum((table >= 0).sum(axis=1))), pa.int32()),
                                    pa.array(table[table >= 0]))


def _link_large_group(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours in a large group without comparing all pairs.

    Two fingerprints differ in at most two bits exactly if some value is at
    most one bit away from both; equal values are found by sorting, a slice
    of them at a time.
    """
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    slices = np.uint64(-(-len(bits) * len(flips) // _MIDPOINTS_AT_ONCE))
    a, b = [], []
    for part in range(int(slices)):
        values, owners = [], []
        for flip in flips:
            value = bits ^ flip
            own = np.flatnonzero(mix(value) % slices == part)
            values.append(value[own])
            owners.append(own)
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        same = value[1:] == value[:-1]
        a.append(owner[:-1][same])
        b.append(owner[1:][same])
    return np.concatenate(a), np.concatenate(b)


def _link_groups(keys: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Link each member of a group (rows of one key, side by side) to the least position it reaches there."""
    bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    sizes = np.repeat(np.diff(bounds), np.diff(bounds))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.flatnonzero((sizes > 1) & (sizes <= _SMALL_GROUP))
    for away in range(1, _SMALL_GROUP):
        small = small[small + away < len(keys)]
        small = small[keys[small] == keys[small + away]]
        if not len(small):
            break
        close = small[np.bitwise_count(bits[small] ^ bits[small + away]) <= MOST_BITS]
        a.append(close)
        b.append(close + away)
    for k in np.flatnonzero(np.diff(bounds) > _SMALL_GROUP):
        left, right = _link_large_group(bits[bounds[k]:bounds[k + 1]])
        a.append(left + bounds[k])
        b.append(right + bounds[k])
    root = local_roots(len(keys), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return pa.record_batch({"a": ids[linked], "b": ids[root[linked]]})


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key, from rows sorted by key; a group may span batches."""
    waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, bits, ids = (batch[c].to_numpy() for c in ("key", "fingerprint", "id"))
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (waiting and waiting[0][0][-1] != keys[0]):
            waiting.append((keys[:last], bits[:last], ids[:last]))
            keys_, bits_, ids_ = map(np.concatenate, zip(*waiting))
            yield _link_groups(keys_, bits_.view(np.uint64), ids_)
            waiting = []
        waiting.append((keys[last:], bits[last:], ids[last:]))
    if waiting:
        keys, bits, ids = map(np.concatenate, zip(*waiting))
        yield _link_groups(keys, bits.view(np.uint64), ids)


def simhash_groups(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   shingle: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (a long) and ``component`` of every row.

    ``component`` is the smallest id that can be reached over fingerprints
    differing in at most two bits, the row itself included.  NULL, empty and
    white-space texts share the fingerprint 0.  A row without an id keeps its
    fingerprint and belongs to no component of its own: it gets that of rows
    with an id and the same fingerprint, else NULL.
    """
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))
        give_back_memory()
        return found

    rows = stored(documents.select(F.col(id_column).cast("long").alias("id"),
                                   F.arrow_udf(fingerprint, "long")(F.col(text_column)).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    keyed = distinct.select("id", "fingerprint", F.explode(F.arrow_udf(_keys, "array<long>")("fingerprint")).alias("key"))
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "id")
    classes = stored(distinct.join(components, "id", "left")
                     .select("fingerprint", F.coalesce("component", "id").alias("component")), "classes")
    return rows.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")
