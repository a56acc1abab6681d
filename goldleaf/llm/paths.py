"""Near-duplicate texts by their word shingles: a chosen-path similarity join.

Every set of shingles gets minwise tokens, so that two sets agree on each
token as often as they are alike.  A tree then branches: a node chooses one or
two tokens at random, and each set moves on to the children that its own
tokens name.  Alike sets stay together, others soon part.  Nodes that are
small enough are compared exhaustively.  Several independent trees make it all
but certain that each pair that is alike enough meets in one of them.

Tokens only suggest links: each is confirmed on the full sets.  The trees are
compared in rounds.  What earlier rounds have joined needs no further
comparison, so each round looks only for partners that are still apart, and
the copies of one text never become all their pairs.  A quarter of the trees
joins most families by the likeliest few partners of each set; the other trees
add what these missed, and a last round compares all others that are still
apart.  Joining takes many small jobs, so there are no more rounds than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm import textbytes as tb
from goldleaf.llm.components import connected_components, stored

TOKENS = 128
TREES = 12
PARTNERS = (2, 8)  # that a set gets first in a node, in the first quarter of the trees and in the others
FIRST_LEVELS = 2  # every tree branches so often before nodes are counted
MOST_LEVELS = 4  # a pair at the limit of 0.8 stays together in more than half of the trees
MOST_IN_NODE = 256
MOST_HELD = 1 << 20  # partners that are passed on at once
BLOCK_BYTES = 16 << 20  # of full sets that are held at once

_FACTORS = np.random.default_rng(12).integers(0, 1 << 63, TOKENS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0x1111111111111111)
_ROUND = np.uint64(3)  # the bits of a path that say which quarter of the trees it belongs to


def _shingle_sets(texts: tb.Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    A text with fewer words than a shingle is one shingle.
    """
    texts = tb.lower_ascii(texts)
    words = tb.split_words(texts)
    first, hashes = tb.windows(words, shingle)
    short = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < shingle))
    text_of = np.append(words.text_of[first], short)
    hashes = np.append(hashes, tb.span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]))
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])) if len(hashes) else np.zeros(0, bool)
    return hashes[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def _signatures(column: pa.Array, shingle: int) -> pa.Array:
    """Size of each text's set, two sums that tell sets apart, and the minwise tokens."""
    parts = [np.zeros((0, 3), np.int64)], [np.zeros((0, TOKENS), np.uint32)]
    for texts in tb.chunks(column):
        hashes, bounds = _shingle_sets(texts, shingle)
        sizes = np.diff(bounds)
        filled, heads = sizes > 0, bounds[:-1][sizes > 0]
        own, tokens = np.zeros((len(texts), 3), np.uint64), np.zeros((len(texts), TOKENS), np.uint32)
        own[:, 0] = sizes
        if len(heads):
            own[filled, 1] = np.add.reduceat(tb.mix(hashes), heads)
            own[filled, 2] = np.add.reduceat(tb.mix(hashes ^ _FACTORS[0]), heads)
            for k, factor in enumerate(_FACTORS):
                tokens[filled, k] = np.minimum.reduceat(hashes * factor, heads) >> np.uint64(32)
        parts[0].append(own.view(np.int64))
        parts[1].append(tokens)
    own, tokens = map(np.concatenate, parts)
    packed = pa.Array.from_buffers(pa.binary(), len(own), [
        None, pa.py_buffer(np.arange(0, 4 * TOKENS * len(own) + 1, 4 * TOKENS, dtype=np.int32)), pa.py_buffer(tokens)])
    return pa.StructArray.from_arrays([*(pa.array(own[:, k]) for k in range(3)), packed], ["n", "low", "high", "tokens"])


def _rows_of(column: pa.Array, kind: type) -> np.ndarray:
    """A column of binaries of one length as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _branch(paths: np.ndarray, owners: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of each path that its set moves on to: as many as make up for the pairs that part."""
    choice = tb.mix(paths ^ _FACTORS[1])
    twice = np.flatnonzero((choice >> np.uint64(32)).astype(np.float64) < (1 / similarity - 1) * 2.0 ** 32)
    at = np.append(np.arange(len(paths)), twice)
    token = (np.append(choice, choice[twice] >> np.uint64(7)) % np.uint64(TOKENS)).astype(np.int64)
    chosen = tokens[owners[at], token].astype(np.uint64) + (token.astype(np.uint64) << np.uint64(32))
    return tb.mix(paths[at] * _FACTORS[2] + tb.mix(chosen)) & ~_ROUND | paths[at] & _ROUND, owners[at]


def _path_lists(paths: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owners, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners[order], np.arange(n + 1)), pa.int32()), pa.array(paths[order].view(np.int64)))


def _nodes(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Members (``path``, ``node``, ``sketch``) of the nodes small enough to compare, and of those that stay large."""
    def start(column: pa.Array) -> pa.Array:
        tokens = _rows_of(column, np.uint32)
        owners = np.repeat(np.arange(len(tokens)), TREES)
        paths = np.tile(np.arange(TREES, dtype=np.uint64), len(tokens))
        for _ in range(FIRST_LEVELS):
            paths, owners = _branch(paths, owners, tokens, similarity)
        quarters = (tokens & 15).astype(np.uint8)
        sketch = quarters[:, ::2] << 4 | quarters[:, 1::2]
        return pa.StructArray.from_arrays([_path_lists(paths, owners, len(tokens)), pa.array([row.tobytes() for row in sketch], pa.binary())],
                                          ["paths", "sketch"])

    def grow(paths: pa.Array, column: pa.Array) -> pa.Array:
        return _path_lists(*_branch(paths.to_numpy().view(np.uint64), np.arange(len(paths)), _rows_of(column, np.uint32), similarity), len(paths))

    started = sets.select("node", F.arrow_udf(start, "struct<paths:array<long>,sketch:binary>")("tokens").alias("at"))
    members = stored(started.select("node", "at.sketch", F.explode("at.paths").alias("path")), "members")
    small = []
    for level in range(FIRST_LEVELS, MOST_LEVELS + 1):
        crowded = stored(members.groupBy("path").count().where(F.col("count") > MOST_IN_NODE), "crowded")
        small.append(members.join(crowded, "path", "left_anti").select("path", "node", "sketch"))
        members = members.join(crowded, "path", "left_semi")
        if level == MOST_LEVELS or not crowded.limit(1).count():
            break
        grown = members.join(sets.select("node", "tokens"), "node")
        members = stored(grown.select("node", "sketch", F.explode(F.arrow_udf(grow, "array<long>")("path", "tokens")).alias("path")), "members")
    for more in small[1:]:
        small[0] = small[0].unionAll(more)
    return small[0], stored(members.select("path", "node", "sketch"), "crowded")


def _dealt(crowded: DataFrame) -> DataFrame:
    """Large nodes in parts of bounded size, dealt twice, so that the parts overlap."""
    parts = F.ceil(F.col("count") / MOST_IN_NODE)
    own = [F.xxhash64("path", F.lit(k), F.pmod(F.xxhash64("node", F.lit(k)), parts)).bitwiseAND(~3).bitwiseOR(F.col("path").bitwiseAND(3))
           for k in range(2)]
    return (crowded.join(stored(crowded.groupBy("path").count(), "sizes"), "path")
            .select(F.explode(F.array(*own)).alias("path"), "node", "sketch"))


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    return (members.join(components.withColumnRenamed("component", "known"), "node", "left")
            .select("path", "node", "sketch", F.coalesce("known", "node").alias("component")))


def _dealt_by_component(crowded: DataFrame) -> DataFrame:
    """Large nodes that hold several components: the sets outside the largest one meet all others."""
    nodes = crowded.groupBy("path").agg(F.count("*").alias("count"), F.mode("component").alias("main"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low < high")
    parts = F.ceil(F.col("count") / MOST_IN_NODE)
    own = F.when(F.col("component") == F.col("main"), F.array(F.pmod(F.xxhash64("node"), parts))).otherwise(F.sequence(F.lit(0), parts - 1))
    return (crowded.join(stored(nodes, "nodes"), "path").select("path", "node", "sketch", "component", F.explode(own).alias("part"))
            .select(F.xxhash64("path", "part").alias("path"), "node", "sketch", "component"))


def _alike(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Tokens, of ``TOKENS``, on which each sketch seems to agree with each of the others."""
    agreed = np.zeros((len(sketches), len(others)), np.uint8)
    for k in range(sketches.shape[1]):
        apart = sketches[:, k, None] ^ others[None, :, k]
        apart |= apart >> np.uint64(2)
        apart |= apart >> np.uint64(1)
        agreed += 16 - np.bitwise_count(apart & _LOW_BITS)
    return agreed


def _partners(members: DataFrame, most: int | None, similarity: float, shared: bool = False) -> DataFrame:
    """The members that may have partners in other components, with up to ``most`` of these (None: all).

    ``more`` tells that a member has others besides.

    Of two components, only the members of the one that is smaller in a node
    look for partners, the likeliest first.  Of equally likely ones, each node
    gives others, so that few are missed; if they are to be ``shared``, it is
    those with the smallest numbers, so that all members of a large family
    choose the same few, which joins the family at once.
    """
    agree = similarity + (1 - similarity) / 16  # a sixteenth of different tokens look equal
    spread = (TOKENS * agree * (1 - agree)) ** 0.5
    least, certain = int(TOKENS * agree - 3.5 * spread), int(TOKENS * agree + spread)

    def compare(path: np.ndarray, node: np.ndarray, component: np.ndarray, sketch: pa.Array) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.record_batch({"path": path[rows], "node": node[rows], "sketch": sketch.take(pa.array(rows, pa.int64())),
                                    "partners": pa.array(partners, pa.list_(pa.int64())), "more": pa.array(more, pa.bool_())})

        bounds = np.append(np.flatnonzero(np.append(True, path[1:] != path[:-1])), len(path))
        several = np.flatnonzero(np.diff(bounds) > 1)
        rows, partners, more = [], [], []
        sketches = _rows_of(sketch, np.uint64)
        for low, high in zip(bounds[several].tolist(), bounds[several + 1].tolist()):
            _, own, sizes = np.unique(component[low:high], return_inverse=True, return_counts=True)
            rank = np.argsort(np.lexsort((np.arange(len(sizes)), -sizes)))[own]  # the largest component has rank 0
            for at in range(0, high - low, MOST_IN_NODE):
                agreed = _alike(sketches[low + at:min(low + at + MOST_IN_NODE, high)], sketches[low:high])
                agreed[rank[at:at + MOST_IN_NODE, None] == rank] = 0
                candidate = agreed >= least
                rows += (low + at + np.flatnonzero(candidate.any(axis=1))).tolist()
                candidate &= rank[at:at + MOST_IN_NODE, None] > rank
                for k in np.flatnonzero((agreed >= least).any(axis=1)):
                    found = np.flatnonzero(candidate[k])
                    others, at_k = node[low + found], low + at + k
                    doubt = (certain - np.minimum(agreed[k, found], certain).astype(np.int64)) // 4
                    order = others if shared else tb.mix((others ^ node[at_k] ^ path[at_k]).view(np.uint64))
                    partners.append(others[np.lexsort((order, doubt))[:most]])
                    more.append(len(partners[-1]) < len(others))
                if sum(map(len, partners)) > MOST_HELD:
                    yield batch()
                    rows, partners, more = [], [], []
        yield batch()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes from rows sorted by path; a node may span batches."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch["path"].to_numpy()
            last = int(np.searchsorted(path, path[-1]))
            if last or (waiting and waiting[-1]["path"][-1].as_py() != path[0]):
                yield from compared([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from compared(waiting)

    def compared(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        columns = [rows[c].to_numpy() for c in ("path", "node", "component")]
        return compare(*columns, pa.concat_arrays(rows["sketch"].chunks))

    return (members.select("path", "node", "component", "sketch").repartition("path").sortWithinPartitions("path")
            .mapInArrow(scan, "path long, node long, sketch binary, partners array<long>, more boolean"))


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``shingles`` (packed, ascending) of the wanted sets, from the text that stands for each."""
    def pack(column: pa.Array) -> pa.Array:
        out = []
        for texts in tb.chunks(column):
            hashes, bounds = _shingle_sets(texts, shingle)
            out += [hashes[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())

    chosen = documents.join(wanted, documents.id.eqNullSafe(wanted.first_id) & (documents.mark == wanted.first_mark))
    return stored(chosen.select("node", "text").dropDuplicates(["node"])
                  .select("node", F.arrow_udf(pack, "binary")("text").alias("shingles")), "sets")


def _confirmed(asking: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between each ``node`` and those of its ``partners`` whose full sets are alike enough.

    Sets lie in blocks of bounded size.  A set travels to each block that
    holds partners of it, not to each partner.
    """
    percent = round(100 * similarity)

    def alike(a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([a, b]))
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(a) + len(b) - common)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks one after another; in each, the sets that lie there come first."""
        block, held = None, {}
        for batch in batches:
            found = []
            for at, node, shingles, partners in zip(*(batch[c] for c in ("block", "node", "shingles", "partners"))):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if at.as_py() != block:
                    block, held = at.as_py(), {}
                if not partners.is_valid:
                    held[node.as_py()] = own.copy()
                found += [(node.as_py(), b) for b in partners.as_py() or () if alike(own, held[b])]
            yield pa.record_batch({c: pa.array([pair[k] for pair in found], pa.int64()) for k, c in enumerate("ab")})

    size = sets.agg(F.sum(F.length("shingles"))).first()[0] or 0
    def block_of(node: Column) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(size // BLOCK_BYTES + 1))

    lying = sets.select(block_of(F.col("node")).alias("block"), "node", "shingles", F.lit(None).cast("array<long>").alias("partners"))
    own = F.transform("partners", block_of)
    asking = (asking.join(sets, "node").select("node", "shingles", "partners", F.explode(F.array_distinct(own)).alias("block"))
              .select("block", "node", "shingles", F.filter("partners", lambda other: block_of(other) == F.col("block")).alias("partners")))
    return (lying.unionAll(asking).repartition("block").sortWithinPartitions("block", F.col("partners").isNotNull())
            .mapInArrow(compare, "a long, b long"))


def similar_texts(documents: DataFrame, *, similarity: float = 0.8, shingle: int = 2, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every row.

    Two texts are linked if the sets of their word shingles have at least
    ``similarity`` (whole percents) of their union in common.  ``component``
    is the smallest id that can be reached over links, the row itself
    included.  A-Z are lower-cased; words are separated by space and U+0009 to
    U+000D; a text of fewer words than a shingle is one shingle.  Texts
    without words are linked with nothing.  Rows without an id belong to the
    component of their text, or to none (NULL).

    A pair at exactly the given similarity meets in one of the trees with a
    probability above 0.999, likelier pairs more surely; links over several
    texts add to that.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text"))
    signature = F.arrow_udf(lambda column: _signatures(column, shingle), "struct<n:long,low:long,high:long,tokens:binary>")
    rows = stored(texts.select("id", "mark", signature("text").alias("own")).select("id", "mark", "own.*"), "signatures")
    distinct = (rows.where("n > 0").groupBy("n", "low", "high")
                .agg(F.min("id").alias("id"), F.min(F.struct("id", "mark")).alias("first"), F.first("tokens").alias("tokens")))
    sets = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")

    small, crowded = _nodes(sets, similarity)
    alone = small.unionAll(_dealt(crowded.where(F.col("path").bitwiseAND(3) == 0))).withColumn("component", F.col("node"))
    likely = stored(_partners(alone, 0, similarity).drop("partners", "more"), "likely")
    wanted = (sets.join(likely.select("node").unionAll(crowded.select("node")).distinct(), "node")
              .select("node", F.col("first.id").alias("first_id"), F.col("first.mark").alias("first_mark")))
    full_sets = _full_sets(texts, wanted, shingle)
    links, unfinished = None, []

    def confirmed(members: DataFrame, most: int | None, shared: bool = False) -> tuple[DataFrame, DataFrame]:
        """New links, and the paths on which a set has more partners than were compared."""
        asking = stored(_partners(members, most, similarity, shared).where("size(partners) > 0").groupBy("node")
                        .agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"),
                             F.collect_set(F.when(F.col("more"), F.col("path"))).alias("paths")), "asking")
        return (stored(_confirmed(asking.drop("paths"), full_sets, similarity), "links"),
                asking.select(F.explode("paths").alias("path")).distinct())

    def joined_with(new: DataFrame) -> DataFrame:
        """What is joined already is a star around its component."""
        return connected_components(new.unionAll(
            components.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))))

    for k, most in enumerate(PARTNERS):
        own_trees = (F.col("path").bitwiseAND(3) == 0) == (k == 0)
        members = likely.where(own_trees)
        if links is None:
            members = members.withColumn("component", F.col("node"))
        else:
            members = _labelled(members, components)
            members = members.unionByName(_dealt_by_component(stored(_labelled(crowded.where(own_trees), components), "labelled")))
        new, more = confirmed(members, most, shared=k == 0)
        unfinished.append(members.join(more, "path", "left_semi").select("path", "node", "sketch"))
        if links is None:
            links, components = new, connected_components(new)
        elif new.limit(1).count():
            components = joined_with(new)

    # Partners beyond the first few are left only where these did not join a node's sets.
    crowded = stored(_labelled(crowded.where(F.col("path").bitwiseAND(3) == 0), components), "labelled")
    rest = _dealt_by_component(crowded).drop("component")
    for members in unfinished:
        rest = rest.unionByName(members)
    rest = _labelled(rest, components)
    apart = rest.groupBy("path").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    new, _ = confirmed(rest.join(stored(apart.select("path"), "apart"), "path", "left_semi"), None)
    if new.limit(1).count():
        components = joined_with(new)

    joined = sets.join(components, "node", "left").select("n", "low", "high", "id", F.coalesce("component", "node").alias("component"))
    least = joined.groupBy("component").agg(F.min("id").alias("least"))
    classes = stored(joined.join(least, "component").select("n", "low", "high", "least"), "classes")
    return (rows.select("id", "n", "low", "high").join(classes, ["n", "low", "high"], "left")
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component")))
