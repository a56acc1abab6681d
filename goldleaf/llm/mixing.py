"""Mixing sources to target weights by hierarchical budgets.

Sources form a tree, such as domain, language and source.  A token budget is
handed down by the siblings' weights.  A branch that has too little text,
even when it is repeated for the allowed number of epochs, passes what it
cannot use to its siblings; only what a whole family cannot use goes to the
family's own siblings.  Each leaf then gives its documents in a seeded order,
another one in every epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.llm.components import stored

Path = tuple[str | None, ...]
_SLICE_BITS = 12  # a leaf's order is searched in 4,096 slices


def share_out(budget: float, weights: Mapping[Path, float], room: Mapping[Path, float]) -> dict[Path, float]:
    """Split a budget by weight; what exceeds a sibling's room goes to the others by weight."""
    given = dict.fromkeys(room, 0.0)
    open_ = {path for path in room if weights.get(path, 1.0) > 0 and room[path] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights.get(path, 1.0) for path in open_)
        full = {p for p in open_ if budget * weights.get(p, 1.0) / total >= room[p]}
        if not full:
            return given | {p: budget * weights.get(p, 1.0) / total for p in open_}
        for path in full:
            given[path] = room[path]
        budget -= sum(room[p] for p in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[Path, float], budget: float, weights: Mapping[Path, float] | None = None,
                 most_epochs: float = 4) -> dict[Path, float]:
    """Token budget of every leaf of the tree.

    ``tokens`` has what each leaf holds.  ``weights`` has the weight of a
    node among its siblings by path, such as ``("web",)`` or ``("web",
    "en")``; a node without one weighs 1, and one of weight 0 gets nothing.
    """
    weights = weights or {}
    room: dict[Path, float] = {}
    for leaf, held in tokens.items():
        usable = all(weights.get(leaf[:k], 1.0) > 0 for k in range(1, len(leaf) + 1))
        for k in range(len(leaf) + 1):
            room[leaf[:k]] = room.get(leaf[:k], 0.0) + usable * held * most_epochs
    children: dict[Path, dict[Path, float]] = {}
    for path, held in room.items():
        if path:
            children.setdefault(path[:-1], {})[path] = held
    given = {(): min(budget, room.get((), 0.0))}
    for parent in sorted(children, key=len):
        given |= share_out(given[parent], weights, children[parent])
    return {leaf: given[leaf] for leaf in tokens}


def word_count(text: Column) -> Column:
    """Words separated by single spaces or line ends, as a cheap count of tokens."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, " \n", "")) + (F.length(text) > 0).cast("int")).cast("long")


def mix_sources(documents: DataFrame, levels: Sequence[Column], *, budget: int | None = None,
                weights: Mapping[Path, float] | None = None, most_epochs: int = 4, seed: int = 17,
                id_column: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The selected documents, once per epoch that takes them, with a column ``epoch`` (from 0).

    ``levels`` are the columns of the tree from the top down; NULL is a value
    of its own.  ``budget`` is in ``tokens`` (default: words) and defaults to
    all that the documents hold.  A leaf's last epoch ends before the
    document that would exceed its budget, so each leaf misses its budget by
    less than one document.  Documents without tokens follow the same order
    and cost nothing.  Rows of equal id come and go together.

    Only token totals per leaf reach the driver.  The point where a leaf's
    last epoch ends is searched in slices of its order, so a leaf with a
    third of all documents is no single task, and texts are never shuffled.
    """
    spark = documents.sparkSession
    names = [f"__level_{k}" for k in range(len(levels))]
    tokens = word_count(F.col("text")) if tokens is None else tokens
    leaf = [level.cast("string").alias(name) for level, name in zip(levels, names)]
    rows = stored(documents.select(*leaf, F.col(id_column).alias("id"), tokens.alias("tokens")), "tokens")
    held = {tuple(r[:-1]): float(r[-1] or 0) for r in rows.groupBy(*names).agg(F.sum("tokens")).collect()}
    budgets = leaf_budgets(held, sum(held.values()) if budget is None else budget, weights, most_epochs)
    plan = [(*path, int((budgets[path] + 1e-6) // total) if total else int(budgets[path] > 0 or not sum(held.values())),
             budgets[path] + 1e-6 - (budgets[path] + 1e-6) // total * total if total else 0.0)
            for path, total in held.items()]
    schema = T.StructType([*(T.StructField(n, T.StringType()) for n in names), T.StructField("epochs", T.IntegerType()),
                           T.StructField("rest", T.DoubleType())])
    planned = spark.createDataFrame(plan, schema)  # one row per leaf

    def on_leaf(frame: DataFrame, other: DataFrame) -> DataFrame:
        """Join on the leaf; NULL levels match each other."""
        renamed = other.select(*(F.col(n).alias(f"{n}_") for n in names), *(c for c in other.columns if c not in names))
        condition = F.lit(True)
        for n in names:
            condition = condition & F.col(n).eqNullSafe(F.col(f"{n}_"))
        return frame.join(F.broadcast(renamed), condition).drop(*(f"{n}_" for n in names))

    def order(epoch: Column, row_id: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, row_id)

    placed = on_leaf(rows, planned).withColumn("place", order(F.col("epochs"), F.col("id")))
    part = F.shiftright("place", 64 - _SLICE_BITS)
    slices = placed.groupBy(*names, "rest", part.alias("slice")).agg(F.sum("tokens").alias("tokens"))
    so_far = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (slices.withColumn("before", so_far).where("before <= rest and before + tokens > rest")
            .select(*names, "slice", "before"))
    # Within the slice where the budget ends, documents are added one by one.
    inside = on_leaf(placed, last).where(part == F.col("slice"))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    ends = inside.withColumn("used", F.col("before") + running).where("used > rest").groupBy(*names).agg(F.min("place").alias("end"))
    limits = stored(on_leaf_left(planned, ends, names), "limits")

    whole = documents.select(F.struct("*").alias("__row"), *leaf, F.col(id_column).alias("__id"))
    epochs = F.sequence(F.lit(0), F.col("epochs"))
    taken = F.filter(epochs, lambda e: (e < F.col("epochs")) | (order(e, F.col("__id")) < F.col("end")))
    drawn = on_leaf(whole, limits).select("__row", F.explode(taken).alias("__epoch"))
    kept = [F.col("__row").getField(c).alias(c) for c in documents.columns if c != "epoch"]
    return drawn.select(*kept, F.col("__epoch").alias("epoch"))


def on_leaf_left(planned: DataFrame, ends: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every leaf with the place where its last epoch ends; a leaf without rest takes nothing of it."""
    other = ends.select(*(F.col(n).alias(f"{n}_") for n in names), "end")
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"{n}_"))
    return planned.join(other, condition, "left").select(*names, "epochs", F.coalesce("end", F.lit(-(2**63))).alias("end"))
