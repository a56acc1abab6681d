"""Likely customers behind ERP numbers that no CRM customer has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable_number(number: Column | str) -> Column:
    """A customer number in capitals, without spaces, hyphens and one leading 'NAS'."""
    return F.regexp_replace(F.translate(F.upper(number), " -", ""), "^NAS", "")


def one_edit_keys(text: Column) -> Column:
    """The text itself and every form of it that lacks one character.

    Texts that are at most one inserted, deleted or replaced character apart
    share a key; some that are two apart do as well.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                          lambda place: F.overlay(text, F.lit(""), place, F.lit(1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def match_unlinked_customers(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """For every ERP number (``cid``) without a customer, the customer number it most likely means.

    ``customers`` and ``sources`` are silver tables.  Only customers that the
    source doesn't know yet are candidates.  One exact match of the
    comparable numbers wins, else one that is a single character away; with
    several equally near candidates, ``customer_number`` is NULL and
    ``candidates`` says how many there are.  NULL numbers are left out.

    Numbers of equal comparable form are compared once, and only forms that
    share a key with one character less meet, so no number is compared with
    all customers.
    """
    known = customers.select(F.col("cst_key").alias("number")).where("number is not null").distinct()
    unlinked, candidates = [], []
    for name, table in sources.items():
        cids = table.select(F.col("cid").alias("number")).where("number is not null").distinct()
        unlinked.append(cids.join(known, "number", "left_anti").withColumn("source", F.lit(name)))
        candidates.append(known.join(cids, "number", "left_anti").withColumn("source", F.lit(name)))

    def together(tables: list[DataFrame]) -> DataFrame:
        out = tables[0]
        for table in tables[1:]:
            out = out.unionByName(table)
        return out.withColumn("form", comparable_number("number"))

    asked = together(unlinked)
    forms = together(candidates).groupBy("source", F.col("form").alias("other")).agg(
        F.count("*").alias("n"), F.min("number").alias("number"))
    keyed = asked.select("source", "form").distinct().withColumn("key", F.explode(one_edit_keys(F.col("form"))))
    pairs = keyed.join(forms.withColumn("key", F.explode(one_edit_keys(F.col("other")))), ["source", "key"]).drop("key").distinct()
    near = pairs.withColumn("distance", F.levenshtein("form", "other")).where("distance <= 1")
    per_distance = near.groupBy("source", "form", "distance").agg(F.sum("n").alias("n"), F.min("number").alias("number"))
    best = per_distance.groupBy("source", "form").agg(F.min(F.struct("distance", "n", "number")).alias("best"))
    return asked.join(best, ["source", "form"], "left").select(
        "source", F.col("number").alias("cid"), F.when(F.col("best.n") == 1, F.col("best.number")).alias("customer_number"),
        F.col("best.distance").alias("distance"), F.coalesce("best.n", F.lit(0)).cast("long").alias("candidates"))
