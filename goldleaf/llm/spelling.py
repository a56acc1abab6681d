"""Spelling variants in the vocabulary of a corpus, grouped under their common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  They are found over permuterm rotations: with an end mark added,
every rotation of a word brings another letter to its end, and leaving out
that letter gives a prefix that any replacement of the letter shares.  A word
without the letter has the same prefix as one of its whole rotations.  So near
words meet under equal keys, and no pair of other words is ever compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.components import stored

LETTERS = "A-Za-zÀ-ÿ"
_WORD = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")
_END = "$"  # never part of a word
_SLICE = 1 << 20
_MOST_COUNTED = 50_000
_COUNTED = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))


def _slices(text: str) -> Iterator[str]:
    """A very long text in pieces that cut no word."""
    at = 0
    while len(text) - at > _SLICE:
        gap = _GAP.search(text, at + _SLICE)
        if gap is None:
            break
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


def _count(texts: pa.Array) -> pa.Array:
    """Words and how often they occur; those of several texts stand together in the row of the last one."""
    ends, words, numbers = [0], [], []
    counts: Counter[str] = Counter()
    written = 0
    for at, text in enumerate(texts, 1):
        for part in _slices(text.as_py() or ""):
            # Bytes lower-case A-Z alone.
            counts.update(_WORD.findall(part.encode().lower().decode()))
        if len(counts) > _MOST_COUNTED or at == len(texts):
            words.append(pa.array(counts.keys(), pa.string()))
            numbers.append(pa.array(counts.values(), pa.int64()))
            written += len(counts)
            counts.clear()
        ends.append(written)
    if not words:
        return pa.array([], _COUNTED)
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.concat_arrays(words), pa.concat_arrays(numbers)], ["word", "n"]))


def vocabulary(documents: DataFrame, *, text_column: str = "text", shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and ``n`` for the letter runs of all texts, with only A-Z lower-cased.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  Words of fewer than
    ``shortest`` letters or ``rarest`` occurrences are left out.

    Words are counted by a function of the text column, so texts that another
    Arrow function makes are counted in its Python process, without a second
    one that holds them again.  A row's counts depend on the rows beside it,
    so Spark must neither repeat the function nor drop rows before it.
    """
    count = F.arrow_udf(_count, "array<struct<word:string,n:long>>").asNondeterministic()
    counted = count(F.col(text_column).cast("string"))
    return (documents.select(counted.alias("counted")).select(F.inline("counted"))
            .where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def _keyed(words: DataFrame) -> DataFrame:
    """Every word under the keys where it meets near words.

    ``whole`` keys are full rotations; the others leave out one letter.  A
    letter left out of a run of equal ones gives the same word each time, so
    only the first of the run may meet whole rotations (``first``).
    """
    word, at, length = F.col("word"), F.col("at"), F.length("word")
    turns = words.select("word", "n", F.explode(F.sequence(-length, length + 1)).alias("turn")).where("turn != 0")
    turns = turns.select("word", "n", F.abs("turn").alias("at"), (F.col("turn") > 0).alias("whole"))
    key = F.concat(word.substr(at + F.when(F.col("whole"), 0).otherwise(1), length), F.lit(_END), word.substr(F.lit(1), at - 1))
    first = ~F.col("whole") & ((at == 1) | (word.substr(at, F.lit(1)) != word.substr(at - 1, F.lit(1))))
    return turns.select("word", "n", key.alias("key"), "whole", first.alias("first"))


def near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` with near words: their number ``n_near`` and the commonest, ``best`` (n, word).

    Each pair meets under exactly one key.  A key's group holds one word for
    each letter that can be put in one place, and one without it, so groups
    are as small as the alphabet whatever the size of the corpus.  Ties go to
    the word that is smaller in code-point order.
    """
    member = F.struct("word", "n", "whole", "first")
    groups = _keyed(words).groupBy("key").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    own = F.col("own")
    near = F.filter("members", lambda other: (other.word != own.word) & (
        (~other.whole & ~own.whole) | (other.whole & own.first) | (own.whole & other.first)))
    found = (groups.select(F.explode("members").alias("own"), "members").select("own.word", near.alias("near"))
             .where("size(near) > 0")
             .select("word", F.size("near").alias("n_near"),
                     F.array_min(F.transform("near", lambda other: F.struct((-other.n).alias("n"), other.word.alias("word")))).alias("best")))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it.

    Each round replaces a form by the form's own, so a chain halves; since
    every form is at least twice as common as the word, chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, *, text_column: str = "text", shortest: int = 5, rarest: int = 3,
                      times: int = 2) -> DataFrame:
    """Every word of the vocabulary with the spelling it most likely stands for.

    ``form`` is the commonest near word, if that is at least ``times`` as
    common as the word, else NULL; ``root`` is where forms lead in the end,
    the word itself if it has none.  ``n`` counts the word, ``form_n`` its
    form, ``n_near`` its near words.

    NULL texts hold no words; repeated rows count each time; other columns
    are not looked at; without words the result is empty.
    """
    words = stored(vocabulary(documents, text_column=text_column, shortest=shortest, rarest=rarest), "vocabulary")
    likened = words.join(near_words(words), "word", "left")
    is_form = F.col("best.n") >= times * F.col("n")
    formed = stored(likened.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(is_form, F.col("best.word")).alias("form"),
                                   F.when(is_form, F.col("best.n")).alias("form_n")), "forms")
    roots = _follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
