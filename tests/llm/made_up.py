"""Made-up rows for the corpus tests: plain ones, odd ones and brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Names that the operators use inside, to show that a table may have them too.
SCHEMA = ("doc_id long, text string, lang string, source string, id long, part string, row int, component string, "
          "score string, epoch string, n_words string, toxicity string")


def documents(spark: SparkSession, texts: list, first: int = 0, lang: str | None = "en") -> DataFrame:
    """One row per text (or ``(doc_id, text)``), with clashing extra columns that are NULL or text."""
    pairs = [t if isinstance(t, tuple) else (first + k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, "a" if (i or 0) % 3 else None, None, "x", 1, None, "y", "z", None, None)
                                  for i, t in pairs], SCHEMA)


def sentence(rng: random.Random, words: int, vocabulary: int = 3000, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list:
    """NULL, empty, white space, one word, no letters, other scripts, repeats and a very long text."""
    return [None, "", " \t\n", "word", "123 !!", "日本語 текст 🎉", "same same same " * 40, "x" * 30_000, "a b c " * 9_000,
            "word", "tab\tand hard space\x1f unit"]
