"""Synthetic texts and tables for the LLM corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def words(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    tokens = words(seed, n_words, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def apply_to_texts(
    spark: SparkSession, column_fn: Callable[[str], Column], texts: list
) -> list:
    """Apply a column function to each text and return the results in input order."""
    results = documents(spark, texts).select("doc_id", column_fn("text")).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def collect_sorted(result: DataFrame | list[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, result if isinstance(result, list) else result.collect()), key=repr
    )
