"""Small synthetic test corpora and pure-Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and trailing  ",
    "no\u00a0break \u2003 em\u3000 wide \u0085 next",
    "it's we'll  'll\n\n  x \n y",
    "\ufeffnul \x00 é 梦 🐕 ▁ ① ﬁ",
    "a <|endoftext|> b<|endoftext|>  <|endoftext|>",
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate `count` synthetic words of varying length."""
    return [
        f"w{'é' * (word_id % 9)}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    """Return a copy of `words` with `n_replacements` of them replaced at random."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_words(rng, 1)[0]
    return words


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return (
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )
