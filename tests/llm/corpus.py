"""Small test corpora and brute-force reference implementations. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "digest",
    "owner",
    "found",
    "hash",
    "first",
    "lane",
    "runs",
    "_once",
    "_range",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuvéß"
) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(df: DataFrame) -> bool:
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingle_set(tokens: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def label_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(sets: Mapping[Hashable, set], threshold: str) -> dict:
    min_jaccard = Fraction(threshold)

    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and intersection_size >= min_jaccard * (
            len(left) + len(right) - intersection_size
        )

    return label_connected_components(
        sets, ((a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b]))
    )
