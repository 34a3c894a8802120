"""Text generators and brute-force reference helpers. All test text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "doc",
    "node",
    "digest",
    "lines",
    "origin",
    "part",
    "rank",
    "leader",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, n_words: int, syllables: str = "ta ne ri so lu me ka do vi pe"
) -> str:
    """Generate sentences of pronounceable words, with short words the most frequent."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def assert_clashing_columns_survive(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each node's connected component by checking every pair of nodes."""
    components = [{node} for node in range(n_nodes)]
    for left, right in combinations(range(n_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_member_id(rows: Sequence[tuple], members: set[int]) -> int | None:
    return min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
