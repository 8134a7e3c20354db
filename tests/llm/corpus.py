"""Synthetic test documents and pure-Python reference implementations of the text processing rules."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickwright.operators.rows import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Ünï cödé 漢字 🙂 ÀB\u00a0cd",
    "a\x00b\x0bc\x0cd\r\n\ne",
]
# Names that the operators use for their intermediate columns.
CLASHING_NAMES = [
    "key",
    "value",
    "wanted",
    "found",
    "line",
    "document",
    "content",
    "node",
    "id",
    "draw",
    "a.b",
    "copy",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_local_dataframe(
        spark, "doc_id bigint, text string, source string", padded_rows
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect(df: DataFrame, *, clashing: bool = False) -> list[dict]:
    """Collect rows sorted by the first column, nulls first. Optionally assert that the clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert not clashing or all(
        row[name] == name for row in rows for name in CLASHING_NAMES
    )
    sort_column = df.columns[0]
    return sorted(
        rows, key=lambda row: (row[sort_column] is not None, row[sort_column])
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of `n_words` random words, each with one to four syllables."""
    syllables = ["ka", "lo", "mi", "ren", "tas", "u", "vé", "sho", "ing", "ber"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
