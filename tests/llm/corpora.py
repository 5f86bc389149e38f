"""Synthetic test corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airside.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "  two \n words ",
    "Ünï çödé ÜNÏ\u00a0no\u2003break \x00 \x1c \x85 東京 🫠 ▁mark",
    "again " * 3000,
    "x" * 70_000,
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "node",
    "digest",
    "draw",
    "stream",
    "units",
    "label",
    "hash",
    "text_hash",
    "_salt",
    "a.b",
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random words, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[word_id // 18**i % 18] for i in range(3))
        for word_id in word_ids
    )


def with_edits(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return create_small_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], lit("mine"))
    )


def connected_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
