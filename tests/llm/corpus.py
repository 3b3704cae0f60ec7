"""Helpers for small test corpora. All text, including low-quality and toxic text, is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "one two",
    "\0",
    "éÉ 𝄞ß x",
    "a\r\n\n  b \x1c c  ",
    "x" * 3000,
]

# Extra column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score fingerprint component_id group identity row node root start length ids n_tokens spans "
    "ballot toxic feature shard copies rank"
).split()

_SHORT_WORDS = "the of and to a in is it on as".split()
_SYLLABLES = "ka lo mi ten ru sa vo pel dor an is ul".split()


def generate_text(seed: int, words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng, tokens = Random(seed), []
    for _ in range(words):
        long_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.35 else long_word
        word = word.capitalize() if not tokens or tokens[-1].endswith(".") else word
        tokens.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(tokens)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def read_sample_column(table: str, column: str, scale: str = "sf0.001") -> list:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet")[column].to_pylist()


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum ID in its component using naive label propagation."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
