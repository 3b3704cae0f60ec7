"""Word counts. Map-side partial aggregation keeps frequent words from skewing the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, inline_outer, when

from starloom.functions.text import split_on_whitespace

# Penn Treebank tags for singular and plural nouns.
PROPER_NOUN_TAGS = ["NNP", "NNPS"]
COMMON_NOUN_TAGS = ["NN", "NNS"]


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count occurrences of each whitespace-separated word, preserving case and punctuation."""
    words = texts.select(explode(split_on_whitespace(col(column))).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def explode_annotations(annotated_df: DataFrame, column: str = "pos") -> DataFrame:
    """Flatten a tagger's nested output into one ``(word, tag)`` row per annotation.

    ``column`` is an array with one struct per token, holding the tag in ``result`` and the token
    in ``metadata["word"]``.
    """
    annotations_df = annotated_df.select(inline_outer(column))
    return annotations_df.select(
        col("metadata")["word"].alias("word"), col("result").alias("tag")
    )


def count_nouns(tokens: DataFrame) -> DataFrame:
    """Count how often each ``word`` is tagged as a ``proper`` noun and as a ``common`` noun."""
    tag = col("tag")
    noun_kind = (
        when(tag.isin(PROPER_NOUN_TAGS), "proper")
        .otherwise("common")
        .alias("noun_kind")
    )
    nouns = tokens.filter(tag.isin(PROPER_NOUN_TAGS + COMMON_NOUN_TAGS))
    return nouns.groupBy(noun_kind, "word").agg(count("*").alias("occurrences"))
