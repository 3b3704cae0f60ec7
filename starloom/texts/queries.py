"""Predefined queries over a data directory containing the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import InputTable
from starloom.texts.counts import count_words

DOCUMENTS = InputTable("documents", "doc_id bigint, text string")


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct word in the documents, without normalization."""
    return count_words(DOCUMENTS.read(spark, data_dir))
