"""Full-text search over film titles and descriptions, by whole word or by English stem.

English stop words are removed from both indexed terms and queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    concat_ws,
    explode,
    expr,
    lit,
)

from starloom.functions.stemming import english_stem
from starloom.functions.text import search_terms, sorted_join
from starloom.storage.lake import read_table, write_table

_FILM_COLUMNS = ["film_id", "title", "description"]


class FilmSearchIndex:
    """A full-text film search index stored under ``index_dir``."""

    def __init__(self, spark: SparkSession, index_dir: str) -> None:
        self.spark = spark
        self._films_dir = f"{index_dir}/films"
        self._stems_dir = f"{index_dir}/stems"

    def index_terms(self, films: DataFrame) -> None:
        """Write each film and its distinct terms to the index."""
        text = concat_ws(" ", "title", "description")
        write_table(_with_terms(films.select(*_FILM_COLUMNS), text), self._films_dir)

    def index_stems(self) -> None:
        """Write the term-to-stem lookup table, stemming each distinct indexed term only once."""
        vocabulary = self._films().select(explode("terms").alias("term")).distinct()
        write_table(
            vocabulary.withColumn("stem", english_stem(col("term"))), self._stems_dir
        )

    def find(self, words: Sequence[str]) -> DataFrame:
        """Return films containing every query word, ignoring case."""
        term_groups = [[row.term] for row in self._query_terms(words).collect()]
        return self._having_one_of_each(term_groups).select(*_FILM_COLUMNS)

    def find_stemmed(self, words: Sequence[str]) -> DataFrame:
        """Return films matching every query word by stem, with the matches in ``matched_terms``.

        Each word is expanded to the few indexed terms sharing its stem, so the films table only
        needs a scan.
        """
        stems = self._query_terms(words).select(english_stem(col("term"))).collect()
        terms_by_stem: dict[str, list[str]] = {stem: [] for (stem,) in stems}
        vocabulary = read_table(self.spark, self._stems_dir, "term string, stem string")
        for term, stem in vocabulary.filter(
            col("stem").isin(list(terms_by_stem))
        ).collect():
            terms_by_stem[stem].append(term)
        matched_terms = array_intersect(
            "terms", _string_array_literal(chain.from_iterable(terms_by_stem.values()))
        )
        films = self._having_one_of_each(list(terms_by_stem.values()))
        return films.select(
            *_FILM_COLUMNS, sorted_join(matched_terms).alias("matched_terms")
        )

    def _query_terms(self, words: Sequence[str]) -> DataFrame:
        query = _with_terms(
            self.spark.range(0, 1, numPartitions=1), lit(" ".join(words))
        )
        return query.select(explode("terms").alias("term"))

    def _having_one_of_each(self, term_groups: list[list[str]]) -> DataFrame:
        """Return films with at least one term from each group. An empty query matches nothing."""
        films = self._films().filter(lit(bool(term_groups)))
        for terms in term_groups:
            films = films.filter(arrays_overlap("terms", _string_array_literal(terms)))
        return films

    def _films(self) -> DataFrame:
        schema = "film_id bigint, title string, description string, terms array<string>"
        return read_table(self.spark, self._films_dir, schema)


def _with_terms(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``terms`` column with the distinct terms in ``text``, excluding stop words."""
    stop_words = filter(str.isalpha, StopWordsRemover.loadDefaultStopWords("english"))
    filtered_terms = expr(f"filter(terms, term -> term NOT IN {tuple(stop_words)})")
    return df.withColumn("terms", search_terms(text)).withColumn(
        "terms", filtered_terms
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")
