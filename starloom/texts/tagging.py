"""Part-of-speech tagging with a saved lexicon model.

Known words get their most frequent tag. Unknown words back off to the most frequent tag among
words with the same shape and the longest matching suffix. This baseline tagger ignores context,
which lets it run as a join instead of as Python code per sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    when,
)

from starloom.operators.joins import lookup
from starloom.operators.merge import KeepFirst, KeepLast
from starloom.storage.lake import read_table, write_table
from starloom.storage.work import stage

_MODEL_SCHEMA = "level int, clue string, tag string"
_SUFFIX_LENGTHS = (4, 3, 2, 1, 0)
_SHORT_WORD_LENGTH = 3


def tokenize(texts: DataFrame, column: str = "text") -> DataFrame:
    """Split each text into one row per letter sequence, with its 1-based ``position`` and ``word``."""
    other_columns = [name for name in texts.columns if name != column]
    words = regexp_extract_all(column, lit(r"\p{L}+"), 0)
    tokens = texts.select(*other_columns, posexplode(words).alias("position", "word"))
    return tokens.withColumn("position", col("position") + 1)


def train_tagger(corpus: DataFrame, model_dir: str) -> None:
    """Train and save a model from a tagged corpus with one ``(word, tag)`` row per token."""
    word_tag_counts = (
        corpus.dropna(subset=["word", "tag"]).groupBy("word", "tag").count()
    )
    # Unknown words resemble rare ones, so suffix features count each distinct word only once.
    votes = F.sum(when(col("level") == 0, col("count")).otherwise(1)).alias("votes")
    feature_votes = (
        word_tag_counts.select(_extract_word_features(), "tag", "count")
        .groupBy("level", "clue", "tag")
        .agg(votes)
    )
    write_table(
        KeepLast(["level", "clue"], ["votes"]).apply(feature_votes).drop("votes"),
        model_dir,
    )


def tag_words(texts: DataFrame, model_dir: str, column: str = "text") -> DataFrame:
    """Add a ``tag`` to each row from :func:`tokenize`, predicting once per distinct word."""
    tokens = tokenize(texts, column)
    model = read_table(texts.sparkSession, model_dir, _MODEL_SCHEMA)
    features = tokens.select("word").distinct().select("word", _extract_word_features())
    candidate_tags = lookup(features, model, ["level", "clue"]).drop("clue")
    best_tags = KeepFirst(["word"], order=["level"]).apply(candidate_tags).drop("level")
    return lookup(tokens, stage(best_tags, "word_tags"), ["word"], "left").select(
        *tokens.columns, "tag"
    )


def _extract_word_features() -> Column:
    """Explode a word into ``(level, clue)`` backoff features, from exact word to empty fallback."""
    word = col("word")
    shape = concat(
        when(word.rlike(r"\A\p{Lu}"), "capital ").otherwise("lower "),
        when(F.length(word) <= _SHORT_WORD_LENGTH, "short ").otherwise("long "),
    )
    suffix_features = [
        concat(shape, right(word, lit(length))) for length in _SUFFIX_LENGTHS
    ]
    return posexplode(array(word, *suffix_features, lit(""))).alias("level", "clue")
