"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

Labeled data mentions some groups mostly in abusive text, so a naive classifier learns their names
as insults. To counter this, each example with an identity term is paired with a copy that swaps the
term, and the score difference is penalized (counterfactual logit pairing, Garg et al., 2019).

The model is a logistic regression. Each word or stem has one weight for presence and another for
repetition. Weights are sparse and non-negative, so padding a text cannot hide abuse.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, broadcast, col, explode, log, sqrt

from starloom.llm.batches import hash_sample, list_array, apply_text_udf
from starloom.llm.characters import DIGIT, LETTER, Words
from starloom.llm.linear import SparseMatrix, logistic_loss, minimize, sigmoid
from starloom.llm.stored_arrays import load_arrays, save_arrays
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.work import staged

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian", "canadian"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A feature counts as repeated if it occurs twice within this many words.
_REPEAT_WINDOW = 100
_FILTER_BITS = 20
_MAX_ITERATIONS = 400
_MIN_BIAS = -10.0
# Class weight for toxic examples, and the L1 and L2 regularization strengths.
_TOXIC_IMPORTANCE = 3.0
_SPARSITY = 0.3
_SHRINKAGE = 0.1


class IdentityTermSwapper:
    """Replaces each identity term with another from its category, chosen by the text's hash."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [other for other in category if other != term]
            for category in terms
            for term in category
        }

    def __call__(self, text: str) -> str:
        parts = re.split(r"([^\W_]+)", text)
        if self._others.keys().isdisjoint(map(str.lower, parts[1::2])):
            return text
        text_hash = zlib.crc32(text.encode())
        for index, part in enumerate(parts):
            if replacements := self._others.get(part.lower()):
                parts[index] = replacements[text_hash % len(replacements)]
        return "".join(parts)


class Lexicon:
    """The model's feature vocabulary of hashed words and stems."""

    def __init__(self, features: np.ndarray) -> None:
        self.features = np.sort(features.astype(np.uint64))
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self.features >> (64 - _FILTER_BITS)] = True

    def __len__(self) -> int:
        return len(self.features)

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, column index) pairs of the active features.

        Feature ``i`` sets column ``2 i`` if present in the text, and also ``2 i + 1`` if repeated.
        """
        words = Words(texts, LETTER | DIGIT)
        matches = []
        for word_idx, hashes in _hash_words_and_stems(words):
            candidates = np.flatnonzero(
                self._may_hold[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            positions = np.searchsorted(self.features, hashes[candidates])
            is_match = self.features.take(positions, mode="clip") == hashes[candidates]
            matches.append((word_idx[candidates[is_match]], positions[is_match]))
        word_idx, feature_idx = map(np.concatenate, zip(*matches))
        flat_idx = _encode_presence_and_repeats(
            word_idx, 2 * (words.text[word_idx] * len(self) + feature_idx)
        )
        return np.divmod(flat_idx, max(2 * len(self), 1))

    def lists(self, texts: list[str]) -> pa.Array:
        text_idx, column_idx = self.find(texts)
        return list_array(
            column_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores lowest."""
        return apply_text_udf(text, self._score, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        features = self.lexicon.features
        save_arrays(
            spark, path, features=features, weights=self.weights, bias=self.bias
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        features, weights, bias = load_arrays(
            spark, path, "features", "weights", "bias"
        )
        return cls(Lexicon(features), weights, float(bias))

    def _score(self, texts: list[str]) -> pa.Array:
        text_idx, column_idx = self.lexicon.find(texts)
        return pa.array(
            sigmoid(
                self.bias + np.bincount(text_idx, self.weights[column_idx], len(texts))
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_features: int = 4_096,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``examples_per_class`` documents from each class, without truncation. Words and
    stems are counted on the executors, and only the ``max_features`` most associated with toxic
    text are collected. ``fairness`` weights the penalty on the squared logit difference when
    identity terms are swapped.

    Labels with a null id, no matching document or a value other than 0 or 1 are ignored, and texts
    are deduplicated per label. Without toxic examples, every text scores near 0.
    """
    swapper = IdentityTermSwapper(identity_terms)
    with staged(_sample_training_examples(documents, labels, examples_per_class)) as (
        examples,
    ):
        lexicon = _select_toxic_features(examples, max_features)

        def featurize_swapped(texts: list[str]) -> pa.Array:
            return lexicon.lists(list(map(swapper, texts)))

        featurized = examples.select(
            "doc_id",
            "toxic",
            apply_text_udf("text", lexicon.lists, "array<int>").alias("original"),
            apply_text_udf("text", featurize_swapped, "array<int>").alias("swapped"),
        ).select(
            "doc_id",
            "toxic",
            "original",
            array_except("original", "swapped").alias("lost"),
            array_except("swapped", "original").alias("gained"),
        )
        training_data = featurized.toArrow().sort_by(
            [("doc_id", "ascending"), ("toxic", "ascending")]
        )
    params = _fit(training_data, 2 * len(lexicon), fairness)
    weights = params[:-1].reshape(-1, 2)
    nonzero = weights.any(axis=1)
    return ToxicityModel(
        Lexicon(lexicon.features[nonzero]), weights[nonzero].ravel(), params[-1]
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") < threshold)


def _hash_words_and_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and even-valued hashes for whole words, then for each stem length."""
    yield np.arange(len(words.text)), words.hashes() << 1
    for length, hashes in zip(_STEM_LENGTHS, words.stem_hashes(_STEM_LENGTHS)):
        word_idx = np.flatnonzero(words.lengths >= length)
        yield word_idx, hashes[word_idx] << 1


def _encode_presence_and_repeats(
    word_idx: np.ndarray, even_keys: np.ndarray
) -> np.ndarray:
    """Return the sorted distinct keys, plus ``key + 1`` for each one repeated within the window."""
    order = np.argsort(even_keys, kind="stable")
    keys = even_keys[order]
    is_repeat = keys[1:] == keys[:-1]
    repeated_keys = keys[1:][is_repeat & (np.diff(word_idx[order]) <= _REPEAT_WINDOW)]
    all_keys = np.sort(np.append(keys, repeated_keys + 1))
    return np.append(all_keys[:1], all_keys[1:][all_keys[1:] != all_keys[:-1]])


def _extract_distinct_features(texts: list[str]) -> pa.Array:
    def extract_features(text: str) -> np.ndarray:
        word_idx, hashes = map(
            np.concatenate, zip(*_hash_words_and_stems(Words([text], LETTER | DIGIT)))
        )
        return _encode_presence_and_repeats(word_idx, hashes.view(np.int64))

    return pa.array(list(map(extract_features, texts)), pa.list_(pa.int64()))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Draw a stratified sample, broadcasting the sampled labels to avoid shuffling the corpus."""
    clean_labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    non_toxic, toxic = (
        hash_sample(clean_labels.filter(col("toxic") == label), per_class, "doc_id")
        for label in (0, 1)
    )
    labeled = documents.select("doc_id", "text").join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    deduped_by_id = labeled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    deduped_by_text = deduped_by_id.groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduped_by_text.repartition(
        get_shuffle_partitions(documents.sparkSession), "doc_id"
    )


def _select_toxic_features(examples: DataFrame, max_features: int) -> Lexicon:
    """Select the top features by log odds of occurring in toxic text, minus one standard error."""
    features = explode(
        apply_text_udf("text", _extract_distinct_features, "array<bigint>")
    ).alias("feature")
    counts = (
        examples.select(features, "toxic")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("harmless"))
    )
    toxic = col("toxic") + 0.5
    non_toxic = col("harmless") + 0.5
    score = log(toxic / non_toxic) - sqrt(1 / toxic + 1 / non_toxic)
    top_features = (
        counts.filter("toxic > 0").orderBy(score.desc(), "feature").limit(max_features)
    )
    return Lexicon(np.unique(top_features.toArrow()["feature"].to_numpy() & ~1))


def _fit(examples: pa.Table, num_columns: int, fairness: float) -> np.ndarray:
    original, removed, added = (
        SparseMatrix(num_columns, examples[name].combine_chunks())
        for name in ("original", "lost", "gained")
    )
    targets = examples["toxic"].to_numpy()
    sample_weights = np.where(targets, _TOXIC_IMPORTANCE, 1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = logistic_loss(original, targets, sample_weights, params)
        weights = params[:-1]
        logit_diffs = removed.times(weights) - added.times(weights)
        pairing_gradient = removed.transposed_times(
            logit_diffs
        ) - added.transposed_times(logit_diffs)
        gradient[:-1] += (
            _SPARSITY + _SHRINKAGE * weights + 2 * fairness * pairing_gradient
        )
        penalty = weights @ (_SPARSITY + _SHRINKAGE * weights / 2) + fairness * (
            logit_diffs @ logit_diffs
        )
        return loss + penalty, gradient

    lower_bounds = np.append(np.zeros(num_columns), _MIN_BIAS)
    return minimize(objective, lower_bounds, _MAX_ITERATIONS, lower_bounds)
