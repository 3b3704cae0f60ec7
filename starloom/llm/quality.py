"""A weakly supervised text quality classifier that needs no manual labels.

Posterior labels from :mod:`starloom.llm.weak_labels` train a linear model on hashed word and token
shape features. Unlike the labeling functions, it has no hard thresholds and never abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from starloom.llm.batches import hash_sample, list_array, apply_text_udf
from starloom.llm.characters import mix64
from starloom.llm.linear import SparseMatrix, logistic_loss, minimize, sigmoid
from starloom.llm.stored_arrays import load_arrays, save_arrays
from starloom.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    TokenFeatures,
    ballot,
    fit_label_model,
)

# Words and shapes use separate hash buckets, so common words cannot mask informative shapes.
_BUCKET_BITS = 11
_NUM_FEATURES = 2 << _BUCKET_BITS
_FEATURES_SCHEMA = "struct<buckets: array<smallint>, shares: array<float>>"
_FITTING_STEPS = 80


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 for null or blank text."""
        return apply_text_udf(text, self._score, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Labeling functions are stored as names and accuracies only."""
        save_arrays(
            spark,
            path,
            labellers=[lf.name for lf in self.label_model.labellers],
            accuracies=self.label_model.accuracies,
            weights=self.weights,
            bias=self.bias,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    ) -> QualityModel:
        """Load a saved model. ``labeling_functions`` must match those used in training."""
        arrays = load_arrays(spark, path, "labellers", "accuracies", "weights", "bias")
        names, accuracies, weights, bias = arrays
        if names.tolist() != [lf.name for lf in labeling_functions]:
            raise ValueError(
                f"{path} was trained with other labellers: {', '.join(names)}"
            )
        return cls(LabelModel(labeling_functions, accuracies), weights, float(bias))

    def _score(self, texts: list[str]) -> pa.Array:
        features = TokenFeatures(texts)
        logits = features.tokens.mean_per_text(
            self.weights[_buckets(features)].sum(axis=0)
        )
        return pa.array(
            np.where(features.tokens.per_text > 0, sigmoid(logits + self.bias), 0.0)
        )


def train_quality_model(
    documents: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = 8_000,
    l2_penalty: float = 3e-5,
) -> QualityModel:
    """Train a quality model, reading only the ``text`` column of ``documents``.

    Labeling function accuracies are estimated on all documents. The classifier is then trained on
    at most ``max_examples`` distinct, untruncated texts, each weighted by the confidence of its
    posterior label. ``l2_penalty`` is the regularization strength relative to the mean loss. If all
    labeling functions abstain on all texts, as for an empty table, any text with tokens scores 0.5.
    """
    label_model = fit_label_model(documents, labeling_functions)
    sample = (
        _sample_training_examples(documents, labeling_functions, max_examples)
        .toArrow()
        .sort_by("identity")
    )
    features = sample["features"].combine_chunks()
    feature_matrix = SparseMatrix(
        _NUM_FEATURES, features.field("buckets"), features.field("shares")
    )
    targets = label_model.posterior(sample["ballot"].to_numpy())
    sample_weights = np.abs(2 * targets - 1) / max(len(targets), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = logistic_loss(feature_matrix, targets, sample_weights, params)
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    fitted_params = minimize(objective, np.zeros(_NUM_FEATURES + 1), _FITTING_STEPS)
    return QualityModel(label_model, fitted_params[:-1], fitted_params[-1])


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``threshold``, keeping all columns."""
    return documents.filter(model.score("text") >= threshold)


def _sample_training_examples(
    documents: DataFrame, labeling_functions: Sequence[LabelingFunction], count: int
) -> DataFrame:
    """Sample and featurize distinct texts, selecting by hash to avoid shuffling the text itself."""
    texts = documents.select("text", xxhash64("text").alias("identity"))
    sampled_hashes = hash_sample(texts.select("identity").distinct(), count, "identity")
    examples = texts.join(broadcast(sampled_hashes), "identity").select(
        "identity",
        ballot("text", labeling_functions).alias("ballot"),
        apply_text_udf("text", _extract_features, _FEATURES_SCHEMA).alias("features"),
    )
    return examples.dropDuplicates(["identity"])


def _buckets(features: TokenFeatures) -> np.ndarray:
    """Return per-token hash buckets: row 0 for the word, row 1 for its shape in context."""
    edge_kinds = [features.tokens.kind_at(position) for position in (0, -2, -1)]
    shape = np.zeros_like(features.hashes)
    for part in (features.kinds, *edge_kinds, features.stuttered, features.repeated):
        shape = shape << 8 | part
    word_buckets, shape_buckets = (
        hashes >> (64 - _BUCKET_BITS) for hashes in (features.hashes, mix64(shape))
    )
    return np.stack([word_buckets, shape_buckets + (1 << _BUCKET_BITS)]).view(np.int64)


def _extract_features(texts: list[str]) -> pa.Array:
    features = TokenFeatures(texts)
    flat_indices, counts = np.unique(
        features.tokens.text * _NUM_FEATURES + _buckets(features), return_counts=True
    )
    text_indices, buckets = np.divmod(flat_indices, _NUM_FEATURES)
    frequencies = (counts / features.tokens.per_text[text_indices]).astype(np.float32)
    lengths = np.bincount(text_indices, minlength=len(texts))
    arrays = [
        list_array(buckets.astype(np.int16), lengths),
        list_array(frequencies, lengths),
    ]
    return pa.StructArray.from_arrays(arrays, ["buckets", "shares"])
