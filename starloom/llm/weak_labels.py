"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

Each labeling function votes good or bad, or abstains. No ground truth is needed: where they
overlap, expectation-maximization finds the accuracies that best explain their agreement (Dawid and
Skene, 1979; Ratner et al., 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starloom.llm.batches import apply_text_udf
from starloom.llm.characters import (
    DIGIT,
    LETTER,
    LOWER,
    SENTENCE_END,
    SYMBOL,
    UPPER,
    VISIBLE,
    Words,
    mix64,
)
from starloom.llm.linear import sigmoid

GOOD, BAD = 1, -1

# One count is collected per vote pattern; this limit caps the result at about a million rows.
_MAX_LABELING_FUNCTIONS = 20
_PRIOR_ACCURACY = 0.9
_PRIOR_COVERAGE = 0.5
_PRIOR_WEIGHT = 0.01
_MAX_ITERATIONS = 200


class TokenFeatures:
    """Boolean features for each whitespace-separated token in a batch of texts."""

    def __init__(self, texts: list[str]) -> None:
        self.tokens = tokens = Words(texts, VISIBLE)
        self.hashes = tokens.hashes()
        self.kinds = tokens.kinds()
        last_kind = tokens.kind_at(-1)
        prev_kind = tokens.kind_at(-2)

        self.symbolic = self.kinds & SYMBOL > 0
        self.letterless = self.kinds & LETTER == 0
        self.shouted = (self.kinds & LETTER == UPPER) & (tokens.lengths > 2)
        self.trailed = (last_kind == prev_kind) & (
            last_kind & (SENTENCE_END | SYMBOL) > 0
        )
        self.plain = (self.kinds & (LOWER | DIGIT | SYMBOL) == LOWER) & ~self.trailed
        self.short_word = self.plain & (tokens.lengths <= 3) & (last_kind == LOWER)
        self.ends_sentence = self.plain & (last_kind == SENTENCE_END)

        token_keys = mix64(self.hashes + tokens.text.astype(np.uint64))
        self.stuttered = np.diff(token_keys, prepend=np.uint64(0)) == 0
        self.repeated = np.zeros(len(token_keys), bool)
        self.repeated[2:] = _is_duplicated(
            mix64(mix64(token_keys[:-2]) + token_keys[1:-1]) + token_keys[2:]
        )

    def share(self, flags: np.ndarray, min_tokens: int = 1) -> np.ndarray:
        """Return the fraction of flagged tokens per text.

        Texts with fewer than ``min_tokens`` tokens get NaN, which fails every threshold check.
        """
        fractions = self.tokens.mean_per_text(flags)
        return np.where(self.tokens.per_text >= min_tokens, fractions, np.nan)


class LabelingFunction(NamedTuple):
    """Emits ``vote`` for texts where ``applies`` is true, and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[TokenFeatures], np.ndarray]


LABELING_FUNCTIONS = (
    LabelingFunction("many symbols", BAD, lambda t: t.share(t.symbolic, 3) > 0.25),
    LabelingFunction(
        "many tokens without letters", BAD, lambda t: t.share(t.letterless, 20) > 0.35
    ),
    LabelingFunction("few plain words", BAD, lambda t: t.share(t.plain, 20) < 0.6),
    LabelingFunction("capitals throughout", BAD, lambda t: t.share(t.shouted, 5) > 0.4),
    LabelingFunction(
        "piled-up punctuation", BAD, lambda t: t.share(t.trailed, 5) > 0.25
    ),
    LabelingFunction(
        "words said twice in a row", BAD, lambda t: t.share(t.stuttered, 10) > 0.3
    ),
    LabelingFunction(
        "mostly repeated phrases", BAD, lambda t: t.share(t.repeated, 20) > 0.8
    ),
    LabelingFunction("no short words", BAD, lambda t: t.share(t.short_word, 40) < 0.02),
    LabelingFunction(
        "no sentences", BAD, lambda t: t.share(t.ends_sentence, 80) < 0.004
    ),
    LabelingFunction(
        "varied plain words",
        GOOD,
        lambda t: (t.share(t.plain & ~t.stuttered) > 0.8) & (t.share(t.repeated) < 0.3),
    ),
    LabelingFunction(
        "plain sentences",
        GOOD,
        lambda t: (t.share(t.ends_sentence) > 0.02)
        & (t.share(t.plain & ~t.stuttered) > 0.75),
    ),
    LabelingFunction(
        "short words among long ones",
        GOOD,
        lambda t: (t.share(t.short_word & ~t.stuttered, 5) > 0.15)
        & (t.share(t.symbolic) < 0.15),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeling function."""

    labellers: Sequence[LabelingFunction]
    accuracies: np.ndarray

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return P(good) for each vote pattern from :func:`ballot`, or 0.5 if it has no votes."""
        log_odds = np.log(self.accuracies / (1 - self.accuracies))
        return sigmoid(_decode_vote_patterns(vote_patterns, self.labellers) @ log_odds)


def ballot(
    text: Column | str, labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS
) -> Column:
    """Return the vote pattern: a bitmask with bit ``i`` set if labeling function ``i`` votes."""
    return apply_text_udf(text, partial(_encode_vote_patterns, labellers), "bigint")


def fit_label_model(
    documents: DataFrame, labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS
) -> LabelModel:
    """Fit the label model on every document's ``text``, counting vote patterns in a single pass."""
    if len(labellers) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(f"at most {_MAX_LABELING_FUNCTIONS} labellers can be combined")
    counts_df = (
        documents.select(ballot("text", labellers).alias("ballot"))
        .groupBy("ballot")
        .count()
    )
    counts = counts_df.toArrow().sort_by("ballot")
    return estimate_accuracies(
        counts["ballot"].to_numpy(), counts["count"].to_numpy(), labellers
    )


def estimate_accuracies(
    vote_patterns: np.ndarray, counts: np.ndarray, labellers: Sequence[LabelingFunction]
) -> LabelModel:
    """Run expectation-maximization over distinct vote patterns and their counts.

    Estimates the class balance and each labeling function's vote rate per class. Accuracy is the
    fraction of correct votes under balanced classes. Labeling functions are assumed to be no worse
    than chance, which identifies the good class. Pseudo-counts keep a function that never votes at
    its prior accuracy.
    """
    voted = _decode_vote_patterns(vote_patterns, labellers) != 0
    votes_good = np.array([lf.vote == GOOD for lf in labellers])
    # Row 0 is the good class and row 1 is the bad class.
    is_correct = np.stack([votes_good, ~votes_good])
    prior_rates = (
        np.where(is_correct, _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY) * _PRIOR_COVERAGE
    )
    rates, class_sizes = prior_rates, np.ones(2)
    for _ in range(_MAX_ITERATIONS):
        log_joint = (
            voted @ np.log(rates).T + ~voted @ np.log1p(-rates).T + np.log(class_sizes)
        )
        soft_counts = counts * sigmoid(log_joint.T - log_joint.T[::-1])
        pseudo_counts = 1 + _PRIOR_WEIGHT * soft_counts.sum(axis=1)
        class_sizes = soft_counts.sum(axis=1) + pseudo_counts
        prev_rates = rates
        rates = (
            soft_counts @ voted + pseudo_counts[:, None] * prior_rates
        ) / class_sizes[:, None]
        if np.allclose(rates, prev_rates):
            break
    accuracies = (rates * is_correct).sum(axis=0) / rates.sum(axis=0)
    return LabelModel(labellers, np.maximum(accuracies, 0.5))


def _encode_vote_patterns(
    labellers: Sequence[LabelingFunction], texts: list[str]
) -> pa.Array:
    features = TokenFeatures(texts)
    voted = np.column_stack([lf.applies(features) for lf in labellers])
    return pa.array(voted @ (1 << np.arange(len(labellers))))


def _decode_vote_patterns(
    vote_patterns: np.ndarray, labellers: Sequence[LabelingFunction]
) -> np.ndarray:
    voted = vote_patterns[:, None] >> np.arange(len(labellers)) & 1
    return voted * [lf.vote for lf in labellers]


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
