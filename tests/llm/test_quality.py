from __future__ import annotations

import numpy as np
from pyspark.sql.functions import avg, col

from starloom.llm import queries
from starloom.llm.quality import drop_low_quality, train_quality_model
from starloom.llm.tables import LABELS
from starloom.llm.weak_labels import BAD, GOOD, LabelingFunction, estimate_accuracies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
)
from tests.support import get_data_dir, collect_sorted_rows


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_text(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    is_good = rng.random((40_000, 1)) < 0.5
    predicts_good = is_good == (rng.random((40_000, 5)) < true_accuracies)
    has_vote = rng.random((40_000, 5)) < 0.7
    vote_masks = np.hstack([has_vote & predicts_good, has_vote & ~predicts_good]) @ (
        1 << np.arange(10)
    )
    labeling_functions = [
        LabelingFunction("", vote, bool) for vote in [GOOD] * 5 + [BAD] * 5
    ]

    model = estimate_accuracies(
        *np.unique(vote_masks, return_counts=True), labeling_functions
    )
    assert np.allclose(model.accuracies, np.tile(true_accuracies, 2), atol=0.03)
    posteriors = model.posterior(np.array([0b01000_00001, 0]))
    assert posteriors[0] > 0.85 and posteriors[1] == 0.5


def test_scores_agree_with_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )
    retention_by_label = dict(
        collect_sorted_rows(
            scored_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_filter_scores_full_text_and_preserves_columns(spark):
    training_texts = [
        *map(generate_text, range(150)),
        *map(junk, range(40)),
        *EDGE_CASE_TEXTS,
    ]
    model = train_quality_model(documents(spark, training_texts))

    good_rows = [
        (1, generate_text(900)),
        (1, generate_text(900)),
        (None, generate_text(901, 8)),
        (2, generate_text(902, 150_000)),
    ]
    text_with_spam_suffix = generate_text(903, 300) + " spam" * 20_000
    bad_texts = [*map(junk, range(900, 904)), text_with_spam_suffix, None, "", " \n"]
    df = make_documents_df(spark, [*good_rows, *enumerate(bad_texts, 10)])
    assert collect_sorted_rows(drop_low_quality(df, model)) == collect_sorted_rows(
        make_documents_df(spark, good_rows)
    )


def test_retains_clean_corpus_and_trains_on_empty_corpus(spark):
    clean_df = documents(
        spark, [generate_text(seed, 5 + 7 * seed) for seed in range(60)]
    )
    assert drop_low_quality(clean_df, train_quality_model(clean_df)).count() == 60

    untrained_model = train_quality_model(documents(spark, []))
    scores_df = documents(spark, [None, "word"]).select(untrained_model.score("text"))
    assert collect_sorted_rows(scores_df) == [(0.0,), (0.5,)]
