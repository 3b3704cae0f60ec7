"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

from __future__ import annotations

import zlib

import pytest

from starloom.llm import queries
from starloom.llm.toxicity import IdentityTermSwapper, drop_toxic, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
    read_sample_column,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

IDENTITY_GROUPS = (("martian", "venusian", "jovian"),)
# One identity term appears almost exclusively in toxic examples, mimicking bias in real labelled data.
TOXIC_TEXTS = [
    f"{generate_text(n, 12)} martian {['dolt', 'numbskull'][n % 2]}" for n in range(60)
]
NON_TOXIC_TEXTS = [
    f"{generate_text(n, 12)} {['venusian', 'jovian', ''][n % 3]}"
    for n in range(100, 400)
]


def train_model(spark, examples: list[tuple], **kwargs):
    documents_df = documents(spark, [text for text, _ in examples])
    label_rows = [*enumerate(label for _, label in examples), (None, 1), (10**6, 1)]
    return train_toxicity_model(
        documents_df, make_df(spark, label_rows, "doc_id bigint, toxic int"), **kwargs
    )


@pytest.fixture(scope="module")
def biased() -> list[tuple]:
    edge_cases = [*[(text, 0) for text in EDGE_CASE_TEXTS], ("dolt", None), ("dolt", 7)]
    return [
        *[(text, 1) for text in TOXIC_TEXTS],
        *[(text, 0) for text in NON_TOXIC_TEXTS],
        *edge_cases,
    ]


@pytest.fixture(scope="module")
def fair_model(spark, biased):
    return train_model(spark, biased, identity_terms=IDENTITY_GROUPS)


def scores(spark, model, texts: list) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            documents(spark, texts).select("doc_id", model.score("text"))
        )
    ]


def test_identity_term_swapper_matches_whole_words_only():
    swapper = IdentityTermSwapper([("martian", "jovian")])
    assert (
        swapper("A Martian, martians and a jovian.")
        == "A jovian, martians and a martian."
    )
    assert swapper("nobody") == "nobody"


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, fair_model
):
    texts = [
        "my neighbour is martian",
        "my neighbour is jovian",
        "you jovian dolt",
        "“NUMBSKULL”!",
    ]
    baseline_scores = scores(
        spark,
        train_model(spark, biased, identity_terms=IDENTITY_GROUPS, fairness=0),
        texts,
    )
    fair_scores = scores(spark, fair_model, texts)

    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert fair_scores[0] < 0.1 and fair_scores[0] == pytest.approx(
        fair_scores[1], abs=0.02
    )
    assert min(fair_scores[2:]) > 0.5


def test_detects_toxicity_at_end_of_long_text(spark, fair_model):
    padding = "calm words " * 200_000
    non_toxic_rows = [(None, padding), *[(1, text) for text in EDGE_CASE_TEXTS * 2]]
    df = make_documents_df(spark, [*non_toxic_rows, (2, padding + "dolt")])
    assert collect_sorted_rows(drop_toxic(df, fair_model)) == collect_sorted_rows(
        make_documents_df(spark, non_toxic_rows)
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    assert max(scores(spark, train_model(spark, []), ["dolt", None])) < 0.01


def test_held_out_precision_and_recall(spark):
    labels = dict(
        zip(
            *(
                read_sample_column("labels", name, "sf0.1")
                for name in ("doc_id", "toxic")
            )
        )
    )
    rows = collect_sorted_rows(queries.toxicity_scores(spark, get_data_dir("sf0.1")))
    assert len(rows) == len(read_sample_column("documents", "doc_id", "sf0.1"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)

    label_prediction_pairs = [
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    ]
    true_pos, false_neg, false_pos = map(
        label_prediction_pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )
