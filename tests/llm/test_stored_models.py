"""Test that models behave identically after save and load. All toxic text and PII is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starloom.llm.neighbours import PostingIndex, build_index
from starloom.llm.pii import PiiDetector, train_pii_detector
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.quality import QualityModel, train_quality_model
from starloom.llm.stored_arrays import load_arrays, save_arrays
from starloom.llm.toxicity import ToxicityModel, train_toxicity_model
from starloom.llm.weak_labels import LABELING_FUNCTIONS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted_rows

TEXTS = [f"{generate_text(n, 30)} {'dolt' * (n % 2)}" for n in range(40)] + [
    "$$ ## @@ " * 20,
    *EDGE_CASE_TEXTS,
]
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def assert_same_scores(df, fitted, loaded) -> None:
    fitted_scores, loaded_scores = zip(
        *collect_sorted_rows(df.select(fitted.score("text"), loaded.score("text")))
    )
    assert fitted_scores == loaded_scores and min(loaded_scores) < 0.5 < max(
        loaded_scores
    )


def test_toxicity_model_round_trip(spark, tmp_path):
    df = documents(spark, TEXTS)
    path = f"{tmp_path}/model"
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = train_toxicity_model(df, labels_df)
    model.save(spark, path)
    assert_same_scores(df, model, ToxicityModel.load(spark, path))


def test_quality_model_round_trip(spark, tmp_path):
    df = documents(spark, TEXTS)
    path = f"{tmp_path}/model"
    model = train_quality_model(df)
    model.save(spark, path)
    assert_same_scores(df, model, QualityModel.load(spark, path))
    with pytest.raises(ValueError, match="other labellers"):
        QualityModel.load(spark, path, LABELING_FUNCTIONS[1:])


def test_pii_detector_round_trip(spark, tmp_path):
    detector = train_pii_detector(generate_synthetic_examples(spark))
    detector.save(spark, f"{tmp_path}/model")
    loaded = PiiDetector.load(spark, f"{tmp_path}/model")
    text = "Call me on (415) 555-0132 or write to ann@example.org."
    assert loaded.thresholds == detector.thresholds
    assert loaded.find(text) == detector.find(text)
    assert [kind for kind, *_ in loaded.find(text)] == ["phone", "email"]


def test_loaded_index_returns_same_results_and_can_be_extended(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(600, 8)).tolist()))
    df = make_df(spark, rows, VECTOR_SCHEMA)
    query_df = df.filter("vec_id % 100 = 0")
    index = build_index(df)
    index.save(spark, f"{tmp_path}/index")
    loaded = PostingIndex.load(spark, f"{tmp_path}/index")
    assert collect_sorted_rows(loaded.search(query_df)) == collect_sorted_rows(
        index.search(query_df)
    )

    duplicate_rows = [(vec_id + 1001, vector) for vec_id, vector in rows[::100]]
    extended_index = loaded.extended(
        make_df(spark, [*duplicate_rows, (7000, None), (7001, [1.0])], VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(extended_index.search(query_df, k=1)) == [
        (vec_id, 1, vec_id + 1001, 0.0) for vec_id in range(0, 600, 100)
    ]


def test_save_rejects_existing_path_and_load_rejects_wrong_model_type(spark, tmp_path):
    path = f"{tmp_path}/model"
    save_arrays(spark, path, weights=[1, 2])
    with pytest.raises(AnalysisException, match="already exists"):
        save_arrays(spark, path, weights=[3])
    assert load_arrays(spark, path, "weights")[0].tolist() == [1, 2]
    with pytest.raises(ValueError, match="lacks features, bias"):
        ToxicityModel.load(spark, path)
