from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_rows,
)
from starloom.llm.neighbours import build_index, find_exact_neighbours, compute_recall
from tests.llm.corpus import read_sample_column, with_conflicting_columns
from tests.support import get_data_dir, make_df, collect_sorted_rows

COLUMNS = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(rows: list[tuple], k: int = 10) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = []
    for query_idx in np.flatnonzero(ids % 100 == 0):
        distances = np.sqrt(((vectors - vectors[query_idx]) ** 2).sum(axis=1))
        nearest = [idx for idx in np.lexsort((ids, distances)) if idx != query_idx][:k]
        neighbours += [
            (ids[query_idx], rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        ]
    return sorted(neighbours)


def recall(actual: list[tuple], exact: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean(
        [scores.get((q, v)) == pytest.approx(s, rel=1e-12) for q, _, v, s in exact]
    )


def search(spark, rows: list[tuple], **index_options) -> list[tuple]:
    df = with_conflicting_columns(make_df(spark, rows, COLUMNS))
    return collect_sorted_rows(
        build_index(df, **index_options).search(df.filter("vec_id % 100 = 0"))
    )


def test_recall_on_sample_embeddings(spark):
    columns = (
        read_sample_column("embeddings", name, "sf0.1")
        for name in ("vec_id", "embedding")
    )
    exact = brute_force_neighbours(list(zip(*columns)))
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, get_data_dir("sf0.1"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert recall(actual, exact) >= 0.9


def test_index_from_small_sample_covers_all_rows_and_shards_skewed_posting_list(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 8))[rng.integers(60, size=6000)] * 9
    points += rng.normal(size=points.shape) + 1000
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = make_df(spark, rows, COLUMNS)
    query_df = df.filter("vec_id % 100 = 0")

    index = build_index(df, sample_values=8 * 1500, shard_rows=200)
    postings = index.postings.toArrow()
    assert len(postings["vec_id"].unique()) == 6000 < len(postings)
    assert max(postings["shard"].value_counts().field("counts").to_pylist()) < 400

    approximate_df = index.search(query_df)
    exact_df = find_exact_neighbours(df, query_df)
    assert recall(collect_sorted_rows(exact_df), brute_force_neighbours(rows)) == 1
    assert compute_recall(approximate_df, exact_df) == pytest.approx(
        recall(collect_sorted_rows(approximate_df), brute_force_neighbours(rows))
    )
    assert compute_recall(approximate_df, exact_df) >= 0.95
    assert [row[2:] for row in collect_sorted_rows(approximate_df)[:3]] == [
        (3, 0.0),
        (6, 0.0),
        (9, 0.0),
    ]


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    sample = np.random.default_rng(0).normal(size=(8000, 12))
    centroids = fit_balanced_centroids(sample, 200)
    nearest = find_nearest_rows(sample, centroids, 1)[0].ravel()
    assert 20 <= np.bincount(nearest).min() and np.bincount(nearest).max() <= 80

    graph = CentroidGraph(centroids)
    probed_lists = [graph.search(query, ratio=1.2, least=1) for query in sample[:200]]
    assert all(
        nearest_id in list_ids for nearest_id, list_ids in zip(nearest, probed_lists)
    )
    assert np.mean(list(map(len, probed_lists))) < 20


def test_only_boundary_vectors_are_replicated():
    graph = CentroidGraph(np.array([[-1.0, 0.0], [1.0, 0.0], [0.0, 30.0]]))
    row_indices, list_ids = graph.assign(
        np.array([[-0.9, 0.0], [0.1, 5.0]]), replicas=3, closure=1.1
    )
    assert list(zip(row_indices, list_ids)) == [(0, 0), (1, 1), (1, 0)]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(0, [1.0, 0.0]), (5, [1.0, 1.0]), (-7, [1.0, -1.0]), (9, [4.0, 4.0])] * 2
    rows += [(None, [1.0, 0.0]), *zip(range(100, 900, 100), invalid_vectors)]
    assert search(spark, rows) == [(0, 1, -7, 1.0), (0, 2, 5, 1.0), (0, 3, 9, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []
