"""Approximate nearest neighbour search on balanced posting lists (SPANN, Chen et al., 2021).

Each vector is stored in the posting list of its nearest centroid, and boundary vectors are
replicated to neighbouring lists. A query traverses an in-memory centroid graph and probes the lists
whose centroids are within a ratio of the nearest centroids' distance. The ratio is calibrated
automatically: it is the smallest that reaches the target recall against brute force on the sample.

Postings and queries are co-partitioned in one shuffle. Oversized lists, such as that of a heavily
duplicated vector, are sharded, so a task holds one bounded shard in memory and streams its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, row_number, size

from starloom.llm.batches import hash_sample, positions_within_runs
from starloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_rows,
)
from starloom.llm.characters import mix64
from starloom.llm.stored_arrays import load_arrays, save_arrays
from starloom.llm.vectors import (
    as_matrix,
    is_valid_vector,
    squared_distances,
    squared_norms,
)
from starloom.plans.sizes import get_shuffle_partitions

_LISTS_PER_SQRT_N = 4
_MIN_SAMPLES_PER_LIST = 8
_CALIBRATION_QUERIES = 256
_RATIO_STEPS = 8
_MAX_RATIO = 1e6
_QUERY_BATCH_SIZE = 256
_MAX_CANDIDATES_PER_TASK = 1 << 19
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class _ShardRouter:
    """Routes rows to posting list shards. ``shards`` holds the shard count of each list."""

    graph: CentroidGraph
    shards: np.ndarray
    replicas: int
    closure: float

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["embedding"])
            row_indices, list_ids = self.graph.assign(
                vectors, self.replicas, self.closure
            )
            hashes = (mix64(batch["vec_id"].to_numpy().view(np.uint64)) >> 1).view(
                np.int64
            )
            yield self._sent(
                batch,
                row_indices,
                list_ids,
                hashes[row_indices] % self.shards[list_ids],
            )

    def probes(
        self, ratio: float, min_probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch[start : start + _QUERY_BATCH_SIZE]
                probed_lists = [
                    self.graph.search(q, ratio, min_probes)
                    for q in as_matrix(chunk["embedding"])
                ]
                row_indices = np.repeat(
                    np.arange(len(chunk)), list(map(len, probed_lists))
                )
                list_ids = np.concatenate(probed_lists)
                counts = self.shards[list_ids]
                yield self._sent(
                    chunk,
                    row_indices.repeat(counts),
                    list_ids.repeat(counts),
                    positions_within_runs(counts),
                )

    def _sent(
        self,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        list_ids: np.ndarray,
        shard_offsets: np.ndarray,
    ) -> pa.RecordBatch:
        first_shards = np.cumsum(self.shards) - self.shards
        return batch.take(row_indices).append_column(
            "shard", pa.array(first_shards[list_ids] + shard_offsets)
        )


@dataclass(frozen=True)
class PostingIndex:
    """A vector index whose ``postings`` has one ``(vec_id, embedding, shard)`` row per replica.

    The postings are recomputed for each search unless the index has been saved and loaded.
    """

    postings: DataFrame
    _router: _ShardRouter
    _sample: np.ndarray

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.98
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

        ``queries`` has ``vec_id`` and ``embedding`` and is validated like the indexed rows. A query
        never matches its own id. ``score`` is the double-precision Euclidean distance, and ties go
        to the lower ``vec_id``. Repeated ids are deduplicated, keeping the nearest vector.
        """
        valid_queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self._sample.shape[1]
        )
        ratio = self.ratio_for(recall, k)
        probes = valid_queries.mapInArrow(
            partial(self._router.probes, ratio, k + 1), _routed_schema(valid_queries)
        )
        copartitioned = (
            self.postings.withColumn("is_query", lit(False))
            .unionByName(probes.withColumn("is_query", lit(True)))
            .repartition(get_shuffle_partitions(queries.sparkSession), "shard")
            .sortWithinPartitions("shard", "is_query")
        )
        return _rank_candidates(
            copartitioned.mapInArrow(partial(_scan_shards, k), _CANDIDATE_SCHEMA), k
        )

    def extended(self, embeddings: DataFrame) -> PostingIndex:
        """Return a new index with ``embeddings`` appended, validated as in :func:`build_index`.

        Centroids and shards are not updated, so rebuild the index once the table has doubled.
        """
        vectors = _filter_valid_vectors(embeddings).filter(
            size("embedding") == self._sample.shape[1]
        )
        new_postings = vectors.mapInArrow(
            self._router.postings, _routed_schema(vectors)
        )
        return replace(self, postings=self.postings.unionByName(new_postings))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the postings and centroids to a new directory."""
        router = self._router
        self.postings.write.parquet(f"{path}/postings")
        # Written last, so that an index whose postings are incomplete cannot be loaded.
        save_arrays(
            spark,
            f"{path}/centroids",
            centroids=router.graph.centroids,
            shards=router.shards,
            replicas=router.replicas,
            closure=router.closure,
            sample=self._sample,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostingIndex:
        """Load a saved index, which no longer depends on the source table."""
        names = "centroids", "shards", "replicas", "closure", "sample"
        arrays = load_arrays(spark, f"{path}/centroids", *names)
        centroids, shards, replicas, closure, sample = arrays
        router = _ShardRouter(
            CentroidGraph(centroids), shards, int(replicas), float(closure)
        )
        return cls(spark.read.parquet(f"{path}/postings"), router, sample)

    def ratio_for(self, recall: float, k: int) -> float:
        """Estimate the smallest distance ratio at which sampled queries reach ``recall``.

        Neighbours are closer in the full table than in the sample, so recall is higher there.
        """
        sample, router = self._sample, self._router
        queries = sample[:_CALIBRATION_QUERIES]
        neighbours = find_nearest_rows(queries, sample, k + 1)[0][:, 1:]
        row_indices, list_ids = router.graph.assign(
            sample[neighbours.ravel()], router.replicas, router.closure
        )

        def meets_recall(ratio: float) -> bool:
            is_probed = np.zeros((len(queries), len(router.shards)), bool)
            for i, query in enumerate(queries):
                is_probed[i, router.graph.search(query, ratio, k + 1)] = True
            hits = row_indices[
                is_probed[row_indices // max(neighbours.shape[1], 1), list_ids]
            ]
            return len(np.unique(hits)) >= recall * neighbours.size

        low, high = 1.0, 1.125
        while high < _MAX_RATIO and not meets_recall(high):
            low, high = high, high**2
        for _ in range(_RATIO_STEPS):
            mid = math.sqrt(low * high)
            low, high = (low, mid) if meets_recall(mid) else (mid, high)
        return high


def build_index(
    embeddings: DataFrame,
    sample_values: int = 4_000_000,
    replicas: int = 3,
    closure: float = 1.1,
    shard_rows: int = 8_192,
) -> PostingIndex:
    """Build an index of the ``embedding`` column, keyed by ``vec_id``.

    Centroids are fitted to a sample of at most ``sample_values`` components: 62,500 vectors of 64
    dimensions by default. There are about ``4 * sqrt(row count)`` centroids, capped at one per
    eight sampled vectors. A vector is stored up to ``replicas`` times, in lists whose centroids
    are within ``closure`` times the distance to its nearest centroid.

    Rows are dropped if their id is null, or their vector is null or zero, has a null or non-finite
    component, or does not have the most common dimension. An empty index returns no results.
    """
    valid_rows = _filter_valid_vectors(embeddings)
    dim_counts = valid_rows.groupBy(size("embedding").alias("length")).count()
    dim, num_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = valid_rows.filter(size("embedding") == dim)

    sample = (
        _sample(vectors, num_rows, max(sample_values // dim, 1))
        if num_rows
        else np.ones((1, 1))
    )
    num_lists = min(
        _LISTS_PER_SQRT_N * math.isqrt(num_rows), len(sample) // _MIN_SAMPLES_PER_LIST
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, max(num_lists, 1)))
    _, sample_list_ids = graph.assign(sample, replicas, closure)
    sample_counts = np.bincount(sample_list_ids, minlength=len(graph.centroids))
    shards = ((sample_counts + 1) * num_rows // (len(sample) * shard_rows)) + 1
    router = _ShardRouter(graph, shards, replicas, closure)
    return PostingIndex(
        vectors.mapInArrow(router.postings, _routed_schema(vectors)), router, sample
    )


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 1_000
) -> DataFrame:
    """Return ground truth for :meth:`PostingIndex.search` on up to ``max_queries`` sampled queries.

    Each query is compared with all vectors of the same dimension, one batch at a time.
    """
    query_sample = hash_sample(
        _filter_valid_vectors(queries), max_queries, "vec_id"
    ).toArrow()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                _Shard(rows, k).nearest(chunk)
                for rows, chunk in iter_batch_pairs(batches)
            ),
            k,
        )

    def iter_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, pa.Table]]:
        query_dims = (
            query_sample["embedding"].combine_chunks().value_lengths().to_numpy()
        )
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.intersect1d(dims, query_dims):
                matching_queries = query_sample.filter(query_dims == dim)
                for start in range(0, len(matching_queries), _QUERY_BATCH_SIZE):
                    yield batch.filter(dims == dim), matching_queries[
                        start : start + _QUERY_BATCH_SIZE
                    ]

    return _rank_candidates(
        _filter_valid_vectors(embeddings).mapInArrow(scan_partition, _CANDIDATE_SCHEMA),
        k,
    )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return recall against :func:`find_exact_neighbours`, or None if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(avg(coalesce("hit", lit(0)))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _routed_schema(df: DataFrame) -> str:
    vector_type = df.schema["embedding"].dataType.simpleString()
    return f"vec_id bigint, embedding {vector_type}, shard bigint"


def _sample(vectors: DataFrame, num_rows: int, sample_size: int) -> np.ndarray:
    """Collect a sample of vectors, prefiltered by hash so that tasks don't each send a full one."""
    prefiltered = vectors.filter(
        F.hash("vec_id") % max(num_rows // (2 * sample_size), 1) == 0
    )
    for source in (prefiltered, vectors):
        sample = hash_sample(source, sample_size, "vec_id", "embedding").toArrow()
        if len(sample):
            break
    return as_matrix(sample["embedding"])


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = by_query.agg(F.min("score").alias("score")).withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Shard:
    """In-memory vectors. Duplicates keep their ``k + 1`` lowest ids, as no others can be top-k."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, k: int) -> None:
        ids = rows["vec_id"].to_numpy()
        vectors = as_matrix(rows["embedding"])
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        duplicate_groups = np.unique(vector_bytes, return_inverse=True)[1]
        keep_indices = _top_k_per_group(
            duplicate_groups, ids, np.zeros(len(ids)), k + 1
        )
        self._ids = ids[keep_indices]
        self._vectors = vectors[keep_indices]
        # Over-fetch so that an id with several vectors cannot displace other ids from the top k.
        self._wanted = k + len(self._ids) - len(np.unique(self._ids))

    def nearest(self, queries: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and exact distances for a superset of each query's top k."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"])
        approx_sq_distances = squared_distances(query_vectors, self._vectors)
        is_other_id = query_ids[:, None] != self._ids
        approx_sq_distances[~is_other_id] = np.inf
        kth = min(self._wanted, len(self._ids)) - 1
        cutoff = np.partition(approx_sq_distances, kth)[:, kth]
        cutoff += 1e-12 * (squared_norms(query_vectors) + cutoff)
        query_indices, vector_indices = np.nonzero(
            (approx_sq_distances <= cutoff[:, None]) & is_other_id
        )
        scores = np.sqrt(
            squared_norms(query_vectors[query_indices] - self._vectors[vector_indices])
        )
        return query_ids[query_indices], self._ids[vector_indices], scores


def _scan_shards(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[tuple[np.ndarray, ...]]:
        loaded_shard_id, shard = None, None
        for (shard_id, is_query), runs in groupby(
            _iter_shard_groups(batches), itemgetter(0)
        ):
            chunks = (run for _, run in runs)
            if not is_query:
                loaded_shard_id = shard_id
                shard = _Shard(pa.Table.from_batches(chunks), k)
            elif shard_id == loaded_shard_id:
                for chunk in chunks:
                    for start in range(0, len(chunk), _QUERY_BATCH_SIZE):
                        yield shard.nearest(chunk[start : start + _QUERY_BATCH_SIZE])

    return _merge_top_k(iter_candidates(), k)


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield divmod(keys[start], 2), batch[start:end]


def _merge_top_k(
    results: Iterator[tuple[np.ndarray, ...]], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge a task's results so that it emits ``k`` rows per query rather than per posting list."""
    buffer, buffered_rows = [], 0
    for result in results:
        buffer.append(result)
        buffered_rows += len(result[0])
        if buffered_rows > _MAX_CANDIDATES_PER_TASK:
            yield _merged(buffer, k)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _merged(buffer, k)


def _merged(results: list[tuple[np.ndarray, ...]], k: int) -> pa.RecordBatch:
    columns = list(map(np.concatenate, zip(*results)))
    top_indices = _top_k_per_group(*columns, k)
    return pa.record_batch(
        [column[top_indices] for column in columns], ["query_id", "vec_id", "score"]
    )


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's ``k`` lowest-scoring distinct ids, breaking ties by id."""
    order = np.lexsort((scores, ids, groups))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = (np.diff(groups[order]) == 0) & (np.diff(ids[order]) == 0)
    order = order[~is_duplicate]
    order = order[np.lexsort((scores[order], groups[order]))]
    return order[
        positions_within_runs(np.unique(groups[order], return_counts=True)[1]) < k
    ]
