"""Near-duplicate document detection using the Hamming distance of SimHash fingerprints.

Texts are read once, and only fingerprints are shuffled. Fingerprints are deduplicated first, then
self-joined on their :mod:`starloom.llm.golay` keys, which produces no false negatives. Every
candidate pair is verified against its exact distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from starloom.llm.batches import (
    list_array,
    apply_text_udf,
    chunk_text,
    positions_within_runs,
)
from starloom.llm.blocks import (
    SpanningForest,
    split_into_blocks,
    range_partition_and_sort,
)
from starloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from starloom.operators.components import component_roots
from starloom.operators.joins import lookup
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.work import stage, stage_result

_SEED = 42
_WHITE_SPACE = re.compile(r"\s", re.ASCII)
# A chunk of this size has few enough words for the per-bit counts to fit in 16-bit integers.
_PASSAGE_CHARACTERS = 1 << 16
_BLOCK_ROWS = 256
_COMPARISON_BATCH_SIZE = 1 << 20
_MAX_NODES_PER_TASK = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. Each shingle of
    ``shingle_words`` words is hashed with XXH64, and each bit is set by majority vote. A shorter
    text is treated as one shingle. Returns 0 if the text is null or has no words.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        packed = b"".join(_simhash(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all texts
    without words form one group. ``component_id`` is the minimum ``doc_id`` in the connected
    component, and is null only if all of its ids are null. Other columns are ignored.
    """
    fingerprinted = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_groups(fingerprinted, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept (nulls last). Exact duplicates are also removed.
    """
    identity = struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprinted = documents.select(
        identity.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    grouped = _with_groups(fingerprinted, max_distance)
    keys_to_keep = (
        grouped.groupBy("group")
        .agg(to_json(F.min("identity")).alias("key"))
        .select("key")
    )
    keyed_rows = documents.select(
        to_json(identity).alias("key"), struct("*").alias("row")
    )
    # Map-side deduplication keeps a heavily duplicated row from skewing the shuffle.
    # A string join key, unlike a struct, lets the join reuse that shuffle.
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def find_near_duplicate_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all close pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    distinct = fingerprints.select("fingerprint").distinct()
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    keyed = distinct.repartition(num_partitions, "fingerprint").mapInArrow(
        partial(_generate_bucket_keys, max_distance), "key bigint, fingerprint bigint"
    )
    buckets = range_partition_and_sort(keyed, ["key", "fingerprint"]).mapInArrow(
        _bucket_blocks, "key bigint, block bigint, members array<bigint>"
    )
    blocks = stage(buckets, "buckets")
    left = blocks.toDF("key", "one", "left")
    right = blocks.toDF("key", "other", "right")
    pairs = left.join(right, "key").filter(col("one") <= col("other"))
    verify = partial(_verify_candidates, max_distance)
    return pairs.repartition(num_partitions, "one", "other").mapInArrow(
        verify, "node bigint, root bigint"
    )


def _with_groups(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``group`` column with the minimum fingerprint of each row's connected component."""

    def assign_groups() -> DataFrame:
        staged_df = stage(fingerprinted, "fingerprints")
        roots = component_roots(
            find_near_duplicate_links(staged_df, max_distance)
        ).toDF("fingerprint", "group")
        with_roots = lookup(staged_df, roots, ["fingerprint"], "left")
        return with_roots.withColumn("group", coalesce("group", "fingerprint"))

    return stage_result(assign_groups, "groups")


def _simhash(text: str, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(text: str, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles chunk by chunk to avoid holding all words of a long text in memory."""
    words: list[bytes] = []
    is_short = True
    for chunk in chunk_text(text, _WHITE_SPACE, _PASSAGE_CHARACTERS):
        words += chunk.encode().lower().split()
        if len(words) >= size:
            yield map(
                b" ".join, zip(*[islice(words, offset, None) for offset in range(size)])
            )
            words, is_short = words[len(words) - size + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]


def _generate_bucket_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        indices, keys = fuzzy_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})


def _bucket_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each bucket into blocks, dropping the many buckets with only one fingerprint."""
    for batch, block_ids, lengths in split_into_blocks(batches, "key", _BLOCK_ROWS):
        keys = batch["key"].to_numpy()[np.cumsum(lengths) - 1]
        # The first and last buckets may span a batch boundary.
        key_continues = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        may_have_pairs = (lengths > 1) | key_continues[:-1] | key_continues[1:]
        members = list_array(batch["fingerprint"], lengths)
        yield pa.record_batch(
            {"key": keys, "block": block_ids, "members": members}
        ).filter(may_have_pairs)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        for left, right in _iter_candidate_pairs(batch["left"], batch["right"]):
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            forest.add(left[is_match], right[is_match])
            if len(forest) > _MAX_NODES_PER_TASK:
                yield pa.record_batch(list(forest.stars()), ["node", "root"])
                forest = SpanningForest()
    yield pa.record_batch(list(forest.stars()), ["node", "root"])


def _iter_candidate_pairs(
    left: pa.Array, right: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each pair of left and right blocks in bounded batches."""
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy() for side in (left, right)
    )
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    pair_counts = np.repeat(right_sizes, left_sizes).astype(np.int64)
    right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _COMPARISON_BATCH_SIZE)) + 1
    )
    for batch in map(slice, [0, *split_points], [*split_points, None]):
        indices = np.repeat(
            right_offsets[batch], pair_counts[batch]
        ) + positions_within_runs(pair_counts[batch])
        yield np.repeat(left_values[batch], pair_counts[batch]), right_values[indices]
