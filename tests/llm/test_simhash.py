from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starloom.llm import queries
from starloom.llm.golay import fuzzy_keys, nearby_indices
from starloom.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from starloom.plans.summary import PlanSummary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    generate_text,
    make_documents_df,
    read_sample_column,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(fingerprints: dict[int, int], distance: int = 2) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    links = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(list(fingerprints), links)


def test_shingles_span_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.simhash._PASSAGE_CHARACTERS", 3)
    texts = [
        *EDGE_CASE_TEXTS,
        "one  \n\t  two",
        "no\xa0break here\x0bor there",
        generate_text(1),
        generate_text(2, 3),
    ]
    df = make_documents_df(spark, list(enumerate(texts)))
    actual = collect_sorted_rows(df.select("doc_id", fingerprint("text")))
    assert [value % 2**64 for _, value in actual] == list(map(simhash, texts))


def test_golay_word_maps_to_one_or_six_codewords():
    indices = nearby_indices(np.arange(1 << 11) + (1234 << 11))
    sizes = [len(set(row)) for row in indices.tolist()]
    assert (sizes.count(1), sizes.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("distance", [2, 3, 4, 8])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = Random(distance)
    bit_flips = [*combinations(range(64), 1), *combinations(range(64), 2)]
    bit_flips += [rng.sample(range(64), distance) for _ in range(2000)]
    masks = np.array(
        [0, *[sum(1 << bit for bit in bits) for bits in bit_flips]], np.uint64
    )
    for base in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]]:
        row_indices, keys = fuzzy_keys(
            (masks ^ np.uint64(base)).view(np.int64), distance
        )
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            masks
        )


@pytest.mark.parametrize("distance", [2, 5])
def test_skewed_buckets_preserve_connected_components(spark, monkeypatch, distance):
    monkeypatch.setattr("starloom.llm.simhash._BLOCK_ROWS", 4)
    rng = Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    bit_flips = (rng.sample(range(0, 63, 2), rng.randint(0, 9)) for _ in range(900))
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }

    df = make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    links = collect_sorted_rows(find_near_duplicate_links(df, distance))
    assert reference_connected_components(list(fingerprints), links) == groups(
        {value: value for value in fingerprints}, distance
    )


def test_sample_documents_against_brute_force(spark):
    texts = zip(*(read_sample_column("documents", name) for name in ("doc_id", "text")))
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in sorted(groups(fingerprints).items())
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicate_documents(spark, get_data_dir("sf0.001"))
        )
        == expected
    )


def test_groups_edge_case_rows_and_heavily_duplicated_text(spark, no_broadcast):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        *[generate_text(2)] * 12,
        *map(generate_text, range(3, 9)),
    ]
    rows = [*enumerate(texts, -3), (4, texts[7]), (None, "A"), (None, "no id at all")]
    group_by_doc_id = groups(
        {doc_id: simhash(text) for doc_id, text in enumerate(texts, -3)}
    )
    assert group_by_doc_id[7] == 6

    actual = collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    )
    group_by_fingerprint = {
        simhash(text): group_by_doc_id[doc_id] for doc_id, text in enumerate(texts, -3)
    }
    assert [
        (doc_id, group_id)
        for doc_id, value, group_id in actual
        if group_by_fingerprint.get(value % 2**64) != group_id
    ] == []
    assert len(actual) == len(rows)


def test_duplicate_rows_are_preaggregated_before_single_text_shuffle(
    spark, no_broadcast
):
    unique_rows = [
        (None, generate_text(0)),
        *[(n, generate_text(n)) for n in range(1, 9)],
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, unique_rows + unique_rows[:1] * 50)
    )
    plan = PlanSummary.of(result)
    assert (plan.shuffles_of("row"), plan.shuffles_of("first")) == (0, 1)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        make_documents_df(spark, unique_rows)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    unique_rows = [
        (1, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (None, generate_text(4)),
        (5, None),
    ]
    duplicate_rows = [
        (None, generate_text(1)),
        (7, generate_text(1).upper()),
        (2, generate_text(2)),
        (None, generate_text(4)),
        (6, ""),
    ]
    df = make_documents_df(spark, [*duplicate_rows, *unique_rows])
    assert collect_sorted_rows(drop_near_duplicates(df)) == collect_sorted_rows(
        make_documents_df(spark, unique_rows)
    )
    assert collect_sorted_rows(find_near_duplicate_groups(df.limit(0))) == []
