"""Tests for token encoding, counting and packing, compared with the tokenizer library run on unsplit text."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import decompose_documents
from starloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncated_totals,
)
from starloom.llm.tokenizer import TextEncoder, resolve_vocabulary_path
from starloom.plans.summary import PlanSummary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
    read_sample_column,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0᠎ ​'sa1.é", "  ", "'ll", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_vocabulary_path(queries.TOKENIZER))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            count,
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            len(lengths),
            sum(lengths),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
        )
        for limit, count in sorted(Counter(lengths).items())
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_encoder_matches_reference_tokenizer(library, encoder, text):
    assert encoder.encode(text) == pack_token_ids(reference_token_ids(library, text))


def test_text_is_chunked_at_word_boundaries(library, encoder, monkeypatch):
    text = generate_text(0, 40).replace(", ", ",  \n ") + "   "
    for chunk_size in range(1, 30):
        monkeypatch.setattr("starloom.llm.tokenizer._PASSAGE_CHARACTERS", chunk_size)
        assert encoder.encode(text) == pack_token_ids(
            reference_token_ids(library, text)
        )


def test_other_tokenizer_types_encode_unsplit_text():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    text = "Two  WORDS,\nand é"
    assert TextEncoder(path).encode(text) == pack_token_ids(
        reference_token_ids(Tokenizer.from_file(path), text)
    )


def test_histogram_of_sample_documents(spark, library):
    lengths = [
        len(reference_token_ids(library, text))
        for text in read_sample_column("documents", "text")
    ]
    histogram_df = queries.token_length_histogram(spark, get_data_dir("sf0.001"))
    assert collect_sorted_rows(histogram_df) == reference_histogram(lengths)


def test_histogram_handles_edge_cases(spark, library, encoder):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    lengths = [len(reference_token_ids(library, text)) for text in texts]
    assert collect_sorted_rows(
        length_histogram(documents(spark, texts), encoder)
    ) == reference_histogram(lengths)
    assert collect_sorted_rows(length_histogram(documents(spark, []), encoder)) == []


def test_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = sorted([0, 0, *range(5, 99), 65_535, 65_536, 65_536, 3_000_000])
    counts_df = make_df(
        spark, list(Counter(lengths).items()), "n_tokens bigint, documents bigint"
    )
    histogram_df = suffix_sums(counts_df)

    percentiles = [0, 2, 7, 50, 99, 100]
    limits = [0, 1, 5, 2048, 65_536, 10**7]
    assert len(lengths) == 100
    expected_quantiles = [(p / 100, lengths[max(p, 1) - 1]) for p in percentiles]
    assert (
        collect_sorted_rows(
            length_quantiles(histogram_df, [p / 100 for p in percentiles])
        )
        == expected_quantiles
    )
    expected_totals = [
        (cap, sum(min(n, cap) for n in lengths), sum(n > cap for n in lengths))
        for cap in limits
    ]
    assert (
        collect_sorted_rows(truncated_totals(histogram_df, limits)) == expected_totals
    )


def test_packed_chunks_reconstruct_documents(spark, library, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[" a" * n for n in (2046, 2047, 2048)],
        generate_text(1, 60_000),
    ]
    packed_df = queries.build_packed_sequences(
        documents(spark, texts), table_dir=str(tmp_path / "buckets")
    )
    assert PlanSummary.of(packed_df).shuffles == 0

    chunks = collect_sorted_rows(packed_df)
    reconstructed = defaultdict(bytes)
    chunk_lengths = defaultdict(list)
    for doc_id, start, length, checksum, _, _, offset, token_ids in chunks:
        assert (start * 4, length * 4, offset) == (
            len(reconstructed[doc_id]),
            len(token_ids),
            0,
        )
        assert checksum == zlib.crc32(token_ids)
        reconstructed[doc_id] += token_ids
        chunk_lengths[doc_id].append(length)
    for doc_id, text in enumerate(texts):
        token_ids = [*reference_token_ids(library, text), 1]
        remainder_lengths = [
            1 << bit for bit in reversed(range(11)) if len(token_ids) >> bit & 1
        ]
        assert reconstructed[doc_id] == pack_token_ids(token_ids)
        assert (
            chunk_lengths[doc_id]
            == [2048] * (len(token_ids) // 2048) + remainder_lengths
        )
    assert all(chunk[4] * 4 == len(reconstructed[chunk[0]]) for chunk in chunks)
    assert sorted(chunk[5] for chunk in chunks) == list(range(len(chunks)))
    bucket_df = spark.read.parquet(str(tmp_path / "buckets/length=2048"))
    assert bucket_df.count() == sum(chunk[2] == 2048 for chunk in chunks)


def test_duplicate_rows_and_null_ids_get_unique_sequence_ids(spark):
    packed_df = queries.build_packed_sequences(
        make_documents_df(spark, [(None, None), (None, None), (1, ""), (1, "")])
    )
    assert collect_sorted_rows(packed_df.select("sequence_id", "length")) == [
        (n, 1) for n in range(4)
    ]


def test_packing_preserves_sample_token_count(spark, library):
    token_count = sum(
        len(reference_token_ids(library, text)) + 1
        for text in read_sample_column("documents", "text")
    )
    packed_df = queries.training_sequences(spark, get_data_dir("sf0.001"))
    assert (
        sum(length for (length,) in collect_sorted_rows(packed_df.select("length")))
        == token_count
    )


def test_max_sequence_length_must_be_power_of_two(spark, encoder):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), encoder, end_id=1, longest=2000)
