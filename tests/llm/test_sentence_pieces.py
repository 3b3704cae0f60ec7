from __future__ import annotations

from functools import cache
from itertools import cycle, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries
from starloom.llm.sentence_pieces import SentencePieceCodec
from starloom.llm.tokenizer import resolve_vocabulary_path
from starloom.llm.viterbi import Segmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

VOCABULARIES = st.dictionaries(
    st.text("abc", min_size=2, max_size=5), st.integers(-40, -1)
)
LETTERS = {"a": -9, "b": -11, "c": -7}


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(resolve_vocabulary_path(queries.PIECE_MODEL))


@settings(deadline=None, database=None)
@given(VOCABULARIES, st.text("abc", max_size=60))
def test_streaming_segmentation_has_highest_score(vocabulary, text):
    scores = vocabulary | LETTERS

    @cache
    def compute_best_score(suffix: str) -> int:
        candidate_scores = (
            scores[p] + compute_best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return max(candidate_scores, default=0)

    pieces = list(Segmenter(scores, merges=False).pieces(text))
    assert "".join(pieces) == text and sum(
        map(scores.get, pieces)
    ) == compute_best_score(text)


@settings(deadline=None, database=None)
@given(VOCABULARIES, st.text("abc?", max_size=60))
def test_streaming_segmentation_matches_byte_pair_encoding(vocabulary, text):
    tokens = list(text)
    while merge_indices := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in vocabulary
    ]:
        best_idx = max(
            merge_indices, key=lambda i: vocabulary[tokens[i] + tokens[i + 1]]
        )
        tokens[best_idx : best_idx + 2] = [tokens[best_idx] + tokens[best_idx + 1]]
    assert list(Segmenter(vocabulary | LETTERS, merges=True).pieces(text)) == tokens


def test_segmenter_yields_pieces_before_input_is_exhausted():
    characters = islice(cycle("abc"), 1000)
    pieces = Segmenter({"ab": -1.5, **LETTERS}, merges=False).pieces(characters)
    assert list(islice(pieces, 4)) == ["ab", "c", "ab", "c"]
    assert len(list(characters)) >= 990


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec, library):
    unspaced_text = generate_text(1, 3000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 70 + "x  ",
        "<s></s><unk><0x41>",
        "日本語🙂",
        unspaced_text,
        generate_text(2, 40_000),
    ]
    encoded_df = documents(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    actual = collect_sorted_rows(encoded_df.select("*", codec.decode("ids")))
    assert actual == [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, codec, library):
    word_ids = library.encode("word")
    id_sequences = [
        None,
        [],
        [1, *word_ids, None, 2],
        [*word_ids, 10**6],
        [library.piece_to_id("<0xC3>")],
    ]
    df = make_df(spark, list(enumerate(id_sequences)), "n int, ids array<int>")
    decoded = [
        text for _, text in collect_sorted_rows(df.select("n", codec.decode("ids")))
    ]
    assert decoded == [None, "", "word", "word ⁇ ", "�"]
    assert collect_sorted_rows(df.limit(0).select(codec.decode("ids"))) == []


def test_sample_document_token_ids_match_sentencepiece(spark, library):
    texts = zip(
        read_sample_column("documents", "doc_id"),
        read_sample_column("documents", "text"),
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text in sorted(texts)
    ]
    assert (
        collect_sorted_rows(queries.sentence_piece_ids(spark, get_data_dir("sf0.001")))
        == expected
    )
