"""Encode text with a SentencePiece vocabulary using streaming Viterbi search, and decode token ids.

The ``sentencepiece`` library is used only to load the model file and normalize text.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import list_array, apply_text_udf, chunk_text, broadcast_model
from starloom.llm.tokenizer import ID_BYTES
from starloom.llm.viterbi import BoundedCache, Segmenter

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_SPACED_WORD = re.compile("▁*+[^▁]+|▁+")
_WORD_END = re.compile("[^▁](?=▁)")
_PASSAGE_CHARACTERS = 1 << 13
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_DECODE_BATCH_SIZE = 256


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE model, loaded on the driver.

    Token ids match the library's, except when unigram paths have tied scores. Models with
    user-defined symbols are not supported: those symbols are matched like any other piece.
    """

    def __init__(self, model_file: str) -> None:
        self._model = model = SentencePieceProcessor(model_file=model_file)
        pieces = dict(enumerate(model.id_to_piece(list(range(len(model))))))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in pieces.items()
            if not any(f(i) for f in special_checks)
        }
        self._byte_ids = {
            int(p[1:-1], 16): i for i, p in pieces.items() if model.is_byte(i)
        }

        # BPE models store merge ranks as scores, while unigram models store log probabilities.
        scores = {piece: model.get_score(i) for piece, i in vocab.items()}
        self._segmenter = Segmenter(
            scores, merges=all(map(float.is_integer, scores.values()))
        )
        # All paths converge at boundaries that no piece crosses, so ids can be cached per word.
        self._word = _build_word_pattern(scores)
        self._known_words = BoundedCache(self._search, _WORD_CACHE_SIZE)
        self._packed_ids = {piece: _pack_id(i) for piece, i in vocab.items()}

        id_to_bytes = {
            i: piece.replace(_SPACE_MARK, " ").encode() for piece, i in vocab.items()
        }
        id_to_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        id_to_bytes[model.unk_id()] = _UNKNOWN_TEXT.encode()
        self._spellings = pa.array([id_to_bytes.get(i, b"") for i in pieces])
        self._added_prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without BOS/EOS tokens; null or empty text gives an empty array."""
        return apply_text_udf(text, self._encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text; a null array returns null.

        Control ids and null elements are skipped, out-of-vocabulary ids decode as the unknown
        token, and invalid UTF-8 becomes U+FFFD. As in the library, U+2581 decodes to a space.
        """
        broadcast_decoder = broadcast_model(self._decode)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return broadcast_decoder.value(id_lists)

        return arrow_udf(decode_batch, "string")(ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``round_trip`` (whether they decode to the input text)."""
        return apply_text_udf(
            text, self._encode_checked, "struct<ids: array<int>, round_trip: boolean>"
        )

    def _text_ids(self, text: str) -> bytes:
        normalized = self._model.normalize(text)
        if self._word is None:
            return self._search(normalized)
        passages = chunk_text(normalized, _WORD_END, _PASSAGE_CHARACTERS)
        return b"".join(map(self._passage_ids, passages))

    def _passage_ids(self, passage: str) -> bytes:
        cache = self._known_words
        words = self._word.findall(passage)
        ids = [
            cache[w] if len(w) <= _MAX_CACHED_WORD_LENGTH else self._search(w)
            for w in words
        ]
        return b"".join(ids)

    def _search(self, word: str) -> bytes:
        pieces = list(self._segmenter.pieces(word))
        ids = list(map(self._packed_ids.get, pieces))
        if None in ids:
            runs = groupby(pieces, self._packed_ids.__contains__)
            ids = [self._run_ids(list(run), in_vocab) for in_vocab, run in runs]
        return b"".join(ids)

    def _run_ids(self, pieces: list[str], in_vocab: bool) -> bytes:
        if in_vocab:
            return b"".join(map(self._packed_ids.get, pieces))
        if not self._byte_ids:
            return _pack_id(self._model.unk_id())
        return b"".join(
            _pack_id(self._byte_ids[byte]) for byte in "".join(pieces).encode()
        )

    def _encode(self, texts: list[str]) -> pa.Array:
        packed = list(map(self._text_ids, texts))
        lengths = [len(ids) // ID_BYTES for ids in packed]
        return list_array(np.frombuffer(b"".join(packed), "<i4"), lengths)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
            batch = id_lists[start : start + _DECODE_BATCH_SIZE]
            ids = batch.flatten()
            in_vocab = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))
            )
            piece_bytes = self._spellings.take(
                pc.if_else(in_vocab, ids, self._model.unk_id())
            )
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            joined = pc.binary_join(
                list_array(piece_bytes.fill_null(b""), lengths), b""
            )
            decoded = (data.decode(errors="replace") for data in joined.to_pylist())
            texts.append(
                pa.array([text.removeprefix(self._added_prefix) for text in decoded])
            )
        combined = pa.chunked_array(texts, pa.string()).combine_chunks()
        return pc.if_else(id_lists.is_valid(), combined, None)

    def _encode_checked(self, texts: list[str]) -> pa.Array:
        ids = self._encode(texts)
        round_trip = pc.equal(self._decode(ids), pa.array(texts, pa.string()))
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern[str] | None:
    """Build a regex that pre-tokenizes normalized text at boundaries that no piece crosses.

    Text is split before spaces and around runs of symbols. Symbols are non-alphabetic ASCII
    characters and, transitively, any character that shares a piece with a symbol.
    """
    if not all(map(_SPACED_WORD.fullmatch, pieces)):
        return None
    symbols = {chr(code) for code in range(128) if not chr(code).isalpha()}
    piece_chars = [set(piece) - {_SPACE_MARK} for piece in pieces]
    while (
        new_symbols := set().union(
            *[s for s in piece_chars if not symbols.isdisjoint(s)]
        )
        - symbols
    ):
        symbols |= new_symbols
    symbol_class = re.escape("".join(sorted(symbols)))
    return re.compile(f"▁*+(?:[^{symbol_class}▁]+|[{symbol_class}]+)|▁+")


def _pack_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(ID_BYTES, "little")
