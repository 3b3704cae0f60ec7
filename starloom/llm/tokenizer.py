"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import chunk_text

ID_BYTES = 4

_PASSAGE_CHARACTERS = 1 << 13
_WORD_END = re.compile(r"\S(?=[ \n])")
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_vocabulary_path(name: str) -> str:
    """Return ``name`` if it is an absolute path, otherwise resolve it against ``TOKENIZER_DIR``."""
    return (
        name
        if Path(name).is_absolute()
        else str(Path(os.environ["TOKENIZER_DIR"], name))
    )


class TextEncoder:
    """Encodes text as ``tokenizers`` ids without adding special tokens, padding or truncating.

    The vocabulary file is read on the driver. For a plain byte-level vocabulary where ``tiktoken``
    provably applies the same merges, ``tiktoken`` is used instead and is about four times as fast.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._quick = (
            _to_tiktoken_encoding(tokenizer)
            if _is_plain_byte_level(tokenizer)
            else None
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids packed as little-endian unsigned 32-bit integers."""
        if self._quick is None or any(token in text for token in self._added):
            return self._by_library(text)
        return b"".join(
            map(self._passage, chunk_text(text, _WORD_END, _PASSAGE_CHARACTERS))
        )

    def _passage(self, text: str) -> bytes:
        # An oversized chunk contains a very long word or whitespace run, which can stall tiktoken.
        if len(text) > 2 * _PASSAGE_CHARACTERS:
            return self._by_library(text)
        return np.array(self._quick.encode_ordinary(text), "<u4").tobytes()

    def _by_library(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, BPE)
        and not tokenizer.model.ignore_merges
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> Encoding | None:
    """Convert the vocabulary to a ``tiktoken`` encoding, or return None if results could differ.

    ``tiktoken`` ranks merges by the resulting token id rather than by the pair. This is equivalent
    if ids increase with merge order and merging each token's own bytes produces that token.
    """
    model = json.loads(tokenizer.to_str())["model"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {chr(256 + n): byte for n, byte in enumerate(unprintable)}
    char_to_byte |= {chr(byte): byte for byte in range(256) if byte not in unprintable}
    tokens = [*char_to_byte, *merged_tokens]
    if ids != sorted(set(ids)) or any(
        len(tokenizer.model.tokenize(t)) != 1 for t in tokens
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token] for token in tokens
    }
    return Encoding(
        "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
