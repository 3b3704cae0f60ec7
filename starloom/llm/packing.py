"""Build training sequences with no padding and no cross-document concatenation.

Each document is split into chunks following the binary decomposition of its token count, and chunks
are bucketed by length (dataset decomposition, Pouransari et al., 2024). Each chunk is one sequence,
and the trainer samples each batch from a single bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from starloom.llm.batches import apply_text_udf
from starloom.llm.tokenizer import ID_BYTES, TextEncoder
from starloom.operators.numbering import add_row_numbers_by_file
from starloom.storage.work import new_work_path

_CHUNKS_SCHEMA = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)
_CHUNK_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def power_of_two_chunks(num_tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for power-of-two chunks capped at ``longest``, largest first."""
    start = 0
    while start < num_tokens:
        length = min(longest, 1 << (num_tokens - start).bit_length() - 1)
        yield start, length
        start += length


def decompose_documents(
    documents: DataFrame, encoder: TextEncoder, end_id: int, longest: int = 2048
) -> DataFrame:
    """Tokenize ``text`` and return one ``(doc_id, start, length, doc_tokens, ids)`` row per chunk.

    ``end_id`` is appended to each document's token ids, so null or empty text produces one chunk of
    length 1. ``ids`` is packed as little-endian uint32. All rows are processed, including
    duplicates and rows with a null ``doc_id``; other columns are ignored.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def chunk_document(text: str) -> list[tuple]:
        ids = encoder.encode(text) + end_bytes
        num_tokens = len(ids) // ID_BYTES
        return [
            (
                start,
                length,
                num_tokens,
                ids[start * ID_BYTES : (start + length) * ID_BYTES],
            )
            for start, length in power_of_two_chunks(num_tokens, longest)
        ]

    def chunk_batch(texts: list[str]) -> pa.Array:
        return pa.array(list(map(chunk_document, texts)), pa.list_(_CHUNK_ARROW_TYPE))

    return documents.select(
        "doc_id", inline(apply_text_udf("text", chunk_batch, _CHUNKS_SCHEMA))
    )


def write_length_buckets(chunks: DataFrame, path: str | None = None) -> DataFrame:
    """Write chunks to a new directory ``path``, partitioned by ``length``, and read them back.

    Adds ``sequence_id`` and the chunk's ``offset`` within its sequence, which is always 0. Ids are
    contiguous from 0, bucket by bucket. They are derived from row positions in the written files,
    which avoids shuffling tokens and keeps the ids deterministic across task retries.
    """
    spark = chunks.sparkSession
    path = path or new_work_path(spark, "sequences")
    chunks.write.parquet(path, partitionBy="length", compression="zstd")
    stored = spark.read.schema(chunks.schema).parquet(path)
    numbered = add_row_numbers_by_file(stored, "sequence_id", start=0)
    return numbered.select(
        *chunks.columns, "sequence_id", lit(0).cast("bigint").alias("offset")
    )
