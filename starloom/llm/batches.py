"""Apply Python functions to a text column in Arrow batches with bounded memory."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

# Intermediate arrays are several times larger than the input text and should fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def apply_text_udf(
    text: Column | str, batch_fn: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to ``text`` as an Arrow UDF that returns one value per row.

    ``batch_fn`` receives complete texts in batches of about half a megabyte. Nulls become empty
    strings and invalid UTF-8 bytes become U+FFFD. Only the text column leaves the JVM.
    """
    broadcast_fn = broadcast_model(batch_fn)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_fn.value(chunk.to_pylist()) for chunk in _slice_by_bytes(texts)]
        )

    column = col(text) if isinstance(text, str) else text
    sanitized_text = coalesce(make_valid_utf8(column.cast("string")), lit(""))
    return arrow_udf(process_batch, return_type)(sanitized_text)


def chunk_text(text: str, word_boundary: re.Pattern[str], size: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first word boundary after ``size`` characters."""
    start = 0
    while match := word_boundary.search(text, start + size):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def broadcast_model(value: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker unpickles it once for all its tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


def hash_sample(df: DataFrame, size: int, *identity: Column | str) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``identity`` hash, independent of partitioning."""
    return df.orderBy(xxhash64(*identity)).limit(size)


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class _PickleByValue:
    """Pickles a value together with its code, which a plain broadcast pickles only by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield texts[start:end]
