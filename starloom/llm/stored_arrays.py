"""Persist a fitted model to shared storage as a small Parquet table of named arrays.

Only numbers and names are stored, so loading a model never executes code from its files.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a new directory. Fails without overwriting if ``path`` exists."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Load the named arrays from ``path`` in the requested order."""
    df = spark.read.schema("name string, content binary").parquet(path)
    serialized = dict(df.filter(df["name"].isin(*names)).collect())
    if missing := [name for name in names if name not in serialized]:
        raise ValueError(
            f"{path} holds no model of this kind: it lacks {', '.join(missing)}"
        )
    return [np.load(BytesIO(serialized[name]), allow_pickle=False) for name in names]


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
