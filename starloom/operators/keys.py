"""Detect violations of primary and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, to_json, xxhash64


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate non-null key with its ``row_count`` and count of distinct ``versions``.

    Rows are compared by a 128-bit fingerprint, so only keys and fingerprints are shuffled.
    Grouping by both first spreads a hot key's versions across tasks and collapses exact duplicates.
    """
    keyed_rows = df.dropna(subset=list(key))
    versions = keyed_rows.groupBy(*key, *_fingerprint(df)).agg(
        count("*").alias("_rows")
    )
    return (
        versions.groupBy(*key)
        .agg(F.sum("_rows").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return non-null ``child`` keys missing from ``parent``, each with a ``child_rows`` count."""
    child_keys = (
        child.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("child_rows"))
    )
    return child_keys.join(parent.select(*key), list(key), "left_anti")


def _fingerprint(df: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so also hash a null flag per column and serialize nested values to JSON.
    values = [to_json(name) if "<" in dtype else col(name) for name, dtype in df.dtypes]
    hash_inputs = [*values, *map(isnull, df.columns)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"_fingerprint_{seed}")
        for seed in range(2)
    ]
