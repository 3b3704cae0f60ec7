"""Repartitioning to increase parallelism when a source has too few input files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_unsplittable_files(df: DataFrame) -> DataFrame:
    """Repartition data read from unsplittable files if there are fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
