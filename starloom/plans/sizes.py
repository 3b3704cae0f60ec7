"""Size estimates for choosing between broadcast and shuffle joins. None triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark reports the size of a source without statistics as Long.MaxValue bytes.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the planner's size estimate, capped at the total input size, or None if unknown.

    The cap is needed because the planner multiplies the sizes of joined tables, which greatly
    overestimates the many-to-one joins of a star schema.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_size = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        None
        if input_size >= _UNKNOWN_SIZE
        else min(input_size, int(plan.stats().sizeInBytes()))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimate_size_bytes(df)
    return size is not None and size <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
