"""Top-k queries. Each task keeps its local top rows, which avoids a global sort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from starloom.plans.sizes import get_shuffle_partitions


def most_frequent(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values with their counts. Break ties by ascending value."""
    counts = df.groupBy(column).agg(count("*").alias(count_col))
    return counts.orderBy(desc(count_col), column).limit(k)


def top_with_ties(
    df: DataFrame, score_col: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the rows ranked ``k`` or better by descending ``score_col``, with their rank.

    Tied rows share a rank, and all rows tied at the cutoff are included. Ranks are computed from
    the top ``k`` scores alone and then broadcast.
    """
    top_scores = df.select(score_col).orderBy(desc(score_col)).limit(k)
    scores = top_scores.agg(
        sort_array(collect_list(score_col), asc=False).alias("_scores")
    )
    ranks = scores.select(
        "_scores", explode(array_distinct("_scores")).alias(score_col)
    ).select(
        score_col, array_position("_scores", col(score_col)).cast("int").alias(rank_col)
    )
    return df.join(broadcast(ranks), score_col).select(*df.columns, rank_col)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return ``(column, estimate, total)`` for non-null values in at least ``share`` of the rows.

    ``total`` is exact and each estimate is within ``error * total``, so values with a frequency as
    low as ``share - 2 * error`` may also be returned. Tasks keep fixed-size sketches, so the long
    tail of rare values is never shuffled.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be positive and less than half the share")
    sketch = call_function(
        "approx_top_k",
        col(column),
        lit(math.ceil(2 / error)),
        lit(math.ceil(8 / error)),
    )
    shards = (
        df.filter(col(column).isNotNull())
        .groupBy(
            (spark_partition_id() % get_shuffle_partitions(df.sparkSession)).alias(
                "_shard"
            )
        )
        .agg(sketch.alias("_commonest"), count("*").alias("_rows"))
    )
    # Encode the row count as the count of the null item to avoid a second pass.
    row_count = struct(lit(None).alias("item"), col("_rows").alias("count"))
    candidates = (
        shards.select(inline(concat("_commonest", array(row_count))))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .orderBy(desc("estimate"))
        .limit(math.ceil(1 / (share - 2 * error)) + 1)
    )
    candidates_with_total = candidates.agg(
        collect_list(struct(column, "estimate")).alias("_leaders"),
        F.max(when(col(column).isNull(), col("estimate"))).alias("total"),
    ).select(inline("_leaders"), "total")
    is_frequent = col("estimate") >= col("total") * (share - error)
    return candidates_with_total.filter(col(column).isNotNull() & is_frequent)
