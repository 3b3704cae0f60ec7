"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The corpus is tokenized once. ``T`` tokens allow at most about ``sqrt(2 T)`` distinct lengths, so
the histogram stays small. Later queries use its suffix sums and never rescan the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    shiftright,
    when,
)

from starloom.llm.batches import apply_text_udf
from starloom.llm.tokenizer import ID_BYTES, TextEncoder
from starloom.storage.work import stage

# Running sums are partitioned by length band. Texts have under 2**31 tokens: at most 32,768 bands.
_BAND_BITS = 16


def token_count(text: Column | str, encoder: TextEncoder) -> Column:
    """Count the tokens in the full text, returning 0 if it is null or empty."""

    def count_tokens(texts: list[str]) -> pa.Array:
        return pa.array(
            [len(encoder.encode(text)) // ID_BYTES for text in texts], pa.int64()
        )

    return apply_text_udf(text, count_tokens, "bigint")


def length_histogram(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Build a histogram of ``text`` token counts, with the columns from :func:`suffix_sums`.

    Duplicate rows are counted, and null text has length 0.
    """
    lengths = documents.select(token_count("text", encoder).alias("n_tokens"))
    counts = lengths.groupBy("n_tokens").agg(count("*").alias("documents"))
    return suffix_sums(stage(counts, "lengths"))


def suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to a table with one ``documents`` count per length ``n_tokens``.

    - ``documents_at_least``, ``tokens_at_least``: totals over documents at least this long;
    - ``total_documents``, ``total_tokens``: totals over the whole corpus;
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length;
    - ``quantile``: the fraction of documents that are at most this long.

    Empty input produces an empty result.
    """
    band = shiftright("n_tokens", _BAND_BITS).alias("band")
    tokens = (col("n_tokens") * col("documents")).alias("tokens")
    banded = counts.select("n_tokens", "documents", tokens, band)
    band_totals = banded.groupBy("band").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    desc_window = Window.orderBy(desc("band"))
    global_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = ("documents", "tokens")
    band_offsets = band_totals.select(
        "band",
        *[
            (F.sum(name).over(desc_window) - col(name)).alias(f"{name}_above")
            for name in measures
        ],
        *[F.sum(name).over(global_window).alias(f"total_{name}") for name in measures],
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative = banded.join(broadcast(band_offsets), "band").select(
        "n_tokens",
        "documents",
        *[
            (F.sum(name).over(band_window) + col(f"{name}_above")).alias(
                f"{name}_at_least"
            )
            for name in measures
        ],
        "total_documents",
        "total_tokens",
    )
    documents_at_most = _shorter_document_count() + col("documents")
    return cumulative.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(col("n_tokens")),
            "quantile": documents_at_most / col("total_documents"),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``(share, n_tokens)``: the nearest-rank length quantile for each probability."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    decimal_probs = array(*[lit(Decimal(str(p))) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    rank = greatest(ceil(col("share") * col("total_documents")), lit(1))
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter((rank - _shorter_document_count()).between(1, col("documents")))
        .select(col("share").cast("double"), "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_tokens, truncated_documents)`` for arbitrary limits.

    Each result comes from the histogram row with the shortest length above the limit. An empty
    histogram produces no rows.
    """
    limit = col("context_limit")
    requested_limits = explode(lit(sorted(set(limits))).cast("array<bigint>"))

    def max_above_limit(name: str) -> Column:
        return F.max(when(col("n_tokens") > limit, col(name)).otherwise(0)).alias(name)

    totals_by_limit = (
        histogram.withColumn("context_limit", requested_limits)
        .groupBy(limit)
        .agg(
            max_above_limit("documents_at_least"),
            max_above_limit("tokens_at_least"),
            F.max("total_tokens").alias("total_tokens"),
        )
    )
    return totals_by_limit.select(
        limit,
        _tokens_after_truncation(limit).alias("truncated_tokens"),
        col("documents_at_least").alias("truncated_documents"),
    )


def _shorter_document_count() -> Column:
    return col("total_documents") - col("documents_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        col("total_tokens") - col("tokens_at_least") + limit * col("documents_at_least")
    )
