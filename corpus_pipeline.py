"""Pipeline from raw documents to training sequences: filter, deduplicate, redact PII and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
all rows of ``docs``. Every stage except the last preserves the input columns, including extra
ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.pii import redact, train_pii_detector
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.quality import drop_low_quality, train_quality_model
from starloom.llm.queries import build_packed_sequences, build_toxicity_model
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tables import DOCUMENTS
from starloom.llm.toxicity import drop_toxic
from starloom.storage.work import IterationState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and empty text."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no tokens or that a model trained on ``docs`` rates low quality."""
    return drop_low_quality(docs, train_quality_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and null values."""
    return redact(docs, train_pii_detector(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token ids. Null text is treated as empty."""
    return build_packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized sequences.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so executor loss
    only reruns tasks of the current stage. A checkpoint is deleted once the next one is written.
    """
    state = IterationState(DOCUMENTS.read(spark, sf_dir), "corpus")
    for _, stage in STAGES:
        state.advance(partial(stage, spark, sf_dir=sf_dir))
    return state.rows
