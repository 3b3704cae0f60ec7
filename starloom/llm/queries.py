"""Run each corpus operator on its full input table in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starloom.llm.grid_join import find_near_duplicate_vectors
from starloom.llm.html_text import extract_main_text
from starloom.llm.neighbours import build_index
from starloom.llm.packing import decompose_documents, write_length_buckets
from starloom.llm.pii import train_pii_detector
from starloom.llm.pii_candidates import STRICT_KINDS
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.quality import train_quality_model
from starloom.llm.sentence_pieces import SentencePieceCodec
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from starloom.llm.token_counts import length_histogram
from starloom.llm.tokenizer import TextEncoder, resolve_vocabulary_path
from starloom.llm.toxicity import ToxicityModel, train_toxicity_model

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model trained on heuristics."""
    documents = DOCUMENTS.read(spark, data_dir)
    score = train_quality_model(documents).score("text").alias("score")
    return documents.select("doc_id", score).withColumn("kept", col("score") >= 0.5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = PAGES.read(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    score = build_toxicity_model(spark, data_dir).score("text")
    scored = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document with a SentencePiece model and flag whether it round-trips."""
    encoded = (
        SentencePieceCodec(resolve_vocabulary_path(model))
        .encode_checked("text")
        .alias("encoded")
    )
    return (
        DOCUMENTS.read(spark, data_dir)
        .select("doc_id", encoded)
        .select(
            "doc_id", size("encoded.ids").cast("bigint").alias("n_tokens"), "encoded.*"
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors by cosine similarity within each label and keep one per group."""
    return find_near_duplicate_vectors(
        EMBEDDINGS.read(spark, data_dir), min_cosine=0.98, within="label"
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    table_dir: str | None = None,
) -> DataFrame:
    """Write all documents as power-of-two-length sequences and return metadata and checksums."""
    return build_packed_sequences(
        DOCUMENTS.read(spark, data_dir), tokenizer, table_dir
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), k
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and retention per length limit."""
    encoder = TextEncoder(resolve_vocabulary_path(tokenizer))
    return length_histogram(DOCUMENTS.read(spark, data_dir), encoder)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the strict spans."""
    spans = train_pii_detector(generate_synthetic_examples(spark)).spans("text")
    detections = DOCUMENTS.read(spark, data_dir).select("doc_id", spans.alias("found"))
    strict_spans = F.filter("found", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *[count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS],
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on labelled documents in ``data_dir``, excluding the 20% holdout."""
    labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return train_toxicity_model(DOCUMENTS.read(spark, data_dir), labels)


def build_packed_sequences(
    documents: DataFrame, tokenizer: str = TOKENIZER, table_dir: str | None = None
) -> DataFrame:
    """Write sequences of at most 2,048 tokens and return them with token ids and checksums."""
    chunks = decompose_documents(
        documents,
        TextEncoder(resolve_vocabulary_path(tokenizer)),
        END_OF_DOCUMENT,
        2048,
    )
    return write_length_buckets(chunks, table_dir).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
