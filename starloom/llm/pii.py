"""Detect and redact PII: email and IP addresses, and card, phone, bank and social security numbers.

Strict patterns match the unambiguous cases. For the rest, high-recall generators emit overlapping
candidate spans, boosted trees score each on format and context features, and a calibrated threshold
per PII kind filters them. Detection runs entirely within the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from starloom.llm.batches import hash_sample, apply_text_udf
from starloom.llm.boosting import BoostedTrees, fit_trees, find_threshold_for_precision
from starloom.llm.pii_candidates import (
    FEATURE_COUNT,
    KINDS,
    Span,
    features,
    may_contain_pii,
    find_candidate_spans,
    find_strict_spans,
)
from starloom.llm.stored_arrays import load_arrays, save_arrays

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "strict": pa.bool_()}
)
_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {
        "example": pa.int64(),
        "place": pa.int32(),
        "label": pa.bool_(),
        "features": pa.binary(),
    }
)
_SCORING_BATCH_SIZE = 4_096
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return an array of ``(kind, start, end, strict)`` per text, sorted by start, then kind.

        The full text is scanned, and offsets are in code points. Strict spans of different kinds
        may overlap. A model-predicted span may contain strict spans but overlaps nothing else.
        Null or empty text returns an empty array.
        """
        return apply_text_udf(text, self._spans, _SPANS_SCHEMA)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and use the first span's placeholder.
        """
        return when(isnotnull(text), apply_text_udf(text, self._redacted, "string"))

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return the PII spans in a single string, as described in :meth:`spans`."""
        if not may_contain_pii(text):
            return []
        spans = [(*span, True) for span in find_strict_spans(text)]
        strict_mask, interior_mask, selected_mask = (
            bytearray(len(text) + 1) for _ in range(3)
        )
        for _, start, end, _ in spans:
            strict_mask[start:end] = b"\1" * (end - start)
            interior_mask[start + 1 : end] = b"\1" * (end - start - 1)
        # A candidate may fully contain strict spans, provided it covers additional characters.
        candidates = (
            span
            for span in find_candidate_spans(text)
            if not (interior_mask[span.start] or interior_mask[span.end])
            and 0 in strict_mask[span.start : span.end]
        )
        for _, (kind, start, end) in sorted(
            self._accepted(text, candidates), reverse=True
        ):
            if 1 not in selected_mask[start:end]:
                selected_mask[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end, False))
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and thresholds to a new directory."""
        kinds, thresholds = zip(*self.thresholds.items())
        save_arrays(
            spark, path, kinds=kinds, thresholds=thresholds, **asdict(self.trees)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        names = "kinds", "thresholds", "asked", "cuts", "leaves", "scale", "shift"
        kinds, thresholds, split_features, split_values, leaves, scale, shift = (
            load_arrays(spark, path, *names)
        )
        trees = BoostedTrees(
            split_features, split_values, leaves, float(scale), float(shift)
        )
        return cls(trees, dict(zip(kinds.tolist(), thresholds.tolist())))

    def _accepted(
        self, text: str, spans: Iterator[Span]
    ) -> Iterator[tuple[float, Span]]:
        """Yield ``(score * length, span)`` for each span scoring above its kind's threshold."""
        for batch in batched(spans, _SCORING_BATCH_SIZE):
            scores = self.trees.probabilities(
                np.array([features(text, span) for span in batch])
            )
            for span, score in zip(batch, scores):
                if score > self.thresholds[span.kind]:
                    yield score * (span.end - span.start), span

    def _spans(self, texts: list[str]) -> pa.Array:
        return pa.array(list(map(self.find, texts)), pa.list_(_SPAN_ARROW_TYPE))

    def _redacted(self, texts: list[str]) -> pa.Array:
        return pa.array(
            ["".join(self._redacted_parts(text)) for text in texts], pa.string()
        )

    def _redacted_parts(self, text: str) -> Iterator[str]:
        cursor = 0
        for kind, start, end, _ in self.find(text):
            if start >= cursor:
                yield f"{text[cursor:start]}[{kind.upper()}]"
            cursor = max(cursor, end)
        yield text[cursor:]


def train_pii_detector(
    examples: DataFrame, precision: float = 0.97, max_candidates: int = 100_000
) -> PiiDetector:
    """Train a detector on rows of ``text`` with ground-truth ``spans`` of ``(kind, start, end)``.

    Candidate generation and feature extraction run on executors, and at most ``max_candidates`` are
    collected to the driver. Candidates from a quarter of the texts are held out to calibrate
    probabilities and tune each kind's threshold for the target ``precision``. Null spans are
    treated as empty. With no examples, the detector returns only strict spans.
    """
    clean_text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    candidates = examples.select(
        xxhash64("text").alias("example"), clean_text, "spans"
    ).mapInArrow(
        _label_candidates, "example bigint, place int, label boolean, features binary"
    )
    sample = hash_sample(candidates, max_candidates, "example", "place").toArrow()
    feature_matrix = np.frombuffer(b"".join(sample["features"].to_pylist()), np.uint8)
    feature_matrix, labels = (
        feature_matrix.reshape(-1, FEATURE_COUNT),
        sample["label"].to_numpy(),
    )
    held_out = sample["example"].to_numpy() % _CALIBRATION_FOLDS == 0

    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    feature_matrix, labels = feature_matrix[held_out], labels[held_out]
    trees = trees.calibrated(feature_matrix, labels)
    scores = trees.probabilities(feature_matrix)
    kind_ids = feature_matrix[:, 0]
    thresholds = {
        kind: find_threshold_for_precision(
            scores[kind_ids == i], labels[kind_ids == i], precision
        )
        for i, kind in enumerate(KINDS)
    }
    return PiiDetector(trees, thresholds)


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact ``text`` and recompute ``n_chars`` if present, keeping all rows and columns."""
    redacted = documents.withColumn("text", detector.redacted("text"))
    if "n_chars" not in documents.columns:
        return redacted
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for example_id, text, spans in zip(*batch.to_pydict().values()):
            true_spans = {
                Span(s["kind"], s["start"], s["end"]) for s in filter(None, spans or ())
            }
            rows += [
                (example_id, index, span in true_spans, bytes(features(text, span)))
                for index, span in enumerate(find_candidate_spans(text))
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CANDIDATE_ARROW_SCHEMA))
        )
