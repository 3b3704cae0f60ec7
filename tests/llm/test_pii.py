"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.boosting import fit_trees, find_threshold_for_precision
from starloom.llm.pii import redact, train_pii_detector
from starloom.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()a0/é𝄞٣",
    "b.c",
    "@x.y",
    "1.2",
    "256",
    "0255",
    "4111111111111111",
    "+1 555",
]


def reference_spans(text: str) -> list[tuple]:
    """Return the strict PII spans using naive reference regexes."""

    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return (
            kind == "email"
            or kind == "ip"
            and max(map(int, value.split("."))) <= 255
            or kind == "card"
            and 12 <= len(digits) <= 19
            and luhn % 10 == 0
            or kind == "phone"
            and 9 <= len(digits) <= 15
        )

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [(kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_pii_detector(generate_synthetic_examples(spark))


def redacted(spark, detector, texts: list) -> list:
    return [
        row[1] for row in collect_sorted_rows(redact(documents(spark, texts), detector))
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_strict_spans_match_reference_regexes(detector, text):
    assert [span[:3] for span in detector.find(text) if span[3]] == reference_spans(
        text
    )


def test_boosted_trees_detect_pii_missed_by_regexes(spark, detector):
    cases = {
        "Write to kim [at] example [dot] org today": "Write to [EMAIL] today",
        "It is kim at example dot com.": "It is [EMAIL].",
        "Ring (415) 555-0132 or 415-555-0199.": "Ring [PHONE] or [PHONE].",
        "The phone: 4155550132, it says": "The phone: [PHONE], it says",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "card 4111.1111.1111.1111 expired": "card [CARD] expired",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "see +1 (826) 555-0181 192.0.2.204 there": "see [PHONE] [IP] there",
        "ask josé.ode@example.com now": "ask [EMAIL] now",
        "pay to GB82 WEST 1234 5698 7654 32 TODAY": "pay to [IBAN] TODAY",
        "under 900-12-3456 on file": "under [SSN] on file",
        "𝄞 a@example.com and +4111111111111 111": "𝄞 [EMAIL] and +[CARD]",
    }
    assert redacted(spark, detector, list(cases)) == list(cases.values())


def test_pii_lookalikes_and_edge_case_texts_are_not_redacted(spark, detector):
    texts = [
        "On 2019-03-10 12:30:45 we sold 1 250 000 units for $1234567.89.",
        "Order 4155550132 has ISBN 978-0-13-468599-2, version 10.0.19041.123.",
        "Pi is 3.14159265, see std::vector, and meet me at noon. Then (1939-1945) came.",
        "Licensed under the Apache License, Version 2.0.",
        *EDGE_CASE_TEXTS,
        *[fragment * 100_000 for fragment in ("a", "9", "@", "a.", ":", "+1", " at ")],
    ]
    assert [
        actual[:80]
        for actual, original in zip(redacted(spark, detector, texts), texts)
        if actual != original
    ] == []


def test_held_out_precision_and_recall(spark, detector):
    holdout_rows = (
        generate_synthetic_examples(spark, 7_000).toArrow().to_pylist()[6_000:]
    )
    true_spans = {
        (n, *span.values())
        for n, row in enumerate(holdout_rows)
        for span in row["spans"]
    }
    predicted_spans = [
        (n, *span)
        for n, row in enumerate(holdout_rows)
        for span in detector.find(row["text"])
    ]
    model_spans = {span[:4] for span in predicted_spans if not span[4]}
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)
    assert len(
        true_spans.intersection(span[:4] for span in predicted_spans)
    ) > 0.9 * len(true_spans)


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(8, size=(9000, 4))
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 1] > 4), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    trees = fit_trees(features[:6000], labels[:6000], trees=10, depth=2)
    predicted_probs = trees.calibrated(features[6000:], labels[6000:]).probabilities(
        features
    )
    assert np.abs(predicted_probs - true_probs).mean() < 0.03
    assert (
        find_threshold_for_precision(
            np.array([0.6, 0.7, 0.8, 0.9]), np.array([1, 0, 1, 1]), 0.9
        )
        == 0.7
    )


def test_redacts_only_strict_spans_without_training_examples(spark):
    untrained_detector = train_pii_detector(
        make_df(spark, [(None, None)], EXAMPLE_SCHEMA)
    )
    long_text = generate_text(0, 200_000)
    df = documents(spark, [f"{long_text} 415-555-0199 10.0.0.1", None])
    df = df.selectExpr("*", "7 AS n_chars")
    result = redact(df, untrained_detector)
    assert (
        result.dtypes == df.dtypes and redact(df.limit(0), untrained_detector).isEmpty()
    )
    expected = [(None, 7), (f"{long_text} 415-555-0199 [IP]", len(long_text) + 18)]
    assert collect_sorted_rows(result.select("text", "n_chars")) == expected


def test_sample_document_spans_match_reference(spark):
    texts = dict(
        zip(
            *(
                read_sample_column("documents", name, "sf0.01")
                for name in ("doc_id", "text")
            )
        )
    )
    rows = collect_sorted_rows(
        queries.personal_data_spans(spark, get_data_dir("sf0.01"))
    )
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        strict_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert set(strict_spans) <= set(spans.split(","))
        assert not spans or re.search(r"\d{4}|@|\d\.\d+\.\d", texts[doc_id])
