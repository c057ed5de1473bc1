"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import make_documents, uses_python_workers, read_table_rows
from txrisk.llm import queries
from txrisk.llm.pii import BASE_PII_KINDS, extract_candidate_spans, detect_pii
from txrisk.llm.weak_supervision import estimate_labeler_accuracies, fit_soft_labels

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.-+ (%🙂\n",
    "1",
    "25",
    "256",
    "007",
    "1.2",
    "b@c.de",
    "4111 1111 1111 1111",
    "+44 20 7946 0958",
]


def find_reference_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def collect_spans(spark, texts) -> list[list]:
    rows = (
        detect_pii(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [row.spans for row in rows]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_x@d.e",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000000000000001.2.3.255",
        None,
    ]
    actual = [
        [span[:3] for span in spans if span.kind in BASE_PII_KINDS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_PII_KINDS)


def test_query_counts_and_hashes_base_spans(spark, small_data):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, small_data).collect()
    }
    for doc in read_table_rows(small_data, "documents"):
        row, spans = result.pop(doc["doc_id"]), find_reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row.spans == serialized or re.search("[0-9]", doc["text"])
    assert not result


def test_classifier_adds_only_spans_supported_by_labelers(spark):
    cases = {
        "We wrote to Mr. Zoltan Quibble today.": [("name", "Zoltan Quibble")],
        "It was signed by Maria Quibble.": [("name", "Maria Quibble")],
        "Dear Peter Quibble, welcome.": [("name", "Peter Quibble")],
        "She lives at 12 Nowhere Street now.": [("address", "12 Nowhere Street")],
        "His SSN is 123-45-6789.": [("national_id", "123-45-6789")],
        "Please call (202) 555-0143.": [("local_phone", "(202) 555-0143")],
        "He was born on 1980-02-30.": [("birth_date", "1980-02-30")],
        "Pay to IBAN DE00 1234 5678 9012 3456 78.": [
            ("iban", "DE00 1234 5678 9012 3456 78")
        ],
        'token = "0123abcd4567ef890123abcd"': [("secret", "0123abcd4567ef890123abcd")],
        "Write to zq [at] example [dot] com.": [
            ("spelled_email", "zq [at] example [dot] com")
        ],
        "Under the Apache License, as in Green Valley.": [],
        "The release 2020-01-05 has commit 0123abcd4567ef890123abcd.": [],
        "Order 000-12-3456 shipped on 2021-03-04.": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_spans(spark, cases), strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = " x ".join(
        [
            "1" * 300_000,
            "a" * 300_000,
            "a@b" + ".b" * 100_000,
            "+1" + " " * 300_000,
            "1 " * 100_000,
        ]
    )
    run_spans, repeated_spans = collect_spans(
        spark, [long_runs + "x 10.0.0.1", "a@b.cd " * 20_000]
    )
    assert [span.kind for span in run_spans] == ["email", "ip"] and run_spans[
        1
    ].end == len(long_runs) + 10
    assert [span.start for span in repeated_spans] == list(range(0, 140_000, 7))


def test_detects_spans_per_row_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a@b.cd"),
        (1, "a@b.cd"),
        (1, "nothing"),
        (None, " 1.2.3.4"),
        (None, None),
        (2, ""),
    ]
    result = detect_pii(make_documents(spark, rows)).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in result]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, find_reference_spans(text)) for doc_id, text in rows), key=str
    )


def test_empty_input_returns_no_rows_and_plans_use_no_python_workers(spark):
    assert detect_pii(make_documents(spark, [])).collect() == []
    docs_df = make_documents(spark, [(1, "a@b.cd")])
    assert not uses_python_workers(
        extract_candidate_spans(docs_df)
    ) and not uses_python_workers(detect_pii(docs_df))


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimates, posteriors = estimate_labeler_accuracies(patterns, counts)
    assert estimates == pytest.approx(accuracies, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    assert ((posteriors[pattern_indices] > 0.5) == is_positive).mean() > (
        (votes.sum(axis=1) > 0) == is_positive
    ).mean() + 0.03


def test_fit_soft_labels_recovers_logistic_weights():
    features = np.random.default_rng(0).normal(size=(50, 3))
    weights = np.array([2.0, -1.0, 0.5])
    posteriors = 1 / (1 + np.exp(-features @ weights))
    assert fit_soft_labels(
        features, posteriors, np.full(50, 1e6), np.zeros(3)
    ) == pytest.approx(weights, abs=1e-4)
