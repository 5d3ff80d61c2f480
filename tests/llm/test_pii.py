"""Tests for PII detection and redaction. All personal data here is synthetic."""

import hashlib
import random
import re

import pytest

from gaugehouse.llm import jobs, pii
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.+-_ ()a10🌧\n",
    "255.",
    "256.",
    "1.2.3.4",
    "007.",
    "a@b.c",
    "+66 2 123 4567",
    CARD_NUMBER,
]
REDACTION_CASES = {
    "🌧 a.b@mail.example, 192.0.2.7!": "🌧 [EMAIL], [IP]!",
    f"{CARD_NUMBER}\ufeff and 4111 1111 1111 1112": "[CARD]\ufeff and 4111 1111 1111 1112",
    "x@192.0.2.7.example twice": "[EMAIL] twice",
    "+1 (202) 555-0142 4111111111111111": "[PHONE_LAYOUT] [CARD_LAYOUT]",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": "[IBAN], GB83WEST12345698765432",
    "Call 02 123 4567": "Call [LOCAL_PHONE]",
    "recall 02 123 4567": "recall 02 123 4567",
    "078-05-1120": "[SSN]",
    "order 078-05-1120": "order 078-05-1120",
    "เลขบัตรประชาชน 1-2345-67890-12-1": "เลขบัตรประชาชน [THAI_ID]",
    "citizen 1-2345-67890-12-2": "citizen 1-2345-67890-12-2",
}


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_core_spans_match_reference_regexes(spark, target):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(2500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *REDACTION_CASES,
        "version 1.2.3.4",
        "a@b" + ".c" * 30_000,
        "1 " * 30_000,
    ]
    texts.append("é a@b.c 1.2.3.4 " * 10_000)
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{target}/documents.parquet"
    )
    report_df = jobs.personal_data_report(spark, target)
    for row, text in zip(sorted(report_df.collect()), texts, strict=True):
        expected = find_reference_spans(text)
        assert row.spans.startswith(",".join(expected))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert list(row[1:5]) == [
            sum(kind in span for span in expected) for kind in REFERENCE_DETECTORS
        ]
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_redaction_uses_checksums_and_context(spark):
    cases = REDACTION_CASES | {
        text: text
        for text in [*EDGE_CASE_TEXTS, generate_text(0, 20_000), "CC BY 4.0, 2024"]
    }
    cases["é a@b.c " * 20_000] = "é [EMAIL] " * 20_000
    docs = make_documents_df(spark, list(enumerate(cases)) * 2)
    redacted_df = pii.redact_documents(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == list(cases.values()) * 2


def test_context_words_adjust_span_score(spark):
    texts = [
        "at 192.0.2.7",
        "Host 192.0.2.7",
        "192.0.2.7 release",
        f"host {'.' * 50} 192.0.2.7",
    ]
    rows = pii.with_spans(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [row.spans[0].score for row in rows] == pytest.approx(
        [0.85, 1.0, 0.55, 0.85]
    )
    assert pii.with_spans(make_documents_df(spark, [])).count() == 0
