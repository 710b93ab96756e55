"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertally.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

RECOGNIZERS = {recognizer.kind: recognizer for recognizer in pii.RECOGNIZERS}
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CASES = {
    "😀é ann@example.org_b@example.net": [
        ("email", "ann@example.org"),
        ("email", "_b@example.net"),
    ],
    "192.0.2.1 256.0.2.1 0001.002.3.255": [
        ("ip", "192.0.2.1"),
        ("ip", "0001.002.3.255"),
    ],
    "300.1.2.3.4": [],
    "4111 1111-1111 1111, 4111111111111112": [("card", "4111 1111-1111 1111")],
    "1234 4111111111111111": [("joined_card", "4111111111111111")],
    "4111 1111 1111 1111 12/29": [("joined_card", "4111 1111 1111 1111")],
    "4001 4111 1111 1111 1111": [("joined_card", "4111 1111 1111 1111")],
    "serial 1234 4111111111111111": [],
    "12344111111111111111, 4111111111111111": [("card", "4111111111111111")],
    " ".join(map(str, range(1990, 2030))): [],
    "+1 (202) 555-0100 4111111111111111": [
        ("joined_card", "4111111111111111"),
        ("joined_phone", "+1 (202) 555-0100"),
    ],
    "+3.14159265358979323846": [],
    "BE68 5390 0754 7034 2024": [("iban", "BE68 5390 0754 7034")],
    "MU17 BOMM 0101 1010 3030 0200 000M UR": [
        ("iban", "MU17 BOMM 0101 1010 3030 0200 000M UR")
    ],
    "call +1 (202) 555-0100. +1 555": [("phone", "+1 (202) 555-0100")],
    "GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "GB83WEST12345698765432": [],
    "BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034")],
    "from 2001:db8::1 at 12:30:45, a[1::2]": [("ipv6", "2001:db8::1")],
    "Amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
    "lot 3782 822463 10005": [],
    "Phone: (202) 555-0100": [("local_phone", "(202) 555-0100")],
    "SSN 123-45-6789 or 000-45-6789": [("ssn", "123-45-6789")],
    "part 123-45-6789": [],
    "social invoice 123-45-6789": [("ssn", "123-45-6789")],
    "card tracking 3782 822463 10005": [],
}


@pytest.mark.parametrize("kind", REFERENCE_PATTERNS)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([*"a_@.-+ (1é", "1.", "22.", "@b.c", "+1"]), max_size=30)
)
def test_linear_time_patterns_match_same_spans_as_reference(kind, parts):
    text = "".join(parts)
    candidate_spans = [
        match.span() for match in regex.finditer(RECOGNIZERS[kind].pattern, text)
    ]
    assert candidate_spans == [
        match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]


def test_filters_spans_by_validation_and_context(spark):
    cases = CASES | dict.fromkeys(EDGE_CASE_TEXTS, [])
    detected = {
        row.text: [
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        ]
        for row in pii.find_pii(documents(spark, enumerate(cases))).collect()
    }
    assert detected == cases


def test_context_adjusts_score_without_dropping_validated_spans():
    texts = ("version 192.0.2.1", "at 192.0.2.1", "192.0.2.1 is the Server")
    penalised, baseline, boosted = (
        next(RECOGNIZERS["ip"].spans(text)).score for text in texts
    )
    assert penalised < baseline < boosted
    assert all(
        RECOGNIZERS[kind].score - pii.CONTEXT_PENALTY >= pii.MIN_SCORE
        for kind in REFERENCE_PATTERNS
    )


def test_detects_pii_after_very_long_character_runs(spark):
    size = 500_000
    runs = [
        "a" * size,
        "7" * size,
        "7 " * size,
        "9" * size + ".1.1.1",
        "+1" + "(" * size,
    ]
    docs = documents(
        spark, enumerate(f"{run} x ann@example.org, 192.0.2.1" for run in runs)
    )
    for row in pii.find_pii(docs).collect():
        assert [span.kind for span in row.pii_spans] == ["email", "ip"]


def test_masks_all_digits_of_adjacent_pii_values(spark):
    values = [
        "+1 (202) 555-0100",
        "4111 1111 1111 1111",
        "5555555555554444",
        "192.0.2.1",
    ]
    values += ["BE68 5390 0754 7034", "ann7@example.org"]
    docs = documents(spark, enumerate(map(" ".join, product(values, repeat=3))))
    assert pii.mask_pii(docs).filter("text RLIKE '[0-9]'").collect() == []


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["é ann@192.0.2.1 and +1 202 555 0100!", "nothing", None, ""]
    masked = collect_by_id(
        pii.mask_pii(documents(spark, enumerate(texts), partitions=1))
    )
    assert [masked[doc_id].text for doc_id in range(4)] == [
        "é <EMAIL> and <PHONE>!",
        *texts[1:],
    ]
