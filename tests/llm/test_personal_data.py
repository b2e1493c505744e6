"""Tests for anchor-based PII detection against full-text regexes. All names, numbers and addresses are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.corpus import read_table
from reelmart.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    scan_personal_data,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, table


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..++ --()a_İ😀\n0٣",
    "x.org",
    "255",
    "256",
    "1.2.",
    "007.8",
    "4111 1111 ",
    "11111111",
    "555",
    "tel:",
]


def find_expected_matches(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchor_scan_matches_full_text_regex_search(text):
    assert [
        span for span in scan_personal_data(text) if span.kind in PATTERNS
    ] == find_expected_matches(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay 4111-1111-1111-1111, not 4111-1111-1111-1112",
            [("card", "4111-1111-1111-1111")],
        ),
        (
            "İ write ana.lee [AT] example [dot] org!",
            [("spelled_email", "ana.lee [AT] example [dot] org")],
        ),
        (
            "Tel: (020) 555-0100, hotel: 020 555-0100",
            [("local_phone", "(020) 555-0100")],
        ),
        ("ftp://ana:pw@host/ and https://host/a", [("url_account", "ana:pw")]),
        ("IP address 2001:db8::7, IP 12:30", [("ipv6", "2001:db8::7")]),
        (
            "at 12b Old Quay Street, not 3 streets on",
            [("street_address", "12b Old Quay Street")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32; IBAN GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("account no. 1234-5678, account 12", [("account", "1234-5678")]),
        ("SSN 123-45-6789 and SSN 000-45-6789", [("ssn", "123-45-6789")]),
    ],
)
def test_expands_and_validates_keyword_and_scheme_anchors(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in scan_personal_data(text)
    ] == expected


@pytest.mark.parametrize("unit", ["9", "1.", "a", "@", "+1 ", "a@b"])
def test_scans_repetitive_input_in_linear_time(unit):
    assert all(span.kind == "ip" for span in scan_personal_data(unit * 100_000))


def test_report_matches_full_text_regex_search(spark, extracts):
    def build_expected_row(doc_id, text):
        spans = find_expected_matches(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            digest,
        )

    rows = collect_tuples(read_table(spark, extracts, "documents"), "doc_id", "text")
    assert set(
        collect_tuples(queries.personal_data_report(spark, extracts).drop("spans"))
    ) == {build_expected_row(*row) for row in rows}


def test_edge_case_rows_have_no_spans_and_only_detected_pii_is_redacted(spark):
    assert collect_tuples(find_personal_data(table(spark, EDGE_CASE_ROWS))) == [
        (row[0], []) for row in EDGE_CASE_ROWS
    ]
    assert find_personal_data(table(spark, [])).collect() == []
    redacted_df = redact_personal_data(
        table(spark, [make_doc(1, "😀 ana@example.org, 10.0.0.1."), *EDGE_CASE_ROWS]),
        "#",
    )
    assert Counter(collect_tuples(redacted_df, "text")) == Counter(
        [("😀 #, #.",), *((row[1],) for row in EDGE_CASE_ROWS)]
    )
