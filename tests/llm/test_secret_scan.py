"""Tests for secret patterns against a regex search, and for structural validation. All keys and tokens are synthetic."""

import base64
import hashlib
import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.corpus import read_table
from reelmart.llm.key_formats import private_key_kind
from reelmart.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, table

PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    *" =:\"'.é😀\n",
    "Token",
    "toKen",
    "API_KEY",
    "passwd=",
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "ſecret",
    "x",
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_bytes(length):
    return random.Random(length).randbytes(length)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def sized(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"ana"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_PRIVATE_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64 + n)) for n in range(8))
)
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
PKCS8_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(65)))
OPENSSH_PRIVATE_KEY = (
    b"openssh-key-v1\0"
    + sized(b"none", b"none", b"")
    + b"\0\0\0\1"
    + sized(sized(b"ssh-ed25519"), b"samesame")
)
LEGACY_ENCRYPTED_PEM = encode_pem("RSA PRIVATE KEY", random_bytes(96)).replace(
    "\n", f"\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n", 1
)


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan_secrets(text)
        if kind not in PATTERN_KINDS
    ]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_scan_matches_full_text_regex_search(text):
    assert [
        span for span in scan_secrets(text) if span.kind in PATTERN_KINDS
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA_PRIVATE_KEY)),
        (
            "rsa_key",
            encode_pem("RSA PRIVATE KEY", RSA_PRIVATE_KEY).replace("\n", "\\n"),
        ),
        ("rsa_key", base64.encodebytes(RSA_PRIVATE_KEY).decode().strip()),
        ("pkcs8_key", encode_base64(PKCS8_PRIVATE_KEY)),
        ("pkcs8_key", PKCS8_PRIVATE_KEY.hex().upper()),
        (
            "pkcs8_key",
            encode_base64(encode_pem("PRIVATE KEY", PKCS8_PRIVATE_KEY).encode()),
        ),
        (
            "ec_key",
            encode_pem(
                "EC PRIVATE KEY",
                encode_der(
                    0x30,
                    encode_der(2, b"\1"),
                    encode_der(4, random_bytes(32)),
                    encode_der(0xA0, random_bytes(10)),
                ),
            ),
        ),
        ("openssh_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH_PRIVATE_KEY)),
        ("encrypted_key", LEGACY_ENCRYPTED_PEM),
        ("signed_token", make_jwt({"alg": "HS256"}, 32)),
        ("signed_token", make_jwt({"typ": "JWT", "alg": "RS256"}, 256)),
    ],
)
def test_reports_full_span_of_valid_secret(kind, secret):
    assert find_validated_secrets(f"é key: {secret}\nand more") == [(kind, secret)]


@pytest.mark.parametrize(
    "lookalike",
    [
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        encode_pem("RSA PRIVATE KEY", RSA_PRIVATE_KEY[:-1]),
        encode_pem("PRIVATE KEY", b"your key here"),
        encode_pem(
            "OPENSSH PRIVATE KEY", OPENSSH_PRIVATE_KEY.replace(b"samesame", b"samesane")
        ),
        encode_base64(RSA_PRIVATE_KEY + b"\0\0"),
        encode_base64(random_bytes(300)),
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": ["HS256"]}, 32),
        "Basic principles",
    ],
)
def test_ignores_candidates_that_fail_validation(lookalike):
    assert find_validated_secrets(lookalike) == []


def test_detects_basic_auth_credentials():
    assert find_validated_secrets(
        f"Authorization: Basic {encode_base64(b'ana:pw 1')}"
    ) == [("login", encode_base64(b"ana:pw 1"))]


@given(
    st.sampled_from([RSA_PRIVATE_KEY, PKCS8_PRIVATE_KEY, OPENSSH_PRIVATE_KEY]),
    st.integers(0, 60),
    st.binary(max_size=6),
)
def test_corrupted_key_does_not_raise(key, offset, replacement):
    private_key_kind(key[:offset] + replacement + key[offset + 1 :])


@pytest.mark.parametrize(
    "unit", ["A", "eyJ", "-----BEGIN X-----", "token ", "a" * 70 + "\n"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_validated_secrets(unit * 30_000) == []


def test_report_matches_full_text_regex_search(spark, extracts):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = collect_tuples(read_table(spark, extracts, "documents"), "doc_id", "text")
    assert set(collect_tuples(queries.secret_report(spark, extracts))) == {
        build_expected_row(*row) for row in rows
    }


def test_edge_case_rows_have_no_spans_and_overlapping_secrets_are_redacted_once(spark):
    assert collect_tuples(find_secrets(table(spark, EDGE_CASE_ROWS))) == [
        (row[0], []) for row in EDGE_CASE_ROWS
    ]
    assert redact_secrets(table(spark, [])).collect() == []
    docs = table(
        spark, [make_doc(1, f"😀 token = {'ab' * 10}, end"), make_doc(2, None)]
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_tuples(redacted_df, "text", "n_chars") == [
        ("😀 #, end", 8),
        (None, None),
    ]
