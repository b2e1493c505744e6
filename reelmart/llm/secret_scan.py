"""Detect credentials in text.

Three regexes match password assignments, access key ids and long hexadecimal strings. Other encoded strings are
only candidates: each is decoded, and reported if it parses as a private key, a signed token or login credentials.
This avoids flagging public keys, certificates and embedded files, regardless of their entropy.
"""

import base64
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelmart.llm.key_formats import is_signed_token, private_key_kind
from reelmart.llm.spans import Span, find_spans, redact_spans

PATTERN_KINDS = ("assign", "access", "hex")
MAX_NESTING = 2

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))++)-----END \1-----"
)
_PEM_FILLER_PATTERN = re.compile(r"\\[nr]|[\s\"',]")
_BASE64_PATTERN = re.compile(
    r"(?<![\w+/-])[\w+/-]{60,}+(?:\r?\n[\w+/-]{60,}+)*+(?P<tail>\r?\n[\w+/-]++)?={0,2}",
    re.A,
)
_JWT_PATTERN = re.compile(r"e(?<![\w-]e)[wy][\w-]{10,}+\.[\w-]*+\.[\w-]++", re.A)
_BASIC_AUTH_PATTERN = re.compile(r"Basic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_PASSWORD_PATTERN = re.compile(rb"[!-9;-~]+:[ -~]+")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset with ``PATTERN_KINDS`` first on ties.

    Matches of a single pattern are leftmost-first and non-overlapping; a match that is too short is discarded entirely.
    Null and empty texts have no spans. Rows are scanned independently in linear time, so duplicates are preserved.
    """
    return find_spans(docs, scan_secrets)


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace everything that ``find_secrets`` reports with ``marker``. Null text stays null."""
    return redact_spans(docs, scan_secrets, marker)


def scan_secrets(text: str) -> list[Span]:
    """Return the spans of all secrets in a single text."""
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY_PATTERN.finditer(text), _HEX_PATTERN.finditer(text)),
    )
    spans = [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]
    return sorted(
        [*spans, *_find_confirmed_secrets(text, MAX_NESTING)],
        key=lambda span: span.start,
    )


def _find_confirmed_secrets(text: str, max_depth: int) -> Iterator[Span]:
    cursor = 0
    for match in _PEM_BLOCK_PATTERN.finditer(text):
        if kind := _pem_key_kind(match[1], match[2]):
            yield from _find_bare_keys(text, cursor, match.start(), max_depth)
            yield Span(kind, *match.span())
            cursor = match.end()
    yield from _find_bare_keys(text, cursor, len(text), max_depth)
    for match in _JWT_PATTERN.finditer(text):
        header, _, signature = match[0].split(".")
        if is_signed_token(_decode_base64(header), _decode_base64(signature)):
            yield Span("signed_token", *match.span())
    for match in _BASIC_AUTH_PATTERN.finditer(text):
        if _USER_PASSWORD_PATTERN.fullmatch(_decode_base64(match[1])):
            yield Span("login", *match.span(1))


def _pem_key_kind(label: str, body: str) -> str | None:
    # Legacy PEM encryption names the cipher in a header. The body is opaque, so only block alignment can be checked.
    if label.endswith("PRIVATE KEY") and (
        header := re.search(r"DEK-Info: [A-Z0-9-]+,(?:[0-9A-F]{16}){1,2}", body)
    ):
        blocks, remainder = divmod(
            len(_decode_base64(_PEM_FILLER_PATTERN.sub("", body[header.end() :]))), 8
        )
        return "encrypted_key" if blocks and not remainder else None
    return private_key_kind(_decode_base64(_PEM_FILLER_PATTERN.sub("", body)))


def _find_bare_keys(text: str, start: int, end: int, max_depth: int) -> Iterator[Span]:
    for match in _BASE64_PATTERN.finditer(text, start, end):
        # A short last line may belong to the candidate or be the first word of the following text, so try both.
        for stop in (
            (match.end(), match.start("tail")) if match["tail"] else (match.end(),)
        ):
            if kind := _encoded_kind(
                "".join(text[match.start() : stop].split()), max_depth
            ):
                yield Span(kind, match.start(), stop)
                break


def _encoded_kind(candidate: str, max_depth: int) -> str | None:
    """Decode a candidate and return the kind of private key or nested confirmed secret it contains, if any."""
    try:
        data = bytes.fromhex(candidate.removeprefix("0x"))
    except ValueError:
        data = _decode_base64(candidate)
    if (
        max_depth
        and data.isascii()
        and (
            nested := next(_find_confirmed_secrets(data.decode(), max_depth - 1), None)
        )
    ):
        return nested.kind
    return private_key_kind(data)


def _decode_base64(candidate: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = candidate.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""
