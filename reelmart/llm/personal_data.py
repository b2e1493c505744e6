"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords that indicate an
identifier. A small parser then expands each anchor to the full span and validates it. The rest of the text is never
parsed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from reelmart.llm.spans import Span, find_spans, redact_spans

# Maps (text, anchor start, anchor end, first unconsumed offset) to the span's bounds, or None if there is no match.
SpanExpander = Callable[[str, int, int, int], tuple[int, int] | None]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,20}){1,3}\Z"
)
_MAX_STREET_PREFIX_LENGTH = 72


@dataclass(frozen=True)
class Parser:
    """The anchors, span expander and validator for one kind of personal data."""

    kind: str
    anchors: Iterable[str]
    expand: SpanExpander
    is_valid: Callable[[str], bool] = bool


def _make_anchor_expander(regex: str) -> SpanExpander:
    pattern = re.compile(regex)
    return (
        lambda text, start, end, free: (match := pattern.match(text, start))
        and match.span()
    )


def _make_keyword_expander(regex: str) -> SpanExpander:
    """Build an expander for a value that follows a whole keyword and optional separators such as ``no.`` or a colon."""
    pattern = re.compile(
        rf"(?i: ?(?:number|no\.?|address))?[ :#=\[]{{0,4}}({regex})(?![A-Za-z0-9])"
    )

    def expand(text: str, start: int, end: int, free: int) -> tuple[int, int] | None:
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and match.span(1)

    return expand


def _make_email_expander(domain_regex: str) -> SpanExpander:
    pattern = re.compile(domain_regex)

    def expand(text: str, start: int, end: int, free: int) -> tuple[int, int] | None:
        local_start = start
        while local_start > free and text[local_start - 1] in _EMAIL_LOCAL_CHARS:
            local_start -= 1
        domain = pattern.match(text, end) if local_start < start else None
        return domain and (local_start, domain.end())

    return expand


def _expand_street_address(
    text: str, start: int, end: int, free: int
) -> tuple[int, int] | None:
    if text[end : end + 1].isalnum():
        return None
    match = _STREET_PREFIX_PATTERN.search(
        text, max(free, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return match and (match.start(), end)


def _digit_count(value: str) -> int:
    return sum(map(value.count, string.digits))


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether a number has a valid payment card length and passes the Luhn check."""
    if not 13 <= _digit_count(number) <= 19:
        return False
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", number))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_unspecified
    except ValueError:
        return False


_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
PARSERS = (
    Parser(
        "email", ["@"], _make_email_expander(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
    ),
    Parser(
        "ip",
        string.digits,
        _make_anchor_expander(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    Parser(
        "card", string.digits, _make_anchor_expander(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    Parser(
        "phone",
        ["+"],
        _make_anchor_expander(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= _digit_count(value) <= 15,
    ),
    Parser(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        _make_email_expander(
            r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)+"
        ),
    ),
    Parser(
        "local_phone",
        ["tel", "tel.", "phone", "telephone", "mobile", "fax"],
        _make_keyword_expander(r"\(?[0-9][ ().0-9-]{5,20}[0-9]"),
        lambda value: 7 <= _digit_count(value) <= 15,
    ),
    Parser(
        "url_account",
        _SCHEMES,
        _make_keyword_expander(r"[\w.%+-]{1,64}(?::[^\s/@]{1,128})?(?=@[A-Za-z0-9\[])"),
    ),
    Parser(
        "ipv6",
        ["ip", "ipv6", *_SCHEMES],
        _make_keyword_expander(r"[0-9A-Fa-f][0-9A-Fa-f:]{2,38}"),
        _is_ipv6,
    ),
    Parser(
        "street_address",
        [" street", " avenue", " road", " lane", " boulevard", " drive"],
        _expand_street_address,
    ),
    Parser(
        "iban",
        ["iban", "account"],
        _make_keyword_expander(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    Parser(
        "account",
        ["account", "acct", "acct."],
        _make_keyword_expander(r"[0-9](?:-?[0-9]){7,16}"),
    ),
    Parser(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_expander(r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        _is_social_security_number,
    ),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, sorted by kind (in ``PARSERS`` order), then by start.

    Spans of the same kind are matched leftmost first and never overlap. A match that fails validation is discarded
    entirely. Null and empty texts have no spans. Rows are scanned independently in linear time, so duplicate rows are
    preserved.
    """
    return find_spans(docs, scan_personal_data)


def redact_personal_data(docs: DataFrame, marker: str = "[PERSONAL]") -> DataFrame:
    """Mask everything that ``find_personal_data`` reports with ``marker``. Null text stays null."""
    return redact_spans(docs, scan_personal_data, marker)


def scan_personal_data(text: str) -> list[Span]:
    """Return the personal data spans in a single text."""
    # Anchors are ASCII. The lowercased copy has one character per code point, so offsets match the original text.
    lowercased = text.encode("ascii", "replace").lower().decode()
    spans_by_kind = defaultdict(list)
    cursor = defaultdict(int)
    for last, (length, parsers) in _build_anchor_automaton().iter(lowercased):
        start = last + 1 - length
        for parser in parsers:
            if start >= cursor[parser.kind] and (
                bounds := parser.expand(text, start, last + 1, cursor[parser.kind])
            ):
                cursor[parser.kind] = bounds[1]
                if parser.is_valid(text[slice(*bounds)]):
                    spans_by_kind[parser.kind].append(Span(parser.kind, *bounds))
    return [span for parser in PARSERS for span in spans_by_kind[parser.kind]]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser in PARSERS:
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
