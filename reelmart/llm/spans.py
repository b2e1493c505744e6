"""Find and redact labelled text spans using a per-text scanner."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tasks import ship_package


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


Scanner = Callable[[str], list[Span]]
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_spans(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that the scanner finds in its full text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner(text.as_py() or "") for text in texts], _SPANS_ARROW_TYPE
        )

    return docs.select("doc_id", scan_texts("text").alias("spans"))


def redact_spans(docs: DataFrame, scanner: Scanner, marker: str) -> DataFrame:
    """Replace the spans that the scanner finds with ``marker``, and recompute ``n_chars`` if the column exists."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        scanned = (
            (text, scanner(text or ""))
            for text in map(lambda value: value.as_py(), texts)
        )
        return pa.array(
            [mask(text, spans, marker) if spans else None for text, spans in scanned],
            pa.string(),
        )

    redacted = docs.withColumn("text", F.coalesce(redact_or_null("text"), "text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mask(text: str, spans: Iterable[Span], marker: str) -> str:
    """Replace each group of overlapping spans in the text with a single marker."""
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return marker.join([*segments, text[cursor:]])
