"""Small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "carried",
    "key",
    "row",
    "block",
    "rank",
    "tokens",
    "place",
    "spans",
    "length",
    "kept",
    "features",
    "a.b",
)


def random_words(
    count: int, seed: int | str, alphabet: str = "aeioubdgklmnprst"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(count: int, seed: int | str, alphabet: str = "aeioubdgklmnprst") -> str:
    return " ".join(random_words(count, seed, alphabet))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or 0


EDGE_CASE_ROWS = [
    make_doc(-7, None),
    make_doc(9001, ""),
    make_doc(9002, " \t\n\v\f\r", None, None),
    make_doc(9003, "one"),
    make_doc(9004, "İstanbul ΟΔΟΣ 東京都 😀 a\u0301 \xa0 x\0y"),
    make_doc(9005, random_text(70, "twice")),
    make_doc(9005, random_text(70, "twice")),
    make_doc(None, random_text(70, "nameless"), source=None),
    make_doc(2**62, random_text(30_000, "long"), None),
    make_doc(9006, "z" * 50_000),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return (
        spark.createDataFrame(rows, COLUMNS)
        .coalesce(2)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )
