"""Cleaning and comparing names, titles and emails."""

import re
import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Cleaner = Callable[[Column], Column]

# Characters with the Unicode White_Space property.
_TYPOGRAPHIC_SPACES = "".join(map(chr, range(0x2000, 0x200B)))
WHITE_SPACE = (
    f"\t\n\v\f\r \x85\xa0\u1680{_TYPOGRAPHIC_SPACES}\u2028\u2029\u202f\u205f\u3000"
)

# Code points from the end of ASCII to the end of kana, covering the scripts with precomposed accented letters.
_ACCENTED_SCRIPTS = range(0x80, 0x3100)


def unchanged(text: Column) -> Column:
    """Return the text as is (a no-op cleaner)."""
    return text


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020), preserving tabs and no-break spaces."""
    return F.trim(text)


def strip_white_space(text: Column) -> Column:
    """Trim all leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Title-case each run of letters: ``o'BRIEN 3rd`` becomes ``O'Brien 3Rd``."""
    # initcap only treats spaces as word boundaries, so temporarily insert one after each non-letter.
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest: ``MARY-ANN`` becomes ``Mary-ann``."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def full_name(
    cleaner: Cleaner,
    first_name_col: str = "first_name",
    last_name_col: str = "last_name",
) -> Column:
    """Join the cleaned first and last names with a space. Return null if either is null."""
    return F.concat(
        cleaner(F.col(first_name_col)), F.lit(" "), cleaner(F.col(last_name_col))
    )


def decode(code: Column, labels: dict[int, str], default: str | None = None) -> Column:
    """Map a code to its label, using ``default`` for unmapped and null codes."""
    matches = (F.when(code == value, label) for value, label in labels.items())
    return F.coalesce(*matches, F.lit(default))


def fold(text: Column) -> Column:
    """Normalize text to a comparison key that ignores only case and accents.

    An accent-insensitive collation would also equate different kinds of whitespace, and grouping by a
    collated string prevents hash aggregation.
    """
    lowercased = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lowercased, *_accented_letters()), r"\p{Mn}", ""
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, lowercased).otherwise(unaccented)


@cache
def _accented_letters() -> tuple[str, str]:
    """Return the ``translate`` arguments that map lowercase accented and positional forms to their base letters."""
    letters = (
        letter
        for letter in map(chr, _ACCENTED_SCRIPTS)
        if letter.isalpha() and letter == letter.lower()
    )
    base_by_letter = {
        letter: base for letter in letters if (base := _base_letter(letter)) != letter
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())


def _base_letter(letter: str) -> str:
    base, *accents = unicodedata.normalize("NFD", letter)
    if not all(map(unicodedata.combining, accents)):
        return letter
    # Letters with a stroke, such as ø or ł, have no decomposition, so parse the base from the Unicode name.
    if stroke_match := re.fullmatch(
        "LATIN SMALL LETTER ([A-Z]) WITH .*STROKE", unicodedata.name(base, "")
    ):
        return stroke_match[1].lower()
    # Case folding unifies forms that share an uppercase letter, such as the two sigmas.
    return base.casefold() if len(base.casefold()) == 1 else base
