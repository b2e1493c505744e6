"""Counts that describe a text, as built-in expressions. None costs more than sorting the text's words."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.llm.corpus import WORD_PATTERN, let

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text, which must not be null.

    ``n_words`` and ``word_chars`` count what lies between ASCII white space. ``n_symbols``, ``n_capitals`` and
    ``n_non_letters`` count characters of those words. ``n_lines`` have a word, and ``n_dup_lines`` of them equal an
    earlier line. ``n_repeat_words`` lie in a three-word window that the text holds more than once.
    """

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), counts)


def _count_repeated_words(words: Column) -> Column:
    """Windows are first sorted as numbers, a hash above a start. The few with equal hashes are then sorted as text."""

    def window(start: Column) -> list[Column]:
        return [words[start + step if step else start] for step in range(WINDOW_WORDS)]

    def as_number(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(start)

    def as_text(number: Column) -> Column:
        start = number.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    numbers = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), as_number)
    candidates = F.transform(
        _items_with_duplicate_keys(numbers, lambda number: F.shiftright(number, 32)),
        as_text,
    )
    starts = _items_with_duplicate_keys(
        candidates, lambda candidate: candidate["phrase"]
    )["start"]
    covered = F.transform(
        starts, lambda start: F.array(*(start + step for step in range(WINDOW_WORDS)))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key, by which they sort, another item has too."""

    def has_equal_neighbour(ordered: Column, item: Column, place: Column) -> Column:
        return (key(item) == key(F.get(ordered, place - 1))) | (
            key(item) == key(F.get(ordered, place + 1))
        )

    return let(
        F.sort_array(items),
        lambda ordered: F.filter(ordered, partial(has_equal_neighbour, ordered)),
    )
