"""Tests for column functions against hand-computed values and Python equivalents."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.functions import dates, measures, text
from reelmart.operators.frames import literal_rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate_function(spark, function, rows, *dtypes):
    columns = {f"argument_{position}": dtype for position, dtype in enumerate(dtypes)}
    results = (
        literal_rows(spark, rows, **columns)
        .select(function(*map(F.col, columns)))
        .collect()
    )
    return [result for (result,) in results]


def evaluate_on_strings(spark, function, *values):
    return evaluate_function(spark, function, [(value,) for value in values], "string")


@few_examples
@given(
    st.lists(st.text("abZéÉßжЖ3'’- \t\n\xa0", max_size=12), min_size=20, max_size=20)
)
def test_title_case_matches_python(spark, values):
    assert evaluate_on_strings(spark, text.title_case, *values) == [
        value.title() for value in values
    ]


def test_title_case_preserves_caseless_scripts_and_nulls(spark):
    assert evaluate_on_strings(spark, text.title_case, "アイ ウ", None) == [
        "アイ ウ",
        None,
    ]


def test_strip_removes_surrounding_whitespace_and_trim_removes_only_spaces(spark):
    padded = " \t\xa0a  b\N{IDEOGRAPHIC SPACE}\n "
    assert evaluate_on_strings(spark, text.strip_white_space, padded, " \t") == [
        "a  b",
        "",
    ]
    assert evaluate_on_strings(spark, text.trim_spaces, padded) == [padded[1:-1]]


def test_capitalize_first_uppercases_only_first_character(spark):
    assert evaluate_on_strings(
        spark, text.capitalize_first, "MARY-ANN", "\tJO", "élan", ""
    ) == ["Mary-ann", "\tjo", "Élan", ""]


def test_fold_normalizes_case_and_accents_but_preserves_whitespace(spark):
    same = evaluate_on_strings(
        spark, text.fold, "José", "JOSÉ", "jose\N{COMBINING ACUTE ACCENT}", "jose"
    )
    different = evaluate_on_strings(
        spark, text.fold, "jose", " jose", "\xa0jose", "\tjose"
    )
    assert set(same) == {"jose"}
    assert len(set(different)) == 4
    assert evaluate_on_strings(spark, text.fold, "ЙЁ", "ガ") == ["ие", "カ"]
    assert evaluate_on_strings(spark, text.fold, "ΟΔΟΣ@x", "οδοσ@x", "Øǿ Łł Đħ") == [
        "οδοσ@x",
        "οδοσ@x",
        "oo ll dh",
    ]


@few_examples
@given(
    st.lists(
        st.tuples(*[st.datetimes(datetime(2024, 3, 8), datetime(2024, 3, 13))] * 2),
        min_size=20,
        max_size=20,
    )
)
def test_durations_match_python_across_dst_transition(spark, intervals):
    rows = [(str(start), str(end)) for start, end in intervals]
    dtypes = ("timestamp_ntz",) * 2
    assert evaluate_function(spark, dates.elapsed_days, rows, *dtypes) == [
        (end - start).days for start, end in intervals
    ]
    assert evaluate_function(spark, dates.calendar_days, rows, *dtypes) == [
        (end.date() - start.date()).days for start, end in intervals
    ]
    expected_hours = [(end - start) / timedelta(hours=1) for start, end in intervals]
    assert evaluate_function(
        spark, dates.elapsed_hours, rows, *dtypes
    ) == pytest.approx(expected_hours)


def test_elapsed_days_has_microsecond_precision(spark):
    end_times = [
        "2024-03-10 02:29:59.999999",
        "2024-03-11 02:29:59.999999",
        "2024-03-11 02:30:00",
        None,
    ]
    rows = [("2024-03-10 02:30:00", end) for end in end_times]
    assert evaluate_function(
        spark, dates.elapsed_days, rows, "timestamp_ntz", "timestamp_ntz"
    ) == [-1, 0, 1, None]


def test_date_keys_round_trip(spark):
    assert evaluate_function(
        spark, dates.date_key, [("2024-02-29 23:59:59",), (None,)], "timestamp_ntz"
    ) == [20240229, None]
    keys = [(20240229,), (-1,), (None,)]
    assert evaluate_function(spark, dates.date_of_key, keys, "int") == [
        date(2024, 2, 29),
        None,
        None,
    ]
    assert evaluate_function(spark, dates.month_of_key, keys, "int") == [202402, -1, -1]


def test_each_day_returns_only_start_date_for_reversed_range(spark):
    assert evaluate_function(
        spark, dates.each_day, [("2024-03-01", "2024-02-01")], "date", "date"
    ) == [date(2024, 3, 1)]


def test_ratio_rounds_exact_halves_away_from_zero(spark):
    rows = [(201, 200), (-201, 200), (100_499_999_999, 100_000_000_000), (1, 0)]
    quotients = evaluate_function(
        spark, lambda a, b: measures.ratio(a, b, 2), rows, "bigint", "bigint"
    )
    assert quotients == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]


def test_excess_over_propagates_null(spark):
    assert evaluate_function(
        spark, measures.excess_over, [(5, 3), (2, 3), (None, 3)], "int", "int"
    ) == [2, 0, None]


def test_one_cent_difference_is_out_of_tolerance(spark):
    differences = [("0.00",), ("0.01",), ("-0.01",)]
    assert evaluate_function(
        spark, measures.within_tolerance, differences, "decimal(12,2)"
    ) == [True, False, False]
