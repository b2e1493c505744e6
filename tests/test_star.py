"""Tests for dimension, bridge and fact tables under the default and strict rule sets."""

from datetime import date

import pytest

from reelmart.sources.source import Source
from reelmart.star import queries
from reelmart.star.calendar import calendar_dates
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    collect_by_key,
    get_query_plan,
    public_functions,
    collect_tuples,
)


@pytest.mark.parametrize("query", public_functions(queries))
@pytest.mark.parametrize("source", ["extracts", "odd_shop"])
def test_table_matches_reference(spark, request, source, query):
    source_dir = request.getfixturevalue(source)
    assert_matches_reference(query(spark, source_dir), query.__name__, source_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.dim_customer,
        queries.bridge_film_actor,
        queries.fact_rental,
        queries.fact_payment,
    ],
)
def test_plan_avoids_broadcast_single_partition_and_python_udfs(
    spark, odd_shop, nothing_is_small, query
):
    result_df = query(spark, odd_shop)
    assert_matches_reference(result_df, query.__name__, odd_shop)
    assert not any(
        node in get_query_plan(result_df)
        for node in ("Broadcast", "SinglePartition", "Python")
    )


def test_durations_differ_between_rule_sets(spark, odd_shop):
    measures = ("actual_duration_days", "days_overdue", "is_late_return")
    default = collect_by_key(
        queries.fact_rental(spark, odd_shop), "rental_id", *measures
    )
    strict = collect_by_key(
        queries.fact_rental_strict(spark, odd_shop), "rental_id", *measures
    )
    assert {
        rental_id: (default[rental_id], strict[rental_id])
        for rental_id in (1, 2, 3, 4, 5, 7)
    } == {
        1: ((3, 0, 0), (3, 0, 0)),
        2: ((6, 3, 1), (6, 3, 1)),
        3: ((None, None, 0), (None, None, None)),
        4: ((3, 0, 0), (4, 1, 1)),
        5: ((-1, 0, 0), (0, 0, 0)),
        7: ((None, None, 0), (None, 0, 0)),
    }
    assert (
        9 not in default
    ), "an older version must not stand in for one that doesn't resolve"


def test_payment_uses_inventory_store_by_default_and_staff_store_when_strict(
    spark, odd_shop
):
    default = collect_by_key(
        queries.fact_payment(spark, odd_shop), "payment_id", "store_key"
    )
    strict = collect_by_key(
        queries.fact_payment_strict(spark, odd_shop), "payment_id", "store_key"
    )
    paid_at_other_store = 3
    missing_rental = 5
    unknown_inventory_store = 7
    null_inventory_store = 8
    assert (default[paid_at_other_store], strict[paid_at_other_store]) == (1, 2)
    assert default[missing_rental] == default[null_inventory_store] == 2
    assert default[unknown_inventory_store] is None


def test_name_capitalization_depends_on_rule_set(spark, odd_shop):
    assert collect_by_key(
        queries.dim_actor(spark, odd_shop), "actor_key", "full_name"
    ) == {
        1: None,
        2: "Mary-Ann O'Brien",
        3: "Ana Maria Élan",
    }
    assert collect_by_key(
        queries.dim_actor_strict(spark, odd_shop), "actor_key", "full_name"
    ) == {
        1: None,
        2: "Mary-ann O'brien",
        3: "\tana maria Élan",
    }


def test_calendar_accepts_explicit_date_range(spark, clean_shop):
    dates_df = calendar_dates(
        Source.from_extracts(spark, clean_shop), date(2024, 2, 28), date(2024, 3, 3)
    )
    assert collect_by_key(
        dates_df, "date_key", "day_of_week", "day_name", "is_weekend"
    ) == {
        -1: (None, "Not Yet Returned", None),
        20240228: (4, "Wednesday", 0),
        20240229: (5, "Thursday", 0),
        20240301: (6, "Friday", 0),
        20240302: (7, "Saturday", 1),
        20240303: (1, "Sunday", 1),
    }


@pytest.mark.parametrize(
    "query", [queries.dim_date_observed, queries.dim_date_calendar]
)
def test_dim_date_has_only_sentinel_row_without_transactions(spark, tmp_path, query):
    assert collect_tuples(
        query(spark, shop.write(tmp_path, **shop.EMPTY_DATASET)), "date_key"
    ) == [(-1,)]
