"""Tests for the business reports and approximate queries."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from reelmart.reports import queries
from reelmart.reports.estimates import RENTAL_KEYS
from reelmart.sources.extracts import extract_path
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    collect_by_key,
    run_reference_query,
    get_query_plan,
    public_functions,
    collect_tuples,
)

APPROXIMATE_QUERIES = [
    queries.approx_category_customers,
    queries.approx_duration_percentiles,
    queries.approx_heavy_keys,
]
UNORDERED_QUERIES = [
    queries.store_month_scorecard,
    queries.revenue_period_totals,
    queries.rental_payment_balance,
    queries.daily_rentals_on_loan,
    queries.film_stock_utilization,
    queries.customer_cohort_retention,
]


@pytest.fixture(params=["extracts", "odd_shop"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", public_functions(queries, but=APPROXIMATE_QUERIES))
def test_report_matches_reference_query(spark, source_dir, query):
    report_df = query(spark, source_dir)
    assert_matches_reference(
        report_df, query.__name__, source_dir, in_order=query not in UNORDERED_QUERIES
    )
    assert not any(
        operator in get_query_plan(report_df)
        for operator in ("CartesianProduct", "NestedLoop", "Python")
    )


@pytest.mark.parametrize(
    "query", [queries.unreturned_exposure, queries.revenue_period_totals]
)
def test_grand_totals_are_zero_for_empty_dataset(spark, tmp_path, query):
    (row,) = query(spark, shop.write(tmp_path, **shop.EMPTY_DATASET)).collect()
    assert row[-2:] == (0, 0)


@pytest.mark.parametrize(
    "query",
    [queries.staff_performance, queries.geographic_activity, queries.store_scorecard],
)
def test_combining_fact_tables_does_not_fan_out(spark, clean_shop, query):
    assert collect_tuples(query(spark, clean_shop), "total_rentals", "total_revenue")[
        0
    ] == (3, 6)


def test_strict_durations_use_calendar_days_and_normalized_category_names(
    spark, tmp_path
):
    rentals = [
        shop.make_rental(1, "2024-05-24 23:00", "2024-05-25 01:00"),
        shop.make_rental(2, back="2024-05-26 09:00"),
    ]
    lookups = [*shop.CLEAN_DATASET["lookups"][:4], (41, "category", " dráma ", None)]
    report_df = queries.duration_by_film_strict(
        spark, shop.write(tmp_path, rentals=rentals, lookups=lookups)
    )
    assert collect_tuples(report_df) == [
        ("Drama", 1, "harbour lights", 3, Decimal("1.50"), 4)
    ]


def test_overlapping_rentals_do_not_double_count_days_on_loan(spark, clean_shop):
    utilization = collect_by_key(
        queries.film_stock_utilization(spark, clean_shop),
        "film_id",
        "idle_copies",
        "days_on_loan",
    )
    assert utilization == {1: (0, 7), 2: (1, 0)}


def test_no_dated_rentals_yields_null_utilization_and_no_cohorts(spark, tmp_path):
    source_dir = shop.write(tmp_path, rentals=[shop.make_rental(1, out=None)])
    assert collect_tuples(
        queries.film_stock_utilization(spark, source_dir), "utilization_pct"
    ) == [(None,), (None,)]
    assert queries.customer_cohort_retention(spark, source_dir).collect() == []


def test_rentals_are_fully_attributed_to_each_bridge_table_match(spark, clean_shop):
    assert collect_by_key(
        queries.category_popularity(spark, clean_shop), "category_id", "total_rentals"
    ) == {40: 3, 41: 3}
    assert collect_tuples(
        queries.top_actors(spark, clean_shop), "films_count", "total_rentals"
    ) == [(1, 3)]


def test_days_since_rental_uses_as_of_date(spark, clean_shop):
    assert collect_tuples(
        queries.unreturned_rentals(spark, clean_shop, date(2024, 5, 20)),
        "days_since_rental",
    ) == [(-4,)]


def test_report_reads_only_required_tables_and_columns(spark, extracts):
    report_df = queries.monthly_revenue(spark, extracts)
    assert {path.rpartition("/")[2] for path in report_df.inputFiles()} == {
        "payments.parquet",
        "rental_customers.parquet",
    }
    assert "ReadSchema: struct<customer_id:bigint>" in get_query_plan(report_df)
    assert "staff_id" not in get_query_plan(report_df)


def test_approx_customer_counts_are_within_tolerance(spark, warehouse, source_dir):
    exact_counts = run_reference_query("filed_rentals", source_dir).query(
        "filed",
        """SELECT category_id, coalesce(strftime(rental_date, '%Y%m')::INT, 0), count(*), count(DISTINCT customer_id)
        FROM filed WHERE rental_date IS NOT NULL GROUP BY category_id, ROLLUP (strftime(rental_date, '%Y%m'))""",
    )
    approx_counts = sorted(
        collect_tuples(queries.approx_category_customers(spark, source_dir, warehouse))
    )
    assert approx_counts == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in sorted(exact_counts.fetchall())
    ]
    assert dict(warehouse["category_month_customers"].dtypes)["customers"] == "binary"


def test_approx_percentiles_are_within_rank_error_bound(spark, source_dir):
    valid_rentals = run_reference_query("filed_rentals", source_dir).filter(
        "return_date >= rental_date"
    )
    durations = dict(
        valid_rentals.aggregate(
            "category_id, list(return_date - rental_date)"
        ).fetchall()
    )
    percentile_rows = collect_tuples(
        queries.approx_duration_percentiles(spark, source_dir)
    )
    assert {row[:2] for row in percentile_rows} == {
        (category_id, len(values)) for category_id, values in durations.items()
    }
    for category_id, count, *estimates in percentile_rows:
        hours = sorted(
            duration / timedelta(hours=1) for duration in durations[category_id]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(hours, estimate - 1e-6)
            upper_rank = bisect_right(hours, estimate + 1e-6)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * count + 1
                and upper_rank >= (quantile - 0.001) * count - 1
            )


def test_approx_heavy_keys_includes_heavy_hitters_and_excludes_rare_keys(
    spark, source_dir
):
    rentals = pq.read_table(extract_path(source_dir, "rentals"))
    exact_counts = Counter(
        (key, value)
        for key in RENTAL_KEYS
        for value in rentals[key].drop_null().to_pylist()
    )
    heavy_hitters = {
        (key, value): counts
        for key, value, *counts in collect_tuples(
            queries.approx_heavy_keys(spark, source_dir)
        )
    }
    assert heavy_hitters.keys() >= {
        key
        for key, row_count in exact_counts.items()
        if row_count >= 0.01 * len(rentals)
    }
    for key, counts in heavy_hitters.items():
        assert exact_counts[key] >= 0.005 * len(rentals)
        assert counts == [
            pytest.approx(exact_counts[key], abs=0.005 * len(rentals)),
            len(rentals),
        ]
