"""Test correctness and partition balance when a hot key or duplicate group accounts for a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.quality import queries as quality
from reelmart.reports import queries as reports
from reelmart.star import queries as star
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    get_query_plan,
    settings,
    collect_tuples,
)

ROW_COUNT = 3000


def get_skewed_key(row_index: int, hot_key_offset: int, num_other_keys: int) -> int:
    """Return the hot key (1) for every third row and one of the other keys for the rest."""
    return 1 if row_index % 3 == hot_key_offset else 2 + row_index % num_other_keys


@pytest.fixture(scope="module")
def skewed_shop(tmp_path_factory) -> str:
    rentals = [
        shop.make_rental(
            n, copy=get_skewed_key(n, 0, 190), customer=get_skewed_key(n, 1, 205)
        )
        for n in range(ROW_COUNT)
    ]
    payments = [
        shop.make_payment(
            n,
            rental=get_skewed_key(n, 0, ROW_COUNT),
            customer=get_skewed_key(n, 1, 205),
        )
        for n in range(ROW_COUNT)
    ]
    return shop.write(
        tmp_path_factory.mktemp("skewed"),
        rentals=rentals
        + [shop.make_rental(7, back=None, seen="2024-05-24")] * (ROW_COUNT // 2),
        payments=payments + [payments[7]] * (ROW_COUNT // 2),
        rental_customers=[shop.customer(n) for n in range(1, 200)],
        inventory=[(n, 1 + n % 2, 1 + n % 2) for n in range(1, 200)],
    )


@pytest.fixture
def fixed_tasks(spark, nothing_is_small):
    """Disable adaptive query execution so Spark does not coalesce these small partitions and hide skew."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.parametrize("query", [star.fact_rental, star.fact_payment])
def test_hot_keys_are_distributed_across_partitions(
    spark, skewed_shop, fixed_tasks, query
):
    fact_df = query(spark, skewed_shop)
    assert_matches_reference(fact_df, query.__name__, skewed_shop)
    partition_counts = Counter(
        row[-1]
        for row in collect_tuples(fact_df.withColumn("task", F.spark_partition_id()))
    )
    assert max(partition_counts.values()) < ROW_COUNT / 4


@pytest.mark.parametrize(
    "query",
    [reports.category_popularity, reports.store_scorecard, quality.dropped_row_audit],
)
def test_results_match_reference_without_broadcast(
    spark, skewed_shop, nothing_is_small, query
):
    result_df = query(spark, skewed_shop)
    assert_matches_reference(result_df, query.__name__, skewed_shop)
    assert "Broadcast" not in get_query_plan(result_df)
