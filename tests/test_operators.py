"""Test the generic operators against brute-force reference results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmart.operators import clustering, profiling
from reelmart.operators.coercion import coerce, failed_casts
from reelmart.operators.components import connected_components
from reelmart.operators.contracts import (
    Contract,
    ColumnContract,
    column_report,
    validate,
)
from reelmart.operators.distinct import partial_distinct_counts
from reelmart.operators.frames import literal_rows
from reelmart.operators.frequent import frequent_values
from reelmart.operators.integrity import (
    broken_keys,
    count_orphan_keys,
    count_duplicate_keys,
)
from reelmart.operators.keys import DenseKeys
from reelmart.operators.lookup import Link, apply_lookups, lookup, anti_join_keys
from reelmart.operators.ranking import with_group_rank
from reelmart.operators.sizes import is_broadcastable
from reelmart.operators.versions import get_latest_versions, get_newer_versions
from reelmart.storage.tables import SchemaError, Table
from tests.helpers import collect_by_key, get_query_plan, settings, collect_tuples


def test_literal_rows_round_trips_values(spark):
    rows = [(f"name {i}", i) for i in range(30)] + [(None, None)]
    assert (
        collect_tuples(literal_rows(spark, rows, name="string", number="int")) == rows
    )
    assert literal_rows(spark, [], name="string").collect() == []


def test_get_latest_versions_preserves_nulls_in_latest_record(spark):
    rows = [(1, "old", 1), (1, None, 2), (1, None, 2), (2, "only", 1)]
    latest_df = get_latest_versions(
        literal_rows(spark, rows, id="int", value="string", version="int"),
        "id",
        "version",
    )
    assert collect_by_key(latest_df, "id", "value", "version") == {
        1: (None, 2),
        2: ("only", 1),
    }


def test_get_newer_versions_returns_only_records_newer_than_ledger(spark):
    ledger_df = literal_rows(
        spark, [(1, 1), (1, 5), (2, 5), (3, 5)], id="int", version="int"
    )
    batch_df = literal_rows(
        spark, [(1, 4), (2, 5), (3, 6), (3, 7), (4, 1)], id="int", version="int"
    )
    newer_df = get_newer_versions(batch_df, ledger_df, "id", "version")
    assert collect_by_key(newer_df, "id", "version", "previous.version") == {
        3: (7, 5),
        4: (1, None),
    }


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [2**63 - 1, -(2**63), -1, 0, 4095, 4096, 65535, 65536],
        list(range(-200_000, 400_000, 97)),
        random.Random(1).sample(range(-(2**61), 2**61), 700),
    ],
    ids=["none", "extremes", "dense", "scattered"],
)
def test_dense_keys_match_global_ranking(spark, ids):
    df = spark.createDataFrame([(value,) for value in ids], "id bigint").repartition(5)
    keyed_df = DenseKeys(df, "id", after=10).assign(df, "key")
    assert keyed_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert collect_by_key(keyed_df, "id", "key") == {
        value: rank for rank, value in enumerate(sorted(ids), start=11)
    }
    assert "SinglePartition" not in get_query_plan(keyed_df)


def test_distinct_counts_are_exact_across_bigint_range(spark):
    values = [
        None,
        2**63 - 1,
        -(2**63),
        *range(-130, 130),
        *random.Random(2).choices(range(-500, 500), k=600),
    ]
    df = spark.createDataFrame(
        [(value, i % 3) for i, value in enumerate(values)], "id bigint, part int"
    )
    counts_df = (
        partial_distinct_counts(df, "id", "part").groupBy("part").sum("distinct_values")
    )
    assert dict(counts_df.collect()) == {
        part: len(set(values[part::3]) - {None}) for part in range(3)
    }


def test_group_ranks_are_consecutive_and_ordered_by_count(spark):
    df = spark.range(3000).select(
        (F.col("id") % 2).alias("list"), (F.col("id") % 7).alias("votes"), "id"
    )
    ranked_rows = sorted(
        collect_tuples(
            with_group_rank(df, "list", "votes", "id"), "list", "position", "votes"
        )
    )
    for group_rows in (ranked_rows[:1500], ranked_rows[1500:]):
        assert [position for _, position, _ in group_rows] == list(range(1, 1501))
        assert all(row[2] >= next_row[2] for row, next_row in pairwise(group_rows))


def create_skewed_df(spark, num_rows=30_000):
    """Create a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(num_rows).select(row_id, key.alias("key"))


def test_frequent_values_finds_hot_keys_with_approximate_counts(spark):
    frequent_rows = frequent_values(
        create_skewed_df(spark), ["id", "key"], share=0.01
    ).collect()
    hot_keys = {
        (row.column_name, row.key_value, row.total_rows) for row in frequent_rows
    }
    assert hot_keys == {("key", 7, 30_000), ("key", None, 30_000)}
    assert all(
        row.approx_rows == pytest.approx(10_000, abs=60) for row in frequent_rows
    )
    assert (
        frequent_values(create_skewed_df(spark, 0), ["key"], share=0.01).collect() == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "threshold", ["10m", "300k", "-1"], ids=["small table", "few rows", "both large"]
)
def test_lookup_matches_plain_join(spark, how, threshold):
    df = create_skewed_df(spark)
    lookup_df = spark.range(1, 300_000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    expected = Counter(collect_tuples(df.join(lookup_df, "key", how)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            Counter(
                collect_tuples(
                    lookup(df, lookup_df, "key", how, spread_by="id", origin=df)
                )
            )
            == expected
        )


def test_lookup_distributes_hot_keys_without_broadcasting_large_tables(
    spark, nothing_is_small
):
    df = create_skewed_df(spark)
    lookup_df = spark.range(1000).toDF("key").distinct()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(df, lookup_df, "key", "left", spread_by="id")
        partition_counts = Counter(
            collect_tuples(
                joined_df.select(F.spark_partition_id(), "key"), "SPARK_PARTITION_ID()"
            )
        )
        assert "Broadcast" not in get_query_plan(joined_df)
    assert max(partition_counts.values()) < 30_000 / 4


@pytest.mark.parametrize(
    "threshold", ["100m", "1m", "-1"], ids=["few keys", "few rows", "both large"]
)
def test_anti_join_keys_returns_unmatched_rows_at_any_broadcast_threshold(
    spark, threshold
):
    df = spark.range(-3, 6)
    keys_df = spark.range(0, 1_000_000, 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert sorted(collect_tuples(anti_join_keys(df, keys_df, origin=df))) == [
            (-3,),
            (-2,),
            (-1,),
            (1,),
            (3,),
            (5,),
        ]


def test_dataframe_of_unknown_size_is_not_broadcastable(spark):
    assert is_broadcastable(spark.range(10))
    assert not is_broadcastable(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1100), 100)
    chain_edges = [*pairwise(range(200)), *pairwise(shuffled)]
    star_edges = [(5000, leaf) for leaf in range(2000, 2100)]
    edges = (
        chain_edges
        + star_edges
        + [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(90)]
    )
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = {
        node: (min(component), len(component)) for node, component in components.items()
    }
    assert collect_by_key(components_df, "node", "smallest", "size") == expected


@pytest.mark.parametrize(
    ("distinct_points", "clusters_found"), [(0, 0), (3, 3), (5, 5), (6, 5)]
)
def test_cluster_count_is_min_of_k_and_distinct_points(
    spark, distinct_points, clusters_found
):
    points_df = spark.range(distinct_points * 4).select(
        F.pow(100, F.floor(F.col("id") / 4)).alias("x")
    )
    labels = {
        cluster
        for (cluster,) in collect_tuples(
            clustering.with_cluster(points_df, ["x"], 5), "cluster"
        )
    }
    assert labels == set(range(1, clusters_found + 1))


ITEMS = Table("items", {"id": "bigint", "price": "decimal(12,2)", "note": "string"})
ITEM_CONTRACT = Contract(
    ITEMS,
    (
        ColumnContract("id", unique=True),
        ColumnContract("price", "price > 0"),
        ColumnContract("note", required=False),
    ),
)


def test_validate_counts_violations_per_check_and_invalid_rows_once(spark):
    df = literal_rows(
        spark,
        [(1, "1", "a"), (1, "2", None), (None, "0", None), (None, None, "b")],
        **ITEMS.columns,
    )
    validation_df = validate(df.withColumn("extra", F.lit(1)), ITEM_CONTRACT)
    assert set(
        collect_tuples(validation_df, "column_name", "check_name", "violations")
    ) == {
        ("id", "not_null", 2),
        ("id", "unique", 1),
        ("price", "not_null", 1),
        ("price", "value", 1),
    }
    assert set(collect_tuples(validation_df, "row_count", "bad_rows")) == {(4, 2)}


@pytest.mark.parametrize("unique", [(), ("note",), ("id", "price", "note")])
def test_validate_counts_duplicates_for_any_number_of_unique_columns(spark, unique):
    items = [
        (1, "1", "a"),
        (1, "1", "A"),
        (65, "1", "a"),
        (-63, None, "a"),
        (None, None, "a"),
        (None, "2", None),
    ]
    contract = Contract(
        ITEMS,
        tuple(
            ColumnContract(column, unique=column in unique) for column in ITEMS.columns
        ),
    )
    validation_df = validate(literal_rows(spark, items, **ITEMS.columns), contract)
    duplicate_counts = collect_by_key(
        validation_df.filter("check_name = 'unique'"), "column_name", "violations"
    )
    assert duplicate_counts == {
        column: {"id": 1, "price": 2, "note": 3}[column] for column in unique
    }
    assert set(collect_tuples(validation_df, "row_count", "bad_rows")) == {(6, 3)}
    empty_validation_df = validate(ITEMS.empty(spark), contract)
    assert collect_tuples(empty_validation_df, "violations", "row_count") == [
        (0, 0)
    ] * (3 + len(unique))


def test_validate_rejects_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaError, match="price is double, not decimal.*note is missing"
    ):
        validate(literal_rows(spark, [], id="bigint", price="double"), ITEM_CONTRACT)


def test_column_report_treats_two_nulls_as_duplicates(spark):
    def collect_report(rows):
        report_df = column_report(
            [(literal_rows(spark, rows, **ITEMS.columns), ITEM_CONTRACT)]
        )
        return collect_by_key(
            report_df, "column_name", "has_nulls", "is_unique", "value_checks", "status"
        )

    assert collect_report([(1, "1", None), (1, "2", None), (9, "3", "a")]) == {
        "id": (False, False, 0, "FAIL"),
        "price": (False, True, 1, "PASS"),
        "note": (True, False, 0, "PASS"),
    }
    assert collect_report([])["id"] == (False, True, 0, "PASS")


def test_coerce_counts_failed_casts_only_for_non_null_inputs(spark):
    # Synthetic, deliberately malformed strings.
    raw_rows = [("1", "2.50", "ok"), ("n/a", "(2.49)", None), (None, "1e99", "")]
    raw_df = literal_rows(spark, raw_rows, **dict.fromkeys(ITEMS.columns, "string"))
    coerced_df = coerce(raw_df, ITEMS)
    assert collect_tuples(coerced_df.drop("failed")) == [
        (1, Decimal("2.50"), "ok", 0),
        (None, None, None, 2),
        (None, None, "", 1),
    ]
    assert dict(collect_tuples(failed_casts(coerced_df))) == {
        "id": 1,
        "price": 2,
        "note": 0,
    }
    with pytest.raises(SchemaError, match="note is missing"):
        coerce(raw_df.drop("note"), ITEMS)


def test_count_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [(1, None), (1, None), (2, "a"), (2, "A"), (2, "a"), (None, "b")]
    df = literal_rows(spark, rows, id="int", note="string")
    assert collect_tuples(count_duplicate_keys(df, ["id"])) == [(3, 2, 3, 1)]


def test_broken_keys_counts_duplicate_and_partially_null_keys(spark):
    pairs_df = literal_rows(
        spark, [(1, 1), (1, 1), (1, 2), (2, None)], a="int", b="bigint"
    )
    unique_keys = [("pairs", ["a", "b"]), ("pairs", ["a"]), ("empty", ["a"])]
    violations_df = broken_keys(
        {"pairs": pairs_df, "empty": pairs_df.limit(0)}, unique_keys
    )
    assert set(collect_tuples(violations_df)) == {
        ("pairs", "a,b", 2),
        ("pairs", "a", 2),
        ("empty", "a", 0),
    }


def test_count_orphan_keys_skips_nulls_but_reports_all_null_columns(spark):
    child_df = literal_rows(
        spark, [(1, None), (9, None), (9, None), (None, None)], used="int", unused="int"
    )
    parent_df = literal_rows(spark, [(1,), (1,)], id="bigint")
    foreign_keys = [("child", "used", "parent"), ("child", "unused", "parent")]
    violations_df = count_orphan_keys(
        {"child": child_df}, {"parent": parent_df}, foreign_keys
    )
    assert collect_by_key(
        violations_df, "column_name", "rows_checked", "violations"
    ) == {"used": (3, 2), "unused": (0, 0)}


def test_profile_sorts_columns_by_null_count_then_position(spark):
    df = spark.range(1200).selectExpr(
        "boolean(nullif(id, 0)) AS c", "int(NULL) AS b", "int(NULL) AS a"
    )
    profiles_df = profiling.profile_tables({"full": df, "empty": df.limit(0)})
    assert set(collect_tuples(profiles_df)) == {
        ("full", 1200, 1198, 2401, Decimal("66.69"), "b (1,200), a (1,200), c (1)"),
        ("empty", 0, 0, 0, Decimal("0.00"), "—"),
    }


def test_apply_lookups_computes_one_frequency_sketch_for_all_join_keys(
    spark, nothing_is_small
):
    df = spark.range(1000).selectExpr(
        "id AS row_id", "id % 2 AS first_id", "id % 3 AS second_id"
    )
    lookup_specs = [
        Link(key, spark.range(3).toDF(key).distinct, required=True)
        for key in ("first_id", "second_id")
    ]
    with patch(
        "reelmart.operators.lookup.frequent_values", wraps=frequent_values
    ) as frequent_values_spy:
        assert (
            apply_lookups(df, lookup_specs * 2, spread_by="row_id", origin=df).count()
            == 1000
        )
    assert frequent_values_spy.call_count == 1
