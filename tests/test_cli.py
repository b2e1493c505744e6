"""End-to-end CLI tests, from extracts to reports."""

import pytest

from reelmart.cli import EXIT_REJECTED, main
from reelmart.session import SHUFFLE_PARTITIONS, tune_shuffle_partitions
from tests import shop
from tests.helpers import settings


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run_cli


def test_cli_commands_end_to_end(run, tmp_path, clean_shop):
    snapshot = tmp_path / "snapshot"
    warehouse = tmp_path / "warehouse"
    feed = tmp_path / "feed"
    assert "TOTAL" in run("snapshot", snapshot, "--extracts", clean_shop)
    assert "FAIL" not in run(
        "load", warehouse, "--snapshot", snapshot, "--database", "shop"
    )
    assert "Harbour Lights" in run(
        "report", warehouse, "unreturned_rentals", "--as-of", "2024-06-01"
    )
    assert "One row per charge" in run("tables", warehouse)
    assert "return_date (1)" in run("profile", warehouse, "--snapshot", snapshot)
    assert "FAIL" not in run("validate", warehouse)
    assert "recency_days" in run("learn", warehouse, "segments", "--snapshot", snapshot)

    shop.write_extract(
        feed / "new.parquet",
        "payments",
        [shop.make_payment(1), shop.make_payment(3, "10.00")],
    )
    run("stream", warehouse, "payment-fact", "--snapshot", snapshot, "--feed", feed)
    assert "16.00" in run(
        "sql", warehouse, "SELECT sum(payment_amount) FROM fact_payment"
    )
    assert "-10.00" in run("reconcile", warehouse, "--extracts", clean_shop)
    assert "obsolete" in run(
        "drift", warehouse, "--extracts", clean_shop, "--corrections", clean_shop
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "5"}):
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "5"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "8192"


def test_rejected_load_returns_dedicated_exit_code(spark, tmp_path, odd_shop):
    assert (
        main(["load", str(tmp_path), "--extracts", odd_shop, "--mode", "gated"], spark)
        == EXIT_REJECTED
    )
