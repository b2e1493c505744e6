"""Tests for the models on holdout data and on datasets too small for training."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from reelmart.models import queries
from reelmart.models.demand import forecast_chain
from reelmart.models.recommendations import recommend_films
from tests import shop
from tests.helpers import collect_by_key, run_reference_query, settings, collect_tuples

CUTOFF = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def history(data_dir) -> str:
    """Return the path to extracts large enough for meaningful accuracy metrics."""
    return str(data_dir / "sf0.1")


def test_late_return_model_meets_auc_and_calibration_thresholds(spark, history):
    scored_df = queries.late_return_model(spark, history)
    holdout_rentals = run_reference_query("fact_rental", history).filter(
        "date_key_rental >= 20240701"
    )
    expected_labels = dict(
        holdout_rentals.select(
            "rental_id, if(is_returned = 1, is_late_return, NULL)"
        ).fetchall()
    )
    assert collect_by_key(scored_df, "rental_id", "is_late_return") == expected_labels

    scored_pdf = scored_df.toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    is_late = labeled_pdf.is_late_return == 1
    auc = (
        labeled_pdf.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.70
    assert labeled_pdf.late_probability.mean() == pytest.approx(
        is_late.mean(), abs=0.05
    )


def test_late_return_model_has_no_leakage_from_returns_after_cutoff(spark, tmp_path):
    def predict(name, return_date):
        open_at_cutoff = shop.make_rental(20, "2024-06-30 10:00", return_date)
        new_rental = shop.make_rental(21, "2024-07-01 00:00", return_date)
        source_dir = shop.write(
            tmp_path / name,
            **shop.DIRTY_DATASET
            | {"rentals": [*shop.DIRTY_DATASET["rentals"], open_at_cutoff, new_rental]}
        )
        return collect_by_key(
            queries.late_return_model(spark, source_dir),
            "rental_id",
            "late_probability",
        )

    on_time_scores = predict("prompt", "2024-07-01 09:00")
    late_scores = predict("tardy", "2024-09-01 09:00")
    assert on_time_scores.keys() == {21, shop.LARGE_ID}
    assert on_time_scores == pytest.approx(late_scores)


def test_late_probability_defaults_to_half_without_training_data(spark, clean_shop):
    assert set(
        collect_tuples(
            queries.late_return_model(spark, clean_shop, date(2020, 1, 1)),
            "late_probability",
        )
    ) == {(0.5,)}


def assert_valid_recommendations(recommendations, seen_by_customer):
    """Assert each customer gets ten distinct unseen films (all, if fewer), ranked consecutively by descending score."""
    films = set().union(*seen_by_customer.values())
    recs_by_customer = defaultdict(list)
    for customer_id, *rec in sorted(recommendations):
        recs_by_customer[customer_id].append(rec)
    assert recs_by_customer.keys() <= seen_by_customer.keys()
    for customer_id, seen_films in seen_by_customer.items():
        recs = recs_by_customer[customer_id]
        assert [rank for rank, _, _ in recs] == list(
            range(1, min(10, len(films) - len(seen_films)) + 1)
        )
        assert len(
            {
                film_id
                for _, film_id, _ in recs
                if film_id in films and film_id not in seen_films
            }
        ) == len(recs)
        assert recs == sorted(recs, key=lambda rec: -rec[2])


def test_recommendations_beat_popularity_baseline(spark, history):
    rentals = run_reference_query("loaded_rentals", history).filter(
        "rental_date IS NOT NULL"
    )
    seen_by_customer = defaultdict(set)
    holdout = set()
    for customer_id, film_id, rental_date in rentals.select(
        "customer_id, film_id, rental_date"
    ).fetchall():
        if rental_date < CUTOFF:
            seen_by_customer[customer_id].add(film_id)
        else:
            holdout.add((customer_id, film_id))
    renter_counts = Counter(
        film_id for seen_films in seen_by_customer.values() for film_id in seen_films
    )
    popular_films = sorted(
        renter_counts, key=lambda film_id: (-renter_counts[film_id], film_id)
    )
    baseline = {
        (customer_id, film_id)
        for customer_id, seen_films in seen_by_customer.items()
        for film_id in islice((f for f in popular_films if f not in seen_films), 10)
    }

    recommendations = collect_tuples(queries.film_recommendations(spark, history))
    assert_valid_recommendations(recommendations, seen_by_customer)
    assert len(
        {(customer_id, film_id) for customer_id, _, film_id, _ in recommendations}
        & holdout
    ) > 2 * len(baseline & holdout)


def test_recommendations_do_not_depend_on_partitioning(spark, extracts):
    def collect_recommendations(num_partitions):
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions} | no_coalesce_conf
        ):
            return sorted(collect_tuples(queries.film_recommendations(spark, extracts)))

    assert collect_recommendations("4") == collect_recommendations("16")


def test_recommends_all_unseen_films_when_few_remain(spark):
    seen_by_customer = {1: set(range(2500)), 2: set(range(3, 2500)), shop.LARGE_ID: {7}}
    rentals = [
        (customer_id, film_id, customer_id % 2)
        for customer_id, seen_films in seen_by_customer.items()
        for film_id in seen_films
    ]
    recommendations_df = recommend_films(
        spark.createDataFrame(
            rentals, "customer_id bigint, film_id bigint, store_id bigint"
        )
    )
    assert_valid_recommendations(collect_tuples(recommendations_df), seen_by_customer)


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, extracts):
    segments_pdf = queries.customer_segments(spark, extracts).toPandas()
    rentals = run_reference_query("loaded_rentals", extracts).filter(
        "rental_date IS NOT NULL"
    )
    activity = rentals.aggregate(
        "customer_id, count(*), max(rental_date)::DATE"
    ).fetchall()
    revenue = dict(
        run_reference_query("current_payments", extracts)
        .aggregate("customer_id, sum(amount)")
        .fetchall()
    )
    max_date = max(last_date for _, _, last_date in activity)
    expected = {
        (
            customer_id,
            rental_count,
            revenue.get(customer_id, 0),
            (max_date - last_date).days,
        )
        for customer_id, rental_count, last_date in activity
    }
    assert (
        set(segments_pdf.drop(columns="segment").itertuples(index=False, name=None))
        == expected
    )

    features = np.log1p(
        segments_pdf[["total_rentals", "total_revenue", "recency_days"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [
            features[segments_pdf.segment == segment].mean(axis=0)
            for segment in range(1, 6)
        ]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.40 * (features**2).sum()


def test_single_customer_forms_one_segment(spark, clean_shop):
    assert collect_tuples(queries.customer_segments(spark, clean_shop)) == [
        (1, 3, 6, 0, 1)
    ]


def test_forecast_beats_trailing_average_baseline(spark, history):
    rentals = run_reference_query("loaded_rentals", history).filter(
        "rental_date IS NOT NULL"
    )
    daily_counts = Counter(rentals.select("store_id, rental_date::DATE").fetchall())
    start = date(2024, 12, 1)
    stores = {store_id for store_id, day in daily_counts if day < start}
    days = [start + timedelta(n) for n in range(28)]
    baseline = {
        store_id: sum(daily_counts[store_id, day - timedelta(28)] for day in days) / 28
        for store_id in stores
    }

    rows = collect_tuples(queries.store_demand_forecast(spark, history))
    actuals = [
        (store_id, day, daily_counts[store_id, day])
        for store_id in sorted(stores)
        for day in days
    ]
    assert sorted((*row[:2], row[3]) for row in rows) == actuals
    squared_error = sum((forecast - actual) ** 2 for _, _, forecast, actual in rows)
    assert squared_error <= 0.8 * sum(
        (baseline[store_id] - actual) ** 2 for store_id, _, _, actual in rows
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, tmp_path, odd_shop):
    spike_rentals = [
        shop.make_rental(100 + i, "2024-12-02 10:00", None) for i in range(50)
    ]
    spike_dir = shop.write(
        tmp_path,
        **shop.DIRTY_DATASET
        | {"rentals": shop.DIRTY_DATASET["rentals"] + spike_rentals}
    )
    baseline_rows, spike_rows = (
        sorted(collect_tuples(queries.store_demand_forecast(spark, source_dir)))
        for source_dir in (odd_shop, spike_dir)
    )
    assert [row[2] for row in baseline_rows] == pytest.approx(
        [row[2] for row in spike_rows]
    )
    assert all(row[2] >= 0 for row in baseline_rows)
    assert sum(row[3] for row in spike_rows) == 50


def test_chain_forecast_learns_weekly_seasonality_and_holidays():
    days = [date(2022, 1, 3) + timedelta(offset) for offset in range(152 * 7)]
    daily_counts = {
        day: 200 if day.weekday() == 5 else 100
        for day in days
        if (day.month, day.day) != (12, 25)
    }
    forecast = forecast_chain(daily_counts, date(2024, 12, 2), 28)
    assert forecast[date(2024, 12, 25)] == 0
    assert forecast[date(2024, 12, 7)] == pytest.approx(200, rel=0.02)
    assert forecast[date(2024, 12, 10)] == pytest.approx(100, rel=0.02)
    assert set(forecast_chain({}, date(2024, 12, 2), 28).values()) == {0}


def test_holiday_demand_ratio_decreases_smoothly_as_volume_grows():
    days = [date(2023, 10, 2) + timedelta(offset) for offset in range(61 * 7)]

    def compute_holiday_ratio(volume):
        daily_counts = {day: volume for day in days if (day.month, day.day) != (12, 25)}
        forecast = forecast_chain(daily_counts, date(2024, 12, 2), 28)
        return forecast[date(2024, 12, 25)] / forecast[date(2024, 12, 18)]

    decreases = -np.diff([compute_holiday_ratio(volume) for volume in range(1, 13)])
    assert decreases.min() > 0 and decreases.max() < 0.3
