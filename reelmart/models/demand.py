"""Forecast daily rentals per store for the coming weeks.

A single store's daily series is too noisy to model, so the forecast is made for the whole chain and allocated
top-down: a store's forecast is its share of recent rentals times the chain's forecast for the day.
"""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import date_of_key
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize

RECENT_DAYS = 28
SHARE_HALF_LIFE_DAYS = 180

# Use whole weeks for the seasonal period so that weekdays align across years.
SEASON = timedelta(weeks=52)

# Prior probability that the chain is closed on a given day.
CLOSED_SHARE = 0.01
LEAP_DAY = (2, 29)


def forecast_store_demand(star: Star, start: date, horizon_days: int = 28) -> DataFrame:
    """Return ``forecast_rentals`` per store and day from ``start``, using only earlier rentals.

    ``actual_rentals`` is populated for days already in the star schema, so the forecast can be backtested.
    """
    daily = materialize(_daily_rentals(star), "daily-rentals")
    history = daily.filter(F.col("full_date") < start)
    # Safe to collect: one row per calendar day, regardless of rental volume.
    totals = dict(history.groupBy("full_date").agg(F.sum("actual_rentals")).collect())

    last_day = max(totals, default=start)
    weight = F.pow(0.5, F.datediff(F.lit(last_day), "full_date") / SHARE_HALF_LIFE_DAYS)
    weighted_sum = sum(
        count * 0.5 ** ((last_day - day).days / SHARE_HALF_LIFE_DAYS)
        for day, count in totals.items()
    )
    shares = history.groupBy("store_id").agg(
        (F.sum(F.col("actual_rentals") * weight) / weighted_sum).alias("share")
    )
    chain_forecast = (
        F.struct(F.lit(day).alias("full_date"), F.lit(rentals).alias("chain_rentals"))
        for day, rentals in forecast_chain(totals, start, horizon_days).items()
    )
    forecast = shares.select("*", F.inline(F.array(*chain_forecast))).select(
        "store_id",
        "full_date",
        (F.col("share") * F.col("chain_rentals")).alias("forecast_rentals"),
    )
    return forecast.join(daily, ["store_id", "full_date"], "left").fillna(0)


def forecast_chain(
    history: Mapping[date, int], start: date, horizon_days: int
) -> dict[date, float]:
    """Forecast chain-wide daily rentals from the recent level, adjusted for yearly and day-of-week seasonality.

    A day with no rentals may be a closure or just chance, so it is weighted by the probability that the chain was
    open. A date with no rentals in any earlier year, such as a public holiday, is therefore discounted more heavily
    for a busier chain.
    """
    horizon = [start + timedelta(days=offset) for offset in range(horizon_days)]
    if not history:
        return dict.fromkeys(horizon, 0.0)
    first_day = min(history)
    total_rentals = sum(history.values())
    recent = [
        day
        for offset in range(1, RECENT_DAYS + 1)
        if (day := start - timedelta(days=offset)) >= first_day
    ]
    yearly_lags = [
        SEASON * years for years in range(1, (recent[-1] - first_day) // SEASON + 1)
    ]

    def estimate_level(period: list[date], lags: list[timedelta]) -> float:
        counts = [history.get(day - lag, 0) for day in period for lag in lags] or [0]
        closed_days = counts.count(0) * (
            1 - _open_probability(sum(counts) / len(counts))
        )
        return sum(counts) / (len(counts) - closed_days)

    level_before = estimate_level(recent, yearly_lags)
    level_after = estimate_level(horizon, yearly_lags)
    expected_level = (
        estimate_level(recent, [timedelta()]) * (level_after + 1) / (level_before + 1)
    )

    def weekday_weight(day: date) -> float:
        return (
            7
            * sum(
                rentals
                for past, rentals in history.items()
                if past.weekday() == day.weekday()
            )
            / total_rentals
        )

    open_dates = {(day.month, day.day) for day in history} | {LEAP_DAY}
    p_open = {
        day: (
            1
            if (day.month, day.day) in open_dates
            else _open_probability(level_after * len(yearly_lags))
        )
        for day in horizon
    }
    return {
        day: round(expected_level * weekday_weight(day) * p_open[day], 9)
        for day in horizon
    }


def _open_probability(expected_rentals: float) -> float:
    """Return the posterior probability that the chain was open on days with no rentals.

    ``expected_rentals`` is the total expected over those days if it was open.
    """
    p_open_and_zero = (1 - CLOSED_SHARE) * math.exp(-expected_rentals)
    return p_open_and_zero / (p_open_and_zero + CLOSED_SHARE)


def _daily_rentals(star: Star) -> DataFrame:
    grain = ("store_key", "date_key_rental")
    counts = star.select("fact_rental", *grain).dropna().groupBy(*grain).count()
    return counts.join(
        star.select("dim_store", "store_key", "store_id"), "store_key"
    ).select(
        "store_id",
        date_of_key(F.col("date_key_rental")).alias("full_date"),
        F.col("count").alias("actual_rentals"),
    )
