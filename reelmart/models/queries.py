"""Standalone entry points that train each model from a directory of raw extracts.

The default dates hold out the end of the history, so predictions can be compared with actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import scoring
from reelmart.sources.source import Source

DEFAULT_CUTOFF = date(2024, 7, 1)
DEFAULT_FORECAST_START = date(2024, 12, 1)


def late_return_model(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the late-return probability of each rental on or after ``cutoff``, training on earlier returns."""
    return scoring.late_returns(Source.from_extracts(spark, source_dir), cutoff)


def film_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten films that each customer has not rented, based on rentals before ``cutoff``."""
    return scoring.recommendations(Source.from_extracts(spark, source_dir), cutoff)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return scoring.segments(Source.from_extracts(spark, source_dir))


def store_demand_forecast(
    spark: SparkSession, source_dir: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return each store's forecast and actual daily rentals for the 28 days from ``start``."""
    return scoring.demand(Source.from_extracts(spark, source_dir), start)
