"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import date_of_key
from reelmart.operators.clustering import with_cluster
from reelmart.reports.totals import revenue_by
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize

MEASURES = ("total_rentals", "total_revenue", "recency_days")


def segment_customers(star: Star, num_segments: int = 5) -> DataFrame:
    """Return rental count, revenue, recency in days and a 1-based ``segment`` for each customer with a dated rental.

    The three measures are skewed and in different units, so they are log-transformed and standardized for clustering.
    """
    activity = materialize(_customer_activity(star), "customer-activity")
    latest_date_key = activity.agg(F.max("last_date_key")).first()[0]
    recency = F.datediff(
        date_of_key(F.lit(latest_date_key).cast("int")),
        date_of_key(F.col("last_date_key")),
    )
    log_features = {
        f"scaled_{measure}": F.log1p(F.greatest(measure, F.lit(0)))
        for measure in MEASURES
    }
    feature_cols = list(log_features)
    standardized = _standardize(
        activity.withColumn("recency_days", recency).withColumns(log_features),
        feature_cols,
    )
    clustered = with_cluster(standardized, feature_cols, num_segments)
    return clustered.select("customer_id", *MEASURES, F.col("cluster").alias("segment"))


def _customer_activity(star: Star) -> DataFrame:
    rentals = (
        star.select("fact_rental", "customer_key", "date_key_rental")
        .dropna()
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("total_rentals"),
            F.max("date_key_rental").alias("last_date_key"),
        )
    )
    return (
        rentals.join(
            star.select("dim_customer", "customer_key", "customer_id"), "customer_key"
        )
        .join(revenue_by(star, "customer_key"), "customer_key", "left")
        .fillna(0)
    )


def _standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale columns to mean 0 and variance 1. A constant column becomes 0."""
    stat_exprs = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in columns
    )
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, df.agg(*stat_exprs).first())
    }
    return df.withColumns(scaled)
