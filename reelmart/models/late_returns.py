"""Predict the probability that a new rental is returned late.

Uses logistic regression on features available at checkout: the customer's return history, the allowed rental
duration, the film's length and the weekday.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import materialize

FILM_ATTRIBUTES = ("length_minutes",)

# Pseudo-count that smooths each customer's late-return rate towards the chain-wide rate.
PRIOR_RETURNS = 3

FEATURE_STEP = 0.1
REGULARIZATION = 1e-4
MAX_ITERATIONS = 30
TOLERANCE = 1e-5


def predict_late_returns(rentals: DataFrame, cutoff: date) -> DataFrame:
    """Train on loaded rentals that started and ended before ``cutoff``, and score those starting on or after it.

    Returns ``rental_id``, ``late_probability`` and the ``is_late_return`` label, which is null for unreturned rentals.
    """
    start = F.col("rental_date").cast("date")
    end = F.col("return_date").cast("date")
    examples = materialize(
        rentals.filter((start >= cutoff) | ((start < cutoff) & (end < cutoff))).select(
            "rental_id",
            "customer_id",
            "expected_duration_days",
            "length_minutes",
            F.dayofweek(start).alias("weekday"),
            (start < cutoff).alias("is_past"),
            F.when(end.isNotNull(), F.col("is_late_return")).alias("is_late_return"),
        ),
        "late-return-examples",
    )
    train_df = examples.filter("is_past")
    scoring_df = examples.filter("NOT is_past")
    count_exprs = [
        F.count("*").alias("returns"),
        F.count_if(F.col("is_late_return") == 1).alias("late_returns"),
    ]
    num_returns, num_late = train_df.agg(*count_exprs).first()
    base_rate = (num_late + 1) / (num_returns + 2)
    if num_late in (0, num_returns):
        return scoring_df.select(
            "rental_id", "is_late_return", F.lit(base_rate).alias("late_probability")
        )

    customer_stats = materialize(
        train_df.groupBy("customer_id").agg(*count_exprs), "customer-records"
    )

    def with_stats(df: DataFrame) -> DataFrame:
        joined = lookup(
            df, customer_stats, "customer_id", "left", spread_by="rental_id", origin=df
        )
        return joined.fillna(0, ["returns", "late_returns"])

    # Exclude each training row's own label from the customer's stats to avoid target leakage.
    leave_one_out = {
        "returns": F.col("returns") - 1,
        "late_returns": F.col("late_returns") - F.col("is_late_return"),
    }
    features = _features(base_rate)
    model = _fit(with_stats(train_df).withColumns(leave_one_out), features)
    scored = model.transform(
        with_stats(scoring_df).withColumn(
            "features", array_to_vector(F.array(*features.values()))
        )
    )
    return scored.select(
        "rental_id",
        "is_late_return",
        vector_to_array("probability")[1].alias("late_probability"),
    )


def _features(base_rate: float) -> dict[str, Column]:
    def log_scale(column: str) -> Column:
        return F.log1p(F.greatest(column, F.lit(0)))

    customer_rate = (F.col("late_returns") + PRIOR_RETURNS * base_rate) / (
        F.col("returns") + PRIOR_RETURNS
    )
    features = {
        "own_odds": F.log(customer_rate / (1 - customer_rate)),
        "days_allowed": log_scale("expected_duration_days"),
        "length": log_scale("length_minutes"),
        "length_unknown": F.col("length_minutes").isNull(),
        **{
            f"weekday_{weekday}": F.col("weekday") == weekday for weekday in range(1, 7)
        },
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _fit(examples: DataFrame, features: dict[str, Column]) -> LogisticRegressionModel:
    """Fit on all examples, aggregating those with the same label and rounded features into one weighted row.

    The rentals are scanned only once, and the optimizer iterates over a table that barely grows with the input.
    """
    rounded = (
        (F.rint(feature / FEATURE_STEP) * FEATURE_STEP).alias(name)
        for name, feature in features.items()
    )
    weighted_examples = materialize(
        examples.groupBy("is_late_return", *rounded).count(), "alike-returns"
    )
    estimator = LogisticRegression(
        labelCol="is_late_return",
        weightCol="count",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(F.array(*features)))
    )
