"""Rental and revenue reports by time period. Facts with a null date key are excluded.

Date keys encode the date, so these reports derive calendar attributes without joining the date dimension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_attributes, date_of_key, month_of_key
from reelmart.functions.measures import total
from reelmart.operators.frames import literal_rows, union_by_name
from reelmart.reports.totals import payment_rollup_aggregates, sum_payments
from reelmart.star.model import Star


def monthly_rentals(star: Star) -> DataFrame:
    """Count rentals by start month, in chronological order. Months with no rentals are omitted."""
    rentals = _with_month_key(
        star.select("fact_rental", "date_key_rental", "rental_count"), "date_key_rental"
    )
    monthly_totals = (
        rentals.groupBy("month_key")
        .agg(F.sum("rental_count").alias("total_rentals"))
        .orderBy("month_key")
    )
    return monthly_totals.select(
        *_month_attributes("year", "month_number", "month_name"), "total_rentals"
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Return revenue by payment month, in chronological order, with each month's quarter and year."""
    payments = _with_month_key(
        star.select("fact_payment", "date_key", "payment_amount"), "date_key"
    )
    monthly_totals = sum_payments(payments, "month_key").orderBy("month_key")
    attributes = _month_attributes("year", "quarter", "month_number", "month_name")
    return monthly_totals.select(*attributes, "total_revenue", "total_payments")


def revenue_period_totals(star: Star) -> DataFrame:
    """Roll up revenue, payments and distinct payers by month, quarter, year and overall, in one table.

    Each payer is counted in their first payment month within a period. This makes the distinct counts additive
    across months, so only monthly aggregates, not individual payments, are exploded to the four rollup levels.
    """
    year, quarter, month = (
        part.cast("string")
        for part in _month_attributes("year", "quarter", "month_number")
    )
    labels = {
        "month": F.concat(year, F.lit("-"), F.lpad(month, 2, "0")),
        "quarter": F.concat(year, F.lit("-Q"), quarter),
        "year": year,
        "all": F.lit("all"),
    }
    period_structs = (
        F.struct(
            F.lit(level).alias("period_level"),
            label.alias("period_label"),
            F.col(f"new_in_{level}").alias("new"),
        )
        for level, label in labels.items()
    )
    monthly_totals = _months_with_new_payers(star)
    # The placeholder row gets only the "all" label, which ensures a grand total row even when there are no payments.
    placeholder = literal_rows(monthly_totals.sparkSession, [(None,)], month_key="int")
    return (
        union_by_name([monthly_totals, placeholder])
        .select("*", F.inline(F.array(*period_structs)))
        .dropna(subset="period_label")
        .groupBy("period_level", "period_label")
        .agg(*payment_rollup_aggregates(), total("new").alias("unique_customers"))
    )


def _months_with_new_payers(star: Star) -> DataFrame:
    """Return monthly payment totals, with counts of payers who are new to the month, quarter, year and overall."""
    payments = _with_month_key(
        star.select("fact_payment", "date_key", "customer_key", "payment_amount"),
        "date_key",
    )
    month_key = F.col("month_key")
    previous_payment_month = F.lag(month_key, default=0).over(
        Window.partitionBy("customer_key").orderBy(month_key)
    )
    months_into_year = month_key % 100 - 1
    period_starts = {
        "month": month_key,
        "quarter": month_key - months_into_year % 3,
        "year": month_key - months_into_year,
        "all": F.lit(1),
    }
    new_payer_counts = (
        F.count_if(F.col("last_paid") < start).alias(f"new_in_{level}")
        for level, start in period_starts.items()
    )
    customer_months = sum_payments(payments, "month_key", "customer_key").withColumn(
        "last_paid", previous_payment_month
    )
    return customer_months.groupBy(month_key).agg(
        *payment_rollup_aggregates(), *new_payer_counts
    )


def _with_month_key(facts: DataFrame, date_column: str) -> DataFrame:
    return facts.dropna(subset=date_column).withColumn(
        "month_key", month_of_key(F.col(date_column))
    )


def _month_attributes(*names: str) -> list[Column]:
    attributes = calendar_attributes(date_of_key(F.col("month_key") * 100 + 1))
    return [attributes[name].alias(name) for name in names]
