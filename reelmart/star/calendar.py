"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_attributes, date_key, each_day
from reelmart.operators.frames import literal_rows, union_by_name
from reelmart.sources.source import Source
from reelmart.star.schema import NOT_RETURNED_KEY, NOT_RETURNED_NAME


def observed_dates(source: Source) -> DataFrame:
    """Build the date dimension from the distinct rental, return and payment dates."""
    return _build_date_dimension(_transaction_dates(source).distinct())


def calendar_dates(
    source: Source, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Build the date dimension for an inclusive range, by default spanning all rental, return and payment dates."""
    date_range = _transaction_dates(source).agg(
        F.coalesce(F.lit(start_date), F.min("full_date")).alias("first"),
        F.coalesce(F.lit(end_date), F.max("full_date")).alias("last"),
    )
    return _build_date_dimension(
        date_range.select(each_day(F.col("first"), F.col("last")).alias("full_date"))
    )


def _transaction_dates(source: Source) -> DataFrame:
    # Duplicate payments share the same date, so payments need no deduplication here.
    timestamps = union_by_name(
        [
            source["rental"].select(
                F.explode(F.array("rental_date", "return_date")).alias("moment")
            ),
            source.delivered("payment").select(F.col("payment_date").alias("moment")),
        ]
    )
    return timestamps.dropna().select(F.col("moment").cast("date").alias("full_date"))


def _build_date_dimension(dates: DataFrame) -> DataFrame:
    full_date = F.col("full_date")
    members = dates.select(
        date_key(full_date).alias("date_key"), full_date
    ).withColumns(calendar_attributes(full_date))
    not_returned = [(NOT_RETURNED_KEY, NOT_RETURNED_NAME)]
    return union_by_name(
        [
            members,
            literal_rows(
                dates.sparkSession, not_returned, date_key="int", day_name="string"
            ),
        ]
    )
