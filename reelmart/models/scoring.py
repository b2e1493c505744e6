"""Jobs that run the four models against a source. Each trains only on data from before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.models.demand import forecast_store_demand
from reelmart.models.late_returns import FILM_ATTRIBUTES, predict_late_returns
from reelmart.models.recommendations import recommend_films
from reelmart.models.segments import segment_customers
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder


def late_returns(source: Source, cutoff: date) -> DataFrame:
    """Predict the late-return probability of each rental on or after ``cutoff``."""
    star = StarBuilder(source, numbered=False)
    return predict_late_returns(
        star.loaded_rentals(star.films(*FILM_ATTRIBUTES)), cutoff
    )


def recommendations(source: Source, cutoff: date) -> DataFrame:
    """Recommend ten films that each customer had not rented before ``cutoff``."""
    rentals = StarBuilder(source, numbered=False).loaded_rentals()
    return recommend_films(
        rentals.filter(F.col("rental_date") < timestamp_ntz_literal(cutoff))
    )


def segments(source: Source, cutoff: date | None = None) -> DataFrame:
    """Cluster customers into five segments, using only rentals and payments recorded before ``cutoff`` if given."""
    snapshot = (
        source.arrived("rental", before=cutoff).arrived("payment", before=cutoff)
        if cutoff
        else source
    )
    return segment_customers(StarBuilder(snapshot, numbered=False))


def demand(source: Source, cutoff: date) -> DataFrame:
    """Forecast each store's daily rentals for the 28 days from ``cutoff``."""
    return forecast_store_demand(StarBuilder(source, numbered=False), cutoff)


MODELS = {
    model.__name__: model for model in (late_returns, recommendations, segments, demand)
}
