"""Read interface to the star schema, used by reports and data quality checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelmart.operators.lookup import lookup


class Star:
    """Star schema tables accessed by name, backed by a mapping such as a ``Warehouse``."""

    def __init__(self, stored: Mapping[str, DataFrame]):
        self.stored = stored

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored[name]

    def select(self, name: str, *columns: str) -> DataFrame:
        """Select columns from a table. Implementations that build tables lazily compute only what the columns need."""
        return self[name].selectExpr(*columns)

    def rentals_with(self, film_lookup_df: DataFrame) -> DataFrame:
        """Join the rental facts to a table with few rows per ``film_key``, such as film attributes or categories."""
        rentals = self["fact_rental"]
        return lookup(
            rentals,
            film_lookup_df,
            "film_key",
            "inner",
            spread_by="rental_id",
            origin=rentals,
        )

    def films(self, *attributes: str) -> DataFrame:
        """Return ``film_key`` and the given attributes from the film dimension."""
        return self.select("dim_film", "film_key", *attributes)
