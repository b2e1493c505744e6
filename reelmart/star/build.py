"""A star schema whose tables are built from the source on demand."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import map_concurrently
from reelmart.operators.keys import DenseKeys
from reelmart.sources.source import Source
from reelmart.star import calendar, dimensions, facts
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT, Rules
from reelmart.star.schema import (
    BRIDGES,
    DIMENSIONS,
    FACT_DIMENSIONS,
    TABLES,
    natural_id,
    surrogate_key,
)


class StarBuilder(Star):
    """Builds any table that is not in ``stored``, reusing the surrogate keys of the stored tables.

    With ``numbered=False``, each member's natural id is used as its key. Reports that don't expose surrogate keys
    return the same result either way, and avoid the cost of generating them.
    """

    def __init__(
        self,
        source: Source,
        rules: Rules = DEFAULT,
        stored: Mapping[str, DataFrame] | None = None,
        numbered: bool = True,
    ):
        super().__init__({} if stored is None else stored)
        self.source = source
        self.rules = rules
        self._numbered = numbered
        self._keys: dict[str, DenseKeys] = {}
        self._built: dict[tuple[str, tuple[str, ...]], DataFrame] = {}

    @classmethod
    def from_extracts(
        cls,
        spark: SparkSession,
        source_dir: str,
        rules: Rules = DEFAULT,
        numbered: bool = True,
    ) -> "StarBuilder":
        """Create a builder from a directory of raw extracts."""
        return cls(Source.from_extracts(spark, source_dir), rules, numbered=numbered)

    def __getitem__(self, name: str) -> DataFrame:
        return self.select(name, *TABLES[name].columns)

    def select(self, name: str, *columns: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name].selectExpr(*columns)
        if (name, columns) not in self._built:
            self._built[name, columns] = self._build(name, columns).selectExpr(*columns)
        return self._built[name, columns]

    def rentals_with(self, by_film: DataFrame) -> DataFrame:
        return (
            super().rentals_with(by_film)
            if "fact_rental" in self.stored
            else self.loaded_rentals(by_film)
        )

    def loaded_rentals(self, by_film: DataFrame | None = None) -> DataFrame:
        """Return the rental fact rows with their source ids and timestamps, joined to ``by_film`` if given."""
        lookups = facts.rental_lookups(
            self.source, self.number(FACT_DIMENSIONS), by_film
        )
        return facts.resolve_rentals(self.source, lookups, self.rules)

    def number(self, names: Iterable[str] = DIMENSIONS) -> "StarBuilder":
        """Prepare surrogate keys for the given dimensions concurrently, rather than sequentially on first use."""

        def prepare_keys(name: str) -> None:
            ids = dimensions.build_dimension_members(
                self.source, name, self.rules, [natural_id(name)]
            )
            self._keys[name] = DenseKeys(ids, natural_id(name))

        if self._numbered:
            map_concurrently(
                prepare_keys,
                set(names).difference(["dim_date"], self.stored, self._keys),
            )
        return self

    def _build(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        source, rules = self.source, self.rules
        if name == "dim_date":
            return (
                calendar.calendar_dates(source)
                if rules.gap_free_calendar
                else calendar.observed_dates(source)
            )
        if name in DIMENSIONS:
            return self._dimension(name, columns)
        if name in BRIDGES:
            return facts.build_bridge(source, self, name)
        if name == "fact_rental":
            return self.loaded_rentals()
        if name == "fact_payment":
            lookups = facts.payment_lookups(
                source, self.number(FACT_DIMENSIONS), rules, columns
            )
            return facts.payment_facts(source, lookups, rules, columns)
        raise KeyError(name)

    def _dimension(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        key = surrogate_key(name)
        id_column = natural_id(name)
        attributes = [column for column in columns if column not in (key, id_column)]
        members = dimensions.build_dimension_members(
            self.source, name, self.rules, [id_column, *attributes]
        )
        if not self._numbered or key not in columns:
            return members.selectExpr("*", f"{id_column} AS {key}")
        self.number([name])
        return self._keys[name].assign(members, key)
