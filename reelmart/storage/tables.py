"""Table definitions: schemas, partitioning and schema validation."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_of_key

MONTH_COLUMN = "month_key"
RANGE_COLUMN = "id_range"

RANGE_SETTING = "spark.reelmart.idsPerRange"
IDS_PER_RANGE = 2**16
# Ranges beyond this limit wrap around to earlier partitions, so sparse IDs cannot create a partition per row.
MAX_RANGES = 2**14


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, ordered columns with their data types, and description.

    Setting ``dated_by`` to a yyyyMMdd key partitions the table by month. Setting ``ranged_by`` to an ID column
    partitions it into ranges of ``ids_per_range``. Either way, a small update reads and rewrites only the affected
    partitions. ``defaults`` holds the values for columns that an insert may omit.
    """

    name: str
    columns: dict[str, str]
    comment: str = ""
    dated_by: str | None = None
    ranged_by: str | None = None
    ids_per_range: int = IDS_PER_RANGE
    defaults: dict[str, int] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, df: DataFrame, comment: str = "") -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), comment)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    @property
    def partition_column(self) -> str | None:
        """The partition column name, or ``None`` if the table is unpartitioned."""
        return (
            MONTH_COLUMN if self.dated_by else RANGE_COLUMN if self.ranged_by else None
        )

    def partition(self) -> Column:
        """Return the expression for a row's partition value. Only valid for partitioned tables."""
        if self.dated_by:
            return month_of_key(F.col(self.dated_by)).alias(MONTH_COLUMN)
        id_range = f"pmod(`{self.ranged_by}` DIV {self.ids_per_range}, {MAX_RANGES})"
        return F.expr(f"int(coalesce({id_range}, -1)) AS {RANGE_COLUMN}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order, filling in missing columns that have defaults."""
        fills = {
            column: value
            for column, value in self.defaults.items()
            if column not in df.columns
        }
        casts = (
            f"CAST({fills.get(col, f'`{col}`')} AS {dtype}) AS `{col}`"
            for col, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def gather(self, df: DataFrame) -> DataFrame:
        """Conform a DataFrame and rebalance by partition to avoid small files and split large partitions over tasks."""
        df = self.conform(df)
        if not (partition_column := self.partition_column):
            return df
        # Dates, counts and flags repeat together, so ordering columns by type improves shuffle compression.
        columns_by_type = (
            f"`{column}`" for column in sorted(self.columns, key=self.columns.get)
        )
        return self.conform(
            df.select(*columns_by_type, self.partition()).hint(
                "rebalance", partition_column
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")

    def mismatches(self, df: DataFrame, check_types: bool = True) -> list[str]:
        """Return a message for each declared column that is missing or wrongly typed. Extra columns are allowed."""
        actual_types = dict(df.dtypes)
        errors = []
        for column, expected_type in self.columns.items():
            if column not in actual_types:
                errors.append(f"{column} is missing")
            elif check_types and actual_types[column] != expected_type:
                errors.append(
                    f"{column} is {actual_types[column]}, not {expected_type}"
                )
        return errors

    def require(self, df: DataFrame, check_types: bool = True) -> None:
        """Validate a DataFrame against the declared columns, raising ``SchemaError`` on a mismatch."""
        if errors := self.mismatches(df, check_types):
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
