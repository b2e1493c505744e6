"""Cast loosely typed data to its declared schema without failing on invalid values."""

from pyspark.sql import DataFrame

from reelmart.functions.quoting import identifier
from reelmart.storage.tables import Table


def coerce(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns and cast them to their types, returning null where a cast fails.

    Adds ``failed_casts``, the number of failed casts in the row, and ``failed``, a struct with one flag per column.
    """
    table.require(df, check_types=False)
    casts = {
        identifier(name): f"try_cast({identifier(name)} AS {dtype})"
        for name, dtype in table.columns.items()
    }
    failure_conditions = {
        name: f"{name} IS NOT NULL AND {cast} IS NULL" for name, cast in casts.items()
    }
    return df.selectExpr(
        *(f"{cast} AS {name}" for name, cast in casts.items()),
        " + ".join(f"int({condition})" for condition in failure_conditions.values())
        + " AS failed_casts",
        "struct("
        + ", ".join(
            f"{condition} AS {name}" for name, condition in failure_conditions.items()
        )
        + ") AS failed",
    )


def failed_casts(coerced_df: DataFrame) -> DataFrame:
    """Count the failed casts per ``column_name`` in the output of ``coerce``."""
    flags = coerced_df.select("failed.*")
    counts = (f"count_if({name}) AS {name}" for name in map(identifier, flags.columns))
    return flags.selectExpr(*counts).unpivot(
        [], flags.columns, "column_name", "failed_casts"
    )
