"""Schema validation for every Parquet file of a table. By default, Spark inspects only one file."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmart.storage.tables import SchemaError, Table

# Two sentinel values per data type, both outside the usual range of real data.
_SENTINELS = {
    "bigint": ("-9223372036854775807L", "-9223372036854775806L"),
    "int": ("-2147483647", "-2147483646"),
    "string": (r"'\U0010FFFD1'", r"'\U0010FFFD2'"),
    "decimal(12,2)": ("-9999999999.99", "-9999999999.98"),
    "timestamp_ntz": (
        "TIMESTAMP_NTZ '9999-01-01 00:00:01'",
        "TIMESTAMP_NTZ '9999-01-01 00:00:02'",
    ),
}


def require_in_every_file(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``SchemaError`` if any file has a column of the wrong type, or a non-empty file is missing a column.

    The checks run on the executors. Types are read from the Parquet footers. Detecting a missing column requires a
    filtered scan, which skips all row groups whose statistics Spark can use.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{table.name}: its files disagree on the type of a column"
        ) from error
    table.require(merged)
    if len(merged.inputFiles()) > 1:
        first_matches, second_matches = (
            _find_sentinel_columns(spark, path, table, index) for index in range(2)
        )
        # Real data could equal one sentinel, but only a missing column matches both.
        if not first_matches.isEmpty() and (
            missing := first_matches.intersect(second_matches).first()
        ):
            raise SchemaError(
                f"{table.name}: {missing.column_name} is missing in {missing.file_path}"
            )


def _find_sentinel_columns(
    spark: SparkSession, path: str, table: Table, sentinel_index: int
) -> DataFrame:
    """Default missing columns to a sentinel and return the (file, column) pairs whose first value equals it."""
    sentinels = {
        column: _SENTINELS[data_type][sentinel_index]
        for column, data_type in table.columns.items()
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in StructType.fromDDL(table.ddl)
    ]
    predicates = {
        column: f"`{column}` = {sentinel}" for column, sentinel in sentinels.items()
    }
    matches = (
        spark.read.schema(StructType(fields))
        .parquet(path)
        .filter(" OR ".join(predicates.values()))
    )
    names = F.array_compact(
        F.array(
            *(
                F.when(F.expr(predicate), column)
                for column, predicate in predicates.items()
            )
        )
    )
    return matches.filter("_metadata.row_index = 0").select(
        "_metadata.file_path", F.explode(names).alias("column_name")
    )
