"""Data contracts for the seven dimensions and the two fact tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.operators.coercion import coerce
from reelmart.operators.contracts import (
    Contract,
    ColumnContract,
    column_report,
    validate,
)
from reelmart.operators.frames import union_by_name
from reelmart.star import schema
from reelmart.star.model import Star
from reelmart.storage.tables import Table


class ContractError(ValueError):
    """Raised when a table violates its data contract."""


_STATUS_CONSTRAINT = ColumnContract(
    "active_status", f"active_status IN ('{schema.ACTIVE}', '{schema.INACTIVE}')"
)


def _required(*columns: str) -> list[ColumnContract]:
    return [ColumnContract(column) for column in columns]


def _optional(*columns: str) -> list[ColumnContract]:
    return [ColumnContract(column, required=False) for column in columns]


def _dimension(table: Table, *column_contracts: ColumnContract) -> Contract:
    key = schema.surrogate_key(table.name)
    id_col = schema.natural_id(table.name)
    return Contract(
        table,
        (
            ColumnContract(key, unique=True),
            ColumnContract(id_col, unique=True),
            *column_contracts,
        ),
    )


_CONTRACTS = (
    Contract(
        schema.DIM_DATE,
        (
            ColumnContract("date_key", unique=True),
            ColumnContract("day_name"),
            *_optional(
                *(
                    column
                    for column in schema.DIM_DATE.columns
                    if column not in ("date_key", "day_name")
                )
            ),
        ),
    ),
    _dimension(
        schema.DIM_CUSTOMER,
        *_required("full_name", "email", "city", "country", "customer_since"),
        _STATUS_CONSTRAINT,
    ),
    _dimension(
        schema.DIM_FILM,
        *_required("title", "language", "rating"),
        ColumnContract("rental_duration_days", "rental_duration_days > 0"),
        ColumnContract("rental_rate", "rental_rate > 0"),
        ColumnContract("replacement_cost", "replacement_cost > 0"),
    ),
    _dimension(schema.DIM_CATEGORY, ColumnContract("category_name", unique=True)),
    _dimension(schema.DIM_ACTOR, ColumnContract("full_name")),
    _dimension(schema.DIM_STORE, *_required("manager_full_name", "city", "country")),
    _dimension(
        schema.DIM_STAFF,
        *_required("full_name", "email", "store_id"),
        _STATUS_CONSTRAINT,
    ),
    Contract(
        schema.FACT_RENTAL,
        (
            ColumnContract("rental_id", unique=True),
            *_required(
                "date_key_rental",
                "date_key_return",
                "customer_key",
                "film_key",
                "store_key",
                "staff_key",
            ),
            *_optional(
                "actual_duration_days", "expected_duration_days", "days_overdue"
            ),
            ColumnContract("is_late_return"),
            ColumnContract("is_returned", "is_returned IN (0, 1)"),
            ColumnContract("rental_count", "rental_count = 1"),
        ),
    ),
    Contract(
        schema.FACT_PAYMENT,
        (
            ColumnContract("payment_id", unique=True),
            *_required(
                "date_key",
                "customer_key",
                "staff_key",
                "store_key",
                "film_key",
                "rental_id",
            ),
            ColumnContract("payment_amount", "payment_amount >= 0"),
            ColumnContract("payment_count", "payment_count = 1"),
        ),
    ),
)
CONTRACTS = {contract.table.name: contract for contract in _CONTRACTS}


def contract_findings(
    star: Star, tables: Iterable[str] = tuple(CONTRACTS)
) -> DataFrame:
    """Count the violations of every contract check on the given tables, using the output schema of ``validate``."""
    table_dfs = {name: _select_contract_columns(star, name) for name in tables}
    return union_by_name(
        map_concurrently(
            lambda name: validate(table_dfs[name], CONTRACTS[name]), table_dfs
        )
    )


def enforce_contracts(star: Star) -> None:
    """Raise ``ContractError`` listing every failed check if any table violates its contract."""
    if failures := contract_findings(star).filter(F.col("violations") > 0).collect():
        messages = (
            f"{row.table_name}.{row.column_name} {row.check_name} ({row.violations:,})"
            for row in failures
        )
        raise ContractError("; ".join(messages))


def build_column_reports(star: Star) -> DataFrame:
    """Build the per-column report for all nine tables that have a contract."""
    return column_report(
        [
            (_select_contract_columns(star, name), contract)
            for name, contract in CONTRACTS.items()
        ]
    )


def summarize_findings_by_table(findings: DataFrame) -> DataFrame:
    """Aggregate findings into ``built_rows``, ``bad_rows``, ``failed_checks`` and total ``violations`` per table."""
    return findings.groupBy("table_name").agg(
        F.max("row_count").alias("built_rows"),
        F.count_if(F.col("violations") > 0).cast("int").alias("failed_checks"),
        F.max("bad_rows").alias("bad_rows"),
        F.sum("violations").alias("violations"),
    )


def _select_contract_columns(star: Star, name: str) -> DataFrame:
    """Return the data to validate. Facts are coerced to their declared types; dimensions must already match."""
    contract_schema = CONTRACTS[name].shape
    df = (
        star.stored[name]
        if name in star.stored
        else star.select(name, *contract_schema.columns)
    )
    return coerce(df, contract_schema) if name in schema.FACTS else df
