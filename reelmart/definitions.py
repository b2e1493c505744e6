"""Reference SQL queries that compute each job's expected output from the raw extracts.

The queries use DuckDB's dialect and live in a ``sql`` folder next to the code they describe. Only the tests run
them, to verify every result independently. A query declares its dependencies in a header line such as
``-- uses: fact_rental, dim_film``. A prefixed name such as ``earlier__fact_rental`` runs that query against the
extracts as redefined by ``earlier_extracts.sql``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_query(name: str, strict: bool = False) -> str:
    """Load the named statement as a self-contained query.

    With ``strict``, the query targets the strict star schema: the statement and its dependencies are replaced by
    their ``_strict`` variants where those exist.
    """
    return with_dependencies(_read_statement(name, strict), strict)


def with_dependencies(statement: str, strict: bool = False) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(sql)
            for dependency in line.split(", ")
        ):
            if dependency not in ctes:
                add_cte(dependency, _read_statement(dependency, strict))
        ctes[name] = _USES_PATTERN.sub("", sql)

    add_cte("answer", statement)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM answer"
    )


def _read_statement(name: str, strict: bool) -> str:
    prefix, _, query_name = name.rpartition("__")
    if prefix:
        return f"WITH {_read_statement(f'{prefix}_extracts', False)}SELECT * FROM ({load_query(query_name, strict)})"
    if strict and f"{name}_strict" in _list_sql_files():
        return load_query(f"{name}_strict")
    return _list_sql_files()[name].read_text(encoding="utf-8")
