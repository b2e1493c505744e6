"""Render identifiers and literals as SQL text.

Checks that generate per-column expressions across many tables build them as SQL strings. A string takes one call
to Spark, whereas the same expression built from ``Column`` objects takes hundreds.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | bool | None) -> str:
    """Render a value as an escaped SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def struct_array(structs: Iterable[dict[str, str]]) -> str:
    """Build an array of structs from mappings of field name to SQL expression. ``inline`` expands it into rows."""
    field_lists = (
        ", ".join(f"{expr} AS {identifier(name)}" for name, expr in struct.items())
        for struct in structs
    )
    return (
        "array("
        + ", ".join(f"struct({field_list})" for field_list in field_lists)
        + ")"
    )
