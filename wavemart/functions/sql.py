"""Helpers for safely embedding Python values and identifiers in Spark SQL strings."""

from collections.abc import Iterable, Sequence


def literal(value: str | int | float | bool | None) -> str:
    """Render a value as a SQL literal. Strings are escaped, so untrusted input is safe."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark substitutes ${...} variables in SQL text, so escape the dollar sign as well.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value).upper()


def identifier(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, or FALSE if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"{column} IN ({literals})" if literals else "FALSE"


def stack(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` generator that expands each input row into the given expression rows."""
    rows = list(rows)
    values = ", ".join(value for row in rows for value in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"


def over_clause(
    partition_by: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {', '.join(order)}" if order else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def composite_key(*columns: str) -> str:
    """Concatenate string columns into a composite key that is null if any column is null.

    Each part is length-prefixed, so different values never produce the same key.
    """
    parts = ", ".join(f"octet_length({column}), ':', {column}" for column in columns)
    return f"concat({parts})"
