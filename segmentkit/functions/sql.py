"""Building blocks for SQL expressions over many columns."""

from collections.abc import Callable, Iterable

SqlTransform = Callable[[str], str]
"""A function that takes an SQL expression and returns a transformed SQL expression."""


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Format a string as an SQL literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    """Format a float or None as an SQL double that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_sql(exprs: Iterable[str], transform: SqlTransform | None = None) -> str:
    """Return SQL for an array of expressions, optionally applying `transform` to each element.

    The transform is emitted once, as a lambda, to keep the generated code small.
    """
    array_expr = f"array({', '.join(exprs)})"
    return (
        f"transform({array_expr}, item -> {transform('item')})"
        if transform
        else array_expr
    )


def array_of(columns: Iterable[str], transform: SqlTransform | None = None) -> str:
    """Return SQL for an array of same-typed columns, optionally applying `transform` to each element."""
    return array_sql(map(quoted, columns), transform)


def count_where(columns: Iterable[str], predicate: SqlTransform) -> str:
    """Return SQL that counts, per row, how many of the same-typed columns satisfy `predicate`."""
    return f"size(filter({array_of(columns)}, item -> {predicate('item')}))"
