"""Helpers for selecting, validating and transforming columns by name and data type."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from segmentkit.functions.sql import SqlTransform, quoted

NUMERIC = "numeric"
TEXT = "text"
OTHER = "other"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Check that the columns exist, failing fast with a `MissingColumnsError` that lists all missing ones."""
    existing = set(df.columns)
    if missing := [name for name in columns if name not in existing]:
        raise MissingColumnsError(f"Required columns are absent: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns, in the order given."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def classify_data_type(data_type: DataType) -> str:
    """Classify a data type as numeric, text or other, without inspecting any values."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return TEXT if isinstance(data_type, StringType) else OTHER


def columns_of_type(
    df: DataFrame, *types: type[DataType], excluding: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns whose data type is one of `types`, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluding
    ]


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Map each column name to its data type, in schema order."""
    return {field.name: field.dataType for field in df.schema}


def group_by_type(
    schema: StructType, columns: Iterable[str]
) -> dict[DataType, list[str]]:
    """Group column names by data type, preserving order, so each group can be packed into one array."""
    types = {field.name: field.dataType for field in schema}
    groups: dict[DataType, list[str]] = {}
    for name in columns:
        groups.setdefault(types[name], []).append(name)
    return groups


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    require_columns(df, expressions)
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: SqlTransform
) -> DataFrame:
    """Apply the same SQL transform to each of the columns, preserving names and order."""
    return replace_columns(df, {name: transform(quoted(name)) for name in columns})
