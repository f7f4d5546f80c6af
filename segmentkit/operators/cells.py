"""Unpivot wide tables to long format (one row per cell), so one small aggregation covers all columns.

An aggregation with a thousand expressions takes Spark longer to compile than to run, and is excluded from
whole-stage code generation. Instead, cells are generated and partially aggregated within one stage:
they are never materialised or shuffled, and each column is read once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from segmentkit.functions.sql import array_of, array_sql, quoted
from segmentkit.operators.columns import group_by_type, require_columns
from segmentkit.operators.merging import union_all
from segmentkit.sources.tables import local_table

SLICE_WIDTH = 52
"""Columns per scan. Scans this narrow keep whole-stage codegen and run about twice as fast as a wide scan."""


def _get_column_indices(df: DataFrame, columns: Sequence[str]) -> list[int]:
    require_columns(df, columns)
    index_by_name = {name: index for index, name in enumerate(df.columns, start=1)}
    return [index_by_name[name] for name in columns]


def cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Unpivot columns of the same type into rows of `keep`, `column_no` (1-based index in `df`) and `cell`.

    `df` is re-evaluated for each slice of columns. This adds no cost for a columnar scan; for a more
    expensive plan, pass a `slice_width` that covers all the columns.
    """
    id_columns = [quoted(name) for name in keep]

    def select_slice(start: int) -> DataFrame:
        values_sql = array_of(columns[start : start + slice_width])
        # An int literal would be inlined by codegen; an array lets slices of the same shape share generated code.
        return df.selectExpr(
            *id_columns, f"array({start}) AS start", f"{values_sql} AS slice"
        )

    slices_df = union_all(map(select_slice, range(0, len(columns), slice_width)))
    # Explode after the union so it runs in the same codegen loop as the downstream aggregation.
    exploded_df = slices_df.selectExpr(
        *id_columns, "start", "posexplode_outer(slice) AS (place, cell)"
    )
    indices_sql = array_sql(map(str, _get_column_indices(df, columns)))
    return exploded_df.selectExpr(
        *id_columns, f"{indices_sql}[start[0] + place] AS column_no", "cell"
    )


def summarise_cells(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[DataFrame, DataType], DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the columns of each data type, apply `summarise` to each group and union the results."""
    require_columns(df, columns)
    if not columns:
        raise ValueError("There are no columns to summarise")
    columns_by_type = group_by_type(df.schema, columns)
    return union_all(
        summarise(cells(df, names, keep), data_type)
        for data_type, names in columns_by_type.items()
    )


def build_column_lookup(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table with one (`column_no`, `column_name`) row per column."""
    schema = "column_no int, column_name string"
    return local_table(
        df.sparkSession, schema, _get_column_indices(df, columns), list(columns)
    )


def with_column_names(
    summary_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `column_name` to `summary_df` by looking up each `column_no` in the schema of `df`."""
    return summary_df.join(
        F.broadcast(build_column_lookup(df, columns)), "column_no", "left"
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[DataType], Sequence[str]],
) -> DataFrame:
    """Return one row per column with `column_no`, `column_name` and SQL aggregates over its `cell` values.

    The aggregates are null if `df` is empty.
    """
    summary_df = summarise_cells(
        df,
        columns,
        lambda cells_df, data_type: cells_df.groupBy("column_no").agg(
            *map(F.expr, build_aggregates(data_type))
        ),
    )
    return reindex_by_columns(summary_df, df, columns)


def reindex_by_columns(
    summary_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `column_name`, plus null-filled rows for missing columns. `summary_df` must be unique on `column_no`."""
    return build_column_lookup(df, columns).join(
        F.broadcast(summary_df), "column_no", "left"
    )
