"""Input table names, readers and household feature expressions shared across plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from segmentkit import layout
from segmentkit.clustering.centres import Centres
from segmentkit.functions.codes import flag_vector, score_vector
from segmentkit.functions.sql import array_of
from segmentkit.operators.columns import columns_of_type, group_by_type, require_columns
from segmentkit.operators.moments import Moments, vector_moments
from segmentkit.session import map_concurrently
from segmentkit.sources.tables import read_table, scan_csv, scan_parquet

HOUSEHOLDS = "households"
UPDATES = "household_updates"
EXTRACT = "extract_lines"
CATALOGUE = "verticals"
DICTIONARY = "data_dictionary"
CENTRES = "start_centres"

LIFESTYLE_VECTOR = score_vector(layout.LIFESTYLE_SCORES, layout.LIFESTYLE_MIDPOINT)
FLAG_VECTOR = flag_vector(layout.LIFESTYLE_FLAGS)
MEDIA_VECTOR = score_vector(layout.MEDIA_SCORES, layout.MEDIA_MIDPOINT)

_COLUMN_GROUPS = {
    "scores": (layout.LIFESTYLE_SCORES, LIFESTYLE_VECTOR),
    "flags": (layout.LIFESTYLE_FLAGS, FLAG_VECTOR),
    "media": (layout.MEDIA_SCORES, MEDIA_VECTOR),
}
_ARRAY_COLUMN_TYPES = {
    "int_values": IntegerType(),
    "text_values": StringType(),
    "double_values": DoubleType(),
}


def read_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the household table from a data directory."""
    return read_table(spark, data_dir, HOUSEHOLDS)


def lifestyle_vector() -> Column:
    """Return the lifestyle feature vector, imputing unknown and null scores with the scale midpoint."""
    return F.expr(LIFESTYLE_VECTOR)


def read_centres(spark: SparkSession, path: str) -> Centres:
    """Read lifestyle centroids from Parquet or a `.csv` file, with the same imputation as households."""
    df = scan_csv(spark, path) if path.endswith(".csv") else scan_parquet(spark, path)
    require_columns(df, ["centre_id", *layout.LIFESTYLE_SCORES])
    return Centres.from_table(df, "centre_id", lifestyle_vector())


def numeric_columns(households: DataFrame) -> list[str]:
    """Return the names of the integer and double attribute columns."""
    return columns_of_type(
        households, IntegerType, DoubleType, excluding=[layout.FILE_NO]
    )


def attribute_array_exprs(df: DataFrame) -> list[str]:
    """Build SQL expressions that pack the attributes into one array per data type, in column order."""
    groups = group_by_type(df.schema, layout.get_attribute_columns(df.columns))
    return [
        f"{array_of(groups.get(dtype, []))} AS {name}"
        for name, dtype in _ARRAY_COLUMN_TYPES.items()
    ]


def column_group_moments(
    households: DataFrame,
) -> dict[str, tuple[tuple[str, ...], Moments]]:
    """Return the columns and moments of the lifestyle score, lifestyle flag and media score groups."""

    def compute_moments(group_name: str) -> tuple[tuple[str, ...], Moments]:
        columns, vector = _COLUMN_GROUPS[group_name]
        return columns, vector_moments(households, vector, len(columns))

    results = map_concurrently(households.sparkSession, compute_moments, _COLUMN_GROUPS)
    return dict(zip(_COLUMN_GROUPS, results))
