"""Loading, validating and profiling household CSV extracts.

The jobs accept an extract as CSV files with headers, or as a `.parquet` table of raw lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.plans.inputs import EXTRACT, attribute_array_exprs
from segmentkit.sources.extract import Extract, scan_extract
from segmentkit.sources.store import Store
from segmentkit.sources.tables import table_path
from segmentkit.sources.workspace import new_scratch_path


def read_extract(spark: SparkSession, path: str) -> Extract:
    """Read an extract using the supplier's schema."""
    return scan_extract(spark, path, layout.EXTRACT_SCHEMA)


def load_extract(spark: SparkSession, extract: str, output: str) -> DataFrame:
    """Parse an extract into a typed household table and quarantine malformed lines.

    Writes `records` and `quarantine` (file name, rejection reason and raw text of each malformed line).
    """
    raw_extract = read_extract(spark, extract)
    tables = {
        "records": raw_extract.typed_records(),
        "quarantine": raw_extract.rejects(),
    }
    return Store(spark, output).write_all(tables)["records"]


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract and return its records with attributes packed into arrays."""
    records = load_extract(
        spark, table_path(data_dir, EXTRACT), new_scratch_path(spark, "extract")
    )
    return records.selectExpr("line_id", layout.KEY, *attribute_array_exprs(records))


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason and field count of each malformed line in the extract."""
    return read_extract(spark, table_path(data_dir, EXTRACT)).rejects().drop("line")


def inspect_extract(spark: SparkSession, extract: str, output: str) -> DataFrame:
    """Profile an extract in one pass: types, missing values, flag counts and numeric ranges.

    Writes `columns` (one row per field) and `line_counts` (total and non-record line counts).
    """
    store = Store(spark, output)
    raw_extract = read_extract(spark, extract)
    profile_df = store.write("columns", raw_extract.records.inspect())
    total_lines = F.lit(raw_extract.line_count()).cast("bigint")
    count_exprs = total_lines.alias("lines"), (
        total_lines - F.col("record_count")
    ).alias("non_records")
    store.write("line_counts", profile_df.filter("column_no = 1").select(*count_exprs))
    return profile_df


def extract_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, counts, minimum and maximum of each field in the extract."""
    return inspect_extract(
        spark, table_path(data_dir, EXTRACT), new_scratch_path(spark, "inspection")
    )
