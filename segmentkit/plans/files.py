"""File I/O for the household table: numbered part files, file samples, topic tables and sorted exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.functions.sql import array_of
from segmentkit.layout import FILE_NO, KEY
from segmentkit.operators.columns import select_columns
from segmentkit.operators.ordering import head_rows, add_row_numbers, cumulative_counts
from segmentkit.operators.profiling import sample_bias
from segmentkit.operators.topics import export_topic_tables, filled_cells, match_topics
from segmentkit.plans.inputs import (
    CATALOGUE,
    HOUSEHOLDS,
    numeric_columns,
    read_households,
    attribute_array_exprs,
)
from segmentkit.sources.catalogue import (
    LINE_END,
    read_catalogue,
    scan_catalogue,
    write_catalogue,
)
from segmentkit.sources.numbered_files import (
    read_numbered_files,
    read_part_files,
    scan_numbered_files,
    write_numbered_files,
)
from segmentkit.sources.store import Store
from segmentkit.sources.tables import (
    local_rows,
    local_table,
    read_table,
    scan_parquet,
    table_path,
)
from segmentkit.sources.workspace import new_scratch_path

# The source files that make up the standard sample.
SAMPLE_FILES = (10, 100, 130, 190, 350, 380)
DELIVERY_ORDER = (layout.METRO, layout.AGE, KEY)


def _write_household_files(df: DataFrame, store: Store) -> str:
    with store.new_version("numbered_files") as version_dir:
        write_numbered_files(df, version_dir, FILE_NO)
    return version_dir


def round_trip_numbered_files(
    spark: SparkSession, households: str, output: str
) -> DataFrame:
    """Write households to numbered gzip Parquet files and read them all back as one DataFrame.

    Writes `numbered_files`. The returned DataFrame uses the schema stored in the files.
    """
    households_df = scan_parquet(spark, households, [FILE_NO])
    version_dir = _write_household_files(households_df, Store(spark, output))
    return select_columns(
        scan_numbered_files(spark, version_dir), households_df.columns
    )


def numbered_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all households through numbered files and pack their attributes into arrays."""
    output = new_scratch_path(spark, "numbered-files")
    households = round_trip_numbered_files(
        spark, table_path(data_dir, HOUSEHOLDS), output
    )
    return households.selectExpr(
        KEY, FILE_NO, *attribute_array_exprs(households), layout.LOCATION
    )


def sample_numbered_files(
    spark: SparkSession,
    households: str,
    output: str,
    file_numbers: Sequence[int] = SAMPLE_FILES,
) -> DataFrame:
    """Write households to numbered gzip Parquet files and read back only the requested files.

    Writes `numbered_files` and `absent_files` (requested file numbers that were not found).
    """
    store = Store(spark, output)
    version_dir = _write_household_files(
        scan_parquet(spark, households, [FILE_NO]), store
    )
    sample_df, missing_files = read_numbered_files(
        spark, version_dir, FILE_NO, file_numbers
    )
    store.write("absent_files", local_table(spark, f"{FILE_NO} int", missing_files))
    return sample_df


def file_sample_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model columns for households in the standard six-file sample."""
    output = new_scratch_path(spark, "file-sample")
    sample_df = sample_numbered_files(spark, table_path(data_dir, HOUSEHOLDS), output)
    return select_columns(sample_df, [KEY, FILE_NO, *layout.MODEL_COLUMNS])


def ingest_part_files(
    spark: SparkSession, parts: str, output: str, file_numbers: Sequence[int] = ()
) -> DataFrame:
    """Read the requested part files (all by default) directly from a supplier's directory.

    Returns one DataFrame with a `file_no` column, without copying the data. Writes `parts` (row count,
    populated cell count, key range and running total per file number) and `absent_files`.
    """
    parts_df, found_by_file = read_part_files(spark, parts, FILE_NO, file_numbers)
    file_stats = parts_df.groupBy(FILE_NO).agg(
        F.count("*").alias("row_count"),
        F.sum(F.expr(filled_cells(parts_df, parts_df.drop(FILE_NO).columns))).alias(
            "filled_cells"
        ),
        F.min(KEY).alias(f"min_{KEY}"),
        F.max(KEY).alias(f"max_{KEY}"),
    )
    requested_files = local_rows(
        spark, f"{FILE_NO} int, found boolean", found_by_file.items()
    )
    summary = requested_files.join(file_stats, FILE_NO, "left").fillna(
        0, ["row_count", "filled_cells"]
    )
    tables = {
        "parts": summary.withColumn(
            "running_total", F.sum("row_count").over(Window.orderBy(FILE_NO))
        ),
        "absent_files": requested_files.filter("NOT found").select(FILE_NO),
    }
    Store(spark, output).write_all(tables)
    return parts_df


def file_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative row counts by source file number."""
    return cumulative_counts(read_households(spark, data_dir), FILE_NO)


def file_sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's mean in the six-file sample with its full-table mean."""
    households = read_households(spark, data_dir)
    return sample_bias(
        households, numeric_columns(households), F.col(FILE_NO).isin(*SAMPLE_FILES)
    )


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as headerless CSV and read it back by position with lower-cased topics."""
    catalogue_dir = new_scratch_path(spark, "catalogue")
    write_catalogue(read_table(spark, data_dir, CATALOGUE), catalogue_dir)
    return scan_catalogue(spark, catalogue_dir, LINE_END)


def export_topics(
    spark: SparkSession, households: str, catalogue: str, output: str
) -> DataFrame:
    """Split the wide table into narrow tables for analysts, by catalogue topic and declared type.

    Writes `topics` (a directory of tables, fully replaced on each run), `topic_tables` (their
    manifest) and `absent_columns` (catalogue entries with no matching column).
    """
    store = Store(spark, output)
    households_df = scan_parquet(spark, households, [KEY])
    topics = match_topics(read_catalogue(spark, catalogue), households_df.columns)
    with store.new_version("topics") as version_dir:
        manifest_df = export_topic_tables(
            households_df, KEY, topics.columns, version_dir
        )
    missing_columns = [
        (topic, name) for topic, names in topics.absent.items() for name in names
    ]
    missing_columns_df = local_rows(
        spark, "topic string, column_name string", missing_columns
    )
    store.write_all({"topic_tables": manifest_df, "absent_columns": missing_columns_df})
    return manifest_df


def topic_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic tables and return a manifest of their columns, rows and populated cells."""
    households_path = table_path(data_dir, HOUSEHOLDS)
    catalogue_path = table_path(data_dir, CATALOGUE)
    return export_topics(
        spark, households_path, catalogue_path, new_scratch_path(spark, "topics")
    ).drop("path")


def export_sorted(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Write `sorted_households`, globally sorted by metro area, age and key in file name order.

    Range partitioning includes the key, so even a heavily skewed metro area is split across tasks.
    """
    households_df = scan_parquet(spark, households, DELIVERY_ORDER)
    return Store(spark, output).write(
        "sorted_households", households_df.orderBy(*DELIVERY_ORDER)
    )


def sorted_household_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table in delivery order and return each household's row number in the output."""
    sorted_df = export_sorted(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "sorted")
    )
    return add_row_numbers(sorted_df).select(KEY, layout.METRO, layout.AGE, "row_no")


def first_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw lifestyle scores of the first 15 households, ordered by file number and key."""
    scores_expr = f"{array_of(layout.LIFESTYLE_SCORES)} AS lifestyle_scores"
    households = read_households(spark, data_dir).selectExpr(KEY, FILE_NO, scores_expr)
    return head_rows(households, 15, [FILE_NO, KEY])
