"""Parse CSV extracts, separating valid records from headers, blank lines and malformed lines.

An extract is a table of lines (`line_id`, `file_name`, `line`) and a schema whose first column is a
64-bit key. Lines are validated independently, so validation needs no shuffle and one huge file
causes no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from segmentkit.functions.codes import UNKNOWN, YES
from segmentkit.functions.csv_fields import parse_csv_fields
from segmentkit.functions.numbers import is_integer_string, parse_decimal, parse_integer
from segmentkit.functions.sql import SqlTransform, array_sql, quoted
from segmentkit.operators.columns import group_by_type
from segmentkit.operators.sizing import (
    collect_small_table,
    look_up,
    repartition_if_small,
)
from segmentkit.sources.tables import is_parquet, local_rows
from segmentkit.sources.workspace import checkpoint

RECORD = "record"
HEADER = "header"
LINES_PER_FILE = 10**12


def _get_parser(data_type: DataType) -> SqlTransform:
    if isinstance(data_type, StringType):
        return lambda expr: f"if({expr} = '', NULL, {expr})"
    if isinstance(data_type, IntegralType):
        return lambda expr: parse_integer(expr, data_type.simpleString())
    return parse_decimal


@dataclass(frozen=True)
class RawRecords:
    """Valid records with `line_id`, the key and `fields`, an array of the raw strings for `columns`."""

    rows: DataFrame
    columns: list[str]

    def field(self, column: str) -> str:
        """Return a SQL expression over `rows` for one column's raw value."""
        return f"fields[{self.columns.index(column)}]"

    def fields(
        self, columns: Sequence[str], transform: SqlTransform | None = None
    ) -> str:
        """Return a SQL array expression over `rows` of the columns' raw values, with `transform` applied."""
        return array_sql(map(self.field, columns), transform)

    def stored(self, columns: Sequence[str]) -> "RawRecords":
        """Checkpoint the selected columns so that later passes don't parse the lines again."""
        selected_fields = F.expr(f"cast({self.fields(columns)} AS array<string>)")
        return RawRecords(
            checkpoint(self.rows.withColumn("fields", selected_fields)), list(columns)
        )

    def inspect(self) -> DataFrame:
        """Profile each column: inferred type, null and flag counts, and min and max values.

        The type is the first of empty, integer, double and string that fits every value. Each task
        shuffles one row per column.
        """
        cells_df = self.rows.selectExpr("posexplode_outer(fields) AS (place, cell)")
        count_conditions = {
            "record_count": "true",
            "null_count": "cell = ''",
            "yes_count": f"cell = '{YES}'",
            "unknown_count": f"cell = '{UNKNOWN}'",
            "whole_count": is_integer_string("cell"),
            "number_count": "number IS NOT NULL",
        }
        stats_df = (
            cells_df.withColumn("number", F.expr(parse_decimal("cell")))
            .groupBy((F.col("place") + 1).alias("column_no"))
            .agg(
                *[
                    F.expr(f"count_if({cond}) AS {name}")
                    for name, cond in count_conditions.items()
                ],
                F.min("number").alias("least"),
                F.max("number").alias("greatest"),
            )
        )
        numbered_columns = enumerate(self.columns, start=1)
        columns_df = local_rows(
            cells_df.sparkSession, "column_no int, column_name string", numbered_columns
        )
        all_numeric = "number_count + null_count = record_count"
        return (
            columns_df.join(F.broadcast(stats_df), "column_no", "left")
            .fillna(0, list(count_conditions))
            .selectExpr(
                "column_name",
                "column_no",
                "record_count",
                f"""CASE WHEN null_count = record_count THEN 'empty'
                         WHEN whole_count + null_count = record_count THEN 'integer'
                         WHEN {all_numeric} THEN 'double'
                         ELSE 'string' END AS inferred_type""",
                "null_count",
                "yes_count",
                "unknown_count",
                f"if({all_numeric}, least, NULL) AS min_value",
                f"if({all_numeric}, greatest, NULL) AS max_value",
            )
        )


class Extract:
    """Raw CSV lines, validated and parsed against `schema`.

    If `headers` is given, each line's `header_no` selects the header that names its fields, and
    columns missing from that header are empty. Otherwise, all lines follow `schema`.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        schema: StructType,
        headers: Sequence[Sequence[str]] = (),
    ):
        self.layout = schema
        self.columns = schema.fieldNames()
        self.key = self.columns[0]
        self._source = lines_df
        self._lines = self._judge(self._split(repartition_if_small(lines_df), headers))
        valid_df = self._lines.filter(F.col("verdict") == RECORD)
        self.records = RawRecords(
            valid_df.select("line_id", self.key, "fields"), self.columns
        )

    def _split(
        self, lines_df: DataFrame, headers: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Add `fields` in schema order, the actual `field_count`, and the expected count as `width`."""
        # Filters can't be pushed below a generator, so each line is split once however it is used.
        df = lines_df.selectExpr(
            "*", f"explode_outer(array({parse_csv_fields('line')})) AS written"
        )
        df = df.withColumn("field_count", F.size("written"))
        if not headers:
            return df.selectExpr(
                "*", "written AS fields", f"{len(self.columns)} AS width"
            )
        field_indices = array_sql(
            array_sql(
                str(header.index(name) if name in header else -1)
                for name in self.columns
            )
            for header in headers
        )
        reordered = f"transform({field_indices}[header_no], place -> nvl(get(written, place), ''))"
        widths = array_sql(str(len(header)) for header in headers)
        return df.selectExpr(
            "*",
            f"{widths}[header_no] AS width",
            f"explode(array({reordered})) AS fields",
        )

    def _judge(self, split_df: DataFrame) -> DataFrame:
        """Add each line's parsed key and a `verdict`: record, header or the rejection reason."""
        keyed_df = split_df.withColumn(
            self.key, F.expr(parse_integer("fields[0]", "bigint"))
        )
        line_status = (
            F.when(F.expr("line IS NULL OR trim(line) = ''"), "blank")
            .when(F.col("fields")[0] == self.key, HEADER)
            .when(F.expr("field_count < width"), "too_few_fields")
            .when(F.expr("field_count > width"), "too_many_fields")
            .when(F.isnull(self.key), "bad_id")
            .otherwise(RECORD)
        )
        return keyed_df.withColumn("verdict", line_status)

    def line_count(self) -> int:
        """Return the total number of lines, including headers and rejected lines."""
        return self._source.count()

    def rejects(self) -> DataFrame:
        """Return lines that are neither records nor headers, with the rejection reason and raw text."""
        return self._lines.filter(~F.col("verdict").isin(RECORD, HEADER)).selectExpr(
            "line_id",
            "file_name",
            "verdict AS reason",
            "if(verdict = 'blank', 0, field_count) AS field_count",
            "line",
        )

    def typed_records(self) -> DataFrame:
        """Return records with `line_id` and the schema's typed columns. Unparseable fields become null."""
        array_exprs, column_exprs = [], {}
        columns_by_type = group_by_type(self.layout, self.columns[1:])
        for group_idx, (data_type, names) in enumerate(columns_by_type.items()):
            array_exprs.append(
                f"{self.records.fields(names, _get_parser(data_type))} AS list_{group_idx}"
            )
            for idx, name in enumerate(names):
                column_exprs[name] = f"list_{group_idx}[{idx}] AS {quoted(name)}"
        key_columns = ["line_id", quoted(self.key)]
        parsed_df = self.records.rows.selectExpr(*key_columns, *array_exprs)
        return parsed_df.selectExpr(
            *key_columns, *[column_exprs[name] for name in self.columns[1:]]
        )


def _number_lines(
    spark: SparkSession, path: str, key_column: str
) -> tuple[DataFrame, DataFrame]:
    """Read text files and return checkpointed DataFrames of their lines and per-block metadata.

    Each block has a `shift`, the offset from a line's `serial` to its ID, and its file's `header`:
    the fields of the first line if they include the key column name, otherwise an empty array.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "_metadata.file_name",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    lines_df = checkpoint(lines_df)
    blocks_df = lines_df.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first"),
        F.min_by("line", "serial").alias("line"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    file_no = F.dense_rank().over(Window.orderBy("file_path")).cast("bigint") - 1
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    first_row = F.first(F.expr(parse_csv_fields("line"))).over(file_window)
    return lines_df, checkpoint(
        blocks_df.select(
            "file_path",
            "block",
            (file_no * LINES_PER_FILE + lines_before + 1 - F.col("first")).alias(
                "shift"
            ),
            F.when(F.array_contains(first_row, key_column), first_row)
            .otherwise(F.array())
            .alias("header"),
        )
    )


def scan_extract(spark: SparkSession, path: str, schema: StructType) -> Extract:
    """Read an extract from CSV files, or from a `.parquet` table of raw lines that follow `schema`.

    Each CSV file is parsed using its own header, so columns may be missing or reordered. Columns not
    in `schema` are read as strings, and files without a header follow `schema`. `line_id` is the
    file's index in path order times `LINES_PER_FILE`, plus the line number, regardless of input splits.
    """
    if is_parquet(path):
        return Extract(spark.read.parquet(path), schema)
    lines_df, blocks_df = _number_lines(spark, path, schema.names[0])
    file_headers = sorted(
        collect_small_table(blocks_df.select("header").distinct(), "headers")[
            "header"
        ].to_pylist()
    )
    headers_df = local_rows(
        spark, "header_no int, header array<string>", enumerate(file_headers)
    )
    block_lookup_df = blocks_df.join(F.broadcast(headers_df), "header").drop("header")
    lines_df = look_up(
        lines_df, block_lookup_df, ["file_path", "block"], blocks_df.count()
    )

    headers = [header or schema.names for header in file_headers] or [schema.names]
    types = {field.name: field.dataType for field in schema}
    present = dict.fromkeys(name for header in headers for name in header)
    columns = [
        *(name for name in types if name in present),
        *(name for name in present if name not in types),
    ]
    return Extract(
        lines_df.selectExpr(
            "serial + shift AS line_id", "file_name", "line", "header_no"
        ),
        StructType(
            [StructField(name, types.get(name, StringType())) for name in columns]
        ),
        headers,
    )
