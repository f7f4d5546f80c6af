"""Reporting tables: home value, income and spending by group, purchasing power, and geography."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from segmentkit import layout
from segmentkit.layout import AGE, DENSITY, METRO, SPEND_MEASURES
from segmentkit.operators import grouped
from segmentkit.operators.columns import columns_of_type
from segmentkit.operators.density import scatter_density
from segmentkit.operators.merging import union_all
from segmentkit.plans.inputs import HOUSEHOLDS, read_households
from segmentkit.sources.store import Store
from segmentkit.sources.tables import scan_parquet, table_path
from segmentkit.sources.workspace import checkpoint, new_scratch_path

PERCENT_POINTS = (10, 25, 50, 75, 90, 99)
MAP_BINS = 100

_MEASURES_BY_GROUP = {
    DENSITY: (layout.HOME_VALUE,),
    AGE: (layout.INCOME, *SPEND_MEASURES),
}
_REPORT_FIGURES = (
    "household_count",
    "mean",
    "stddev",
    "min_value",
    "max_value",
    "purchasing_power",
)


def _build_reports(households: DataFrame) -> dict[tuple[str, str, str], DataFrame]:
    """Build the nine reports in a single scan, keyed by (kind, measure, grouping column)."""
    stats_df = checkpoint(
        grouped.stats_by_each(
            households, list(_MEASURES_BY_GROUP), layout.MONEY_MEASURES
        )
    )
    stats_by_group = {
        group_col: stats_df.filter(F.col("group_column") == group_col)
        for group_col in _MEASURES_BY_GROUP
    }
    reports = {}
    for group_col, measures in _MEASURES_BY_GROUP.items():
        for measure in measures:
            report_df = stats_by_group[group_col].select(
                group_col, "household_count", f"{measure}.*"
            )
            reports["stats", measure, group_col] = report_df
            if measure in SPEND_MEASURES:
                reports["power", measure, group_col] = grouped.with_purchasing_power(
                    report_df
                )
    return {
        **reports,
        ("frequency", "none", AGE): stats_by_group[AGE].select(AGE, "household_count"),
    }


def write_reports(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Report home value by density, and income, spending, purchasing power and household count by age.

    Writes each report as `<kind>_<measure>_by_<group>`, sorted by group value (ascending, nulls first),
    and returns the union of all nine.
    """
    reports = _build_reports(
        scan_parquet(spark, households, [DENSITY, AGE, *layout.MONEY_MEASURES])
    )
    Store(spark, output).write_all(
        {
            f"{kind}_{measure}_by_{group_col}": report_df.orderBy(group_col)
            for (kind, measure, group_col), report_df in reports.items()
        }
    )
    return union_all(
        report_df.selectExpr(
            f"'{kind}' AS kind",
            f"'{measure}' AS measure",
            f"'{group_col}' AS group_column",
            f"string({group_col}) AS group_value",
            *[
                name if name in report_df.columns else f"NULL AS {name}"
                for name in _REPORT_FIGURES
            ],
        )
        for (kind, measure, group_col), report_df in reports.items()
    )


def household_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the nine standard reports, with one row per report and group value."""
    return write_reports(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "reports")
    )


def measures_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by age for every integer measure column."""
    households_df = read_households(spark, data_dir)
    measures = columns_of_type(
        households_df, IntegerType, excluding=[layout.FILE_NO, AGE]
    )
    return grouped.group_stats(households_df, [AGE], measures).withColumnRenamed(
        AGE, "age"
    )


def purchasing_power_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gadget and apparel purchasing power by metro area and age, with its share of the metro total."""
    power_df = grouped.purchasing_power(
        read_households(spark, data_dir), [METRO, AGE], SPEND_MEASURES
    )
    metro_total = F.sum("purchasing_power").over(Window.partitionBy("measure", METRO))
    metro_share = F.try_divide("purchasing_power", metro_total)
    return power_df.withColumn("metro_share", metro_share).withColumnRenamed(AGE, "age")


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate home value, income and spending percentiles per metro area, since long tails skew the means."""
    households_df = read_households(spark, data_dir)
    return grouped.approx_group_quantiles(
        households_df, METRO, layout.MONEY_MEASURES, PERCENT_POINTS
    )


def coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latitude/longitude bounding box, overall and per metro area."""
    coordinate_cols = [layout.LATITUDE, layout.LONGITUDE]
    return grouped.column_bounds(
        read_households(spark, data_dir), coordinate_cols, METRO
    )


def location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households per cell of a 100 x 100 longitude/latitude grid."""
    households_df = read_households(spark, data_dir)
    return scatter_density(households_df, layout.LONGITUDE, layout.LATITUDE, MAP_BINS)
