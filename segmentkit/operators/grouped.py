"""Grouped household statistics.

Throughout, `household_count` counts the rows whose last grouping column is non-null. The null group
is still reported, but its count, and therefore its purchasing power, is 0. All aggregations use
partial aggregation before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.codes import UNKNOWN, YES
from segmentkit.operators.cells import cells, with_column_names
from segmentkit.operators.cleaning import cast_to_double
from segmentkit.operators.merging import union_with_source_label

QUANTILE_ACCURACY = 2_000
"""Accuracy for `percentile_approx`. The relative rank error is about 1 / accuracy."""


def group_counts(df: DataFrame, by: str) -> DataFrame:
    """Return the frequency table of a column."""
    return df.groupBy(by).agg(F.count(by).alias("household_count"))


def _summary_aggregates(measure: str) -> list[Column]:
    return [
        F.avg(measure).alias("mean"),
        F.stddev_samp(measure).alias("stddev"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    ]


def group_stats(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per measure and group."""
    stats = (
        cells(df, measures, keep=by)
        .groupBy("column_no", *by)
        .agg(
            F.count(by[-1]).alias("household_count"),
            F.count("cell").alias("value_count"),
            *_summary_aggregates("cell"),
        )
    )
    named_stats = with_column_names(stats, df, measures)
    return named_stats.select(F.col("column_name").alias("measure"), *stats.columns[1:])


def stats_by_each(
    df: DataFrame, groupings: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by each column separately in one scan; `group_column` identifies the grouping set.

    Each measure becomes a struct of its mean, sample standard deviation, min and max.
    """
    group_column = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in groupings]
    )
    non_null_counts = [
        F.when(F.col(name).isNotNull(), F.count("*")) for name in groupings
    ]
    return df.groupingSets([[name] for name in groupings], *groupings).agg(
        group_column.alias("group_column"),
        F.coalesce(*non_null_counts, F.lit(0)).alias("household_count"),
        *[F.struct(*_summary_aggregates(name)).alias(name) for name in measures],
    )


def with_purchasing_power(stats: DataFrame) -> DataFrame:
    """Add mean times household count. Unlike a sum, this imputes missing spend with the group mean."""
    return stats.withColumn(
        "purchasing_power", F.col("mean") * F.col("household_count")
    )


def purchasing_power(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Estimate the market size per group and spending measure."""
    stats = group_stats(df, by, measures).select(
        "measure", *by, "household_count", "mean"
    )
    return with_purchasing_power(stats)


def update_totals(
    totals: DataFrame | None, changes: DataFrame, by: str, measures: Sequence[str]
) -> DataFrame:
    """Update the totals per measure and group, adding rows with `sign` 1 and subtracting those with -1.

    Measures are integers, so the totals stay exact over any number of incremental updates.
    """
    deltas = changes.unpivot(
        [by, "sign"], list(measures), "measure", "value"
    ).selectExpr(
        "measure",
        by,
        "bigint(sign) AS row_count",
        "if(value IS NULL, 0L, sign) AS value_count",
        "nvl(sign * bigint(value), 0) AS value_sum",
    )
    sums = [F.sum(name).alias(name) for name in deltas.columns[2:]]
    combined = deltas if totals is None else totals.unionByName(deltas)
    return combined.groupBy("measure", by).agg(*sums).filter("row_count > 0")


def purchasing_power_from_totals(totals: DataFrame, by: str) -> DataFrame:
    """Compute `purchasing_power` from the result of `update_totals`."""
    count = (
        F.when(F.col(by).isNull(), 0)
        .otherwise(F.col("row_count"))
        .alias("household_count")
    )
    mean = F.try_divide("value_sum", "value_count").alias("mean")
    return with_purchasing_power(totals.select("measure", by, count, mean))


def approx_group_quantiles(
    df: DataFrame, by: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per measure and group from mergeable sketches of bounded size.

    Each estimate is an observed value. A measure that is all null in a group yields no rows for it.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    percent_point = F.lit(list(percentiles))[F.col("place")].alias("percent_point")
    return (
        df.groupBy(by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(by, F.inline("sketches"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select("measure", by, percent_point, "value_count", "estimate")
    )


def column_bounds(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute row counts and each column's finite min and max, per group and overall.

    `scope` is the name of the grouping column, or 'all' for the overall row.
    """
    agg_specs = [
        (f"{agg.__name__}_{name}", agg, name)
        for name in columns
        for agg in (F.min, F.max)
    ]
    groups = (
        cast_to_double(df.select(by, *columns), columns)
        .groupBy(by)
        .agg(
            F.count("*").alias("household_count"),
            *[agg(name).alias(alias) for alias, agg, name in agg_specs],
        )
    )
    overall = groups.agg(
        F.lit(None).cast(df.schema[by].dataType).alias(by),
        F.coalesce(F.sum("household_count"), F.lit(0)).alias("household_count"),
        *[agg(alias).alias(alias) for alias, agg, _ in agg_specs],
    )
    return union_with_source_label({"all": overall, by: groups}, "scope")


def flag_lift(df: DataFrame, segment: str, flags: Sequence[str]) -> DataFrame:
    """Compute the share of yes answers per segment and flag, and its lift over the overall share.

    Only Y and U count as answers. `df` is evaluated once, as its segments may be expensive to compute.
    """
    counts = (
        cells(df, flags, keep=[segment], slice_width=len(flags))
        .groupBy(segment, "column_no")
        .agg(
            F.count_if(F.col("cell") == YES).alias("yes_count"),
            F.count_if(F.col("cell").isin(UNKNOWN, YES)).alias("answered_count"),
        )
    )
    flag_window = Window.partitionBy("column_no")
    share = F.try_divide("yes_count", "answered_count")
    overall_share = F.try_divide(
        F.sum("yes_count").over(flag_window), F.sum("answered_count").over(flag_window)
    )
    return with_column_names(counts, df, flags).select(
        segment,
        F.col("column_name").alias("flag_column"),
        "yes_count",
        "answered_count",
        share.alias("yes_share"),
        F.try_divide(share, overall_share).alias("lift"),
    )
