"""Profiles of the lifestyle segments defined by stored centres: fit, purchasing power, interests and migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.clustering.centres import compute_cluster_totals
from segmentkit.layout import AGE, KEY, RECENCY
from segmentkit.operators.grouped import flag_lift, purchasing_power
from segmentkit.operators.merging import outer_join_on_key, get_latest_records
from segmentkit.plans.inputs import (
    CENTRES,
    UPDATES,
    lifestyle_vector,
    read_centres,
    read_households,
)
from segmentkit.sources.tables import local_table, read_table, table_path


def _assign_segments(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    centres = read_centres(spark, table_path(data_dir, CENTRES))
    return centres.assign(
        read_households(spark, data_dir), lifestyle_vector(), passthrough_cols
    )


def centre_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the household count and inertia (sum of squared distances) for each stored centre."""
    centres = read_centres(spark, table_path(data_dir, CENTRES))
    (totals,) = compute_cluster_totals(
        read_households(spark, data_dir), lifestyle_vector(), [centres.values]
    )
    return local_table(
        spark,
        "centre_id bigint, household_count bigint, inertia double, total_inertia double",
        centres.ids,
        totals.counts,
        totals.inertias,
        [totals.inertias.sum()] * len(centres.ids),
    )


def segment_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gadget and apparel purchasing power by segment and age."""
    households_df = _assign_segments(spark, data_dir, AGE, *layout.SPEND_MEASURES)
    power_df = purchasing_power(
        households_df, ["centre_id", AGE], layout.SPEND_MEASURES
    )
    return power_df.withColumnRenamed(AGE, "age")


def segment_interest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each self-reported interest per segment, relative to the overall rate."""
    households_df = _assign_segments(spark, data_dir, *layout.LIFESTYLE_FLAGS)
    return flag_lift(households_df, "centre_id", layout.LIFESTYLE_FLAGS)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between segments after applying each household's latest update.

    New households have a null `from_centre`. Households without updates keep their segment.
    """
    centres = read_centres(spark, table_path(data_dir, CENTRES))
    vector = lifestyle_vector()
    baseline_df = centres.assign(read_households(spark, data_dir), vector, [KEY])
    updates_df = centres.assign(
        read_table(spark, data_dir, UPDATES), vector, [KEY, *RECENCY]
    )
    join_inputs = {
        "record": baseline_df.selectExpr(KEY, "centre_id AS from_centre"),
        "update": get_latest_records(updates_df, KEY, RECENCY).selectExpr(
            KEY, "centre_id AS new_centre"
        ),
    }
    return (
        outer_join_on_key(join_inputs, KEY)
        .groupBy(
            "from_centre", F.coalesce("new_centre", "from_centre").alias("to_centre")
        )
        .agg(
            F.count("*").alias("household_count"),
            F.count_if("has_update").alias("updated_count"),
        )
    )
