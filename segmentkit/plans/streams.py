"""Structured Streaming jobs that ingest household updates from a directory.

Each run processes the files added since the last run with the same output path and then stops, so the
jobs can be scheduled at any frequency. An interrupted run can safely be restarted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.functions.codes import all_unknown
from segmentkit.functions.sql import count_where
from segmentkit.functions.times import is_later_by_hours, utc_date
from segmentkit.layout import (
    AGE,
    AS_OF,
    KEY,
    RECEIVED_AT,
    RECENCY,
    SPEND_MEASURES,
    UPDATE_ID,
)
from segmentkit.operators.grouped import update_totals, purchasing_power_from_totals
from segmentkit.operators.merging import get_latest_records
from segmentkit.plans.inputs import (
    CENTRES,
    HOUSEHOLDS,
    LIFESTYLE_VECTOR,
    UPDATES,
    lifestyle_vector,
    read_centres,
)
from segmentkit.plans.updates import with_recency_columns
from segmentkit.sources.current_records import BucketedUpsertTable
from segmentkit.sources.store import Store
from segmentkit.sources.tables import empty_table, scan_parquet, table_path
from segmentkit.sources.workspace import checkpoint, new_scratch_path
from segmentkit.streaming.arrivals import (
    append_to_table,
    merge_into_table,
    write_streaming_aggregate,
    deduplicate_stream,
    read_parquet_stream,
)
from segmentkit.streaming.changes import build_changelog
from segmentkit.streaming.daily_learning import update_centres_by_day

LATE_AFTER_HOURS = 24


def _read_update_stream(spark: SparkSession, updates: str) -> DataFrame:
    return read_parquet_stream(spark, updates, layout.UPDATE_SCHEMA)


def run_household_upsert_stream(
    spark: SparkSession, households: str, updates: str, output: str
) -> DataFrame:
    """Upsert streamed updates into the household table, handling late and duplicate records.

    Writes `households` after every micro-batch: the latest full record per household, plus
    `update_count`, its number of distinct updates.
    """
    store = Store(spark, output)
    initial_df = with_recency_columns(
        scan_parquet(spark, households, [KEY])
    ).selectExpr("*", "0L AS update_count")
    table = BucketedUpsertTable(
        store, "households", initial_df, KEY, RECENCY, counters=["update_count"]
    )

    def upsert_batch(batch_df: DataFrame, metadata: dict) -> None:
        counts_df = batch_df.groupBy(KEY).agg(F.count("*").alias("update_count"))
        table.merge(
            get_latest_records(batch_df, KEY, RECENCY).join(counts_df, KEY), metadata
        )

    merge_into_table(
        deduplicate_stream(_read_update_stream(spark, updates), UPDATE_ID),
        store,
        table.name,
        upsert_batch,
    )
    return store.read(table.name) if store.find(table.name) else initial_df


def stream_household_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return each household's current metro area, age and income."""
    households = table_path(data_dir, HOUSEHOLDS)
    updates = table_path(data_dir, UPDATES)
    current_df = run_household_upsert_stream(
        spark, households, updates, new_scratch_path(spark, "current-households")
    )
    return current_df.select(
        KEY, UPDATE_ID, AS_OF, layout.METRO, AGE, layout.INCOME, "update_count"
    )


def run_purchasing_power_stream(
    spark: SparkSession, updates: str, output: str
) -> DataFrame:
    """Incrementally maintain `purchasing_power` by age, using only the latest record per household.

    Each micro-batch applies deltas to the stored `totals`, so its cost doesn't depend on earlier households.
    """
    store = Store(spark, output)
    changelog_df = build_changelog(
        _read_update_stream(spark, updates),
        KEY,
        AS_OF,
        UPDATE_ID,
        [AGE, *SPEND_MEASURES],
    )
    changelog_df = changelog_df.withColumnRenamed(AGE, "age")

    def apply_changes(batch_df: DataFrame, metadata: dict) -> None:
        previous_totals_df = store.read("totals") if store.find("totals") else None
        totals_df = checkpoint(
            update_totals(previous_totals_df, batch_df, "age", SPEND_MEASURES)
        )
        store.write("purchasing_power", purchasing_power_from_totals(totals_df, "age"))
        store.write("totals", totals_df, metadata)

    merge_into_table(changelog_df, store, "totals", apply_changes)
    if not store.find("totals"):
        apply_changes(empty_table(spark, changelog_df.schema), {})
    return store.read("purchasing_power")


def stream_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return purchasing power by age for the updated households."""
    output = new_scratch_path(spark, "current-power")
    return run_purchasing_power_stream(spark, table_path(data_dir, UPDATES), output)


def run_missingness_stream(spark: SparkSession, updates: str, output: str) -> DataFrame:
    """Maintain `daily_missingness`: counts of late updates and missing values per `as_of` date."""
    metric_exprs = {
        "update_count": "true",
        "late_count": is_later_by_hours(RECEIVED_AT, AS_OF, LATE_AFTER_HOURS),
        "no_size_count": f"{layout.HOUSEHOLD_SIZE} IS NULL",
        "unknown_score_count": all_unknown(layout.LIFESTYLE_SCORES),
        "null_flag_cells": count_where(
            layout.LIFESTYLE_FLAGS, lambda flag: f"{flag} IS NULL"
        ),
    }
    metrics_df = _read_update_stream(spark, updates).selectExpr(
        UPDATE_ID,
        f"{utc_date(AS_OF)} AS as_of_date",
        *[f"coalesce(int({expr}), 0) AS {name}" for name, expr in metric_exprs.items()],
    )
    grouped_by_date = deduplicate_stream(metrics_df, UPDATE_ID).groupBy("as_of_date")
    totals_df = grouped_by_date.agg(*[F.sum(name).alias(name) for name in metric_exprs])
    return write_streaming_aggregate(
        totals_df, Store(spark, output), "daily_missingness"
    )


def stream_daily_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return daily counts of late rows, unknown scores and null interest flags."""
    return run_missingness_stream(
        spark, table_path(data_dir, UPDATES), new_scratch_path(spark, "missingness")
    )


def run_segment_assignment_stream(
    spark: SparkSession, updates: str, centres: str, output: str
) -> DataFrame:
    """Label updates with their nearest stored centre, deduplicate them and append to `labelled_updates`."""
    updates_df = _read_update_stream(spark, updates)
    labelled_df = read_centres(spark, centres).assign(
        updates_df, lifestyle_vector(), [UPDATE_ID, KEY]
    )
    return append_to_table(
        deduplicate_stream(labelled_df, UPDATE_ID),
        Store(spark, output),
        "labelled_updates",
    )


def stream_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return the nearest stored lifestyle centre for each distinct update."""
    updates = table_path(data_dir, UPDATES)
    centres = table_path(data_dir, CENTRES)
    return run_segment_assignment_stream(
        spark, updates, centres, new_scratch_path(spark, "labelled-updates")
    )


def run_centre_update_stream(
    spark: SparkSession, updates: str, centres: str, output: str
) -> DataFrame:
    """Update the lifestyle centres with one mini-batch k-means step per UTC arrival date.

    Appends new updates to `points`, partitioned by day, trains on the days that are due, and writes `centres`.
    """
    store = Store(spark, output)
    updates_df = _read_update_stream(spark, updates).selectExpr(
        UPDATE_ID, f"{LIFESTYLE_VECTOR} AS vector", f"{utc_date(RECEIVED_AT)} AS day"
    )
    points_df = append_to_table(
        deduplicate_stream(updates_df, UPDATE_ID), store, "points", partition_by="day"
    )
    updated_centres, seen_counts = update_centres_by_day(
        points_df, read_centres(spark, centres), store
    )
    return store.write(
        "centres",
        updated_centres.table(spark, layout.LIFESTYLE_SCORES, seen_count=seen_counts),
    )


def stream_minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored centres after daily mini-batch training on all updates, one row per centre and score."""
    updates = table_path(data_dir, UPDATES)
    centres = table_path(data_dir, CENTRES)
    return run_centre_update_stream(
        spark, updates, centres, new_scratch_path(spark, "learned-centres")
    )
