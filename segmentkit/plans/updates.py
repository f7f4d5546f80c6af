"""Batch jobs that append, upsert and join household updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.layout import AS_OF, FILE_NO, KEY, LOCATION, RECENCY, UPDATE_ID
from segmentkit.operators import cleaning
from segmentkit.operators.merging import (
    outer_join_on_key,
    union_with_source_label,
    get_latest_records,
)
from segmentkit.operators.sizing import repartition_if_small
from segmentkit.plans.inputs import (
    HOUSEHOLDS,
    UPDATES,
    read_households,
    attribute_array_exprs,
)
from segmentkit.sources.current_records import BucketedUpsertTable
from segmentkit.sources.store import Store
from segmentkit.sources.tables import read_table, scan_parquet, table_path
from segmentkit.sources.workspace import new_scratch_path


def write_appended_updates(
    spark: SparkSession, households: str, updates: str, output: str
) -> DataFrame:
    """Write `records`: the union of the households and all updates, with each row's source in `origin`."""
    sources = {
        "households": repartition_if_small(
            scan_parquet(spark, households).drop(FILE_NO)
        ),
        "updates": scan_parquet(spark, updates).drop(
            UPDATE_ID, AS_OF, layout.RECEIVED_AT
        ),
    }
    return Store(spark, output).write(
        "records", union_with_source_label(sources, "origin")
    )


def append_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all households and updates without deduplication, with attributes packed into arrays."""
    households = table_path(data_dir, HOUSEHOLDS)
    updates = table_path(data_dir, UPDATES)
    records_df = write_appended_updates(
        spark, households, updates, new_scratch_path(spark, "appended")
    )
    return records_df.selectExpr(
        "origin", KEY, *attribute_array_exprs(records_df.drop("origin")), LOCATION
    )


def with_recency_columns(households_df: DataFrame) -> DataFrame:
    """Add null `update_id` and `as_of` columns if missing. Nulls rank as older than any update."""
    missing_cols = [
        name for name in (UPDATE_ID, AS_OF) if name not in households_df.columns
    ]
    return households_df.withColumns(
        {
            name: F.lit(None).cast(layout.UPDATE_SCHEMA[name].dataType)
            for name in missing_cols
        }
    )


def upsert_households(
    spark: SparkSession, households: str, updates: str, output: str
) -> DataFrame:
    """Upsert updates into `households`, keeping each household's latest record and its update ID.

    The first run for an output path starts from the input table. Later runs start from the stored table.
    """
    store = Store(spark, output)
    initial_df = with_recency_columns(
        scan_parquet(spark, store.find("households") or households, [KEY])
    )
    table = BucketedUpsertTable(store, "households", initial_df, KEY, RECENCY)
    table.merge(
        get_latest_records(scan_parquet(spark, updates, [KEY, *RECENCY]), KEY, RECENCY)
    )
    return store.read("households")


def household_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each household, with attributes packed into arrays."""
    households = table_path(data_dir, HOUSEHOLDS)
    updates = table_path(data_dir, UPDATES)
    merged_df = upsert_households(
        spark, households, updates, new_scratch_path(spark, "merged")
    )
    return merged_df.selectExpr(
        KEY, FILE_NO, *attribute_array_exprs(merged_df), LOCATION, UPDATE_ID, AS_OF
    )


def align_interest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join each household's modelled interest scores with its latest self-reported interests."""
    score_cols = [layout.PHOTOGRAPHY_SCORE, layout.VIDEO_GAME_SCORE]
    reported_cols = [
        *layout.PHOTOGRAPHY_FLAGS,
        layout.PHOTOGRAPHY_BUYER,
        layout.VIDEO_GAME_FLAG,
    ]
    modelled_df = read_households(spark, data_dir).select(KEY, *score_cols)
    updates_df = read_table(spark, data_dir, UPDATES).select(
        KEY, *RECENCY, *reported_cols
    )
    join_inputs = {
        "modelled": cleaning.recode_unknown_scores(
            modelled_df, score_cols, layout.LIFESTYLE_MIDPOINT
        ),
        "reported": cleaning.encode_flags(
            get_latest_records(updates_df, KEY, RECENCY), layout.PHOTOGRAPHY_FLAGS
        ),
    }
    return outer_join_on_key(join_inputs, KEY).select(
        KEY, "has_modelled", "has_reported", *score_cols, *reported_cols
    )
