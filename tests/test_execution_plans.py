"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest

from segmentkit import layout
from segmentkit.models.forest import fit_forest
from segmentkit.operators import profiling, sizing
from segmentkit.operators.merging import get_latest_records
from segmentkit.plans import (
    components,
    extracts,
    preparation,
    reports,
    stored_segments,
    studies,
    updates,
)
from segmentkit.sources.current_records import BucketedUpsertTable
from segmentkit.sources.extract import Extract
from segmentkit.sources.store import Store
from segmentkit.sources.tables import read_table, table_path
from segmentkit.sources.workspace import checkpoint


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.fixture
def households(spark, awkward_dir):
    return read_table(spark, awkward_dir, "households")


def test_report_prunes_columns_and_scans_once(spark, awkward_dir):
    expected_columns = {layout.METRO, layout.AGE, *layout.SPEND_MEASURES}
    assert scanned_columns(reports.purchasing_power_by_metro(spark, awkward_dir)) == [
        expected_columns
    ]


def test_size_filter_is_pushed_down(households):
    assert "PushedFilters: [IsNotNull(f5558)]" in get_executed_plan(
        preparation.model_input(households)
    )


def test_profiling_job_count_is_independent_of_column_count(households, count_jobs):
    baseline_jobs = count_jobs(
        profiling.null_counts(households, layout.LIFESTYLE_FLAGS[:2]).collect
    )
    assert (
        count_jobs(profiling.null_counts(households, layout.LIFESTYLE_FLAGS).collect)
        == baseline_jobs
    )


def test_column_means_filters_non_numeric_strings_before_aggregating(spark):
    df = spark.range(4).selectExpr(
        "array(' 1 ', '2e0', 'Y', '1e999')[id] AS mixed",
        "if(id > 0, 'U', NULL) AS code",
    )
    means_df = profiling.column_means(df, ["mixed", "code"])
    assert re.search(r"Filter .*cell#", get_executed_plan(means_df))
    assert {row.column_name: row.mean for row in means_df.collect()} == {
        "mixed": 1.5,
        "code": None,
    }


def test_upsert_deduplicates_map_side_and_does_not_shuffle_target(
    spark, awkward_dir, households, output, with_setting
):
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with_setting("spark.sql.shuffle.partitions", "50")
    latest_df = get_latest_records(
        read_table(spark, awkward_dir, "household_updates"), layout.KEY, layout.RECENCY
    )
    initial_df = updates.with_recency_columns(households)
    table = BucketedUpsertTable(
        Store(spark, output), "households", initial_df, layout.KEY, layout.RECENCY
    )
    table.merge(latest_df)

    plan = get_executed_plan(table.merged_with(latest_df))
    target_side, update_side = plan.split("Bucketed: true")
    assert "Exchange" not in target_side and plan.count("FileScan") == 2
    assert re.search("WindowGroupLimit.*Partial", update_side)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.fixture
def count_reads(spark):
    """Return a function that wraps a DataFrame with an accumulator counting the rows read from it."""

    def with_read_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return (
            df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
                count_rows, df.schema
            ),
            rows_read,
        )

    return with_read_counter


def test_all_reports_share_one_scan(
    spark, households, output, monkeypatch, count_reads
):
    df, rows_read = count_reads(
        households.select(layout.DENSITY, layout.AGE, *layout.MONEY_MEASURES)
    )
    monkeypatch.setattr(reports, "scan_parquet", lambda *_: df)
    reports.write_reports(spark, "households", output).collect()
    assert rows_read.value == households.count()


def test_bundled_forest_scans_once_and_orders_labels_by_frequency(spark, count_reads):
    columns = ["string(id % 4) AS shape", "array('b', 'a', 'c', 'c')[id % 4] AS kind"]
    df, rows_read = count_reads(spark.range(400).selectExpr(*columns))
    forest = fit_forest(df, ["shape"], "kind", tree_count=2, bundle_share=0.01)
    assert rows_read.value == 400
    assert forest.pipeline.stages[-1].getLabels() == ["c", "a", "b"]


def test_bundled_forest_avoids_redundant_checkpoint_scans(
    spark, monkeypatch, count_reads
):
    df = spark.range(400).selectExpr(
        "string(id % 4) AS shape", "string(id % 2) AS kind"
    )
    read_counters = []

    def checkpoint_with_counter(totals_df):
        checkpointed_df, rows_read = count_reads(checkpoint(totals_df))
        read_counters.append(rows_read)
        return checkpointed_df

    monkeypatch.setattr("segmentkit.models.forest.checkpoint", checkpoint_with_counter)
    fit_forest(df, ["shape"], "kind", tree_count=2, bundle_share=0.01)
    # The four aggregated rows are read three times: to rank labels, index features and persist the bundles.
    assert [rows_read.value for rows_read in read_counters] == [3 * 4]


def test_study_reads_each_line_once(
    spark, awkward_dir, output, monkeypatch, count_reads
):
    lines_df = read_table(spark, awkward_dir, "extract_lines")
    df, rows_read = count_reads(lines_df)
    monkeypatch.setattr(
        studies, "read_extract", lambda *_: Extract(df, layout.EXTRACT_SCHEMA)
    )
    studies.study_media_scores(
        spark, "extract", table_path(awkward_dir, "verticals"), output
    ).collect()
    assert rows_read.value == lines_df.count()


@pytest.mark.parametrize(
    "query",
    [
        components.lifestyle_component_scores,
        stored_segments.segment_purchasing_power,
        stored_segments.segment_interest_profiles,
    ],
)
def test_query_uses_one_scan_and_one_arrow_udf_pass(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("BatchEvalPython"),
        plan.count("FileScan"),
    ) == (1, 0, 1)


def test_extract_lines_are_parsed_once(spark, awkward_dir):
    assert (
        get_executed_plan(extracts.extract_rejects(spark, awkward_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert sizing.repartition_if_small(df) is df
    assert (
        sizing.repartition_if_small(df.coalesce(1)).rdd.getNumPartitions()
        == df.rdd.getNumPartitions()
    )
