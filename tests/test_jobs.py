"""Tests for the side outputs of batch jobs and for running them from the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmentkit import cli, layout
from segmentkit.operators.columns import MissingColumnsError
from segmentkit.plans import files, preparation, reports, updates
from segmentkit.sources.store import Store
from segmentkit.sources.tables import table_path
from tests import brute_force
from tests.brute_force import to_indexed_pandas, load_table
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def households(awkward_dir):
    return table_path(awkward_dir, "households")


def read_in_file_order(directory: str) -> pa.Table:
    return pa.concat_tables(
        pq.read_table(path) for path in sorted(Path(directory).glob("*.parquet"))
    )


def test_each_report_is_written_as_separate_sorted_table(spark, households, output):
    reports.write_reports(spark, households, output)
    names = [path.name for path in Path(output).iterdir()]
    assert len(names) == 9
    for name in names:
        group_keys = (
            read_in_file_order(Store(spark, output).path(name)).column(0).to_pylist()
        )
        assert group_keys in ([None, 9, 20, 22, 24, 100], [None, "1", "10", "2", "9"])


@pytest.mark.parametrize(
    "job", [reports.write_reports, preparation.prepare_model_input]
)
def test_jobs_raise_error_naming_missing_column(
    spark, households, tmp_path, output, job
):
    pq.write_table(
        pq.read_table(households).drop_columns("f3464"), tmp_path / "short.parquet"
    )
    with pytest.raises(MissingColumnsError, match="f3464"):
        job(spark, str(tmp_path / "short.parquet"), output)


def test_cleaning_reports_nulls_and_dropped_rows(
    spark, awkward_dir, households, output
):
    cleaned = to_indexed_pandas(
        preparation.prepare_model_input(spark, households, output), "hh_id"
    )
    raw = load_table(awkward_dir)
    report = to_indexed_pandas(
        Store(spark, output).read("cleaning_report"), "column_name"
    )
    assert (
        report["nulls_before"].to_dict() == raw[cleaned.columns].isna().sum().to_dict()
    )
    assert report["nulls_after"].to_dict() == cleaned.isna().sum().to_dict()
    assert set(report["dropped_rows"]) == {len(raw) - len(cleaned)}


def test_encoding_reports_flags_with_invalid_codes(
    spark, awkward_dir, households, output
):
    encoded_df = preparation.prepare_flags(spark, households, output)
    flags = load_table(awkward_dir)[brute_force.FLAGS]
    invalid_counts = (flags.notna() & ~flags.isin(["Y", "U"])).sum()
    assert encoded_df.columns == ["hh_id", *layout.LIFESTYLE_FLAGS, "stray_count"]
    assert (
        dict(collect_tuples(Store(spark, output).read("stray_codes")))
        == invalid_counts[invalid_counts > 0].to_dict()
    )


def test_imputation_reports_columns_without_numeric_values(spark, households, output):
    assert len(preparation.prepare_measures(spark, households, output).columns) == 217
    assert collect_tuples(Store(spark, output).read("empty_columns")) == [("f9002",)]


def test_scaling_writes_feature_names_in_vector_order(
    spark, awkward_dir, households, output
):
    preparation.prepare_scaled_features(spark, households, output)
    names = brute_force.features(load_table(awkward_dir)).columns
    assert collect_tuples(Store(spark, output).read("feature_names")) == list(
        enumerate(names, 1)
    )


def test_sorted_export_writes_complete_records_in_order(spark, households, output):
    files.export_sorted(spark, households, output)
    actual = read_in_file_order(Store(spark, output).path("sorted_households"))
    sort_keys = [(name, "ascending") for name in files.DELIVERY_ORDER]
    expected = pq.read_table(households).sort_by(sort_keys, null_placement="at_start")
    assert actual["hh_id"] == expected["hh_id"]
    assert_same_rows(actual, expected)


def test_upsert_is_idempotent(spark, awkward_dir, households, output):
    updates_path = table_path(awkward_dir, "household_updates")
    first_run_df = updates.upsert_households(spark, households, updates_path, output)
    assert first_run_df.columns == [
        *layout.HOUSEHOLD_SCHEMA.names,
        "update_id",
        "as_of",
    ]
    assert_same_rows(
        updates.upsert_households(spark, households, updates_path, output), first_run_df
    )


def test_incremental_upserts_match_single_upsert(
    spark, awkward_dir, households, tmp_path
):
    updates_path = table_path(awkward_dir, "household_updates")
    for part in Path(updates_path).iterdir():
        incremental_df = updates.upsert_households(
            spark, households, str(part), str(tmp_path / "stepwise")
        )
    assert_same_rows(
        incremental_df,
        updates.upsert_households(
            spark, households, updates_path, str(tmp_path / "once")
        ),
    )


def test_cli_runs_job(spark, households, output, capsys):
    cli.main(
        [
            "cluster-lifestyles",
            "--households",
            households,
            "--output",
            output,
            "--cluster-count",
            "2",
        ]
    )
    assert "cluster_no" in capsys.readouterr().out
    assert Store(spark, output).read("centres").count() == 2 * 60


def test_cli_runs_query(spark, awkward_dir, output):
    cli.main(["query", "table_shape", "--data-dir", awkward_dir, "--output", output])
    assert Store(spark, output).read("table_shape").count() == 364


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name.replace("_", "-")] for name in cli.find_jobs())]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: segmentkit" in capsys.readouterr().out
