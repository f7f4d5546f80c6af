"""Tests that streaming results are unaffected by batch boundaries, duplicate input and restarts."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.pandas.types import to_arrow_schema

from segmentkit import layout
from segmentkit.plans import streams
from segmentkit.sources.store import Store
from segmentkit.sources.tables import table_path
from tests.awkward_tables import FIRST_DAY, make_update, write_parts
from tests.brute_force import (
    SCORES,
    to_indexed_pandas,
    fit_daily_minibatch_kmeans,
    load_table,
)
from tests.comparison import assert_same_rows, run_duckdb_query, collect_tuples


class UpdateSource:
    """A test data directory that receives update files incrementally."""

    def __init__(self, data_dir: Path, source: str):
        self.data_dir = str(data_dir)
        self.paths = {
            "households": table_path(self.data_dir, "households"),
            "updates": table_path(self.data_dir, "household_updates"),
            "centres": table_path(self.data_dir, "start_centres"),
        }
        for table in ("households", "start_centres"):
            shutil.copytree(table_path(source, table), table_path(self.data_dir, table))
        Path(self.paths["updates"]).mkdir()
        self.pending = pq.read_table(
            table_path(source, "household_updates")
        ).to_pylist()

    def deliver(self, rows: list[dict]) -> None:
        write_parts(
            Path(self.paths["updates"]), rows, to_arrow_schema(layout.UPDATE_SCHEMA)
        )


@pytest.fixture
def inbox(tmp_path, awkward_dir):
    return UpdateSource(tmp_path / "data", awkward_dir)


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)


def assert_centres_learned(result_df, data_dir):
    initial_centres = load_table(data_dir, "start_centres")
    centres, seen_counts = fit_daily_minibatch_kmeans(
        load_table(data_dir, "household_updates"), initial_centres
    )
    actual = to_indexed_pandas(result_df, "centre_id", "column_name")
    assert_allclose(
        actual["centre_value"].unstack().loc[initial_centres.index, SCORES],
        centres,
        rtol=1e-12,
    )
    assert list(actual["seen_count"][:, SCORES[0]]) == list(seen_counts)


def test_streaming_upsert_preserves_all_columns(spark, inbox, output):
    inbox.deliver(inbox.pending)
    df = streams.run_household_upsert_stream(
        spark, inbox.paths["households"], inbox.paths["updates"], output
    )
    assert df.columns == [
        *layout.HOUSEHOLD_SCHEMA.names,
        "update_id",
        "as_of",
        "update_count",
    ]


def test_target_table_is_up_to_date_after_each_batch(spark, inbox, output):
    for batch in (inbox.pending[:30], inbox.pending[30:60], inbox.pending[60:]):
        inbox.deliver(batch)
        streams.run_household_upsert_stream(
            spark, inbox.paths["households"], inbox.paths["updates"], output
        )
        expected = run_duckdb_query("stream_household_upsert", inbox.data_dir)
        actual = pq.read_table(
            Store(spark, output).path("households"), columns=expected.column_names
        )
        assert_same_rows(actual.drop_columns("as_of"), expected.drop_columns("as_of"))


def test_purchasing_power_stream_retracts_superseded_records(spark, inbox, output):
    def apply_update_and_get_report(update_id, as_of, **values):
        inbox.deliver([make_update(update_id, 1, as_of, **values)])
        report_df = streams.run_purchasing_power_stream(
            spark, inbox.paths["updates"], output
        )
        return collect_tuples(report_df.where("measure = 'f7035'").drop("measure"))

    assert apply_update_and_get_report(5, FIRST_DAY, f3753=20, f7035=8) == [
        (20, 1, 8.0, 8.0)
    ]
    assert apply_update_and_get_report(6, FIRST_DAY, f3753=22, f7035=None) == [
        (22, 1, None, None)
    ]
    assert apply_update_and_get_report(7, None, f3753=24, f7035=1) == [
        (22, 1, None, None)
    ]


def test_stream_minibatch_kmeans(spark, data_dir):
    assert_centres_learned(streams.stream_minibatch_kmeans(spark, data_dir), data_dir)


def test_training_resumes_and_replays_only_for_late_data(spark, inbox, output):
    def apply_updates_and_count_steps(*id_day_pairs):
        inbox.deliver(
            [
                make_update(update_id, 1, FIRST_DAY + timedelta(days=day))
                for update_id, day in id_day_pairs
            ]
        )
        result_df = streams.run_centre_update_stream(
            spark, inbox.paths["updates"], inbox.paths["centres"], output
        )
        assert_centres_learned(result_df, inbox.data_dir)
        return len(list(Store(spark, output).saved_states("steps")))

    assert (
        apply_updates_and_count_steps(
            *[(update_id, update_id % 3) for update_id in range(30)]
        )
        == 3
    )
    assert apply_updates_and_count_steps((0, 0), (40, 3)) == 3 + 1
    assert apply_updates_and_count_steps((41, 2)) == 4 + 2
