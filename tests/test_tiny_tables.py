"""Edge-case tests for tables with at most one household, which have no variance."""

import pyarrow.parquet as pq
import pytest

from segmentkit.plans import correlations, lifestyle_clusters, profiles
from segmentkit.sources.tables import table_path
from tests.comparison import collect_tuples


@pytest.fixture
def folder_with(awkward_dir, tmp_path):
    def write_households(household_count):
        households = pq.read_table(table_path(awkward_dir, "households"))
        pq.write_table(
            households.slice(0, household_count), tmp_path / "households.parquet"
        )
        return str(tmp_path)

    return write_households


def test_empty_households_table(spark, folder_with):
    data_dir = folder_with(0)
    assert [
        row[1:] for row in collect_tuples(profiles.null_counts(spark, data_dir))
    ] == [(0, None)] * 364
    assert correlations.flag_crosstabs(spark, data_dir).isEmpty()
    with pytest.raises(ValueError, match="no rows"):
        lifestyle_clusters.lifestyle_kmeans(spark, data_dir)
