"""Test the partitioning and file layout of the merged table."""

from segmentkit.sources import current_records
from segmentkit.sources.store import Store


def test_bucket_count_scales_with_cell_count_with_one_file_per_bucket(
    spark, output, monkeypatch, with_setting
):
    num_buckets = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(current_records, "BUCKET_CELLS", 200)
    with_setting("spark.sql.shuffle.partitions", str(num_buckets + 1))
    initial_df = spark.range(100 * num_buckets).selectExpr("id", "0 AS version")
    store = Store(spark, output)
    table = current_records.BucketedUpsertTable(
        store, "records", initial_df, "id", ["version"]
    )
    table.merge(spark.range(30).selectExpr("id", "1 AS version"))

    merged_df = store.read("records")
    assert (
        len(merged_df.inputFiles())
        == store.details("records")["buckets"]
        == num_buckets
    )
    assert dict(merged_df.groupBy("version").count().collect()) == {
        0: 100 * num_buckets - 30,
        1: 30,
    }
